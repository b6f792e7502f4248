"""facetally: face-annotation analytics on Apache Spark.

The package turns image uploads and face-detector output into an image table and a
per-face message topic, counts confident faces per likely emotion in 30-second event-time
windows (in batch and with Structured Streaming, including early and late panes), and
offers the reports, lookups, co-grouping, word counts and descriptive statistics that go
with that data.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the same code serves batch and streaming inputs.
``facetally.plans`` holds ready-made jobs that read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sinks", "sources", "streaming"]
