"""The face topic on a Kafka broker.

Records carry the JSON payload as their value, the ordering key (the image's bucket) as their
key, the broker's timestamp as the publish time, and the message id and source attribute as
headers ``message_id`` (decimal text) and ``source``. :func:`from_kafka_records` maps Kafka's
record shape to the topic's row shape, so every topic operator runs unchanged on a broker.
Reading needs Spark's Kafka connector (``spark-sql-kafka``) on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _header(name: str):
    found = F.filter(F.coalesce(F.col("headers"), F.array()), lambda h: h["key"] == F.lit(name))
    return F.when(F.size(found) > 0, F.decode(found[0]["value"], "UTF-8"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka records (key, value, timestamp, headers, ...) as topic rows
    (message_id, publish_time, source, ordering_key, value)."""
    return records.select(
        _header("message_id").try_cast("long").alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        _header("source").alias("source"),
        F.coalesce(F.decode(F.col("key"), "UTF-8"), F.lit("")).alias("ordering_key"),
        F.col("value"),
    )


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """The face topic as a stream from Kafka, in the topic's row shape."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("includeHeaders", "true")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return from_kafka_records(reader.load())
