"""Publish face messages to a Kafka topic (needs Spark's Kafka connector on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_kafka_records(messages: DataFrame, key_col: str | None = None) -> DataFrame:
    """Messages (value, source[, message_id]) as Kafka records: value, optional key, and
    headers carrying ``source`` and, when present, ``message_id``.

    Kafka delivers at least once, so a message id in the headers lets readers drop repeats.
    """
    headers = [F.struct(F.lit("source").alias("key"), F.encode(F.col("source"), "UTF-8").alias("value"))]
    if "message_id" in messages.columns:
        headers.append(
            F.struct(F.lit("message_id").alias("key"), F.encode(F.col("message_id").cast("string"), "UTF-8").alias("value"))
        )
    cols = [F.col("value"), F.array(*headers).alias("headers")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    return messages.select(*cols)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, key_col: str | None = None) -> None:
    """Write messages to ``topic`` in batch."""
    (
        to_kafka_records(messages, key_col)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
