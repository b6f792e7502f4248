"""Table writers that make retries harmless.

A job that writes batch ``n`` overwrites exactly the folder ``<table>/batch_id=n``; a retry
of the same batch, after a lost executor or a restart from a streaming checkpoint, replaces
that folder instead of adding rows. Reading the table folder gives ``batch_id`` back as a
partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class MissingRequiredValues(ValueError):
    """Raised when rows to be written lack a required value."""


def check_required(df: DataFrame, columns) -> DataFrame:
    """Fail when any of ``columns`` is null in ``df``; return ``df`` unchanged otherwise.

    Parquet does not keep NOT NULL, so required columns are checked before every append.
    The check is one aggregate over the rows about to be written.
    """
    cols = list(columns)
    counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols]).collect()[0]
    bad = {c: counts[c] for c in cols if counts[c]}
    if bad:
        raise MissingRequiredValues(f"null values in required columns: {bad}")
    return df


def write_batch(
    df: DataFrame, table_dir: str, batch_id: int, fmt: str = "parquet", partition_by=None, options: dict | None = None
) -> str:
    """Write ``df`` as batch ``batch_id`` of the table, replacing any earlier attempt."""
    path = f"{table_dir.rstrip('/')}/batch_id={int(batch_id)}"
    df.write.options(**(options or {})).save(path, fmt, "overwrite", partition_by)
    return path


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)


def latest_per_key(df: DataFrame, keys, order_col: str = "batch_id") -> DataFrame:
    """Keep, per key, the row of the highest ``order_col``: the current state of a changelog."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", order_col)


def write_text_lines(lines: DataFrame, out_dir: str) -> str:
    """Write a single string column as UTF-8 text files, one line per row."""
    lines.write.mode("overwrite").text(out_dir)
    return out_dir


def write_json_lines(messages: DataFrame, out_dir: str, value_col: str = "value") -> str:
    """Write message payloads as JSON-lines files (the offline form of the face topic)."""
    text = messages.select(F.decode(F.col(value_col), "UTF-8").alias("value"))
    text.write.mode("overwrite").text(out_dir)
    return out_dir
