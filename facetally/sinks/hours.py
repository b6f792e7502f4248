"""Tables in folders by hour, so that a report on some hours reads their files only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS = 3600


def hours(seconds: Column) -> Column:
    """Hours since the epoch, the name of an hour's folder."""
    return F.floor(seconds / SECONDS).cast("long")


def write_by_hour(rows: DataFrame, table: str, seconds: Column) -> str:
    """Add rows to a table by the hour of ``seconds`` (since the epoch).

    Hours are dealt to tasks by their size: small ones share a task, and a large one has several.
    """
    rows = rows.withColumn("hour", hours(seconds)).hint("rebalance", F.col("hour"))
    rows.write.mode("append").partitionBy("hour").parquet(table)
    return table


def newest_hour(spark: SparkSession, table: str) -> int | None:
    """The last hour that has rows."""
    return spark.read.parquet(table).agg(F.max("hour")).head()[0]


def read_hours(spark: SparkSession, table: str, first: int, last: int | None = None) -> DataFrame:
    """The rows from hour ``first`` to ``last``, both included; other hours' folders are not opened."""
    rows = spark.read.parquet(table)
    return rows.where(F.col("hour").between(first, first if last is None else last)).drop("hour")
