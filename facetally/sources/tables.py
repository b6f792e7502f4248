"""Parquet tables in a folder, one ``<name>.parquet`` per table, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of a table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The table as a file stream: files are taken in modification order, new files as they land.

    ``schema`` is required because a stream must not infer it. ``max_files_per_trigger``
    bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A table may be one file or a folder of files. The braces make the path a glob that
    # matches exactly the table; a glob source lists leaf files whether the match is a file
    # or a folder, while a plain path would have to be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
