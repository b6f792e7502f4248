"""Session-level helpers: where jobs keep checkpoints and staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# What the runs of :func:`store_result` have staged, innermost last: callbacks that remove it.
_staged: list[list[Callable[[], object]]] = []


def shared_root(spark: SparkSession) -> str:
    """Return the folder that the driver and all executors share, for staged tables.

    This is the cluster's ``spark.checkpoint.dir``. A session on one machine may leave it
    unset and then uses the SQL warehouse folder; a cluster may not, because that folder is
    by default on the driver's own disk, where executors cannot read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = getattr(spark, "sparkContext", None)
    if context is not None and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        return (context.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`shared_root` for one run of ``job``."""
    path = f"{shared_root(spark)}/facetally-runs/{job}-{uuid.uuid4().hex[:12]}"
    when_stored(lambda: remove_folder(spark, path))
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def when_stored(remove: Callable[[], object]) -> None:
    """Call ``remove`` once the result that is being built is stored; never, if it is not to be."""
    if _staged:
        _staged[-1].append(remove)


def store_result(spark: SparkSession, job: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a table and store it, then remove what was staged to build it.

    Until the table is stored, lost executors find everything staged where it was.
    """
    path = new_run_dir(spark, job)
    _staged.append([])
    try:
        df = build()
        df.write.parquet(path)
    finally:
        for remove in reversed(_staged.pop()):
            remove()
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the table read back.

    This cuts the lineage: later steps neither recompute ``df`` nor depend on executors
    that may be lost, and Spark knows the table's size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
