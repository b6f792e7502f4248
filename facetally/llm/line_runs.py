"""Remove lines that an earlier document already has.

The lines seen so far are kept as runs: tables of line hashes with the document that holds
each line first, stored in sorted buckets by hash. Documents come in batches in id order.
Each batch merge-anti-joins the runs to find its new lines and adds them as a run of its
own; once a level holds ``FAN_IN`` runs they are compacted into one run of the next level.
New batches can be added later to the runs of earlier ones.

A line's key is the line without white space at both ends and with A to Z in lower case.
Keys under ``MIN_KEY_LENGTH`` characters never count as repeats. A null or empty text is one
empty line, and the copies of a repeated row all keep or lose the same lines. An empty table
gives an empty result. All steps are Spark SQL expressions.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.session import new_run_dir, when_stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_KEY_LENGTH = 10
BATCHES = 4
FAN_IN = 3


def line_key(line: Column) -> Column:
    """The line trimmed and with A to Z, and no other letters, in lower case."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    all_ascii = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(all_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_hashes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Document, position and 128-bit key hash of every line long enough to count."""
    lines = docs.select(
        F.col(id_column).alias("doc"), F.posexplode(F.split(F.coalesce(text_column, F.lit("")), "\n")).alias("at", "line")
    )
    keys = lines.select("doc", "at", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= MIN_KEY_LENGTH).select(
        "doc", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2")
    )


class LineRuns:
    """Sorted runs of (hash, first document), by level."""

    def __init__(self, spark: SparkSession, buckets: int | None = None) -> None:
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.folders: dict[str, str] = {}

    def store(self, firsts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.folders[name] = new_run_dir(self.spark, "line-runs")
        (
            firsts.repartition(self.buckets, "h1", "h2")
            .write.bucketBy(self.buckets, "h1", "h2")
            .sortBy("h1", "h2")
            .option("path", self.folders[name])
            .saveAsTable(name)
        )
        when_stored(lambda: self.spark.sql(f"DROP TABLE IF EXISTS {name}"))
        return name

    def holders(self) -> DataFrame:
        """All lines seen so far with the document that holds each first."""
        return self.read(self.names())

    def read(self, names: list[str]) -> DataFrame:
        folders = [self.folders[name] for name in names]
        return self.spark.read.schema("h1 long, h2 long, first_doc long").parquet(*folders)

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch that no run has yet, each with its first document."""
        new = lines.groupBy("h1", "h2").agg(F.min("doc").alias("first_doc"))
        for name in self.names():
            new = new.join(self.spark.table(name).select("h1", "h2").hint("merge"), ["h1", "h2"], "left_anti")
        self.levels[0].append(self.store(new))
        self.compact()

    def compact(self) -> None:
        """Merge full levels upwards. Runs share no hash, so a merge is a union."""
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= FAN_IN:
                merged = self.store(self.read(self.levels[level]))
                for name in self.levels[level]:
                    self.spark.sql(f"DROP TABLE {name}")
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)

    def names(self) -> list[str]:
        return [name for level in self.levels for name in level]


def kept_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without the positions in the sorted array ``dropped``: the gaps between them."""

    def gaps(all_lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), dropped)
        after = F.concat(dropped, F.array(F.size(all_lines)))
        return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(all_lines, a + 2, b - a - 1)))

    # As an element of an array, the lines are split once and not for each gap.
    return F.transform(F.array(lines), gaps)[0]


def batch_number(docs: DataFrame, id_column: str, batches: int) -> Column:
    """Cut the ids into ranges of about equal numbers of documents."""
    parts = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx(id_column, parts, 1000).alias("cuts")).head()["cuts"] or []
    return sum(((F.col("doc") > cut).cast("int") for cut in cuts), F.lit(0))


def dedup_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batches: int = BATCHES
) -> DataFrame:
    """``docs`` with repeated lines removed from the text, and ``n_lines`` and ``n_dropped``.

    Rows whose id is null hold no line first and keep all their lines.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lines")
    lines = line_hashes(docs.where(F.col(id_column).isNotNull()), id_column, text_column)
    lines.withColumn("batch", batch_number(docs, id_column, batches)).write.partitionBy("batch").parquet(folder)
    schema = "doc long, at int, h1 long, h2 long, batch int"
    lines = spark.read.schema(schema).parquet(folder)

    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))

    # Lines held first by another document, as a sorted list of positions for each text.
    dropped = (
        lines.join(runs.holders(), ["h1", "h2"])
        .where(F.col("doc") != F.col("first_doc"))
        .groupBy(F.col("doc").alias("_line_runs_doc"))
        .agg(F.sort_array(F.collect_set("at")).alias("_line_runs_at"))
    )
    positions = F.coalesce(F.col("_line_runs_at"), F.array().cast("array<int>"))
    text = F.coalesce(text_column, F.lit(""))
    return (
        docs.join(dropped, F.col(id_column) == F.col("_line_runs_doc"), "left")
        .withColumns(
            {
                "n_lines": F.size(F.split(text, "\n")).cast("long"),
                "n_dropped": F.size(positions).cast("long"),
                text_column: F.when(F.size(positions) == 0, text).otherwise(
                    F.array_join(kept_lines(F.split(text, "\n"), positions), "\n")
                ),
            }
        )
        .drop("_line_runs_doc", "_line_runs_at")
    )
