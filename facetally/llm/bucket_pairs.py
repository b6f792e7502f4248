"""Compare all rows that share a bucket, whatever the bucket's size.

A large bucket is cut into slices and each pair of slices is a block of its own, so a block
is bounded, blocks spread over tasks, and every pair of rows meets in one block. Pairs are
compared inside the task and never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 4096
PAIRS_AT_ONCE = 1 << 20


def block_rows(rows: DataFrame, bucket: str, item: str) -> DataFrame:
    """The rows of buckets with two rows or more, once for each block that they belong to.

    Adds ``slice`` (the row's own), ``low`` and ``high`` (the block's two slices), and deals
    the rows out by block.
    """
    slices = F.ceil(F.col("count") / SLICE_ROWS).cast("int")
    shared = rows.groupBy(bucket).count().where("count > 1").select(bucket, slices.alias("slices"))
    return (
        rows.join(shared, bucket)
        .withColumn("slice", F.pmod(F.xxhash64(item), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")})
        .drop("slices", "other")
        .repartition(bucket, "low", "high")
        .sortWithinPartitions(bucket, "low", "high")
    )


def whole_blocks(batches: Iterator[pa.RecordBatch], bucket: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, with the row at which each row's block ends."""

    def ends(table: pa.Table) -> np.ndarray:
        keys = [table[name].to_numpy() for name in (bucket, "low", "high")]
        new = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        edges = np.append(new, table.num_rows)
        return edges[np.searchsorted(edges, np.arange(table.num_rows), side="right")]

    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not table.num_rows:
            continue
        until = ends(table)
        whole = int(np.searchsorted(until, table.num_rows))
        if whole:
            yield table.slice(0, whole).combine_chunks(), until[:whole]
        rest = table.slice(whole)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), ends(rest)


def row_pairs(table: pa.Table, until: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows that meet in the table's blocks, in arrays of bounded length."""
    own = table["slice"].to_numpy()
    across = pc.not_equal(table["low"], table["high"]).to_numpy()
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    held, step, at = 0, 1, np.arange(len(until))
    while len(at):
        at = at[at + step < until[at]]
        pair = at[~across[at] | (own[at] != own[at + step])]
        left.append(pair)
        right.append(pair + step)
        held, step = held + len(pair), step + 1
        if held >= PAIRS_AT_ONCE:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def map_blocks(
    rows: DataFrame,
    bucket: str,
    item: str,
    output: str,
    work: Callable[[pa.Table, Iterator[tuple[np.ndarray, np.ndarray]]], pa.RecordBatch],
) -> DataFrame:
    """Apply ``work`` to tables of whole blocks and the pairs of rows that meet in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, until in whole_blocks(batches, bucket):
            yield work(table, row_pairs(table, until))

    return block_rows(rows, bucket, item).mapInArrow(run, output)
