"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Principal axes and learned rotations give every vector a balanced binary code that keeps angles:
similar vectors differ in few bits. Codes meet in several tables, each keyed by a few of their bits,
and pairs whose whole codes differ too much are dropped there. Only the vectors of the others are
fetched, and ranked again by their cosine in double precision. A pair is compared in the first
table where it meets only.

Keys get longer as vectors get more, so that about ``BUCKET_ROWS`` unlike vectors share one. How many
tables that takes is measured: made-up neighbours at the least cosine are tried until ``RECALL`` of them
meet. With few vectors keys have no bits at all, and all pairs meet.

Exact copies of a vector are one class with a size, so large groups of copies make no pairs.
Vectors link with those of their own length. Each length has its rotations, fitted on a bounded
sample, and every vector is indexed. Vectors that are null, empty, zero or hold null or non-finite
components link with nothing. An empty table gives an empty result. Rows that repeat an id with the
same vector count as copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetally.llm.batches import draw, map_rows
from facetally.llm.bucket_pairs import map_blocks
from facetally.llm.components import connected_components, lowest_linked
from facetally.session import materialize

MIN_COSINE = 0.9
TRAINING_VECTORS = 10_000
CODE_BITS = 128
BUCKET_ROWS = 256
RECALL = 0.98


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length, scaled to length 1 without overflow or underflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    if not rows.size:
        return rows
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Quantiser(NamedTuple):
    """A vector's code is the signs of ``(vector - centre) @ rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """The codes of unit vectors, as pairs of unsigned 64-bit numbers."""
        signs = (unit - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1, bitorder="little").view("<u8")


def fit_quantiser(unit: np.ndarray, bits: int = CODE_BITS, rounds: int = 50) -> Quantiser:
    """Iterative quantisation: turn the principal axes so that the signs lose least.

    With fewer dimensions than bits, several rotations of the axes share the code.
    """
    centre = unit.mean(0)
    moved = unit - centre
    axes = np.linalg.eigh(moved.T @ moved)[1][:, ::-1][:, :bits]
    random = np.random.default_rng(7)
    parts: list[np.ndarray] = []
    while sum(part.shape[1] for part in parts) < bits:
        projected = moved @ axes
        turn = np.linalg.qr(random.standard_normal((axes.shape[1], axes.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(projected.T @ np.sign(projected @ turn))
            turn = u @ v
        parts.append(axes @ turn)
    return Quantiser(centre, np.hstack(parts)[:, :bits])


def neighbours(unit: np.ndarray, cosine: float) -> np.ndarray:
    """A made-up neighbour at ``cosine`` of each vector, in a direction in which vectors differ."""
    random = np.random.default_rng(3)
    away = unit[random.permutation(len(unit))] - unit[random.permutation(len(unit))]
    away += 1e-9 * random.standard_normal(unit.shape)
    away -= (away * unit).sum(1, keepdims=True) * unit
    size = np.linalg.norm(away, axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * away / np.where(size > 0, size, 1)


class Tables(NamedTuple):
    """The bits that key each table, and the most bits in which compared codes may differ."""

    masks: np.ndarray
    radius: int

    def first(self, differ: np.ndarray) -> np.ndarray:
        """The first table in which codes that differ in these bits meet."""
        return ((differ[:, None, :] & self.masks) == 0).all(2).argmax(1)

    def near(self, codes: np.ndarray, number: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs are alike enough and meet in the present table first."""
        differ = codes[a] ^ codes[b]
        close = np.flatnonzero(np.bitwise_count(differ).sum(1, dtype=np.int64) <= self.radius)
        return close[(self.first(differ[close]) == number[a[close]]) & (number[a[close]] == number[b[close]])]


def plan_tables(quantiser: Quantiser, unit: np.ndarray, vectors: int, cosine: float) -> Tables:
    """As many tables as it takes to find ``RECALL`` of the made-up neighbours."""
    differ = quantiser.codes(unit) ^ quantiser.codes(neighbours(unit, min(cosine, 1.0)))
    bits = max(0, math.ceil(math.log2(vectors / BUCKET_ROWS)))
    random, order, masks = np.random.default_rng(11), [], []
    missed = differ
    while not masks or len(missed) > (1 - RECALL) * len(differ):
        while len(order) < bits:
            order += random.permutation(CODE_BITS).tolist()
        chosen, order = set(order[:bits]), order[bits:]
        key = sum(1 << bit for bit in chosen)
        masks.append([key & (2**64 - 1), key >> 64])
        missed = missed[(missed & np.array(masks[-1], np.uint64)).any(1)]
    farthest = int(np.bitwise_count(differ).sum(1, dtype=np.int64).max())
    return Tables(np.array(masks, np.uint64), farthest if bits else CODE_BITS)


def vector_classes(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, DataFrame]:
    """Usable vectors' ids with the hash of their vector, and one row for each distinct vector."""
    vector = F.col(vector_column)
    single = vectors.schema[vector_column].dataType == T.ArrayType(T.FloatType())
    vector = vector if single else vector.cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        usable & F.exists(vector, lambda x: x != 0)
    )
    hashes = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit("vector"), "vector").alias("h2")]
    classes = rows.groupBy("vector").agg(F.min("id").alias("item"), F.count("*").alias("copies"))
    return rows.select("id", *hashes), materialize(classes.select("*", *hashes), "vector-classes")


def vector_codes(same: DataFrame, quantiser: Quantiser) -> DataFrame:
    """The code of each class, as two numbers."""
    shipped = same.sparkSession.sparkContext.broadcast(quantiser)

    def make():
        def work(items: pa.Array, vectors: pa.Array):
            codes = shipped.value.codes(unit_rows(vectors)).view(np.int64)
            return [items, codes[:, 0], codes[:, 1]]

        return work

    return map_rows(same, ["item", "vector"], {"item": "long", "low_bits": "long", "high_bits": "long"}, make)


def table_rows(codes: DataFrame, tables: Tables) -> DataFrame:
    """Each code once for each table, under the bits that key the table."""

    def key(number: int, mask: np.ndarray) -> Column:
        low, high = (F.lit(int(part)) for part in mask.view(np.int64))
        return F.xxhash64(F.lit(number), F.col("low_bits").bitwiseAND(low), F.col("high_bits").bitwiseAND(high))

    keys = F.array(*[key(number, mask) for number, mask in enumerate(tables.masks)])
    return codes.select("*", F.posexplode(keys).alias("number", "bucket"))


def block_codes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    columns = [table[name].to_numpy().view(np.uint64) for name in ("low_bits", "high_bits")]
    return np.stack(columns, axis=1), table["number"].to_numpy()


def find_candidates(tables: Tables):
    """The rows of blocks that have a partner there, by codes alone."""

    def work(table: pa.Table, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes, number = block_codes(table)
        met = np.zeros(len(number), bool)
        for a, b in pairs:
            near = tables.near(codes, number, a, b)
            met[a[near]] = met[b[near]] = True
        names = ["bucket", "number", "item"]
        return pa.RecordBatch.from_arrays([pa.array(table[name].to_numpy()[met]) for name in names], names)

    return work


def compare_vectors(tables: Tables, min_cosine: float):
    """Links within blocks: for each linked item, its links and one item it hangs on."""

    def work(table: pa.Table, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes, number = block_codes(table)
        copies, items, unit = table["copies"].to_numpy(), table["item"].to_numpy(), unit_rows(table["vector"])
        heads, links, everyone = np.arange(len(items)), np.zeros(len(items), np.int64), np.arange(len(items))
        for a, b in pairs:
            near = tables.near(codes, number, a, b)
            a, b = a[near], b[near]
            for i in range(0, len(a), 1 << 16):
                left, right = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[left], unit[right]) >= min_cosine
                left, right = left[near], right[near]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                others = np.flatnonzero(heads != everyone)
                heads = lowest_linked(
                    len(items), np.concatenate([left, others]), np.concatenate([right, heads[others]])
                )
        linked = (links > 0) | (heads != everyone)
        columns = [items[linked], items[heads[linked]], links[linked]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "links"])

    return work


def link_vectors(same: DataFrame, count: int, min_cosine: float, training_vectors: int) -> DataFrame:
    """The links among classes of vectors of one length."""
    sample = unit_rows(draw(same, training_vectors, "vector").select("vector").toArrow()["vector"])
    quantiser = fit_quantiser(sample)
    tables = plan_tables(quantiser, sample, count, min_cosine)
    codes = materialize(vector_codes(same, quantiser), "vector-codes")
    found = map_blocks(
        table_rows(codes, tables), "bucket", "item", "bucket long, number int, item long", find_candidates(tables)
    )
    candidates = materialize(found.distinct(), "vector-candidates")
    rows = candidates.join(codes, "item").join(same.select("item", "copies", "vector"), "item")
    links = map_blocks(rows, "bucket", "item", "a long, b long, links long", compare_vectors(tables, min_cosine))
    return materialize(links, "vector-links")


def embedding_links(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = MIN_COSINE,
    training_vectors: int = TRAINING_VECTORS,
) -> DataFrame:
    """Every row's number of directly linked others, its component and whether it is kept.

    ``component_id`` is the smallest id reachable by links and ``kept`` marks that row.
    """
    rows, classes = vector_classes(vectors, id_column, vector_column)
    found = classes.sparkSession.createDataFrame([], "a long, b long, links long")
    for size, count in classes.groupBy(F.size("vector")).count().where("count > 1").collect():
        same = classes.where(F.size("vector") == size)
        found = found.union(link_vectors(same, count, min_cosine, training_vectors))

    counts = found.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    placed = (
        classes.select("item", "copies", "h1", "h2")
        .join(counts, "item", "left")
        .join(connected_components(found), F.col("item") == F.col("node"), "left")
        .select(
            "h1",
            "h2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "item").alias("component_id"),
        )
    )
    known = rows.join(materialize(placed, "vector-groups"), ["h1", "h2"]).select("id", "n_links", "component_id")
    every = vectors.select(F.col(id_column).cast("long").alias(id_column))
    return (
        every.join(known.distinct(), F.col(id_column) == F.col("id"), "left")
        .select(
            id_column,
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", id_column).alias("component_id"),
        )
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )
