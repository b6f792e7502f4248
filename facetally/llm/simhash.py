"""Near-duplicate texts by SimHash fingerprints and tables of distances to pivots.

A text's fingerprint has 64 bits, each the majority vote of its shingles' hashes. Texts whose
fingerprints differ in few bits are near duplicates, and so are texts linked through others.

Linked fingerprints are found through their distances to reference fingerprints, the pivots.
If two fingerprints differ in at most d bits, so do their distances to any pivot. Which pairs are
looked at is settled by segments of the bits: d bits touch at most d of d + 2 segments, so two linked
fingerprints are equal in at least two. Fingerprints meet in a table for each pair of segments, pairs
whose distances to the pivots differ by more than d in any coordinate are discarded, and the
survivors' bits compared.

A null, empty or blank text has fingerprint zero and is linked like any other. Repeated rows
share a fingerprint. An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.llm.batches import map_rows, utf8
from facetally.llm.bucket_pairs import map_blocks
from facetally.llm.components import connected_components, lowest_linked
from facetally.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PIVOTS = 12

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_SLOTS = 256 * np.arange(8)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the XXH64 hashes of all word shingles; zero without words."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda end, size: end + size + 1))
    starts = [0, *[end + 1 for end in ends]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :], strict=False)] or [
        digest(joined, HASH_SEED)
    ]
    split = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    seen = np.bincount((split + BYTE_SLOTS).ravel(), minlength=2048).reshape(8, 256)
    majority = (2 * (seen @ BYTE_BITS) > len(hashes)).ravel()
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Every row's id and fingerprint, as the signed long of its bits."""

    def make():
        def work(ids: pa.Array, texts: pa.Array):
            found = [fingerprint(text, shingle_words) for text in utf8(texts)]
            return [ids, np.array(found, np.uint64).view(np.int64)]

        return work

    return map_rows(docs, [F.col(id_column).cast("long"), text_column], {id_column: "long", "bits": "long"}, make)


def pivots(number: int = PIVOTS) -> np.ndarray:
    """Reference fingerprints, always the same ones."""
    return np.random.default_rng(BITS - 1).integers(0, 2 ** (BITS - 1), number, dtype=np.uint64, endpoint=False)


def pivot_distances(bits: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits[:, None] ^ references).astype(np.int8)


def segment_tables(classes: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint once for each pair of segments, under its bits in the two."""
    number = max_distance + 2
    edges = np.linspace(0, BITS, number + 1).round().astype(int).tolist()

    def make():
        def work(items: pa.Array, bits: pa.Array):
            unsigned = bits.to_numpy().view(np.uint64)
            parts = [
                ((unsigned >> np.uint64(low)) & np.uint64(2 ** (high - low) - 1)).astype(np.int64)
                for low, high in itertools.pairwise(edges)
            ]
            pairs = list(itertools.combinations(range(number), 2))
            # Mixed by odd factors, as segments may be wide; a chance meeting does no harm.
            keys = [(parts[i] * 0x9E3779B1 + parts[j]) * 0x85EBCA77 + t for t, (i, j) in enumerate(pairs)]
            return [np.concatenate(keys), np.tile(items.to_numpy(), len(pairs)), np.tile(bits.to_numpy(), len(pairs))]

        return work

    return map_rows(classes, ["item", "bits"], {"bucket": "long", "item": "long", "bits": "long"}, make)


def linked_fingerprints(classes: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``item`` whose ``bits`` are within the distance."""

    def work(table: pa.Table, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bits = table["bits"].to_numpy().view(np.uint64)
        distances = pivot_distances(bits, pivots()).T.copy()
        heads = np.arange(len(bits))
        for a, b in pairs:
            for column in distances:
                near = np.abs(column[a] - column[b]) <= max_distance
                a, b = a[near], b[near]
            near = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
            others = np.flatnonzero(heads != np.arange(len(heads)))
            heads = lowest_linked(
                len(bits), np.concatenate([a[near], others]), np.concatenate([b[near], heads[others]])
            )
        items = table["item"].to_numpy()
        linked = heads != np.arange(len(heads))
        return pa.RecordBatch.from_arrays([pa.array(items[linked]), pa.array(items[heads[linked]])], ["a", "b"])

    tables = materialize(segment_tables(classes, max_distance), "segment-tables")
    return map_blocks(tables, "bucket", "item", "a long, b long", work)


def simhash_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Every row's ``fingerprint`` (hex) and ``component_id``, the smallest id of its group."""
    rows = materialize(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    classes = materialize(rows.groupBy("bits").agg(F.min(id_column).alias("item")), "fingerprint-classes")
    groups = connected_components(linked_fingerprints(classes, max_distance))
    placed = classes.join(groups, F.col("item") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "item").alias("component_id")
    )
    return rows.join(materialize(placed, "fingerprint-groups"), "bits").select(
        id_column, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
