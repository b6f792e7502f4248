"""Pack tokenised documents into as few fixed-length training sequences as possible.

Best-fit packing looks for the fullest sequence that still takes a document. Documents of
equal length are alike to it, so the plan is made over the number of documents of each
length, which is small whatever the size of the corpus. Each document then takes the slot
planned for its rank among the documents of its length.

Every document ends with a closing token, so a null or empty text is one token long. Only
documents longer than a sequence are cut: into whole sequences, after a shorter first piece
if need be. Repeated rows are packed like any others; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetally.llm.batches import map_rows
from facetally.llm.byte_pairs import codec, vocabulary_broadcast
from facetally.session import materialize

SEQUENCE_LENGTH = 2048
CLOSING_TOKEN = (0).to_bytes(4, "little")
SHARDS = 256


class Run(NamedTuple):
    """Consecutive ranks of one length, placed side by side in consecutive sequences."""

    length: int
    first_rank: int
    in_each: int
    first_sequence: int
    offset: int


def plan_best_fit(counts: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[Run]:
    """Best-fit decreasing over the number of pieces of each length.

    Sequences with equal free space are kept as ranges of sequence numbers, so the work
    depends on the number of lengths and not on the number of pieces.
    """
    runs: list[Run] = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = next((s for s in range(length, size) if free[s]), size)
            fitting = space // length
            if space == size:
                first, number = sequences, -(-left // fitting)
                sequences += number
            else:
                first, number = free[space].pop()
            filled = min(number, left // fitting)
            for taken, each in ((filled, fitting), (1 if filled < number else 0, min(left - filled * fitting, fitting))):
                if taken and each:
                    runs.append(Run(length, rank, each, first, size - space))
                    free[space - each * length].append((first, taken))
                    first, number, rank, left = first + taken, number - taken, rank + taken * each, left - taken * each
            if number:
                free[space].append((first, number))
    return runs


def pieces_of(ids: bytes, size: int) -> list[tuple[int, int, int]]:
    """Start, length and checksum of each piece of a document's ids, its first one the shortest."""
    total = len(ids) // 4
    starts = [0, *range(total % size or size, total, size)]
    ends = [*starts[1:], total]
    return [(a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for a, b in zip(starts, ends, strict=True)]


def document_pieces(docs: DataFrame, vocabulary_path: str, id_column: str, text_column: str, size: int) -> DataFrame:
    vocabulary = vocabulary_broadcast(docs.sparkSession, vocabulary_path)

    def make():
        encode = codec(vocabulary.value).encode

        def work(ids: pa.Array, texts: pa.Array):
            rows = [
                (doc, number, *piece)
                for doc, text in zip(ids.to_pylist(), texts.to_pylist(), strict=True)
                for number, piece in enumerate(pieces_of(encode(text or "") + CLOSING_TOKEN, size))
            ]
            return zip(*rows, strict=True) if rows else [[]] * 5

        return work

    output = {id_column: "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    return map_rows(docs, [F.col(id_column).cast("long"), text_column], output, make)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """One row per piece with its place: ``sequence_id`` and ``offset`` within the sequence."""
    pieces = document_pieces(docs, vocabulary_path, id_column, text_column, size)
    shard = F.pmod(F.xxhash64(id_column, "piece"), F.lit(SHARDS)).cast("int")
    pieces = materialize(pieces.withColumn("_shard", shard), "packing-pieces")

    # A rank within a length, without bringing all pieces of a common length together.
    sharded = pieces.groupBy("length", "_shard").count()
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sharded.select("length", "_shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_shard").orderBy(id_column, "piece", "start")
    ranked = (
        pieces.withColumn("_within", F.row_number().over(within) - 1)
        .join(firsts, ["length", "_shard"])
        .withColumn("_rank", F.col("_first") + F.col("_within"))
    )

    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = np.array(plan_best_fit(counts, size), np.int64).reshape(-1, len(Run._fields))
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    plan = docs.sparkSession.sparkContext.broadcast(runs)

    def make():
        length, first_rank, in_each, first_sequence, offset = plan.value.T
        lengths, begins = np.unique(length, return_index=True)
        ends = np.append(begins[1:], len(length))

        def work(*columns: pa.Array):
            ranks, own = (columns[i].to_numpy(zero_copy_only=False) for i in (5, 3))
            run = np.zeros(len(own), np.int64)
            for value in np.unique(own):
                mine, at = own == value, np.searchsorted(lengths, value)
                found = np.searchsorted(first_rank[begins[at] : ends[at]], ranks[mine], side="right") - 1
                run[mine] = begins[at] + found
            nth = ranks - first_rank[run]
            sequence = first_sequence[run] + nth // in_each[run]
            return [*columns[:5], sequence, offset[run] + nth % in_each[run] * own]

        return work

    output = {id_column: "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    places = {"sequence_id": "long", "offset": "long"}
    return map_rows(ranked, [*output, "_rank"], output | places, make)
