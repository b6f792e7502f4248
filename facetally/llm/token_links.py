"""Align the tokens of two tokenizers, and find each token's usual partner in the other.

Both tokenizers, one byte-level BPE (A) and one of pieces (B), encode the same text. Where
tokens of both end at the same byte, the tokens since the last such place form a group. Most
ends agree, so the two lists of ends are compared in runs: from the current pair of tokens on,
stretches of doubling length are compared at the same shift between the lists, and a whole run of
one-to-one groups is skipped at once. Where a run breaks, the next common end is looked for token
by token, and the shift changes.

Tokens of both sides that share a byte are linked. The number of documents that hold a pair of ids
linked tells usual partners from chance. The most common pairs' numbers, a set of bounded size, go
to every task; those of the many rare pairs are joined.

A null or empty text has no tokens, nor has a text that the pieces do not give back byte for byte.
Repeated rows count as documents of their own. An empty table gives no rows. Texts are encoded
whole; a text beyond a slice takes about 100 bytes of task memory a byte.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.llm.batches import slices
from facetally.llm.byte_pairs import Codec, Recent, codec, vocabulary_broadcast
from facetally.session import materialize, new_run_dir

SPACE = "▁"
TEXT_BYTES = 2 << 20
# The pairs whose numbers every task gets; each takes 17 bytes.
COMMON_PAIRS = 500_000


class Pieces:
    """A piece tokenizer, with the bytes that each piece stands for."""

    # No piece may reach over such a space if words are to be encoded one by one.
    CUT = re.compile(r"(?<=\S) (?=\S)")
    PROBE = " a  ﬁ　é\x07 \n "

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        crosses = any(SPACE in name.lstrip(SPACE) for name in names)
        self.by_word = not crosses and self.decode(self.encode(self.PROBE)) == f" {self.PROBE}".encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Aligned(NamedTuple):
    """The tokens of several texts in a row, and where groups and texts end among them."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray  # in bytes
    b_ends: np.ndarray
    a_groups: np.ndarray  # the number of tokens up to each group's end
    b_groups: np.ndarray
    a_texts: np.ndarray  # the number of tokens up to each text's end
    b_texts: np.ndarray


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many numbers of each ascending list stand up to each number that both hold.

    Both lists end with the same number.
    """
    i = j = 0
    a_groups: list[int] = []
    b_groups: list[int] = []
    while i < len(a):
        start, step = i, 1
        while (run := a[i : i + step]) and run == b[j : j + step]:
            i, j, step = i + len(run), j + len(run), step * 2
        while step > 1:
            step //= 2
            if (run := a[i : i + step]) and run == b[j : j + step]:
                i, j = i + len(run), j + len(run)
        if i > start:
            a_groups.extend(range(start + 1, i + 1))
            b_groups.extend(range(start + 1 + j - i, j + 1))
            if i == len(a):
                break
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        a_groups.append(i)
        b_groups.append(j)
    return a_groups, b_groups


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, own: Codec, pieces: Pieces) -> None:
        self.own, self.pieces = own, pieces
        self.words = Recent(self.encode_part)
        self.a_bytes = np.array([len(token) for token in own.tokens], np.int64)
        self.b_bytes = np.array([len(token) for token in pieces.tokens], np.int64)
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))]

    def encode_part(self, part: str) -> tuple[bytes, bytes, bool]:
        """The ids of a space and the part by both tokenizers, and whether pieces give it back."""
        text = f" {part}"
        found = self.pieces.model.encode(part, num_threads=1)
        same = b"".join(map(self.pieces.tokens.__getitem__, found)) == text.encode()
        # Parts are remembered whole, so their pieces need not be.
        ids = b"".join(map(self.own.encode_piece, self.own.PIECES.findall(text)))
        return ids, array("i", found).tobytes(), same

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        if not text:
            return b"", b""
        parts = self.pieces.CUT.split(text) if self.pieces.by_word else [text]
        a, b, same = zip(*map(self.words.__getitem__, parts), strict=True)
        a, b = b"".join(a), b"".join(b)
        if not all(same) and self.pieces.decode(np.frombuffer(b, np.int32)) != f" {text}".encode():
            return b"", b""
        return a, b

    def align(self, texts: list[str | None]) -> Aligned:
        encoded = [self.encode(text) for text in texts]
        a, b = (np.frombuffer(b"".join(side), np.int32) for side in zip(*encoded, strict=True))
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        groups = [np.array(g, np.int64) for g in common_ends(a_ends.tolist(), b_ends.tolist())]
        sizes = [np.cumsum([len(pair[side]) // 4 for pair in encoded]) for side in (0, 1)]
        return Aligned(a, b, a_ends, b_ends, *groups, *sizes)

    def group_texts(self, found: Aligned) -> Iterator[str]:
        """Each text's groups: ``1,2|3;4|5`` are ids 1 and 2 of A with 3 of B, then 4 with 5."""
        a_group = np.repeat(np.arange(len(found.a_groups)), np.diff(found.a_groups, prepend=0))
        b_group = np.repeat(np.arange(len(found.b_groups)), np.diff(found.b_groups, prepend=0))
        size = len(self.names) // 3
        a_names, b_names = found.a.copy(), found.b.copy()
        a_names[found.a_groups - 1] += size
        b_names[found.b_groups - 1] += 2 * size
        # In each group, A's tokens come first.
        names = np.empty(len(found.a) + len(found.b), np.int32)
        names[np.arange(len(found.a)) + np.append(0, found.b_groups)[a_group]] = a_names
        names[np.arange(len(found.b)) + found.a_groups[b_group]] = b_names
        ends = (found.a_texts + found.b_texts).tolist()
        for start, end in zip([0, *ends], ends, strict=False):
            yield "".join(map(self.names.__getitem__, names[start:end].tolist()))[:-1]

    def links(self, found: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of A and of B (places in the row) that share a byte, by each shared stretch.

        A stretch ends where a token of A ends, or one of B alone.
        """
        alone = np.ones(len(found.b), bool)
        alone[found.b_groups - 1] = False
        alone = np.flatnonzero(alone)
        a = np.append(np.arange(len(found.a)), np.searchsorted(found.a_ends, found.b_ends[alone]))
        return a, np.append(np.searchsorted(found.b_ends, found.a_ends), alone)

    def pairs(self, found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct pairs of linked ids, as numbers, and how often each is linked.

        Also returns the number of links and of pairs up to each text's end.
        """
        a, b = self.links(found)
        text = np.searchsorted(found.a_texts, a, side="right")
        ids = len(self.a_bytes) * len(self.b_bytes)
        keys = text * ids + found.a[a].astype(np.int64) * len(self.b_bytes) + found.b[b]
        distinct, times = np.unique(keys, return_counts=True)
        ends = np.searchsorted(distinct, np.arange(1, len(found.a_texts) + 1) * ids)
        return distinct % ids, times, np.cumsum(np.bincount(text, minlength=len(found.a_texts))), ends


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: tuple[str, str], model: bytes) -> Aligner:
    """The pair of tokenizers, built once in each Python worker."""
    return Aligner(codec(vocabulary), Pieces(model))


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file's bytes, read where the driver runs or through Spark."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).head()["content"])


def map_aligned(docs: DataFrame, bpe_path: str, piece_path: str, id_column: str, text_column: str, output: str, rows):
    """Apply ``rows(aligner, ids, aligned)``, which returns Arrow arrays, to slices of documents."""
    spark = docs.sparkSession
    vocabulary = vocabulary_broadcast(spark, bpe_path)
    model = spark.sparkContext.broadcast(read_model(spark, piece_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabulary.value, model.value)
        for batch in batches:
            for part in slices(batch, TEXT_BYTES):
                if part.num_rows:
                    columns = rows(own, part.column(0), own.align(part.column(1).to_pylist()))
                    yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, output)


def counts_by_text(found: Aligned) -> dict[str, np.ndarray]:
    group_ends = np.searchsorted(found.a_groups, found.a_texts, side="right")
    columns = {"n_a": found.a_texts, "n_b": found.b_texts, "n_groups": group_ends}
    return {name: np.diff(ends, prepend=0) for name, ends in columns.items()}


def align_tokens(
    docs: DataFrame, bpe_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every text's groups of tokens, in the form of :meth:`Aligner.group_texts`."""

    def rows(own: Aligner, ids: pa.Array, found: Aligned) -> dict[str, object]:
        return {"doc": ids} | counts_by_text(found) | {"groups": pa.array(own.group_texts(found), pa.string())}

    output = "doc long, n_a long, n_b long, n_groups long, groups string"
    return map_aligned(docs, bpe_path, piece_path, id_column, text_column, output, rows)


def linked_pairs(docs: DataFrame, bpe_path: str, piece_path: str, id_column: str, text_column: str) -> DataFrame:
    """Every text's distinct pairs of linked ids, stored; of its groups only the digest."""

    def rows(own: Aligner, ids: pa.Array, found: Aligned) -> dict[str, object]:
        pairs, times, links, ends = own.pairs(found)
        edges = pa.array(np.append(0, ends), pa.int32())
        digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in own.group_texts(found)]
        return {"doc": ids} | counts_by_text(found) | {
            "n_links": np.diff(links, prepend=0),
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(edges, pa.array(pairs, pa.int64())),
            "times": pa.ListArray.from_arrays(edges, pa.array(times, pa.int32())),
        }

    output = "doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    found = map_aligned(docs, bpe_path, piece_path, id_column, text_column, output, rows)
    path = new_run_dir(docs.sparkSession, "token-pairs")
    found = found.withColumn("row", F.monotonically_increasing_id())
    # Pairs are sorted; this version of the format stores their differences.
    found.write.option("parquet.writer.version", "PARQUET_2_0").parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


def pair_counts(found: DataFrame, b_size: int) -> DataFrame:
    """For each pair the number of documents, and whether no pair with the same id of A has more."""
    counts = materialize(found.select(F.explode("pairs").alias("pair")).groupBy("pair").count(), "pair-counts")
    a = F.floor(F.col("pair") / b_size)
    most = counts.groupBy(a.alias("a")).agg(F.max("count").alias("most"))
    return counts.join(most, a == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def common_pairs(counts: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The pairs with at least a certain count, a power of two, that are no more than ``limit``."""
    powers = counts.groupBy((F.length(F.bin("count")) - 1).alias("power")).agg(F.count("*").alias("pairs"))
    total, least = 0, 0
    for row in sorted(powers.collect(), reverse=True):
        total += row["pairs"]
        if total > limit:
            least = 2 ** (row["power"] + 1)
            break
    return counts.where(F.col("count") >= least), least


def token_partners(
    docs: DataFrame,
    bpe_path: str,
    piece_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    common: int = COMMON_PAIRS,
) -> DataFrame:
    """Every text's alignment in numbers, and how usual its links are.

    ``n_best`` counts links whose pair has the most documents of all pairs with the same id of A;
    ``count_sum`` adds up the documents of each link's pair.
    """
    spark = docs.sparkSession
    found = linked_pairs(docs, bpe_path, piece_path, id_column, text_column)
    b_size = sentencepiece.SentencePieceProcessor(model_proto=read_model(spark, piece_path)).get_piece_size()
    counts = materialize(pair_counts(found, b_size), "pair-counts")
    usual, least = common_pairs(counts, common)
    table = usual.orderBy("pair").toArrow()
    shipped = spark.sparkContext.broadcast([table[name].to_numpy() for name in ("pair", "count", "best")])
    names = ["row", "doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, best = shipped.value
        keys = np.append(keys, -1)
        for batch in batches:
            edges = batch.column("pairs").offsets.to_numpy()
            pairs, times = (batch.column(name).values.to_numpy() for name in ("pairs", "times"))
            at = np.searchsorted(keys[:-1], pairs)
            known = keys[at] == pairs
            totals = [np.zeros(len(pairs), np.int64) for _ in range(2)]
            totals[0][known] = times[known] * best[at[known]]
            totals[1][known] = times[known] * documents[at[known]]
            sums = [np.diff(np.append(0, np.cumsum(total))[edges]) for total in totals]
            rest = pa.array(np.append(0, np.cumsum(~known))[edges], pa.int32())
            lists = [pa.ListArray.from_arrays(rest, pa.array(values[~known])) for values in (pairs, times)]
            arrays = [*[batch.column(name) for name in names], *map(pa.array, sums), *lists]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "n_best", "count_sum", "pairs", "times"])

    numbers = "row long, doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    output = f"{numbers}, n_best long, count_sum long, pairs array<long>, times array<int>"
    summed = materialize(found.select(*names, "pairs", "times").mapInArrow(run, output), "token-links")

    rare = summed.select("row", F.inline(F.arrays_zip("pairs", "times"))).toDF("row", "pair", "times")
    rare = rare.join(counts.where(F.col("count") < least), "pair").groupBy(F.col("row").alias("of")).agg(
        F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more")
    )
    zero = F.lit(0)
    return summed.join(rare, F.col("row") == F.col("of"), "left").select(
        *names[1:],
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"),
    )
