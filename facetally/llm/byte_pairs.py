"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

The vocabulary is a public tokenizer's: a file of ranks or a ``tokenizers`` file. The BPE
model of the tokenizers library encodes each piece of the split pattern. Its vocabulary
holds bytes as printable characters, so bytes are mapped to characters before encoding and
back after decoding; a character whose bytes fall into several tokens is whole again once
all bytes are joined.

A null text is an empty one: no tokens, and no bytes when decoded. Repeated rows get equal results; an
empty table gives an empty result. A very long text is encoded whole, like any other.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import models

from facetally.llm.batches import map_rows

# The split pattern that belongs to the vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_ENTRIES = 500_000
CACHED_LENGTH = 40


def byte_characters() -> dict[int, str]:
    """The printable character for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


CHARACTERS = byte_characters()
BYTES = {character: byte for byte, character in CHARACTERS.items()}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(CHARACTERS)


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The pair of tokens that each longer token was merged from, in order of rank."""
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
            first = min(range(len(joined)), key=joined.__getitem__)
            if joined[first] >= rank:
                break
            parts[first : first + 2] = [parts[first] + parts[first + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


def read_lines(spark: SparkSession, path: str) -> str:
    """A vocabulary file's text, read where the driver runs or through Spark."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).head()[0]


def load_vocabulary(spark: SparkSession, path: str) -> tuple[dict[str, int], list[tuple[str, str]], bool]:
    """Vocabulary, merges and whether a whole piece in the vocabulary is taken unmerged."""
    text = read_lines(spark, path)
    if path.endswith(".json"):
        model = json.loads(text)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return model["vocab"], merges, bool(model.get("ignore_merges"))
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}
    merges = [(as_characters(a), as_characters(b)) for a, b in merges_of(ranks)]
    return {as_characters(token): rank for token, rank in ranks.items()}, merges, True


class Recent(dict):
    """A bounded cache: a full generation of entries is set aside until another fills up."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class Codec:
    """Encodes texts to the ids' little-endian 32-bit bytes, and decodes such bytes."""

    # A space before a visible character always starts a new piece, so texts can be cut
    # there and the parts looked up: most were seen before.
    CUT = re.compile(r" (?=\S)")
    PIECES = regex.compile(SPLIT_PATTERN)

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], whole_pieces: bool) -> None:
        self.model = models.BPE(vocab=vocabulary, merges=[*map(tuple, merges)], ignore_merges=whole_pieces)
        self.tokens: list[bytes] = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(BYTES[c] for c in token) if BYTES.keys() >= set(token) else token.encode()
        self.pieces = Recent(self.encode_piece)
        self.words = Recent(self.encode_word)

    def encode_piece(self, piece: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(as_characters(piece.encode()))]
        return array("I", ids).tobytes()

    def encode_part(self, part: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.PIECES.findall(part)))

    def encode_word(self, word: str) -> bytes:
        """The ids of a word after a space. Letters, and a mark at their end, are pieces."""
        if word.isalpha():
            return self.encode_piece(f" {word}")
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return self.words[word[:-1]] + self.pieces[word[-1]]
        return self.encode_part(f" {word}")

    def encode(self, text: str) -> bytes:
        first, *words = self.CUT.split(text)
        return self.encode_part(first) + b"".join(map(self.words.__getitem__, words))

    def ranges(self, text: str, ids: bytes) -> tuple[bytes, bytes]:
        """The characters that each token touches: starts and ends as little-endian 32-bit numbers.

        Tokens that share the bytes of a character all touch it.
        """
        sizes = np.fromiter((len(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()), np.int64, len(ids) // 4)
        ends = np.cumsum(sizes)
        character = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return (character[ends - sizes] - 1).astype("<u4").tobytes(), character[ends - 1].astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(data: tuple[str, str]) -> Codec:
    """The codec of a vocabulary, built once in each Python worker."""
    return Codec(*json.loads(data[1]))


def vocabulary_broadcast(spark: SparkSession, path: str):
    """A vocabulary for all tasks, as (key, text); its size does not depend on the data."""
    text = json.dumps(load_vocabulary(spark, path))
    return spark.sparkContext.broadcast((hashlib.sha256(text.encode()).hexdigest(), text))


def encode_texts(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text's token ids and their number, and the characters that each token touches.

    ``ids``, ``starts`` and ``ends`` are little-endian 32-bit numbers, one for each token.
    """
    vocabulary = vocabulary_broadcast(docs.sparkSession, path)

    def make():
        own = codec(vocabulary.value)

        def work(ids: pa.Array, texts: pa.Array):
            whole = [text or "" for text in texts.to_pylist()]
            encoded = list(map(own.encode, whole))
            ranges = [own.ranges(text, found) for text, found in zip(whole, encoded, strict=True)]
            return [ids, [len(e) // 4 for e in encoded], encoded, *([r[side] for r in ranges] for side in (0, 1))]

        return work

    output = {id_column: "long", "n_tokens": "long", "ids": "binary", "starts": "binary", "ends": "binary"}
    return map_rows(docs, [F.col(id_column).cast("long"), text_column], output, make)


def decode_ids(
    encoded: DataFrame, path: str, id_column: str = "doc_id", ids_column: str = "ids"
) -> DataFrame:
    """The bytes (``decoded``) that token ids stand for, beside the ids."""
    vocabulary = vocabulary_broadcast(encoded.sparkSession, path)

    def make():
        decode = codec(vocabulary.value).decode

        def work(keys: pa.Array, counts: pa.Array, ids: pa.Array):
            return [keys, counts, ids, [decode(i or b"") for i in ids.to_pylist()]]

        return work

    columns = {id_column: "long", "n_tokens": "long", ids_column: "binary"}
    return map_rows(encoded, list(columns), columns | {"decoded": "binary"}, make)


def token_digests(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """SHA-256 of every whole text's ids and of the bytes decoded from them.

    For checking corpora against each other: ids and bytes never leave the task.
    """
    vocabulary = vocabulary_broadcast(docs.sparkSession, path)

    def make():
        own = codec(vocabulary.value)

        def work(keys: pa.Array, texts: pa.Array):
            encoded = [own.encode(text or "") for text in texts.to_pylist()]
            digest = lambda data: hashlib.sha256(data).hexdigest()
            sizes = [len(ids) // 4 for ids in encoded]
            return [keys, sizes, list(map(digest, encoded)), [digest(own.decode(ids)) for ids in encoded]]

        return work

    output = {id_column: "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_rows(docs, [F.col(id_column).cast("long"), text_column], output, make)
