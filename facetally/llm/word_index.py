"""A full-text index over the words of a group of documents: an FM-index.

The words of all documents, each document closed by a separator, are sorted by what follows
them. What precedes each word, in that order, is kept in a wavelet matrix: one row of bits for
each bit of a word's number. Counting bits finds all places of a phrase, last word first,
without reading the documents; every 32nd word's position is stored, and the others are found
by walking back to the nearest stored one.

A word is a run of ASCII letters and digits and of characters beyond ASCII, with A to Z in
lower case.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SAMPLED = 32

# Bytes as they stand in words; 0 marks those that separate words.
WORD_BYTES = np.array(
    [ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 0 for b in range(128)] + [*range(128, 256)], np.uint8
)


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of all texts in a row, and the number of words of each text (0 if null)."""
    texts = texts.cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or edges[0] == edges[-1]:
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    data = WORD_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[edges[0] : edges[-1]]]
    edges = edges - edges[0]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = edges[:-1][edges[:-1] < edges[-1]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    before = np.cumsum(inside) - inside
    offsets = np.append(before[starts], before[-1] + inside[-1]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    )
    return words, np.diff(np.searchsorted(starts, edges))


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, packed: bytes) -> None:
        self.words = np.frombuffer(packed, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    @staticmethod
    def pack(bits: np.ndarray) -> bytes:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return packed + bytes(16 - len(packed) % 8)

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones(self, places: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[places >> 6] + np.bitwise_count(self.words[places >> 6] & below)


def sort_suffixes(symbols: np.ndarray, separators: int) -> np.ndarray:
    """The positions of ``symbols`` in the order of what follows them.

    Symbols below ``separators`` occur once each, so no two suffixes are equal. Each round
    doubles the number of symbols that are compared, among suffixes that are still tied.
    """
    n = len(symbols)
    width = max(1, int(symbols.max()).bit_length())
    compared = 63 // width
    padded = np.append(symbols, np.zeros(compared, np.int64))
    keys = padded[:n].copy()
    for i in range(1, compared):
        keys = (keys << width) | padded[i : n + i]
    order = np.argsort(keys)
    keys, tied = keys[order], np.arange(n)
    rank = np.empty(n, np.int64)
    while len(tied):
        new = np.append(True, keys[1:] != keys[:-1])
        groups = np.flatnonzero(new)
        sizes = np.diff(np.append(groups, len(keys)))
        rank[order[tied]] = np.repeat(tied[groups], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if len(tied):
            open_ = order[tied]
            keys = rank[open_] * n + rank[open_ + compared]
            sorted_ = np.argsort(keys)
            order[tied], keys = open_[sorted_], keys[sorted_]
            compared *= 2
    return order


class WordIndex(NamedTuple):
    """The stored parts of an index; :class:`Searcher` reads them."""

    vocabulary: bytes  # the distinct words, separated by spaces
    words: bytes  # the number of words of each document
    counts: bytes  # how often each symbol occurs: first the separator, then the words
    levels: list[bytes]  # the wavelet matrix, highest bit first
    marked: bytes  # which suffixes' positions are stored
    positions: bytes  # the stored positions


def build_index(texts: pa.Array) -> WordIndex:
    words, sizes = split_words(texts)
    coded = words.dictionary_encode()
    docs, ends = len(sizes), np.cumsum(sizes + 1) - 1
    symbols = np.zeros(int(sizes.sum()) + docs, np.int64)
    is_word = np.ones(len(symbols), bool)
    is_word[ends] = False
    symbols[is_word] = coded.indices.to_numpy() + docs
    symbols[ends] = np.arange(docs)
    order = sort_suffixes(symbols, docs)

    # From here on, all separators are one symbol.
    symbols = np.where(is_word, symbols - docs + 1, 0)
    within = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes + 1)
    marked = (within % SAMPLED == 0)[order]
    row = symbols[order - 1].astype(np.int32)
    levels = []
    for bit in range(max(1, len(coded.dictionary).bit_length()) - 1, -1, -1):
        ones = (row >> bit) & 1 == 1
        levels.append(Bits.pack(ones))
        row = np.concatenate([row[~ones], row[ones]])
    return WordIndex(
        vocabulary=b" ".join(coded.dictionary.to_pylist()),
        words=sizes.astype("<i8").tobytes(),
        counts=np.bincount(symbols, minlength=len(coded.dictionary) + 1).astype("<i8").tobytes(),
        levels=levels,
        marked=Bits.pack(marked),
        positions=order[marked].astype("<i8").tobytes(),
    )


class Searcher:
    def __init__(self, index: WordIndex) -> None:
        self.vocabulary = pa.array(index.vocabulary.split(), pa.binary())
        self.sizes = np.frombuffer(index.words, "<i8")
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        counts = np.frombuffer(index.counts, "<i8")
        self.first = np.append(0, np.cumsum(counts))
        self.levels = [Bits(level) for level in index.levels]
        total = np.array([counts.sum()])
        self.zeros = [int(total[0] - level.ones(total)[0]) for level in self.levels]
        self.marked, self.positions = Bits(index.marked), np.frombuffer(index.positions, "<i8")

    def symbols(self, words: pa.Array) -> np.ndarray:
        """The symbol of each word, or -1 for words that no document has."""
        found = pc.index_in(words.cast(pa.binary()), value_set=self.vocabulary)
        return pc.fill_null(found, -2).to_numpy(zero_copy_only=False) + 1

    def sink(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Follow each place down the levels by the bits of its symbol."""
        for depth, (level, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            ones = level.ones(places)
            high = (symbols >> (len(self.levels) - 1 - depth)) & 1 == 1
            places = np.where(high, zeros + ones, places - ones)
        return places

    def preceded(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where suffixes that ``symbols`` precede lie, given where they lie without it."""
        return self.first[symbols] + self.sink(symbols, places) - self.sink(symbols, np.zeros_like(places))

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last suffix (exclusive) that begin with each phrase.

        Phrases are rows of symbols, filled up with -1 at the left.
        """
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            live = np.flatnonzero((phrases[:, column] >= 0) & (low < high))
            low[live] = self.preceded(phrases[live, column], low[live])
            high[live] = self.preceded(phrases[live, column], high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The positions of suffixes, by walking back to the nearest stored one."""
        found, rest, at = np.zeros(len(suffixes), np.int64), np.arange(len(suffixes)), suffixes
        steps = 0
        while len(rest):
            stored = self.marked.at(at)
            found[rest[stored]] = self.positions[self.marked.ones(at[stored])] + steps
            rest, at, steps = rest[~stored], at[~stored], steps + 1
            symbols, places = np.zeros_like(at), at
            for level, zeros in zip(self.levels, self.zeros, strict=True):
                high, ones = level.at(places), level.ones(places)
                symbols = symbols * 2 + high
                places = np.where(high, zeros + ones, places - ones)
            at = self.first[symbols] + places - self.sink(symbols, np.zeros_like(at))
        return found
