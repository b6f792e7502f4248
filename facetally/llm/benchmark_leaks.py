"""Find and remove benchmark passages in training documents, through full-text indexes.

Documents are indexed in groups of bounded size, each with an FM-index of its own
(:mod:`facetally.llm.word_index`). An index is searched for all windows of the benchmark's
items at once. Windows that overlap in a document merge into one span to remove. The stored
indexes can be searched again for other benchmarks without reading the documents.

A window is ten consecutive words of an item; an item of fewer words is one window. Items
without words, null texts among them, have none. Null and empty documents have no words and no
hits. Repeated documents are searched one by one. Items that share an id count as one; items
without an id are removed like others but not named. Empty tables give no rows or no hits. A
text beyond the size of a group is a group of its own and takes about 100 bytes of task memory
for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.llm.batches import SLICE_BYTES, slices
from facetally.llm.word_index import Searcher, WordIndex, build_index, split_words
from facetally.session import materialize

WINDOW_WORDS = 10
# Benchmark text that is searched for at once; a larger benchmark is searched for in blocks.
BLOCK_BYTES = 16 << 20

INDEX = pa.schema(
    [("docs", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("words", pa.binary()), ("counts", pa.binary())]
    + [("levels", pa.list_(pa.binary())), ("marked", pa.binary()), ("positions", pa.binary())]
)
SPANS = pa.schema(
    [("part", pa.int64()), ("nth", pa.int64()), ("doc", pa.int64()), ("n_words", pa.int64())]
    + [("items", pa.list_(pa.string())), ("firsts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
)
SPAN_COLUMNS = "part long, nth long, doc long, n_words long, items array<string>, firsts array<long>, ends array<long>"
WORD = regex.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


class Windows(NamedTuple):
    """Distinct windows of words, and the items that hold each."""

    words: pa.Array
    windows: np.ndarray  # places in ``words``, filled up with -1 at the left
    of: np.ndarray  # for each pair of a window and an item: the window,
    items: np.ndarray  # and the item's place in ``names``
    names: list[str | None]


def item_windows(ids: pa.Array, texts: pa.Array, size: int) -> Windows:
    """The windows of ``size`` words of all items."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    codes = np.append(np.full(size, -1), coded.indices.to_numpy()).astype(np.int32)
    ends = np.cumsum(counts)
    windows = np.maximum(counts - size + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), windows)
    nth = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    last = ends[item] - windows[item] + nth
    rows = codes[last[:, None] + np.arange(1, size + 1)]
    # A short item's only window reaches into the item before it.
    rows[np.arange(size)[::-1] >= counts[item][:, None]] = -1
    distinct, of = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([of.ravel(), item]), axis=1)
    return Windows(coded.dictionary, distinct, pairs[0], pairs[1], ids.cast(pa.string()).to_pylist())


def merged(firsts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans among ``size`` places, as spans that do not touch."""
    depth = np.bincount(firsts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    covered = np.concatenate([[False], np.cumsum(depth) > 0, [False]])
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    return edges[::2], edges[1::2]


def search(index: WordIndex, windows: Windows) -> tuple[Searcher, list[list[str]], np.ndarray, np.ndarray]:
    """Of each indexed document, the items with windows in it, and all spans to remove."""
    searcher = Searcher(index)
    symbols = np.append(searcher.symbols(windows.words), 0)
    phrases = np.where(windows.windows < 0, -1, symbols[windows.windows])
    known = np.flatnonzero(((phrases > 0) | (windows.windows < 0)).all(1))
    items: list[list[str]] = [[] for _ in searcher.sizes]
    if not len(known):
        return searcher, items, np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = searcher.ranges(phrases[known])
    times = high - low
    suffixes = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    places, window = searcher.locate(suffixes), np.repeat(known, times)
    lengths = (windows.windows >= 0).sum(1)[window]
    doc = np.searchsorted(searcher.starts, places, side="right") - 1

    # Each document's distinct windows, then the items that these belong to.
    starts = np.searchsorted(windows.of, np.arange(len(windows.windows) + 1))
    found = np.unique(doc * len(windows.windows) + window)
    holders, found = np.divmod(found, len(windows.windows))
    for own in np.split(np.arange(len(found)), np.flatnonzero(np.diff(holders)) + 1):
        if len(own):
            members = np.concatenate([windows.items[starts[w] : starts[w + 1]] for w in found[own]])
            names = {windows.names[i] for i in np.unique(members)} - {None}
            items[holders[own[0]]] = sorted(names)
    return searcher, items, *merged(places, places + lengths, int(searcher.sizes.sum()) + len(searcher.sizes))


def index_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_bytes: int = SLICE_BYTES
) -> DataFrame:
    """One row for each group of documents: their ids and the parts of their index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in slices(batch, group_bytes):
                if group.num_rows:
                    index = build_index(group.column(1))._asdict()
                    row = {name: [index.get(name, group.column(0).to_pylist())] for name in INDEX.names}
                    yield pa.RecordBatch.from_pydict(row, INDEX)

    columns = "docs array<long>, vocabulary binary, words binary, counts binary, levels array<binary>, marked binary"
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        run, f"{columns}, positions binary"
    )


def store_index(index: DataFrame) -> DataFrame:
    """Write the indexes to the shared folder, each with a number (``part``) of its own."""
    return materialize(index.withColumn("part", F.monotonically_increasing_id()), "word-indexes")


def search_block(index: DataFrame, windows: Windows) -> DataFrame:
    """Search all stored indexes for one block of windows: a row for every document."""
    shipped = index.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].as_py() for name in ("part", *INDEX.names)}
                searcher, items, firsts, ends = search(
                    WordIndex(*[part[name] for name in WordIndex._fields]), shipped.value
                )
                cuts = np.append(searcher.starts, int(searcher.sizes.sum()) + len(searcher.sizes))
                edges = pa.array(np.searchsorted(firsts, cuts), pa.int32())
                shift = searcher.starts[np.searchsorted(searcher.starts, firsts, side="right") - 1]
                size = len(searcher.sizes)
                arrays = [pa.array([part["part"]] * size), pa.array(np.arange(size)), pa.array(part["docs"], pa.int64())]
                arrays += [pa.array(searcher.sizes), pa.array(items, SPANS.field("items").type)]
                arrays += [pa.ListArray.from_arrays(edges, pa.array(x - shift)) for x in (firsts, ends)]
                yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, SPANS)], schema=SPANS)

    return index.select("part", *INDEX.names).mapInArrow(run, SPAN_COLUMNS)


def merge_blocks(found: list[DataFrame]) -> DataFrame:
    """Unite what several blocks of windows found in the same documents."""
    if len(found) == 1:
        return found[0]
    every = found[0]
    for block in found[1:]:
        every = every.union(block)
    lists = [F.flatten(F.collect_list(name)).alias(name) for name in ("items", "firsts", "ends")]
    together = every.groupBy("part", "nth", "doc", "n_words").agg(*lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                spans = merged(np.array(row["firsts"], np.int64), np.array(row["ends"], np.int64), row["n_words"])
                row["items"] = sorted(set(row["items"]))
                row["firsts"], row["ends"] = (x.tolist() for x in spans)
            yield pa.RecordBatch.from_pylist(rows, SPANS)

    return together.mapInArrow(run, SPAN_COLUMNS)


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    item_column: str = "item_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search stored indexes for a benchmark: one row for every indexed document.

    ``items`` are the ids, as sorted text, of items with a window in the document; ``firsts``
    and ``ends`` bound the spans to remove, in words from 0, the end exclusive. ``n_hit`` is the
    number of words in them.
    """
    texts = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = []
    for number in range(blocks):
        # One block at a time reaches the driver.
        items = texts.where(block == number).toArrow().combine_chunks()
        columns = [items[name].combine_chunks() for name in ("item", "text")]
        found.append(search_block(index, item_windows(*columns, window_words)))
    hit = F.aggregate(F.zip_with("firsts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b)
    return merge_blocks(found).select("doc", "n_words", hit.alias("n_hit"), "items", "firsts", "ends")


def cut_passages(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the text from the first to the last word of each span found.

    Rows that share an id must share their text.
    """

    def rest(text: str, firsts: list[int], ends: list[int]) -> str:
        words, kept, at = [m.span() for m in WORD.finditer(text)], [], 0
        for first, end in zip(firsts, ends, strict=True):
            kept.append(text[at : words[first][0]])
            at = words[end - 1][1]
        return "".join([*kept, text[at:]])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, firsts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([rest(*row) for row in zip(texts, firsts, ends, strict=True)], dtype=object)

    spans = found.where("n_hit > 0").select(*[F.col(name).alias(f"_hit_{name}") for name in ("doc", "firsts", "ends")])
    joined = docs.join(spans.dropDuplicates(["_hit_doc"]), F.col(id_column) == F.col("_hit_doc"), "left")
    text = F.when(F.col("_hit_doc").isNull(), F.col(text_column)).otherwise(
        cut(F.when(F.col("_hit_doc").isNotNull(), F.col(text_column)).otherwise(""), *[
            F.coalesce(f"_hit_{name}", F.array().cast("array<long>")) for name in ("firsts", "ends")
        ])
    )
    return joined.withColumn(text_column, text).select(docs.columns)
