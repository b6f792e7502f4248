"""Benchmark passages in documents, against a scan of every window."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from facetally.llm import benchmark_leaks as leaks
from facetally.llm.word_index import sort_suffixes

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, size=10):
    """Words hit and items found by comparing every window with every place of every text."""
    found = {}
    for doc, text in docs.items():
        words, hit, names = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            length = min(size, len(own))
            windows = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if own else set()
            for at in range(len(words) - length + 1 if own else 0):
                if tuple(words[at : at + length]) in windows:
                    hit |= set(range(at, at + length))
                    names |= {str(item)} - {"None"}
        found[doc] = (len(words), sorted(hit), sorted(names))
    return found


@pytest.fixture(scope="module")
def corpus(spark, documents):
    """The odd documents, with passages of made-up benchmark items planted in some."""
    draw = random.Random(3)
    texts = {row["doc_id"]: row["text"] for row in documents.collect()}
    items = [(i, " ".join("".join(draw.choices("abcé", k=4)) for _ in range(draw.choice([1, 3, 10, 11, 30])))) for i in range(30)]
    items += [(None, items[4][1]), (7, items[5][1]), (31, None), (32, ""), (33, "..."), (34, "same words here " * 5)]
    for n, doc in enumerate(list(texts)[10:60]):
        passage = items[n % 30][1].split()
        first = draw.randint(0, max(0, len(passage) - 12))
        texts[doc] += "\n" + "-- ".join(passage[first:]).upper() + "?" + " ".join(passage[: draw.randint(1, 12)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return docs, spark.createDataFrame(items, "item_id long, text string"), brute_force(texts, items)


@pytest.mark.parametrize("group_bytes, block_bytes", [(8 << 20, 16 << 20), (2000, 700)])
def test_every_window_is_found_in_any_groups_and_blocks(corpus, group_bytes, block_bytes):
    docs, items, expected = corpus
    index = leaks.store_index(leaks.index_documents(docs, group_bytes=group_bytes))
    found = leaks.find_passages(index, items, block_bytes=block_bytes).collect()
    assert len(found) == len(expected)
    for row in found:
        hit = [i for a, b in zip(row["firsts"], row["ends"]) for i in range(a, b)]
        assert (row["n_words"], hit, row["items"]) == expected[row["doc"]]
        assert row["n_hit"] == len(hit)
    assert sum(row["n_hit"] > 0 for row in found) > 30


def test_cutting_removes_the_passages_and_leaves_other_text(corpus):
    docs, items, expected = corpus
    docs = docs.selectExpr("*", "'clash' as firsts", "'clash' as doc")
    found = leaks.find_passages(leaks.store_index(leaks.index_documents(docs)), items)
    left = {row["doc_id"]: row for row in leaks.cut_passages(docs, found).collect()}
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    for doc, (_, hit, _) in expected.items():
        words = words_of(texts[doc])
        assert words_of(left[doc]["text"]) == [w for i, w in enumerate(words) if i not in set(hit)]
        assert left[doc]["firsts"] == "clash" and (hit or left[doc]["text"] == texts[doc])


def test_empty_tables(corpus):
    docs, items, _ = corpus
    index = leaks.store_index(leaks.index_documents(docs.where("false")))
    assert leaks.find_passages(index, items).count() == 0
    found = leaks.find_passages(leaks.store_index(leaks.index_documents(docs)), items.where("false"))
    assert found.count() == docs.count() and found.where("n_hit > 0 or size(items) > 0").count() == 0


def test_suffixes_are_sorted_whatever_repeats():
    draw = np.random.default_rng(2)
    for size in (1, 2, 5, 40, 300):
        body = draw.integers(3, 5, size)
        symbols = np.concatenate([body, [0], body, [1], [3] * size, [2]]).astype(np.int64)
        expected = sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        assert sort_suffixes(symbols, 3).tolist() == expected


def test_words_end_where_texts_end():
    words, counts = leaks.split_words(pa.array(["x", "ab Cd", None, "", "e,É\x85f", " . "]))
    assert words.to_pylist() == [b"x", b"ab", b"cd", b"e", "É\x85f".encode()] and counts.tolist() == [1, 2, 0, 0, 2, 0]
