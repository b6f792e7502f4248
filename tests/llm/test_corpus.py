"""Operators on whole corpora, against brute force on rows made up for the tests."""

import os
import random
import string
from collections import Counter, defaultdict

import numpy as np
import xxhash

import corpus_pipeline
from facetally.llm import embedding_links, line_runs, packing, simhash
from facetally.session import materialize, shared_root
from facetally.llm.components import connected_components, lowest_linked
from tests.llm.conftest import tokenizer


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i + 1, i) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 200)] + [(150, 150), (None, 3)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 300), 100)
    }


def test_repeated_lines_stay_in_the_first_document_only(documents, no_documents):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    texts = {r["doc_id"]: r["text"] or "" for r in documents.select("doc_id", "text").collect()}
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(lower)
    first = {}
    for doc in sorted(texts):
        for line in texts[doc].split("\n"):
            first.setdefault(key(line), doc)
    found = {r["doc_id"]: r for r in line_runs.dedup_lines(documents).collect()}
    assert sum(r["n_dropped"] for r in found.values()) > 5
    for doc, text in texts.items():
        kept = [line for line in text.split("\n") if len(key(line)) < 10 or first[key(line)] == doc]
        assert found[doc]["text"] == "\n".join(kept) and found[doc]["item"] == "clash"
        assert found[doc]["n_lines"] - found[doc]["n_dropped"] == len(kept)
    assert line_runs.dedup_lines(no_documents).count() == 0


def test_fingerprints_and_their_groups(spark, documents, no_documents):
    def fingerprint(text):
        words = [w for w in (text or "").encode().lower().split() if w]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = simhash.simhash_groups(documents).collect()
    texts = {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {d: f"{fingerprint(t):016x}" for d, t in texts.items()}
    assert simhash.simhash_groups(no_documents).count() == 0


def test_pivot_tables_find_every_link_even_in_a_large_group(spark):
    draw = np.random.default_rng(1)
    centre = draw.integers(0, 2**63, 300, dtype=np.uint64)
    near = np.concatenate([np.repeat(centre, 3), np.repeat(centre[:1], 9000)])
    for _ in range(2):
        near = near ^ (np.uint64(1) << draw.integers(0, 64, len(near), dtype=np.uint64))
    bits = np.unique(near)
    classes = spark.createDataFrame(list(enumerate(bits.view(np.int64).tolist())), "item long, bits long")
    links = simhash.linked_fingerprints(classes, 3)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    a, b = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= 3, 1))
    assert [found.get(i, i) for i in range(len(bits))] == lowest_linked(len(bits), a, b).tolist()


def test_embedding_links_at_the_threshold_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((600, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise = draw.standard_normal(base.shape)
    noise -= (noise * base).sum(1, keepdims=True) * base
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosine = draw.uniform(0.85, 1, (600, 1))
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * noise, np.repeat(base[:1], 50, 0)])
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0, 2.0]]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embedding_links.embedding_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = ((unit @ unit.T) >= 0.9).sum(1) - 1
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    single = links[600:1200][(cosine.ravel() >= 0.9)][1:] > 0
    assert single.mean() >= 0.9
    assert all(found[5000 + i]["n_links"] == 0 and found[5000 + i]["kept"] for i in range(len(odd)))


def test_links_near_the_threshold_of_vectors_that_share_a_direction(spark):
    draw = np.random.default_rng(6)
    n = 1200
    frames = np.linalg.qr(np.concatenate([np.ones((n, 64, 1)), draw.standard_normal((n, 64, 2))], 2))[0]
    common, own, other = frames[:, :, 0], frames[:, :, 1], frames[:, :, 2]
    turn = (draw.uniform(0.9, 0.92, (n, 1)) - 0.5) / 0.5
    first = np.sqrt(0.5) * (common + own)
    second = np.sqrt(0.5) * (common + turn * own + np.sqrt(1 - turn**2) * other)
    vectors = np.vstack([first, second])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    true = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
    assert true >= 2 * n - 2
    links = embedding_links.embedding_links(rows).agg({"n_links": "sum"}).head()[0]
    assert 0.97 * true <= links <= true


def test_links_and_components_of_many_vectors_equal_brute_force(spark):
    # Chains of neighbours, a dense group and copies among unlike vectors; columns named like results.
    draw = np.random.default_rng(12)
    rows = [v / np.linalg.norm(v) for v in draw.standard_normal((2500, 32))]
    for start in range(0, 900, 3):
        step = draw.standard_normal(32)
        rows += [rows[start] + k * 0.25 * step / np.linalg.norm(step) for k in range(1, 4)]
    rows += [rows[7] + 0.02 * v for v in draw.standard_normal((300, 32))] + [rows[9]] * 40
    vectors = np.array(rows)[draw.permutation(len(rows))]
    table = [(i, v, "clash", "clash") for i, v in enumerate(vectors.tolist())]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, item string, n_links string")
    found = sorted(embedding_links.embedding_links(df).collect())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    component = np.arange(len(near))
    while (lower := np.where(near, component, len(near)).min(1)).tolist() != component.tolist():
        component = lower
    links = np.array([r["n_links"] for r in found])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.98 * (near.sum() - len(near))
    assert np.mean([r["component_id"] for r in found] == component) >= 0.98
    assert all(r["component_id"] >= c and r["kept"] == (r["component_id"] == r["vec_id"]) for r, c in zip(found, component))


def test_very_large_and_very_small_components_keep_their_angles(spark):
    vectors = [[1e200, 1e200], [1e200, 1.01e200], [1e-200, 1e-201], [0.1, 1.0], [5e-324, 0.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert [r["n_links"] for r in sorted(embedding_links.embedding_links(df).collect())] == [1, 1, 1, 0, 1]
    assert embedding_links.embedding_links(df.where("false")).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    draw = np.random.default_rng(5)
    rows = []
    for size, pairs in ((16, 20), (24, 5), (8, 1)):
        for vector in draw.standard_normal((pairs, size)):
            rows += [(len(rows), vector.tolist()), (len(rows) + 1, (vector + 0.01).tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["component_id"] for r in embedding_links.embedding_links(vectors, min_cosine=0.99).collect()}
    assert found == {i: i - i % 2 for i in range(len(rows))}


def test_planned_packing_equals_best_fit_one_by_one():
    for seed in range(60):
        draw = random.Random(seed)
        size = draw.choice([7, 16, 50])
        counts = Counter(draw.randint(1, size) for _ in range(draw.randint(1, 300)))
        free = []
        for length in sorted(counts.elements(), reverse=True):
            fitting = [(space, i) for i, space in enumerate(free) if space >= length]
            if fitting:
                free[min(fitting)[1]] -= length
            else:
                free.append(size - length)
        runs = sorted(packing.plan_best_fit(dict(counts), size))
        ends = [b.first_rank if b.length == a.length else counts[a.length] for a, b in zip(runs, [*runs[1:], runs[0]])]
        ends[-1] = counts[runs[-1].length]
        used = {r.first_sequence + n // r.in_each for r, end in zip(runs, ends) for n in range(end - r.first_rank)}
        assert used == {*range(len(free))}


def test_packed_pieces_fill_sequences_without_gaps(documents, no_documents):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(documents, path, size=64).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        parts[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
    for places in (sorted(p) for p in sequences.values()):
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(parts) == documents.count()
    for pieces in (sorted(p) for p in parts.values()):
        assert [s for _, s, _ in pieces] == [0, *np.cumsum([n for _, _, n in pieces])[:-1]]
        assert all(n == 64 for _, _, n in pieces[1:])
    assert packing.pack_documents(no_documents, path).count() == 0


def test_stages_keep_the_columns_of_documents(spark, documents, no_documents):
    own = {r["doc_id"]: (r["n_lines"], r["item"], r["kept"]) for r in documents.collect()}
    for docs in (documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = materialize(stage(spark, docs, ""), "stage")
            assert docs.columns == columns
        assert all((r["n_lines"], r["item"], r["kept"]) == own[r["doc_id"]] for r in docs.collect())
        assert corpus_pipeline.pack(spark, docs, "").count() >= docs.count()


def test_a_run_leaves_its_result_only(spark, documents, scratch_dir):
    documents.select("doc_id", "text").write.parquet(f"{scratch_dir}/documents.parquet")
    runs = os.path.join(shared_root(spark), "facetally-runs")
    before, tables = {*os.listdir(runs)}, spark.catalog.listTables()
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.count() > 0 and len({*os.listdir(runs)} - before) == 1
    assert spark.catalog.listTables() == tables
