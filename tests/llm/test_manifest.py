"""The manifest's trees, against trees built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from facetally.llm import manifest as M

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in row]
    return H(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(leaves):
    """The root of a tree and every leaf's proof: (neighbour, stands left) or None by level."""
    proofs, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf].append((row[i ^ 1], i % 2 == 1) if i ^ 1 < len(row) else None)
            at[leaf] = i // 2
        row = [H(*row[i : i + 2]) for i in range(0, len(row), 2)]
    return row[0], proofs


def fold(leaf, proof):
    for step in proof:
        leaf = H(leaf) if step is None else H(step[0], leaf) if step[1] else H(leaf, step[0])
    return leaf


def expected(rows, changed):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], leaf_of(row), row))
    langs = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    grown = {lang: climb([leaf for _, leaf, _ in sorted(trees[lang], key=lambda t: t[:2])]) for lang in langs}
    root, upper = climb([grown[lang][0] for lang in langs])
    found = []
    for lang, above in zip(langs, upper):
        subroot, proofs = grown[lang]
        for (doc, leaf, row), proof in zip(sorted(trees[lang], key=lambda t: t[:2]), proofs):
            shown = leaf_of(changed(row)) if zlib.crc32(str(doc).encode()) % 7 == 0 else leaf
            whole = proof + above
            folded = fold(shown, whole)
            found.append((doc, leaf, subroot, root, H(*[s[0] for s in whole if s]), folded, folded == root))
    return sorted(found)


@pytest.mark.parametrize("levels", [1, 2, M.BLOCK_LEVELS])
def test_proofs_are_those_of_whole_trees(spark, levels, monkeypatch):
    monkeypatch.setattr(M, "BLOCK_LEVELS", levels)
    langs = ["en"] * 37 + ["de"] * 8 + [None] * 3 + [""] + ["é", "\U0001f600"] + ["zz"] * 2
    rows = [(i * 5 % 997, f"s{i % 3}" if i % 4 else None, lang, None if i % 6 == 0 else i, f"text é {i}" if i % 9 else None)
            for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (rows[4][0], "other", "en", 1, "the same id")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string")
    size = [F.col(c) + 1 if c == "n_chars" else c for c in COLUMNS]
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, M.row_digest(size))
    found = M.check_proofs(M.manifest(docs, COLUMNS, "lang", "doc_id", shown)).collect()
    add = lambda r: (*r[:3], None if r[3] is None else r[3] + 1, r[4])
    assert sorted(tuple(r) for r in found) == expected(rows, add)
    assert {r["verified"] for r in found} == {True, False}


def test_one_row_and_no_row(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, lang string")
    leaf = leaf_of([1, None])
    assert [tuple(r) for r in M.check_proofs(M.manifest(docs, ["doc_id", "lang"], "lang", "doc_id")).collect()] == [
        (1, leaf, leaf, leaf, H(), leaf, True)
    ]
    assert M.check_proofs(M.manifest(docs.where("false"), ["doc_id"], "lang", "doc_id")).count() == 0


def test_nodes_have_places_of_their_own_and_subtrees_lie_together():
    for levels in range(1, 12):
        places = [p for level in M.addresses(levels) for p in level.tolist()]
        assert sorted(places) == list(range(2**levels - 1)) and M.addresses(levels)[-1][0] == 0
    leaves, parents = M.addresses(4)[:2]
    assert [sorted([p, *leaves[2 * i : 2 * i + 2]]) for i, p in enumerate(parents)] == [[3, 4, 5], [6, 7, 8], [9, 10, 11], [12, 13, 14]]
