"""Token alignment, against the public libraries and a comparison of all byte ranges."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from facetally.llm import token_links as T
from facetally.llm.byte_pairs import BYTES
from tests.llm.conftest import tokenizer

BPE, PIECES = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")


def spans(tokens):
    at, found = 0, []
    for token in tokens:
        found.append((at, at + len(token)))
        at += len(token)
    return found


def brute_force(texts):
    """Both libraries over whole texts, then every pair of tokens in every text."""
    a_model = Tokenizer.from_file(BPE)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found, holders = {}, Counter()
    for doc, text in texts.items():
        a_ids = a_model.encode(f" {text or ''}", add_special_tokens=False).ids
        b_ids = b_model.encode(text or "")
        a = [bytes(BYTES[c] for c in a_model.id_to_token(i)) for i in a_ids]
        b = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a) != b"".join(b) or b"".join(b) != f" {text}".encode():
            found[doc] = ("", [], 0, 0)
            continue
        a_spans, b_spans = spans(a), spans(b)
        ends = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        groups, start = [], 0
        a_of, b_of = defaultdict(list), defaultdict(list)
        for (_, end), i in zip(a_spans, a_ids):
            a_of[next(e for e in ends if e >= end) if len(ends) < 500 else end].append(str(i))
        for (_, end), i in zip(b_spans, b_ids):
            b_of[next(e for e in ends if e >= end) if len(ends) < 500 else end].append(str(i))
        groups = [",".join(a_of[e]) + "|" + ",".join(b_of[e]) for e in ends]
        links = [(i, k) for (s, e), i in zip(a_spans, a_ids) for (u, v), k in zip(b_spans, b_ids) if s < v and u < e]
        holders.update(set(links))
        found[doc] = (";".join(groups), links, len(a), len(b))
    most = defaultdict(int)
    for (a, _), count in holders.items():
        most[a] = max(most[a], count)
    return {
        doc: (n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), sum(holders[k] == most[k[0]] for k in links),
              sum(holders[k] for k in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
        for doc, (groups, links, n_a, n_b) in found.items()
    }


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, marks, special tokens' names and repeated rows."""
    draw = random.Random(9)
    texts = [None, "", " ", "a", "  two  spaces ", "a▁b", "<|endoftext|> </s><0x41>", "é\x00\x85\x1c x", "Ｆｕｌｌ ﬁ １", "é é ​"]
    letters = "abcdefghij éüñ\n\t .,中文😀'"
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(150)]
    texts += [" ".join("".join(draw.choices("etaoinshr", k=draw.randint(1, 9))) for _ in range(60)) for _ in range(20)]
    texts += [texts[30], texts[30], "the " * 90]
    return dict(enumerate(texts))


@pytest.mark.parametrize("common", [T.COMMON_PAIRS, 100, 0])
def test_links_are_those_of_all_overlapping_tokens(spark, texts, common):
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], "doc_id long, text string, row string")
    expected = brute_force(texts)
    found = T.token_partners(docs, BPE, PIECES, common=common).collect()
    assert len(found) == len(texts)
    for row in found:
        numbers = [row[name] for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")]
        assert numbers == list(expected[row["doc"]][:7]), texts[row["doc"]]
    if common == 100:
        groups = {row["doc"]: row["groups"] for row in T.align_tokens(docs, BPE, PIECES).collect()}
        assert groups == {doc: row[7] for doc, row in expected.items()}


def test_no_text_gives_no_row(spark):
    assert T.token_partners(spark.createDataFrame([], "doc_id long, text string"), BPE, PIECES).count() == 0


def test_runs_are_skipped_to_every_common_end():
    draw = random.Random(4)
    for _ in range(500):
        shared = draw.sample(range(1, 200), draw.randint(0, 60))
        a, b = (sorted({200, *shared, *draw.sample(range(1, 200), draw.randint(0, 9))}) for _ in range(2))
        common = sorted(set(a) & set(b))
        assert T.common_ends(a, b) == ([a.index(x) + 1 for x in common], [b.index(x) + 1 for x in common])
    assert T.common_ends([], []) == ([], [])
