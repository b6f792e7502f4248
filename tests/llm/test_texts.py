"""Operators on single texts, against plain Python on rows made up for the tests."""

import base64
import math
import random
import re
import time
from collections import defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from facetally.llm import byte_pairs, language, licenses, quality_rules, secret_tags, site_quality
from tests.llm.conftest import tokenizer


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def texts_of(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.select("doc_id", "text").collect()}


def test_tokens_are_those_of_the_public_libraries(documents, no_documents):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(documents, path)
    decoded = by_id(byte_pairs.decode_ids(encoded, path))
    for doc, text in texts_of(documents).items():
        ids = b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))
        assert bytes(decoded[doc]["ids"]) == ids and bytes(decoded[doc]["decoded"]) == text.encode()
    assert byte_pairs.token_digests(no_documents, path).count() == 0


def test_spaces_and_marks_split_as_in_the_tokenizer_file(spark):
    path = tokenizer("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    codec = byte_pairs.Codec(*byte_pairs.load_vocabulary(spark, path))
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(" \n\t\x1c\x85 ab'sé1½中́|.<", k=draw.randint(0, 12)))
        ids = known.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)


def test_quality_counts_follow_their_definitions(documents, no_documents):
    found = by_id(quality_rules.judge_quality(documents))
    for doc, text in texts_of(documents).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 1000 else None
        row = found[doc]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        if seen is not None:
            covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
            assert row["n_repeat_words"] == len(covered)
            failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
            assert row["base_failed"] == failed and not (failed and row["kept"])
    assert quality_rules.judge_quality(no_documents).count() == 0


def test_a_rule_that_is_often_wrong_rejects_nothing_alone_and_rare_damage_goes(spark):
    # Made-up prose, tables, unspaced prose and deliberately damaged text.
    draw = random.Random(8)
    def words(letters, size, n=60):
        return ["".join(draw.choices(letters, k=draw.randint(2, size))) for _ in range(n)]
    clean = [" ".join(words("abcdefghij", 8)) for _ in range(1840)]
    clean += ["\n".join(f"| {a} | {b} |" for a, b in zip(words("abcde", 9), words("fghij", 9))) for _ in range(100)]
    clean += [" ".join(words("กขคงจฉชซฌญ", 60)) for _ in range(60)]
    damaged = [" ".join(word + "$$$" for word in words("abcdefghij", 8)) for _ in range(2)]
    damaged += [" ".join(word.upper() + "!!" for word in words("abcdefghij", 8)) for _ in range(2)]
    damaged += [" ".join("".join(draw.choices("abcdefghij0123456789", k=80)) for _ in range(40)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(clean + damaged)), "doc_id long, text string")
    found = by_id(quality_rules.judge_quality(docs))
    assert [doc for doc, row in found.items() if not row["kept"]] == [*range(len(clean), len(found))]


def test_site_quality_learns_from_labels_and_keeps_every_row(spark, documents, no_documents):
    clean = " ".join(f"word{i % 97} text{i % 89}" for i in range(60))
    rows = [(i, clean + f" {i}" if i % 3 else "# $ % | " * 30, f"host{i % 4}", None if i % 5 else "a") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 != 0 as int) as quality").where("doc_id < 200")
    found = by_id(site_quality.site_quality(docs, labels, "host", "path"))
    assert len(found) == 300 and all(row["kept"] == (doc % 3 != 0) for doc, row in found.items())
    unlabelled = site_quality.site_quality(documents, labels.where("false"), "item", "n_lines")
    assert unlabelled.count() == documents.count()
    assert site_quality.site_quality(no_documents, labels, "item", "n_lines").count() == 0


def test_languages_of_mixed_text_come_in_spans(spark, no_documents):
    draw = random.Random(2)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "eit", "ber"], "zz": ["жа", "ло", "ни", "ту"]}
    def prose(name, n):
        return " ".join("".join(draw.choices(syllables[name], k=3)) for _ in range(n))
    rows = [(i, name, prose(name, 60)) for i, name in enumerate(["xx", "yy", "zz"] * 30)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    mixed = prose("xx", 50) + " " + prose("yy", 20)
    tests = [(1, prose("zz", 5)), (2, mixed), (3, "12 34 !"), (4, None), (5, prose("yy", 3000))]
    found = by_id(language.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model))
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["zz", "xx", "und", "und", "yy"]
    assert [span.split(":")[0] for span in found[2]["spans"].split(",")] == ["xx", "yy"]
    assert all(0 <= row["score"] <= 1 for row in found.values())
    nothing = language.learn(no_documents.selectExpr("text", "item as lang"))
    assert language.identify(["some text"], nothing)[0][0] == "und"


def test_licence_places_and_labels(spark):
    texts = {
        1: "Some words. Licensed under CC BY-NC 4.0. All rights reserved, ALL RIGHTS reserved",
        2: "Released under the MIT License.",
        3: "the license of mit is not released under",
        4: None,
        5: "general public general public license",
    }
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (3, 4, 12)
    assert found[1]["labels"] == "cc-by,cc-by-nc,reserved" and found[1]["base_labels"] == "cc-by,reserved"
    assert [found[i]["labels"] for i in (2, 3, 4, 5)] == ["mit", "", "", "gpl"]
    assert found[4]["n_words"] == 0 and found[4]["first_word"] is None and found[5]["first_word"] == 2


def test_licence_names_are_found_whatever_the_other_texts_hold(spark):
    texts = ["Mozilla Public License, Version 2.0", "Entry is free of charge.", *["a public license"] * 50]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(3)] == ["mpl-2.0", "", ""]


def test_secrets_by_pattern_and_by_shape(spark, no_documents):
    # All credentials, numbers and addresses here are made up for the test.
    draw = random.Random(3)
    def key(letters, size):
        return "".join(draw.choices(letters, k=size))
    rows = [(i, f'words before token = "{key("0123456789abcdef", draw.randint(18, 40))}" and after') for i in range(60)]
    rows += [(100 + i, f"call {draw.randint(100, 999)}-555 or see {draw.randint(1, 200)}.1.2.3 in 2024") for i in range(60)]
    rows += [(200, 'my token "Zk39dkQ02mfPq81LsX7b" ok'), (201, None), (202, "token = password: abcdefghijkl1")]
    rows += [(203, "AKIA" + "A" * 13), (204, "AKIA" + "A" * 14), (205, "ſecret=abcdefghijklmnop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(secret_tags.scan_secrets(docs))
    assert all(found[i]["spans"] == found[i]["base_spans"] != "" for i in range(60))
    assert all(found[i]["spans"] == "" for i in [*range(100, 160), 201, 202, 203, 205])
    assert found[200]["spans"] == "tagged:10:30" and found[204]["spans"] == "access:0:18"
    hidden = by_id(secret_tags.redact_secrets(docs))
    assert hidden[200]["text"] == 'my token "[secret]" ok' and hidden[201]["text"] is None
    assert secret_tags.scan_secrets(no_documents).count() == 0


def test_secrets_of_letters_only_are_found_by_their_place(spark):
    # All credentials here are made up for the test.
    draw = random.Random(4)
    rows = [(i, f'before token = "{"".join(draw.choices("0123456789abcdef", k=32))}" and after') for i in range(60)]
    secrets = {
        100: ("my pwd: {} ok", "CorrectHorseBattery"),
        101: ("send Authorization: Bearer {} now", "QwhTyuPlkJhgFdsAzxCvbNm"),
        102: ("use postgres://admin:{}@db.internal/x please", "hunterpass"),
    }
    plain = ["the password is required", "the secret to success", "call getElementById now", "see JavaScript: TypeScript"]
    rows += [(i, form.format(value)) for i, (form, value) in secrets.items()] + [(200 + i, t) for i, t in enumerate(plain)]
    hidden = by_id(secret_tags.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(hidden[i]["text"] == form.format("[secret]") for i, (form, _) in secrets.items())
    assert [hidden[200 + i]["text"] for i in range(len(plain))] == plain


def test_spans_of_patterns_and_field_follow_a_plain_scan(spark):
    # Made-up credentials in made-up sentences.
    draw = random.Random(21)
    kinds = ("assign", "access", "hex")
    forms = ["password = {}", "Token: '{}'", "see {}", "AKIA{}", "{}"]
    alphabets = ["abcdef0123456789", "ABCDEFGHIJ0123456789", "abcXYZ0123+/="]
    texts = [" ".join(draw.choice(forms).format("".join(draw.choices(draw.choice(alphabets), k=draw.randint(5, 40))))
                      for _ in range(draw.randint(1, 9))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' as spans")
    for doc, row in by_id(secret_tags.scan_secrets(docs)).items():
        text, expected = texts[doc], []
        for kind, pattern, least in (
            (0, r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)", 12),
            (1, "AKIA[A-Z0-9]+", 18), (2, "[0-9a-f]+", 16),
        ):
            expected += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[2] if kind == 0 else m[0]) >= least]
        assert row["base_spans"] == ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(expected))
        spans = [x.split(":") for x in row["spans"].split(",") if x]
        tagged = [(int(a), int(b)) for kind, a, b in spans if kind == "tagged"]
        assert [x for x in spans if x[0] != "tagged"] == [x.split(":") for x in row["base_spans"].split(",") if x]
        assert not any(a < end and start < b for a, b in tagged for start, _, end in expected)


def test_a_text_full_of_secrets_takes_time_in_proportion(spark):
    # Made-up credentials: 50,000 in one text, and one text of numbers only.
    text = " ".join(f"token={i:016x} xY{i * 7919 % 10**9}Zq" for i in range(50_000))
    docs = spark.createDataFrame([(1, text), (2, "123 4567 " * 100_000)], "doc_id long, text string")
    before = time.monotonic()
    found = by_id(secret_tags.scan_secrets(docs))
    assert found[1]["n_assign"] == 50_000 and time.monotonic() - before < 120


def test_licence_labels_equal_a_search_for_every_key_phrase(spark, no_documents):
    draw = random.Random(17)
    notices = licenses.parse_notices()
    pool = sorted({word.decode() for notice in notices for word in notice.words}) + ["x", "é", "0"]
    texts = ["His works fell into the public domain in 1950", "Eclipse Public License - v 2.0", "SPDX-License-Identifier: Apache-2.0",
             "Mozilla Public License, Version 2.0", "SPDX-License-Identifier: (none)"]
    for _ in range(300):
        notice = draw.choice(notices)
        words = [word.decode() for word in notice.words]
        part = words[draw.randint(0, 3) : draw.randint(3, len(words))]
        texts.append(" ".join(draw.choices(pool, k=draw.randint(0, 20)) + part + draw.choices(pool, k=draw.randint(0, 20))).title())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as labels", "2 as score")
    found = by_id(licenses.scan_licenses(docs))
    assert [found[i]["labels"] for i in range(5)] == ["", "epl", "apache-2.0", "mpl-2.0", ""]
    for doc, text in enumerate(texts):
        words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())) + " "
        expected = {notice.label for notice in notices if f" {b' '.join(notice.key).decode()} " in words}
        expected |= {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in words}
        assert found[doc]["labels"] == ",".join(sorted(expected)), text
    assert licenses.scan_licenses(no_documents).count() == 0


def test_tokens_name_the_characters_that_they_touch(spark):
    path = tokenizer("byte_bpe_50k.json")
    texts = ["plain words, twice  spaced", "é 中文 😀😀 ab", "\u1234\U0001F9FF x", "", None]
    codec = byte_pairs.Codec(*byte_pairs.load_vocabulary(spark, path))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for doc, row in by_id(byte_pairs.encode_texts(docs, path)).items():
        text = texts[doc] or ""
        holder = [i for i, character in enumerate(text) for _ in character.encode()]
        ids, starts, ends = ([*memoryview(bytes(row[name])).cast("I")] for name in ("ids", "starts", "ends"))
        at, expected = 0, []
        for i in ids:
            size = len(codec.tokens[i])
            expected.append((holder[at], holder[at + size - 1] + 1))
            at += size
        assert list(zip(starts, ends)) == expected and at == len(holder)


def test_sites_pull_their_texts_as_the_formulas_say(spark):
    # Middling texts on a good, a bad and a sparse site; labelled junk and clean text set the classifier.
    draw = random.Random(4)
    def text(junk):
        return " ".join("$ #" if draw.random() < junk else draw.choice(["alpha", "beta", "gamma", "delta"]) + str(i) for i in range(60))
    sites = [("good", "a", 0.02)] * 80 + [("good", "b", 0.05)] * 40 + [("bad", "a", 0.6)] * 80 + [("sparse", None, 0.3)] * 2
    sites += [("good", "a", 0.3)] * 5 + [("bad", "a", 0.3)] * 5
    docs = [(i, text(junk), host, path) for i, (host, path, junk) in enumerate(sites)]
    df = spark.createDataFrame(docs, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(sites[i][2] < 0.3)) for i in range(0, 200, 2)], "doc_id long, quality int")
    found = by_id(site_quality.site_quality(df, labels, "host", "path"))

    own = {doc: row["text_quality"] for doc, row in found.items()}
    paths, hosts = defaultdict(list), defaultdict(list)
    for doc, _, host, path in docs:
        paths[host, path].append(own[doc])
        hosts[host].append(own[doc])
    overall = sum(own.values()) / len(own)

    def worth(groups):
        expected = [(len(q), sum(q) / len(q), parent, parent * (1 - parent)) for q, parent in groups]
        spread = sum(n * (mean - parent) ** 2 for n, mean, parent, _ in expected) - sum(e for *_, e in expected)
        return min(max(sum(n * e for n, *_, e in expected) / spread, 1), 10_000) if spread > 0 else 10_000

    host_worth = worth([(q, overall) for q in hosts.values()])
    host_quality = {host: (sum(q) + host_worth * overall) / (len(q) + host_worth) for host, q in hosts.items()}
    path_worth = worth([(q, host_quality[host]) for (host, _), q in paths.items()])
    logit = lambda p: math.log(min(max(p, 0.001), 0.999) / (1 - min(max(p, 0.001), 0.999)))
    for doc, _, host, path in docs:
        q = paths[host, path]
        others = (sum(q) - own[doc] + path_worth * host_quality[host]) / (len(q) - 1 + path_worth)
        quality = 1 / (1 + math.exp(logit(overall) - logit(own[doc]) - logit(others)))
        assert found[doc]["path_quality"] == pytest.approx(others) and found[doc]["quality"] == pytest.approx(quality)
    # Equal texts are judged by their site.
    assert min(found[i]["quality"] for i in range(202, 207)) > max(found[i]["quality"] for i in range(207, 212))


def test_languages_of_held_out_texts_and_texts_of_marks(spark):
    # Made-up languages with words of their own, and held-out texts of the same words.
    draw = random.Random(6)
    words = {name: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(80)]
             for name, letters in (("aa", "abcdeé"), ("bb", "defghi"), ("cc", "абвгд"))}
    rows = [(i, " ".join(draw.choices(words[name], k=draw.randint(3, 40))), name) for i, name in enumerate(draw.choices(list(words), k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, "\u0301\u0300 \u0301", None), (901, None, None), (902, "12 !", "aa"), (903, "\u0301abcde", None)], docs.schema)
    found = by_id(language.identify_languages(docs.union(odd), model))
    right = [found[i]["lang_pred"] == name for i, _, name in rows if i >= 200]
    assert sum(right) >= 0.98 * len(right)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and found[903]["lang_pred"] != "und"
