"""Quality filtering by weak supervision.

Simple rules look at each text and vote that it is good, vote that it is bad, or abstain.
No rule decides alone: each kind of damage has two rules or more that see it by different
signs. Expectation-maximisation over the votes of all texts estimates from their agreement how
often each rule is right, and a text is kept by its posterior probability of being good. So
clean tables, code or prose without spaces stay, though they alarm one rule.

A null or empty text has no words; it gets zero counts and fails the basic length rule.
Repeated rows are judged alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetally.llm.batches import map_rows, utf8
from facetally.session import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS + CAPITALS.lower()

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Symbols in runs at the end of words, which neither prose nor tables nor code have much of.
SYMBOL_RUN = re.compile(rb"[^\s#*$%&|<>]([#*$%&|<>])\1\1")
LONG_WORD = 30

# Expected shares that a rule votes against, of good texts and of texts with its kind of damage,
# and the number of texts that this expectation weighs as much as.
ALARMS = (0.002, 0.95)
BELIEF_TEXTS = 30
# A rule sees at least this share of the damage that it is for.
LEAST_SEEN = 0.5

FEATURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_lines": "long",
    "n_distinct_words": "long",
    "n_letters": "long",
    "n_capitals": "long",
    "n_shouts": "long",
}

# Counts that only the rules use.
SIGNS = {"_n_noise": "long", "_n_long_chars": "long", "_n_single": "long"}

# The rules that see each kind of damage.
DAMAGE = {
    "symbols": ("symbols", "noise"),
    "repeats": ("repeated_lines", "repeated_words", "variety"),
    "words": ("word_length", "odd_words"),
    "shouts": ("capitals", "shouting"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(windows)]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[starts + k] = True
    return int(covered.sum())


def features(text: bytes) -> tuple[int, ...]:
    """The counts that the rules look at, in the order of ``FEATURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = len(text) - len(text.translate(None, LETTERS))
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        letters,
        len(text) - len(text.translate(None, CAPITALS)),
        text.count(b"!!"),
    )


def signs(text: bytes) -> tuple[int, ...]:
    """The counts in the order of ``SIGNS``.

    Noise is runs of symbols at words and dividers outside of tables; long words and single
    letters are those in ASCII, since some scripts have no spaces or a word in each character.
    """
    runs = dividers = 0
    if len(text.translate(None, SYMBOLS)) < len(text):
        runs = sum(1 for _ in SYMBOL_RUN.finditer(text))
        dividers = sum(line.count(b" | ") for line in text.split(b"\n") if not line.lstrip().startswith(b"|"))
    words = text.split()
    long = sum(len(word) for word in words if len(word) > LONG_WORD and word.isascii())
    return runs + dividers, long, sum(len(word) == 1 and word.isalnum() for word in words)


def text_features(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", also: Sequence[str] = ()
) -> DataFrame:
    """The id, the string columns in ``also``, the ``FEATURES`` and ``SIGNS`` of every whole text."""

    def make():
        def work(ids: pa.Array, texts: pa.Array, *others: pa.Array):
            rows = [features(text) + signs(text) for text in utf8(texts)]
            return [ids, *others, *(zip(*rows, strict=True) if rows else [[]] * len(FEATURES | SIGNS))]

        return work

    columns = [F.col(id_column).cast("long"), text_column, *[F.col(name).cast("string") for name in also]]
    return map_rows(docs, columns, {id_column: "long", **dict.fromkeys(also, "string"), **FEATURES, **SIGNS}, make)


def vote(bad: Column, good: Column) -> Column:
    """0 for a vote against the text, 2 for one in its favour, 1 for none."""
    return F.when(bad, 0).when(good, 2).otherwise(1)


def rule_votes() -> dict[str, Column]:
    """The rules, each a vote on the columns of ``FEATURES`` and ``SIGNS``."""
    c = F.col
    per_word = lambda name: c(name) / F.greatest(c("n_words"), F.lit(1))
    line_share = c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1))
    capital_share = c("n_capitals") / F.greatest(c("n_letters"), F.lit(1))
    long_share = c("_n_long_chars") / F.greatest(c("word_chars"), F.lit(1))
    return {
        "symbols": vote(per_word("n_symbols") > 0.2, per_word("n_symbols") < 0.05),
        "noise": vote(per_word("_n_noise") > 0.1, per_word("_n_noise") < 0.01),
        "repeated_lines": vote((line_share > 0.3) & (c("n_dup_lines") >= 3), (line_share < 0.1) & (c("n_lines") >= 3)),
        "repeated_words": vote(per_word("n_repeat_words") > 0.2, per_word("n_repeat_words") < 0.05),
        "word_length": vote(~per_word("word_chars").between(2.5, 12), per_word("word_chars").between(3.5, 9)),
        "odd_words": vote((long_share > 0.3) | (per_word("_n_single") > 0.5), (long_share < 0.1) & (per_word("_n_single") < 0.3)),
        "capitals": vote(capital_share > 0.4, capital_share < 0.15),
        "shouting": vote(per_word("n_shouts") > 0.1, per_word("n_shouts") < 0.01),
        "variety": vote(
            (per_word("n_distinct_words") < 0.2) & (c("n_words") < 2000), per_word("n_distinct_words") > 0.35
        ),
    }


def rule_accuracies(
    patterns: np.ndarray, counts: np.ndarray, seen_by: np.ndarray, rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns and their numbers of texts.

    ``seen_by`` has a row for each kind of damage, true for the rules that see it. Returns the
    chance that each rule votes against a text when it votes, for good texts (first row) and
    for each kind of damage, and each pattern's posterior probability of a good text.

    Bad texts are a mixture of the kinds of damage, so rare kinds are found beside common ones.
    The rules for other damage are taken to vote as on good texts. At first only texts that two
    rules for one kind vote against count as damaged: what a rule alone votes against shows how
    often it is wrong. ``ALARMS`` matters only until ``BELIEF_TEXTS`` texts have told more.
    """
    against, voted = (patterns == 0).astype(float), (patterns != 1).astype(float)
    total, kinds = counts.sum(), len(seen_by)
    own = np.vstack([np.zeros(seen_by.shape[1], bool), seen_by])
    belief = np.where(own, ALARMS[1], ALARMS[0])

    agreed = against @ seen_by.T >= 2
    member = np.hstack([~agreed.any(1, keepdims=True), agreed]).astype(float)
    member /= member.sum(1, keepdims=True)
    alarms = belief
    for _ in range(rounds):
        texts = (member * counts[:, None]).T
        share = (texts.sum(1) + 1) / (total + kinds + 1)
        alarms = (texts @ against + belief * BELIEF_TEXTS) / (texts @ voted + BELIEF_TEXTS)
        alarms = np.where(own, np.maximum(alarms, LEAST_SEEN), alarms[0])
        score = against @ np.log(alarms).T + (voted - against) @ np.log1p(-alarms).T + np.log(share)
        updated = np.exp(score - score.max(1, keepdims=True))
        updated /= updated.sum(1, keepdims=True)
        moved = np.abs(updated - member).max(initial=0)
        member = updated
        if moved < 1e-6:
            break
    return alarms, member[:, 0]


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Every text's ``FEATURES``, ``quality`` (posterior probability), ``base_failed`` and ``kept``.

    What reaches the driver are the distinct vote patterns, at most three to the power of the
    number of rules, with their counts over all texts.
    """
    rules = rule_votes()
    pattern = sum((v * 3**i for i, v in enumerate(rules.values())), F.lit(0)).cast("int")
    rows = materialize(text_features(docs, id_column, text_column).withColumn("_pattern", pattern), "quality-votes")

    found = rows.groupBy("_pattern").count().collect()
    codes = np.array([r["_pattern"] for r in found], np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(rules)) % 3
    counts = np.array([r["count"] for r in found], float)
    seen_by = np.array([[rule in seeing for rule in rules] for seeing in DAMAGE.values()])
    _, good = rule_accuracies(patterns, counts, seen_by)
    verdicts = docs.sparkSession.createDataFrame(
        [(int(code), float(p)) for code, p in zip(codes, good, strict=True)], "_pattern int, quality double"
    )

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        rows.join(F.broadcast(verdicts), "_pattern")
        .drop("_pattern", *SIGNS)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= threshold))
    )
