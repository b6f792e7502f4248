"""Language identification by word scores and Viterbi decoding.

Each word's script first narrows the languages it can belong to. Its letter trigrams then give
it a log-likelihood under each of them. Viterbi decoding with a penalty for each switch of
language labels the words, so mixed text falls into spans; the language with the most letters
names the text.

A null text and one without letters are ``und`` with score 0, and so is every text when there
are no labelled texts to learn from. Ties go to the language first in alphabetical order.
Repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetally.llm.batches import map_rows

UNDETERMINED = "und"
TRAINING_TEXTS = 1500
TRIGRAM_SLOTS = 1 << 16
SWITCH_PENALTY = 20.0
WORST_WORD = -8.0
SLICE_BYTES = 2 << 20

# First code points of the ranges of common scripts, in order; 0 stands for all others.
SCRIPT_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, ""), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, ""), (0x0B80, "tamil"),
    (0x0C00, ""), (0x0E00, "thai"), (0x0E80, ""), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x1380, ""), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, ""), (0x3040, "kana"), (0x3100, ""), (0x3400, "han"),
    (0xA000, ""), (0xAC00, "hangul"), (0xD7B0, ""), (0xF900, "han"), (0xFB00, ""), (0x20000, "han"), (0x32000, ""),
)
SCRIPTS = ("", *sorted({name for _, name in SCRIPT_RANGES if name}))


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: 2 for letters and 1 for marks on them, its lower case, and its script."""
    characters = [chr(code) for code in range(0x110000)]
    in_words = np.array([" ML".index(kind) if (kind := unicodedata.category(c)[0]) in "LM" else 0 for c in characters])
    lower = np.array([ord(c.lower()[0]) for c in characters], np.int64)
    starts = [first for first, _ in SCRIPT_RANGES]
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.int8)
    return in_words, lower, names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


class Words(NamedTuple):
    """The words of several texts: trigrams of letters, and where words and texts begin."""

    trigrams: np.ndarray
    first_letter: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_words(texts: list[str]) -> Words:
    """All words of the texts at once; a word's start and end are positions in its own text."""
    in_words, lower, scripts = character_tables()
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    inside = in_words[codes] > 0
    edges = begins[(sizes > 0) & (begins < len(codes))]

    def heads() -> np.ndarray:
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[edges] = inside[edges]
        return opens

    # Words begin with a letter: marks before the first one belong to nothing.
    letters_before = np.cumsum(in_words[codes] == 2)
    run = np.maximum.accumulate(np.where(heads(), np.arange(len(codes)), 0)) if len(codes) else np.zeros(0, np.int64)
    inside &= letters_before > letters_before[run] - (in_words[codes[run]] == 2)
    opens = heads()

    at = np.flatnonzero(inside)
    first = np.flatnonzero(opens[at])
    letters = np.diff(np.append(first, len(at)))
    current = lower[codes[at]]
    previous = np.concatenate([[0], current[:-1]])[: len(current)]
    previous[first] = 0
    earlier = np.concatenate([[0], previous[:-1]])[: len(current)]
    earlier[first] = 0
    trigrams = ((earlier * 0x9E3779B1 + previous) * 0x85EBCA77 + current) * 0xC2B2AE3D >> 13 & (TRIGRAM_SLOTS - 1)

    text = np.searchsorted(begins, at[first], side="right") - 1
    start = at[first] - begins[text]
    return Words(trigrams, first, letters, scripts[codes[at[first]]], text, start, start + letters)


class Model(NamedTuple):
    """Languages, their trigrams' log-likelihoods, and the scripts that each is written in."""

    languages: list[str]
    likelihood: np.ndarray
    scripts: np.ndarray


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Each word's log-likelihood under each language, below that of its best language."""
    if not len(words.first_letter):
        return np.zeros((0, len(model.languages)))
    scores = np.add.reduceat(model.likelihood[words.trigrams], words.first_letter, axis=0, dtype=np.float64)
    candidates = model.scripts[words.script]
    scores = np.where(candidates, scores, -1e9)
    return np.where(candidates.any(1, keepdims=True), np.maximum(scores - scores.max(1, keepdims=True), WORST_WORD), 0)


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language for each word, paying the penalty at each switch."""
    total = scores[0].copy()
    came_from = np.zeros(scores.shape, np.int32)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        best = int(total.argmax())
        came_from[i] = np.where(total >= total[best] - penalty, stay, best)
        total = np.maximum(total, total[best] - penalty) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came_from[i, path[i]]
    return path


def decode(words: Words, scores: np.ndarray, n_texts: int, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word by Viterbi decoding of each text.

    Most texts have one language. Where no run of words gains half the penalty under another
    language than the text's best one, no switch can pay, and the text is settled at once.
    """
    totals = np.stack([np.bincount(words.text, column, n_texts) for column in scores.T], 1)
    best = totals.argmax(1)
    path = best[words.text]
    gains = scores - scores[np.arange(len(scores)), path][:, None]
    # Summed gains since a text's first word; the texts' large offsets keep their minima apart.
    summed = np.vstack([np.zeros(scores.shape[1]), np.cumsum(gains, 0)])
    apart = 1e7 * np.append(words.text[:1], words.text)[:, None]
    lowest = np.minimum.accumulate(summed[:-1] - apart[1:], 0) + apart[1:]
    for text in np.unique(words.text[((summed[1:] - lowest) > penalty / 2).any(1)]):
        first, last = np.searchsorted(words.text, [text, text + 1])
        path[first:last] = viterbi(scores[first:last], penalty)
    return path


def identify(texts: list[str], model: Model) -> list[tuple[str, float, str]]:
    """Language, score and spans (``language:start:end``, comma-joined) of each text."""
    results = [(UNDETERMINED, 0.0, "")] * len(texts)
    words = split_words(texts)
    if not len(words.text) or not model.languages:
        return results
    scores = word_scores(words, model)
    path = decode(words, scores, len(texts))
    begins = np.flatnonzero(np.append(True, (np.diff(words.text) != 0) | (np.diff(path) != 0)))
    letters = np.add.reduceat(words.letters, begins)
    ends = np.append(begins[1:], len(path)) - 1
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    for text, *span in zip(
        *(x.tolist() for x in (words.text[begins], path[begins], letters, words.start[begins], words.end[ends])),
        strict=True,
    ):
        spans.setdefault(text, []).append(tuple(span))
    totals = np.stack([np.bincount(words.text, column, len(texts)) for column in scores.T], 1)
    for text, found in spans.items():
        share = [0] * len(model.languages)
        for language, count, _, _ in found:
            share[language] += count
        most = max(range(len(share)), key=share.__getitem__)
        belief = 1 / np.exp(np.minimum(totals[text] - totals[text, most], 50)).sum()
        named = ",".join(f"{model.languages[language]}:{start}:{end}" for language, _, start, end in found)
        results[text] = (model.languages[most], float(min(1.0, share[most] / sum(share) * max(belief, 0.5))), named)
    return results


def learn(
    labelled: DataFrame, language_column: str = "lang", text_column: str = "text", texts: int = TRAINING_TEXTS
) -> Model:
    """Trigram likelihoods from about ``texts`` whole texts of each language.

    The texts are sampled by a hash of their content and counted in tasks; only counts, at
    most ``TRIGRAM_SLOTS`` for each language, reach the driver.
    """
    labelled = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(language_column).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((TRIGRAM_SLOTS, 0)), np.zeros((len(SCRIPTS), 0), bool))
    steps = 1 << 40
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, math.ceil(min(1, texts / sizes[name]) * steps))])
    drawn = F.pmod(F.xxhash64(text_column), F.lit(steps)) < share[F.col(language_column)]

    def make():
        def work(names: pa.Array, texts: pa.Array):
            labels, content = names.to_pylist(), texts.to_pylist()
            rows: list[tuple[str, int, int]] = []
            for name in set(labels):
                words = split_words([text for label, text in zip(labels, content, strict=True) if label == name])
                for kind, values in ((0, words.trigrams), (TRIGRAM_SLOTS, words.script)):
                    slots, counts = np.unique(values, return_counts=True)
                    rows += [(name, kind + slot, n) for slot, n in zip(slots.tolist(), counts.tolist(), strict=True)]
            return zip(*rows, strict=True) if rows else [[]] * 3

        return work

    output = {"language": "string", "slot": "long", "n": "long"}
    found = map_rows(labelled.where(drawn), [language_column, text_column], output, make, SLICE_BYTES)
    table = found.groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((TRIGRAM_SLOTS + len(SCRIPTS), len(languages)))
    columns = np.array([languages.index(name) for name in table["language"].to_pylist()], np.int64)
    seen[table["slot"].to_numpy(), columns] = table["n"].to_numpy()
    trigrams, scripts = seen[:TRIGRAM_SLOTS] + 0.05, seen[TRIGRAM_SLOTS:]
    likelihood = np.log(trigrams / trigrams.sum(0))
    return Model(languages, likelihood.astype(np.float32), scripts > 0.001 * np.maximum(scripts.sum(0), 1))


def identify_languages(
    docs: DataFrame, model: Model, id_column: str | Column = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every row's ``lang_pred``, ``score`` (0 to 1) and ``spans`` by language."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(ids: pa.Array, texts: pa.Array):
            found = identify([text or "" for text in texts.to_pylist()], shipped.value)
            return [ids, *(zip(*found, strict=True) if found else [[]] * 3)]

        return work

    output = {"doc_id": "long", "lang_pred": "string", "score": "double", "spans": "string"}
    return map_rows(docs, [F.col(id_column).cast("long"), text_column], output, make, SLICE_BYTES)
