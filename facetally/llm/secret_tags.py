"""Find secrets with patterns and with a linear-chain conditional random field.

Patterns find the secrets of known form. They also label the tokens that the random field
learns from: it tags tokens as the begin or the inside of a secret or as outside, by their
shape, the words next to them and what the rest of the text is like. Viterbi decoding then
finds secrets that no pattern describes, and the patterns' own finds always stay.

Every token with a digit, of mixed case or of unusual length may be a secret, and so may every
token after a secret word, a colon or an equals sign, be it of letters only. Other tokens are
plain words and outside, so only the stretches of text around suspects take part and the result
is that of decoding whole texts.

The field learns from a bounded sample: some stretches of some texts, and made-up ones. Texts are
then read once, pattern finds and the field's together, in time in proportion to their length.

A null or empty text has no secrets. Repeated rows get equal results; an empty table gives an
empty result.
"""

from __future__ import annotations

import bisect
import math
import pickle
import random
import re
import zlib
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.llm.batches import map_rows

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+")
DIGITS = re.compile(r"[0-9]+")
NEIGHBOURS = 3
REACH = 80
SECRET_WORDS = frozenset("password passwd pwd secret token key apikey api_key bearer auth credential private".split())
# Each match ends within a token that may be a secret.
SUSPECT = re.compile(r"""[0-9]+|[a-z][A-Z]|[:=]["'\x20]{0,3}[A-Za-z+/_.-]|(?<![A-Za-z+/_.=-])[A-Za-z+/_.=-]{16}""")
NAMED = re.compile(rf"(?<![A-Za-z0-9])(?:{'|'.join(sorted(SECRET_WORDS))})(?![A-Za-z0-9])", re.ASCII | re.IGNORECASE)
NAMED_TOKENS = 2

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_SLOTS = 1 << 12
# The sample to learn from: about so many texts with a secret and as many without, of each text so many
# stretches with and without one, in parts of so many tokens.
TRAINING_TEXTS = 1500
TEXT_EXAMPLES = 4
EXAMPLE_TOKENS = 50
# What the patterns find, in the syntax that Spark shares.
LIKELY = r"AKIA[A-Z0-9]{14}|[0-9a-f]{16}|(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9+/_.=-]{12})"
REDACTED = "[secret]"
# Log-odds that a begin must win by, so that the field adds only what it is sure of.
CAUTION = 2.0


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The patterns' spans, and the secret values within them."""
    spans, values = [], []
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= MIN_ASSIGNED:
            spans.append(Span(*match.span(), 0))
            values.append(match.span(2))
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for match in pattern.finditer(text):
            if kind == 2 or match.end() - match.start() >= MIN_ACCESS:
                spans.append(Span(*match.span(), kind))
                values.append(match.span())
    return sorted(spans, key=lambda span: (span.start, span.kind)), values


def suspects(text: str) -> list[tuple[int, int]]:
    """The tokens that may be secrets, in order."""
    places = [match.end() - 1 for match in SUSPECT.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in SECRET_WORDS):
        for match in NAMED.finditer(text):
            word_end = TOKEN.match(text, match.start()).end()
            places += [m.start() for m in islice(TOKEN.finditer(text, word_end, word_end + REACH), NAMED_TOKENS)]
        places.sort()
    found, covered = [], 0
    for low in places:
        if low < covered:
            continue
        while low > covered and TOKEN.fullmatch(text, low - 1, low):
            low -= 1
        token = TOKEN.match(text, low)
        if token:
            found.append(token.span())
            covered = token.end()
    return found


def stretches(text: str, chosen: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The chosen tokens and those before them, in runs that share no token."""
    found: list[list[tuple[int, int]]] = []
    until = 0
    for begin, end in chosen:
        before = [m.span() for m in TOKEN.finditer(text, max(until, begin - REACH), begin)][-NEIGHBOURS:]
        if found and (before[0][0] if before else begin) - until <= 1:
            found[-1] += [*before, (begin, end)]
        else:
            found.append([*before, (begin, end)])
        until = end
    return found


def shape(token: str) -> list[str]:
    kinds = [bool(re.search(p, token)) for p in ("[0-9]", "[a-z]", "[A-Z]", "[+/_=.-]")]
    turns = len(re.findall("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", token))
    humps = len(re.findall("[a-z](?=[A-Z])", token))
    return [
        f"size{min(len(token).bit_length() * 2 + (len(token) * 3 >> len(token).bit_length() & 1), 14)}",
        "kinds" + "".join("01"[k] for k in kinds),
        f"turns{min(turns, 6)}",
        f"long{len(token) >= 16}mixed{sum(kinds[:3]) > 1 and turns > 1}",
        f"varied{min(len(set(token)) // 4, 5)}",
        f"humps{min(humps, 3)}dense{humps * 5 > len(token)}digit{kinds[0]}",
    ]


def token_features(text: str, tokens: list[tuple[int, int]], i: int, about: str) -> list[int]:
    """Hashed features of a token: its shape, its neighbours and the text it stands in."""
    token = text[slice(*tokens[i])]
    between = text[tokens[i - 1][1] : tokens[i][0]].strip() if i else ""
    near = [text[slice(*t)].lower() for t in tokens[max(0, i - 2) : i]]
    own = token.lower().rpartition("=")[0]
    named = any(part in SECRET_WORDS for word in [*near, own] for part in re.split("[._=-]", word))
    login = between == ":" and near[-1].startswith("//") and text[tokens[i][1] : tokens[i][1] + 1] == "@"
    after = text[slice(*tokens[i + 1])] if i + 1 < len(tokens) else ""
    names = [
        "bias",
        *shape(token),
        f"named{named}",
        f"named{named}long{len(token) >= 12}",
        f"named{named}humps{re.search('[a-z][A-Z]', token) is not None}digit{DIGITS.search(token) is not None}",
        f"login{login}",
        "between" + re.sub(r"\w+", "w", between)[:3],
        f"after{DIGITS.search(after) is not None}",
        about,
    ]
    return [zlib.crc32(name.encode()) % FEATURE_SLOTS for name in names]


def disguise(token: str) -> str:
    """A token of equal length in mixed letters and digits, always the same for a token."""
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    return "".join(alphabet[zlib.crc32(f"{i}{token}".encode()) % len(alphabet)] for i in range(len(token)))


def merged(values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that the values cover, overlapping values as one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(values):
        if found and start < found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def describe(text: str) -> list[dict]:
    """The stretches of a text that may hold secrets: tokens, their features and which may be one."""
    chosen = suspects(text)
    may_be, about = set(chosen), surroundings(text, chosen)
    return [
        {
            "tokens": tokens,
            "features": [token_features(text, tokens, i, about) for i in range(len(tokens))],
            "free": [span in may_be for span in tokens],
        }
        for tokens in stretches(text, chosen)
    ]


def surroundings(text: str, chosen: list[tuple[int, int]]) -> str:
    return f"digits{min(sum(DIGITS.search(text, *span) is not None for span in chosen) * 800 // (len(text) + 1), 5)}"


def covering(covered: list[tuple[int, int]], starts: list[int], start: int, end: int) -> int | None:
    """Which of the sorted, separate ``covered`` stretches overlaps a span (the last one), if any."""
    at = bisect.bisect_left(starts, end) - 1
    return at if at >= 0 and covered[at][1] > start else None


def examples(text: str, values: list[tuple[int, int]], limit: int | None = None) -> list[dict]:
    """Stretches of a text with the tags that known secrets give them.

    The patterns know secrets of few alphabets. A stretch with a secret is therefore given a second
    time, with features as they would be with a secret of mixed letters and digits. At most ``limit``
    parts with a secret and as many without are taken, chosen by a hash of what they hold.
    """
    chosen, covered = suspects(text), merged(values)
    may_be, about, starts = set(chosen), surroundings(text, chosen), [start for start, _ in covered]
    parts: tuple[list, list] = ([], [])
    for tokens in stretches(text, chosen):
        for i in range(0, len(tokens), EXAMPLE_TOKENS):
            part = tokens[i : i + EXAMPLE_TOKENS]
            holders = [covering(covered, starts, *span) for span in part]
            parts[any(holder is not None for holder in holders)].append((part, holders))
    found = []
    for some in parts:
        if limit is not None and len(some) > limit:
            some = sorted(some, key=lambda p: zlib.crc32(text[p[0][0][0] : p[0][-1][1]].encode()))[:limit]
        for tokens, holders in some:
            earlier = [None, *holders]
            tags = [OUTSIDE if h is None else INSIDE if h == e else BEGIN for h, e in zip(holders, earlier, strict=False)]
            free, first = [span in may_be for span in tokens], tokens[0][0]
            features = [token_features(text, tokens, i, about) for i in range(len(tokens))]
            found.append({"features": features, "free": free, "tags": tags})
            if BEGIN in tags:
                local, other = [(start - first, end - first) for start, end in tokens], text[first : tokens[-1][1]]
                for (start, end), tag in zip(local, tags, strict=True):
                    if tag != OUTSIDE:
                        other = other[:start] + disguise(other[start:end]) + other[end:]
                features = [token_features(other, local, i, about) for i in range(len(tokens))]
                found.append({"features": features, "free": free, "tags": tags})
    return found


def lessons() -> list[dict]:
    """Made-up stretches that show where secrets of letters stand, and plain words in like places.

    The patterns find few such secrets, and none behind other words, in headers or in addresses.
    """
    draw = random.Random(13)
    lower, both = "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def word(least: int = 2, most: int = 11) -> str:
        return "".join(draw.choices(lower, k=draw.randint(least, most)))

    def joined() -> str:
        return "".join(word(3, 8).capitalize() for _ in range(draw.randint(2, 4)))

    def mixed() -> str:
        return "".join(draw.choices(both, k=draw.randint(12, 40)))

    def keyed() -> str:
        return "".join(draw.choices(both + "0123456789", k=draw.randint(12, 40)))

    named = ("pwd: {}", "password is {}", "secret: '{}'", 'token = "{}"', "Authorization: Bearer {}", "key {}", "pwd={}")
    plain = ("{}", "see: {}", "call {} now", "name = {}", "https://{}", '"{}"', "of: {}")
    forms = [(form, make, True) for form in named for make in (joined, mixed, keyed, lambda: word(18, 32))]
    forms += [("db://user:{}@host", make, True) for make in (joined, mixed, keyed, word, word)] * 4
    forms += [(form, make, False) for form in named for make in (word, lambda: word().capitalize())]
    forms += [(form, make, False) for form in plain for make in (word, joined, lambda: word(12, 32))]
    found = []
    for form, make, secret in forms * 12:
        value = make()
        text = f"{word()} {word()} {word()} {form.format(value)} {word()}"
        start = text.rindex(value)
        # Without the disguised second form: these secrets are of the alphabets to learn.
        own = examples(text, [(start, start + len(value))] if secret else [])
        found += own[::2] if secret else own
    return found


class ChainField(NamedTuple):
    """Weights of token features and of neighbouring tags."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, stretch: dict) -> np.ndarray:
        scores = self.emission[np.array(stretch["features"])].sum(1)
        scores[~np.array(stretch["free"]), BEGIN:] = -1e6
        return scores

    def decode(self, stretch: dict) -> list[int]:
        """The likeliest tags (Viterbi), beginning a secret only with ``CAUTION`` to spare."""
        scores = self.scores(stretch)
        scores[:, BEGIN] -= CAUTION
        total, back = scores[0] + [0, 0, -1e6], []
        for row in scores[1:]:
            options = total[:, None] + self.transition
            back.append(options.argmax(0))
            total = options.max(0) + row
        tags = [int(total.argmax())]
        for came_from in reversed(back):
            tags.append(int(came_from[tags[-1]]))
        return tags[::-1]


def train(given: Sequence[dict], rounds: int = 200, rate: float = 0.3, ridge: float = 1e-3) -> ChainField:
    """Maximum likelihood by gradient ascent; all stretches run through the chain together."""
    emission, transition = np.zeros((FEATURE_SLOTS, 3)), np.zeros((3, 3))
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -1e6
    n, longest = len(given), max(len(example["tags"]) for example in given)
    width = len(given[0]["features"][0])
    features = np.zeros((n, longest, width), np.int64)
    there, free, tags = np.zeros((n, longest), bool), np.zeros((n, longest), bool), np.zeros((n, longest), np.int64)
    for i, example in enumerate(given):
        size = len(example["tags"])
        features[i, :size], free[i, :size], tags[i, :size], there[i, :size] = (
            example["features"], example["free"], example["tags"], True
        )
    tags[~free] = OUTSIDE
    fixed = np.where(free[:, :, None], 0.0, [0, -1e6, -1e6])
    pairs, slots = there[:, 1:], features[there].ravel()
    gold = np.eye(3)[tags] * there[:, :, None]
    gold_pairs = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    sums = [np.full((FEATURE_SLOTS, 3), 1e-6), np.full((3, 3), 1e-6)]

    def add(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)

    for _ in range(rounds):
        scores = emission[features].sum(2) + fixed
        moves = transition + forbidden
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + [0, 0, -1e6]
        for t in range(1, longest):
            step = add(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = add(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], step, 0)
        whole = add(ahead[:, -1], 1)
        each = np.exp(np.minimum(ahead + behind - whole[:, None, None], 0)) * there[:, :, None]
        joint = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
        joint = np.exp(np.minimum(joint - whole[:, None, None, None], 0)) * pairs[:, :, None, None]
        error = (gold - each)[there]
        slope = np.stack([np.bincount(slots, np.repeat(e, width), FEATURE_SLOTS) for e in error.T], 1)
        for weights, gradient, seen in (
            (emission, slope / n - ridge * emission, sums[0]),
            (transition, (gold_pairs - joint.sum((0, 1))) / n - ridge * transition, sums[1]),
        ):
            seen += gradient**2
            weights += rate * gradient / np.sqrt(seen)
    return ChainField(emission, transition + forbidden)


def name_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def training_examples(docs: DataFrame, text_column: str) -> list[dict]:
    """Stretches of about ``TRAINING_TEXTS`` texts with a secret and as many without.

    Their number and length are bounded, whatever the texts are like.
    """
    texts = docs.select(F.col(text_column).alias("text")).where(F.col(text_column) != "")
    likely = F.col("text").rlike(LIKELY)
    numbers = texts.agg(F.count_if(likely), F.count_if(~likely)).head()
    steps = 1 << 40
    shares = [math.ceil(min(1.0, TRAINING_TEXTS / max(number, 1)) * steps) for number in numbers]
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < F.when(likely, shares[0]).otherwise(shares[1]))

    def make():
        def work(texts: pa.Array):
            return [[pickle.dumps(examples(text, pattern_spans(text)[1], TEXT_EXAMPLES)) for text in texts.to_pylist()]]

        return work

    # Copies of a text are drawn together; one of them will do.
    found = map_rows(drawn.distinct(), ["text"], {"examples": "binary"}, make).toArrow()
    return [example for part in found["examples"].to_pylist() for example in pickle.loads(part)]


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``base_spans`` by pattern, their number by kind, and all ``spans``.

    Spans are ``kind:start:end`` in characters, comma-joined in order.
    """
    field = docs.sparkSession.sparkContext.broadcast(train([*training_examples(docs, text_column), *lessons()]))

    def make():
        def work(ids: pa.Array, texts: pa.Array):
            rows = []
            for text in texts.to_pylist():
                known, _ = pattern_spans(text or "")
                counts = [sum(span.kind == kind for span in known) for kind in range(3)]
                covered = merged([(span.start, span.end) for span in known])
                starts = [start for start, _ in covered]
                added = [span for run in describe(text or "") for span in tagged(field.value, run)]
                new = [span for span in added if covering(covered, starts, span.start, span.end) is None]
                every = sorted(known + new, key=lambda span: (span.start, span.kind))
                rows.append((*counts, name_spans(known), name_spans(every)))
            return [ids, *(zip(*rows, strict=True) if rows else [[]] * 5)]

        return work

    output = {"doc_id": "long", "n_assign": "long", "n_access": "long", "n_hex": "long", "base_spans": "string"}
    return map_rows(docs, [F.col(id_column).cast("long"), text_column], output | {"spans": "string"}, make)


def tagged(field: ChainField, stretch: dict) -> list[Span]:
    """The secrets that the random field finds in a stretch."""
    spans: list[Span] = []
    for (start, end), tag in zip(stretch["tokens"], field.decode(stretch), strict=True):
        if tag == BEGIN:
            spans.append(Span(start, end, KINDS.index("tagged")))
        elif tag == INSIDE and spans:
            spans[-1] = spans[-1]._replace(end=end)
    return spans


def redact_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(text, named) for text, named in zip(texts, spans, strict=True)], dtype=object)

    found = scan_secrets(docs, id_column, text_column).where("spans != ''")
    found = found.select(F.col("doc_id").alias("_secret_doc"), F.col("spans").alias("_secret_spans")).distinct()
    joined = docs.join(found, F.col(id_column) == F.col("_secret_doc"), "left")
    text = F.when(F.col("_secret_spans").isNull(), F.col(text_column)).otherwise(redact(text_column, "_secret_spans"))
    return joined.withColumn(text_column, text).drop("_secret_doc", "_secret_spans")


def without_spans(text: str | None, named: str | None) -> str | None:
    """A text with each stretch covered by the named spans replaced."""
    if not text or not named:
        return text
    covered = merged([(int(start), int(end)) for _, start, end in (span.split(":") for span in named.split(","))])
    parts, at = [], 0
    for start, end in covered:
        parts += [text[at:start], REDACTED]
        at = end
    return "".join([*parts, text[at:]])
