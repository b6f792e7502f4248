"""Find licence notices by a positional index of rare licence words.

The index holds the places of every word of every notice. A text's licence words are looked up from
the rarest on, by inverse document frequency over the whole corpus. Each points to the notices whose
key phrase has no rarer word; the places of the phrase's two rarest words, in the notice and in the
text, must agree on where the notice starts. It counts once its key phrase stands where that start
puts it. Every place of a key phrase is found, whatever the other texts hold.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with A to
Z in lower case. A null or empty text has no words and no labels. Repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.llm.batches import map_rows, utf8

# Phrases that name a licence wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Wording of common licences: label, notice and the key phrase that must stand in it.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction", "hereby granted free of charge"),
    ("mit", "free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining"),
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in "
                   "compliance with the license", "apache license version 2 0"),
    ("apache-2.0", "you may obtain a copy of the license at http www apache org licenses license 2 0",
                   "apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", "permission to use copy modify and or distribute"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
                "mozilla public license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license v 2 0",
            "eclipse public license"),
    ("artistic", "you may redistribute it under the terms of the artistic license", "the artistic license"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free "
             "documentation license", "gnu free documentation license"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held "
             "liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
                 "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
                 "creative commons attribution sharealike"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights",
            "waived all copyright and related"),
    ("public-domain", "this is free and unencumbered software released into the public domain",
                      "released into the public domain"),
)
# Identifiers that stand after "SPDX-License-Identifier:", by label.
IDENTIFIERS = {
    "agpl": "AGPL-3.0", "apache-2.0": "Apache-2.0", "artistic": "Artistic-2.0", "boost": "BSL-1.0", "bsd": "BSD-2-Clause BSD-3-Clause",
    "cc-by": "CC-BY-4.0", "cc-by-nc": "CC-BY-NC-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc0": "CC0-1.0", "epl": "EPL-1.0 EPL-2.0",
    "gfdl": "GFDL-1.3", "gpl": "GPL-2.0 GPL-3.0", "isc": "ISC", "lgpl": "LGPL-2.1 LGPL-3.0", "mit": "MIT", "mpl-2.0": "MPL-2.0",
    "public-domain": "Unlicense", "zlib": "Zlib",
}

WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in WORD_BYTES else 0x20 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    key: list[bytes]
    key_at: int


def parse_notices() -> list[Notice]:
    tags = [(label, f"spdx license identifier {name}") for label, names in IDENTIFIERS.items() for name in names.split()]
    notices = []
    for label, text, phrase in [*NOTICES, *[(label, tag, tag) for label, tag in tags]]:
        words, key = split_words(text.encode()), split_words(phrase.encode())
        key_at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        notices.append(Notice(label, words, key, key_at))
    return notices


class LicenseIndex:
    """Postings of all notices' words, given each word's number of texts."""

    def __init__(self, document_frequency: dict[bytes, int], documents: int) -> None:
        self.notices = parse_notices()
        self.phrases = {tuple(phrase.encode().split()): label for phrase, label in PHRASES.items()}
        self.starts = {phrase[0] for phrase in self.phrases}
        self.idf = {
            word: float(np.log((documents + 1) / (document_frequency.get(word, 0) + 1)))
            for notice in self.notices
            for word in notice.words
        }
        self.postings: dict[tuple[bytes, int], list[int]] = defaultdict(list)
        # By the rarest word of its key phrase: each notice, and the phrase's next rarest word.
        self.by_rarest: dict[bytes, list[tuple[int, bytes]]] = defaultdict(list)
        for number, notice in enumerate(self.notices):
            for at, word in enumerate(notice.words):
                self.postings[word, number].append(at)
            rarest, second = sorted({*notice.key}, key=lambda word: (-self.idf[word], word))[:2]
            self.by_rarest[rarest].append((number, second))
        seconds = {second for found in self.by_rarest.values() for _, second in found}
        self.looked_up = self.starts | self.by_rarest.keys() | seconds

    def starts_of(self, word: bytes, number: int, places: list[int]) -> set[int]:
        """Where the notice would start for the word to stand in these places."""
        return {place - own for place in places for own in self.postings[word, number]}

    def scan(self, text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
        words = split_words(text)
        places: dict[bytes, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.looked_up:
                places[word].append(at)
        base = [
            (at, label)
            for phrase, label in self.phrases.items()
            for at in places.get(phrase[0], ())
            if tuple(words[at : at + len(phrase)]) == phrase
        ]
        labels, score = {label for _, label in base}, float(bool(base))
        for word in sorted(places.keys() & self.by_rarest.keys(), key=lambda word: -self.idf[word]):
            for number, second in self.by_rarest[word]:
                if second not in places:
                    continue
                notice = self.notices[number]
                for start in self.starts_of(word, number, places[word]) & self.starts_of(second, number, places[second]):
                    key_at = start + notice.key_at
                    if key_at >= 0 and words[key_at : key_at + len(notice.key)] == notice.key:
                        labels.add(notice.label)
                        found = sum(words[start + i : start + i + 1] == [w] for i, w in enumerate(notice.words) if start + i >= 0)
                        score = max(score, found / len(notice.words))
        starts = [at for at, _ in base]
        named = ",".join(sorted({label for _, label in base}))
        first, last = min(starts, default=None), max(starts, default=None)
        return len(words), len(base), first, last, named, ",".join(sorted(labels)), score


def document_frequencies(docs: DataFrame, text_column: str) -> tuple[dict[bytes, int], int]:
    """In how many texts each word of the notices stands, and the number of texts."""

    def make():
        licence_words = frozenset(word for notice in parse_notices() for word in notice.words)

        def work(texts: pa.Array):
            seen = Counter({b"": len(texts)})
            for text in utf8(texts):
                seen.update(licence_words.intersection(split_words(text)))
            return [[word.decode() for word in seen], list(seen.values())]

        return work

    counted = map_rows(docs, [text_column], {"word": "string", "n": "long"}, make).groupBy("word").agg(F.sum("n"))
    found = {word.encode(): n for word, n in counted.collect()}
    return found, found.pop(b"", 0)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's licence ``labels``, the places of the ``PHRASES`` and a ``score``.

    The score is 1 where a phrase stands, else the share of the best notice's words found in
    place, or 0.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(*document_frequencies(docs, text_column)))

    def make():
        scan = index.value.scan

        def work(ids: pa.Array, texts: pa.Array):
            found = [scan(text) for text in utf8(texts)]
            return [ids, *(zip(*found, strict=True) if found else [[]] * 7)]

        return work

    output = {
        "doc_id": "long", "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double",
    }
    return map_rows(docs, [F.col(id_column).cast("long"), text_column], output, make)
