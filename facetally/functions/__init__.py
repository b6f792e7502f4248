"""Column expressions shared by the jobs: time rendering, tokenising, rounding."""

from facetally.functions.timefmt import (
    c_locale_text,
    epoch_seconds,
    local_text,
    local_text_from_seconds,
    utc_text,
    utc_text_micros,
)
from facetally.functions.words import WORD_PATTERN, words

__all__ = [
    "WORD_PATTERN",
    "c_locale_text",
    "epoch_seconds",
    "local_text",
    "local_text_from_seconds",
    "utc_text",
    "utc_text_micros",
    "words",
]
