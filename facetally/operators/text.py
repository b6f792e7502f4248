"""Word count over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetally.functions.words import words


def count_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per distinct word with its number of occurrences.

    Words are maximal runs of ASCII letters and apostrophes, case-sensitive; words never span
    rows. The count is combined map-side before the shuffle on the word.
    """
    tokens = lines.select(F.explode(words(text_col)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Render counts as text lines 'word: count'."""
    return counts.select(F.format_string("%s: %d", "word", "count").alias("line"))
