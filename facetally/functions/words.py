"""Word tokenising: a word is a maximal run of ASCII letters and apostrophes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: one or more of A-Z, a-z and the apostrophe. Everything else separates words.
WORD_PATTERN = "[A-Za-z']+"


def words(text) -> Column:
    """All words of ``text``, in order, as an array; null text gives an empty array."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>")
    )
