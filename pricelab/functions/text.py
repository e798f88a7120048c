"""Tokens for product search.

A token is a maximal run of Unicode letters and digits after lower-casing;
accents are kept.  Stop words are Spark's standard Portuguese list
(``StopWordsRemover.loadDefaultStopWords('portuguese')``).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """The token array of a text column (empty for null)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


@lru_cache(maxsize=1)
def portuguese_stop_words() -> tuple[str, ...]:
    """Spark's standard Portuguese stop words; needs a running session."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("portuguese"))


def query_tokens(q: str) -> list[str]:
    """Tokens of a query string by the same rule as ``tokens`` (used to state queries in SQL)."""
    import regex

    return regex.findall(TOKEN_PATTERN, q.lower())
