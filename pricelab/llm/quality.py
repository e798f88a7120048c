"""Quality scores from a factorisation machine over words, structure and length.

Besides hashed words the model reads how a text is built: its length, the sizes
of words and lines, and the shares of repeated words, capitals, digits and
marks.  Each value counts as the bin it falls in, so the pairwise vectors can
tell a long list from a long article.

* null and empty texts are scored by their statistics, all zero;
* without labelled rows every score is 0.5.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from . import fm

CAPITALS, DIGITS = slice(65, 91), slice(48, 58)
MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def word_term(word: str) -> tuple[int, ...]:
    return (xxhash.xxh64_intdigest(word.lower()),)


def structure(text: str, words: list[str]) -> tuple[float, ...]:
    """Length and shape of a text: sizes are logarithms, the others shares."""
    count = max(1, len(words))
    size = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    total = max(1, int(size.sum()))
    return (
        np.log1p(len(words)),
        np.log1p(total / count),
        np.log1p(count / (size[10] + 1)),
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        size[CAPITALS].sum() / total,
        size[DIGITS].sum() / total,
        size[MARKS].sum() / total,
        size[MARKS].max() / total,
    )


def fit_quality(sample: pd.DataFrame) -> fm.Model:
    """Learn from the columns ``text`` and ``label`` (1: good)."""
    return fm.fit(sample, fm.Inputs(word_term, structure))


def score_quality(df: DataFrame, model: fm.Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality."""
    return fm.with_score(df, model, text, score)
