"""Toxicity scores from a factorisation machine over hashed terms.

Terms are the lower-case words of a text and their first four and five letters,
so an inflected insult counts like its stem.  Pairwise vectors let the model
learn what two terms mean together, such as an insult beside a group's name.

* null and empty texts get a score like any other text, from the bias alone;
* without labelled rows every score is 0.5.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from . import fm

LETTERS = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> tuple[int, ...]:
    """Hashes of the words in a run of characters and of their beginnings."""
    found = []
    for letters in LETTERS.findall(word.lower()):
        found.append(letters)
        found.extend(f"{letters[:k]}*" for k in (4, 5) if len(letters) >= k)
    return tuple(map(xxhash.xxh64_intdigest, found))


def fit_toxicity(sample: pd.DataFrame) -> fm.Model:
    """Learn from the columns ``text`` and ``label`` (1: toxic)."""
    return fm.fit(sample, fm.Inputs(word_terms))


def score_toxicity(df: DataFrame, model: fm.Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is toxic."""
    return fm.with_score(df, model, text, score)
