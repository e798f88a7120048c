"""A factorisation machine over the hashed terms and statistics of a text.

All inputs are marks that a text has or lacks: terms (hashed words and the
like) and, for each statistic, the bin its value falls in.  Every mark has a
weight and a short vector; the score adds the weights and, for each pair of
marks, the product of their vectors.  Summed as half of (square of sum minus
sum of squares), all pairs cost no more than one pass over the marks.

A model is fitted on a bounded sample of labelled rows (``SAMPLE_ROWS``), drawn
by hash, and scores every row.  Fitting is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_runs

SAMPLE_ROWS = 8000
#: Terms a model keeps: those that tell the labels of the sample apart best.
MODEL_TERMS = 2048
BINS = 16
KNOWN_WORDS = 300_000


@dataclass
class Inputs:
    """How a text turns into marks: hashes for each distinct word, and a row of statistics."""

    terms: Callable[[str], tuple[int, ...]]
    statistics: Callable[[str, list[str]], tuple[float, ...]] = lambda text, words: ()


class Marks(dict):
    """Word to the numbers of its terms that a model knows."""

    def __init__(self, terms: Callable, known: dict[int, int] | None):
        self.terms, self.known = terms, known

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self.terms(word)
        if self.known is not None:
            found = tuple(self.known[t] for t in found if t in self.known)
        self[word] = found
        return found


@dataclass
class Model:
    inputs: Inputs
    terms: np.ndarray
    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        marks = Marks(self.inputs.terms, {t: i for i, t in enumerate(self.terms.tolist())})
        # A last row of zeros stands for texts without marks.
        weights, factors = np.append(self.weights, 0.0), np.vstack([self.factors, np.zeros(self.factors.shape[1])])
        for column in batches:
            for texts in text_runs(column):
                if not texts:
                    continue
                if len(marks) > KNOWN_WORDS:
                    marks.clear()
                rows, stats = read_texts(texts, self.inputs, marks)
                rows = [np.concatenate([row.astype(np.int64), bins, [len(weights) - 1]]) for row, bins in zip(rows, self.bins(stats) + len(self.terms))]
                starts = np.cumsum([0, *map(len, rows[:-1])])
                flat = np.concatenate(rows)
                vectors = factors[flat]
                sums = np.add.reduceat(vectors, starts)
                pairs = (sums**2 - np.add.reduceat(vectors**2, starts)).sum(1) / 2
                yield pa.array(1 / (1 + np.exp(-np.clip(self.bias + np.add.reduceat(weights[flat], starts) + pairs, -50, 50))))

    def bins(self, stats: np.ndarray) -> np.ndarray:
        """Number of the mark that stands for each statistic's bin."""
        return np.stack([np.searchsorted(e, s) + k * BINS for k, (e, s) in enumerate(zip(self.edges, stats.T))], 1) if len(self.edges) else np.zeros((len(stats), 0), np.int64)


def read_texts(texts: list[str | None], inputs: Inputs, marks: Marks) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct marks of each text's words, and its statistics."""
    rows, stats = [], []
    for text in texts:
        words = (text or "").split()
        found = set().union(*map(marks.__getitem__, set(words)))
        rows.append(np.fromiter(found, np.uint64, len(found)))
        stats.append(inputs.statistics(text or "", words))
    return rows, np.array(stats, float).reshape(len(rows), len(inputs.statistics("", [])))


def fit(sample: pd.DataFrame, inputs: Inputs, factors: int = 4, rounds: int = 120, decay: float = 1e-3) -> Model:
    """Fit to the columns ``text`` and ``label`` (0 or 1)."""
    label = sample["label"].to_numpy(float)
    rows, stats = read_texts(sample["text"].tolist(), inputs, Marks(inputs.terms, None))
    known, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *rows]), return_counts=True)
    known, counts = known[counts >= 5], counts[counts >= 5]
    columns = [np.searchsorted(known, row) for row in rows]
    columns = [at[np.append(known, 0)[at] == row] for at, row in zip(columns, rows)]
    hits = np.bincount(np.concatenate([np.zeros(0, np.int64), *columns]), np.repeat(label, list(map(len, columns))), len(known))
    share = label.mean() if len(label) else 0.5
    telling = (hits - counts * share) ** 2 / np.maximum(counts * share * (1 - share), 1e-9)
    picked = np.sort(np.lexsort((known, -telling))[:MODEL_TERMS])
    place = np.full(len(known), -1)
    place[picked] = np.arange(len(picked))

    edges = np.quantile(stats, np.arange(1, BINS) / BINS, axis=0).T if len(stats) else np.zeros((stats.shape[1], BINS - 1))
    size = len(picked) + BINS * len(edges)
    rng = np.random.default_rng(0)
    model = Model(inputs, known[picked], edges, 0.0, np.zeros(size), rng.normal(0, 0.05, (size, factors)))
    if share in (0.0, 1.0) or len(label) == 0:
        model.bias, model.factors = (4.0 if share == 1 else -4.0) if len(label) else 0.0, model.factors * 0
        return model
    x = np.zeros((len(rows), size), np.float32)
    for i, (row, bins) in enumerate(zip(columns, model.bins(stats) + len(picked))):
        x[i, place[row][place[row] >= 0]] = 1
        x[i, bins] = 1
    model.bias = float(np.log(share / (1 - share)))
    descend(model, x, label, rounds, decay)
    return model


def descend(model: Model, x: np.ndarray, label: np.ndarray, rounds: int, decay: float) -> None:
    """Full-batch gradient steps with a step size of its own for each parameter (Adam).

    The rarer label counts for more, so that it is not missed for being rare.
    """
    share = label.mean()
    importance = np.where(label == 1, np.sqrt((1 - share) / share), 1.0)
    importance /= importance.sum()
    values = np.hstack([model.weights[:, None], model.factors]).astype(np.float32)
    first, second = np.zeros_like(values), np.zeros_like(values)
    bias, bias_first, bias_second = model.bias, 0.0, 0.0
    for step in range(1, rounds + 1):
        w, v = values[:, 0], values[:, 1:]
        sums = x @ v
        score = bias + x @ w + (sums**2).sum(1) / 2 - x @ (v**2).sum(1) / 2
        error = ((1 / (1 + np.exp(-np.clip(score, -50, 50))) - label) * importance).astype(np.float32)
        pull = x.T @ np.hstack([error[:, None], error[:, None] * sums])
        grad = np.hstack([pull[:, :1], pull[:, 1:] - pull[:, :1] * v]) + decay / 10 * values
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        values -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        bias_first, bias_second = 0.9 * bias_first + 0.1 * error.sum(), 0.99 * bias_second + 0.01 * error.sum() ** 2
        bias -= 0.05 * (bias_first / (1 - 0.9**step)) / (np.sqrt(bias_second / (1 - 0.99**step)) + 1e-7)
    model.bias, model.weights, model.factors = float(bias), values[:, 0].astype(float), values[:, 1:].astype(float)


def sampled(docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """Texts and labels of at most ``rows`` documents labelled 0 or 1, chosen by the hash of their id."""
    chosen = labels.select(F.col(id).alias("__id"), F.col(label).cast("int").alias("label")).filter("__id IS NOT NULL AND label IN (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("__id"), "__id", "label").limit(rows)
    found = docs.join(F.broadcast(chosen), F.col(id) == F.col("__id")).select("__id", F.col(text).alias("text"), chosen["label"])
    return found.toPandas().sort_values(["__id", "label"], ignore_index=True)


def with_score(df: DataFrame, model: Model, text: str, score: str) -> DataFrame:
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from model.score(batches)

    return df.withColumn(score, scored(F.col(text)))
