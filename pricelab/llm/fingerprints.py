"""Fingerprints of texts that tell how much two texts have in common.

Every run of 16 bytes has an entropy; the rarer that entropy is among all texts,
the more telling the run.  A run that is the rarest of many stretches around it
is a feature.  The features of a text go into Bloom filters, a new one whenever
one is full.  Two fingerprints are as alike as the filters of the shorter one
overlap with the best matching ones of the other, beyond what chance gives.

* null counts as the empty text; texts under 16 bytes are filled up with zero bytes;
* equal texts have equal fingerprints, whose likeness is 1;
* a null fingerprint has a likeness of 0 to all others;
* existing columns named like a new one are replaced, all others are kept.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import mix, text_runs, utf8

#: Bytes of a run, and stretches around it that can name it their rarest.
WIDTH = 16
#: A run is a feature if it is the rarest one of so many stretches.
LEAST_STRETCHES = 4
#: Features that a filter takes, its bits, and the bits that a feature sets.
CAPACITY, BITS, MARKS = 160, 2048, 5
#: Entropy is told apart in so many steps; runs in the lowest third, such as ruled lines, are the least telling.
STEPS = 1000


def laid_out(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text ends."""
    data = [utf8(t).ljust(WIDTH, b"\0") for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])


def entropy_steps(data: np.ndarray) -> np.ndarray:
    """Step of the entropy of the run that starts at each byte, but for the last ones.

    From one run to the next one byte leaves and one enters, so the sum over
    byte values changes by what depends on how often these two occur.
    """
    ahead, behind = np.zeros((2, len(data)), np.uint8)
    for k in range(1, WIDTH):
        same = data[k:] == data[:-k]
        ahead[:-k] += same
        behind[k:] += same
    n = np.arange(1, WIDTH + 1)
    weight = np.round(n * np.log2(n) * 65536).astype(np.int64)
    gain = np.diff(weight, prepend=0)
    first = weight[np.bincount(data[:WIDTH])[np.bincount(data[:WIDTH]) > 0] - 1].sum()
    sums = np.concatenate([[first], first + np.cumsum(gain[behind[WIDTH:]] - gain[ahead[:-WIDTH]])])
    return (STEPS - 1) - sums * (STEPS - 1) // weight[-1]


def entropy_ranks(df: DataFrame, text: str = "text") -> list[int]:
    """Place of each step of entropy when the rarest in all texts comes first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STEPS, np.int64)
        for batch in batches:
            for texts in text_runs(batch.column(0), 1 << 20):
                data, ends = laid_out(texts)
                inside = np.ones(len(data), bool)
                inside[(ends[:, None] - np.arange(1, WIDTH)).ravel()] = False
                total += np.bincount(entropy_steps(data)[inside[: len(data) - WIDTH + 1]], minlength=STEPS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS)), pa.array(total)], ["step", "n"])

    counts = np.zeros(STEPS, np.int64)
    for row in df.select(text).mapInArrow(counted, "step bigint, n bigint").groupBy("step").agg(F.sum("n").alias("n")).collect():
        counts[row.step] = row.n
    vague = np.arange(STEPS) < STEPS // 3
    ranks = np.empty(STEPS, np.int64)
    ranks[np.lexsort((np.arange(STEPS), counts, vague))] = np.arange(STEPS)
    return ranks.tolist()


def features(data: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each feature, in order; a feature that a text repeats counts once."""
    rank = np.append(ranks[entropy_steps(data)], np.zeros(WIDTH - 1, np.int64))
    rank[(ends[:, None] - np.arange(1, WIDTH)).ravel()] = STEPS
    # The rarest run of each stretch of WIDTH runs, the first on ties; no stretch holds runs of two texts.
    edge = np.full(WIDTH - 1, STEPS)
    lowest = np.concatenate([edge, rank, edge]) << 40 | np.arange(len(rank) + 2 * WIDTH - 2)
    step = 1
    while step < WIDTH:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    starts = np.flatnonzero(np.diff(lowest, prepend=-1))
    often = np.diff(np.append(starts, len(lowest))) >= LEAST_STRETCHES
    chosen = lowest[starts[often]]
    chosen = (chosen[chosen >> 40 < STEPS] & (1 << 40) - 1) - (WIDTH - 1)
    runs = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[chosen].copy().view(np.uint64)
    hashes = np.zeros(len(runs), np.uint64)
    for part in runs.T:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + part + np.uint64(1))
    owner = np.searchsorted(ends, chosen, "right")
    order = np.lexsort((chosen, hashes, owner))
    repeated = np.append(False, (np.diff(owner[order]) == 0) & (np.diff(hashes[order]) == 0))
    kept = np.sort(order[~repeated])
    return owner[kept], hashes[kept]


def filters(texts: list[str | None], ranks: np.ndarray) -> list[bytes]:
    """The filters of each text, one after the other."""
    data, ends = laid_out(texts)
    owner, hashes = features(data, ends, ranks)
    sizes = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chain = -(-sizes // CAPACITY)
    first = np.cumsum(chain) - chain
    at = first[owner] + place // CAPACITY
    bits = np.zeros((chain.sum(), BITS), bool)
    for k in range(MARKS):
        bits[at, (hashes >> np.uint64(11 * k)).astype(np.int64) % BITS] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a : a + n].tobytes() for a, n in zip(first.tolist(), chain.tolist())]


def overlap(one: bytes, other: bytes) -> float:
    """How much of the shorter fingerprint the other has, from 0 to 1."""
    if one == other:
        return 1.0
    a, b = sorted((np.frombuffer(x, np.uint64).reshape(-1, BITS // 64) for x in (one, other)), key=len)
    sizes = [np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b)]
    best = np.zeros(len(a))
    for k, row in enumerate(a):
        common = np.bitwise_count(b & row).sum(axis=1, dtype=np.int64)
        chance, most = sizes[0][k] * sizes[1] / BITS, np.minimum(sizes[0][k], sizes[1])
        # Two standard deviations above chance say nothing yet.
        noise = chance + 2 * np.sqrt(chance)
        best[k] = np.max((common - noise).clip(0) / (most - noise).clip(1), initial=0)
    return float((best.clip(0, 1) * sizes[0]).sum() / sizes[0].sum())


def fingerprint(df: DataFrame, ranks: list[int], text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint, in base 64; ``ranks`` come from ``entropy_ranks``, the same for all that are compared."""
    table = np.array(ranks)

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(f).decode() for run in text_runs(texts, 1 << 20) for f in filters(run, table)], pa.string())

    return df.withColumn(name, made(F.col(text)))


def likeness(one: str, other: str) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1."""

    @F.arrow_udf("double")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist())
        return pa.array([overlap(*map(base64.b64decode, p)) if all(p) else 0.0 for p in pairs], pa.float64())

    return compared(F.col(one), F.col(other))
