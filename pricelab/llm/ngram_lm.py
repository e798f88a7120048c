"""Score texts with a smoothed word-pair model kept in a log-frequency Bloom filter.

A text's tokens are its words, A-Z in lower case, and one end mark.  Every
training token and every pair of neighbours is counted exactly.  The model reads
counts of pairs as levels: a pair seen at least ``2**k`` times counts as ``2**k``.

The filter takes pairs from the most frequent down while it has room.  A pair is
entered once for each level it reaches from ``unit`` on, and a probe asks for
level after level until one is missing; ``unit`` is the smallest power of two
that leaves at most ``ENTRIES`` entries.  Spark builds the filter in segments; it
is broadcast to the workers with the counts of at most ``WORDS`` frequent words.
Rarer pairs and words stay in a table with their counts, and what a text asks of
these is joined.  A pair thus has the same level wherever it is kept, and none is
left out at any size.

With c the count of a word, N of all tokens and V of distinct ones, a token has
the base probability ``(c + 0.5) / (N + 0.5 * (V + 1))``.  After a word v, a
token w has ``(level(v, w) + PRIOR * base(w)) / (c(v) + PRIOR)``; the first token
has its base probability.  A level never exceeds the count, so that these do not
add up to more than one, false positives of the filter (1 in 100) aside.

* null and empty texts are the end mark alone;
* without training texts every token has the base probability of an unseen one;
* each row is scored by itself, whatever its id: repeated and null ids too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import WordHashes, mix, text_runs, words_of

ENTRIES = 1 << 26
WORDS = 1 << 20
PRIOR = 1000.0
BITS_PER_ENTRY, HASHES = 12, 5
SEGMENT_ENTRIES = 1 << 19
#: Bytes of text scored in one step, which takes some 25 times as much memory.
SCORED_BYTES = 1 << 20
END = np.uint64(0x5DEECE66D)


def token_runs(column: pa.Array, size: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of texts of about ``size`` bytes in a row, and the number of each text's tokens."""
    hashes = WordHashes()
    for texts in text_runs(column, size):
        if len(hashes) > 100_000:
            hashes.clear()
        rows = [np.append(hashes.of(words_of(t)), END) for t in texts]
        yield np.concatenate([np.zeros(0, np.uint64), *rows]), np.fromiter(map(len, rows), np.int64, len(rows))


def counted(df: DataFrame, keys) -> DataFrame:
    """Columns ``key, n``: how often each key occurs that ``keys(tokens, lengths)`` makes of the texts."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, lengths in token_runs(batch.column(0)):
                found, n = np.unique(keys(tokens, lengths), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    return df.select("text").mapInArrow(partial, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _places(keys: np.ndarray, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word of a segment that stands for a level of each key, and the bits set in it."""
    h = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    bits = np.zeros(len(h), np.uint64)
    for k in range(HASHES):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32), bits


def _segment(rows: pd.DataFrame, unit: float, size: int) -> pd.DataFrame:
    keys, n = rows["key"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(float)
    held, level = np.zeros(size, np.uint64), 1
    while len(keys):
        np.bitwise_or.at(held, *_places(keys, level, size))
        level += 1
        keys, n = keys[n >= unit * 2.0 ** (level - 1)], n[n >= unit * 2.0 ** (level - 1)]
    return pd.DataFrame({"segment": [int(rows["segment"].iloc[0])], "bits": [held.tobytes()]})


def pairs_of(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the neighbouring tokens of each text, and where their second token stands."""
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(lengths) - lengths] = False
    second = np.flatnonzero(inside)
    return mix(tokens[second - 1] * np.uint64(0x9E3779B97F4A7C15) + tokens[second]), second


class PairModel:
    """Frequent words with their counts, and the filter of the pairs' levels from ``unit`` on."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        # The last entry stops every search; it has the count of words that are not held.
        self.words = np.append(words[order], np.uint64(2**64 - 1))
        self.counts = np.append(counts[order], 0)
        self.prefix = np.uint64(64 - max(1, len(words).bit_length()))
        self.first = np.searchsorted(self.words, np.arange(2 ** (64 - int(self.prefix)), dtype=np.uint64) << self.prefix).astype(np.int32)
        self.total, self.norm = total, float(total + 0.5 * (distinct + 1))
        self.unit, self.segment_bits, self.size = 1, 1, 1
        self.held = np.zeros(2, np.uint64)

    def count_of(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of the frequent tokens, 0 for the others."""
        at = self.first[tokens >> self.prefix]
        left = np.flatnonzero(self.words[at] < tokens)
        while len(left):
            at[left] += 1
            left = left[self.words[at[left]] < tokens[left]]
        return np.where(self.words[at] == tokens, self.counts[at], 0)

    def level_counts(self, keys: np.ndarray) -> np.ndarray:
        """The count that each pair reaches at least, by its highest level; 0 if it has none."""
        found, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(left):
            asked = keys[left]
            place, bits = _places(asked, level, self.size)
            place += (asked >> np.uint64(64 - self.segment_bits)) * np.uint64(self.size)
            left = left[self.held[place] & bits == bits]
            found[left] = self.unit << (level - 1)
            level += 1
        return found


def highest_level(n: str) -> Column:
    """The largest k with ``2**k`` not above a count."""
    return F.length(F.bin(n)) - 1


def lowest_level(counts: DataFrame, room: int, entries) -> int:
    """The smallest k for which the keys that reach level k fit; one whose highest level is h takes ``entries(h, k)``."""
    reached = dict(counts.groupBy(highest_level("n")).count().collect())
    return next(k for k in range(65) if sum(entries(h, k) * n for h, n in reached.items() if h >= k) <= room)


def fit(df: DataFrame, text: str = "text") -> tuple[PairModel, DataFrame]:
    """The model of the texts, and exact counts ``key, n, pair`` of the words and pairs that it does not hold."""
    texts = df.select(F.col(text).alias("text"))
    counts = stored(counted(texts, lambda tokens, lengths: tokens), "token-counts", free_shuffles=True)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    # The end mark is always held, as it is the one token that nothing follows.
    common = (F.col("n") >= 2 ** lowest_level(counts, WORDS, lambda highest, least: 1)) | (F.col("key") == int(END))
    held = counts.filter(common).toArrow()
    model = PairModel(held["key"].to_numpy().view(np.uint64), held["n"].to_numpy(), total, distinct)

    pairs = stored(counted(texts, lambda tokens, lengths: pairs_of(tokens, lengths)[0]), "pair-counts", free_shuffles=True)
    model.unit = unit = 2 ** lowest_level(pairs, ENTRIES, lambda highest, least: highest + 1 - least)
    kept = pairs.filter(F.col("n") >= unit)
    entries = kept.agg(F.coalesce(F.sum(highest_level("n") + 2 - unit.bit_length()), F.lit(0))).first()[0]
    model.segment_bits = max(1, (entries // SEGMENT_ENTRIES).bit_length())
    model.size = size = 1 + entries * BITS_PER_ENTRY // 64 // 2**model.segment_bits
    segments = kept.withColumn("segment", F.shiftrightunsigned("key", 64 - model.segment_bits)).groupBy("segment")
    parts = stored(segments.applyInPandas(lambda rows: _segment(rows, unit, size), "segment long, bits binary"), "filter", free_shuffles=True)
    model.held = np.zeros(size << model.segment_bits, np.uint64)
    for part in parts.toLocalIterator():
        model.held[part.segment * size : (part.segment + 1) * size] = np.frombuffer(part.bits, np.uint64)
    return model, counts.filter(~common).withColumn("pair", F.lit(False)).unionByName(pairs.filter(F.col("n") < unit).withColumn("pair", F.lit(True)))


def _per_text(chosen: np.ndarray, lengths: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
    """For each text a list of the chosen tokens' values."""
    bounds = np.append(0, np.cumsum(chosen))[np.append(0, np.cumsum(lengths))]
    values = pa.StructArray.from_arrays([pa.array(x[chosen].view(np.int64)) for x in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def score(df: DataFrame, model: PairModel, counts: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id, n_tokens, n_known, base_score, score``: logarithms to base 10 of the texts' probabilities."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sums over what the model holds, its other words, each with the pair it ends, and other pairs that end in a held word."""
        model = shared.value
        for batch in batches:
            row = 0
            for tokens, lengths in token_runs(batch.column(2), SCORED_BYTES):
                of = np.repeat(np.arange(len(lengths)), lengths)
                count = model.count_of(tokens)
                held = count > 0
                chance = (count + 0.5) / model.norm
                keys, second = pairs_of(tokens, lengths)
                seen = np.zeros(len(tokens), np.int64)
                seen[second] = model.level_counts(keys)
                gain = np.where(held, 1 + seen / (PRIOR * chance), 1.0)
                gain[second] *= PRIOR / (count[second - 1] + PRIOR)
                sums = [np.bincount(of, x, len(lengths)) for x in (np.where(held, np.log10(chance), 0.0), np.log10(gain))]

                # A first token ends no pair; its own hash stands for one that no text has.
                ends = tokens.copy()
                ends[second] = keys
                missed = np.zeros(len(tokens), bool)
                missed[second] = (seen[second] == 0) & (model.unit > 1)
                words = _per_text(~held, lengths, key=tokens, pair=ends, seen=seen)
                pairs = _per_text(held & missed, lengths, pair=ends, n=count)
                own = [batch.column(k).slice(row, len(lengths)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(lengths), *map(pa.array, sums), words, pairs], ["row", "id", "n_tokens", "base", "gain", "words", "pairs"])
                row += len(lengths)

    docs = df.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    columns = "n_tokens long, base double, gain double, words array<struct<key: long, pair: long, seen: long>>, pairs array<struct<pair: long, n: long>>"
    scored = stored(docs.mapInArrow(known, f"row long, id {df.schema[id].dataType.simpleString()}, {columns}"), "scores")
    words = scored.select("row", F.inline("words")).join(counts.filter("NOT pair").select("key", "n"), "key", "left")
    asked = words.select("row", "pair", "seen", "n", F.lit(1).alias("word"))
    if model.unit > 1:
        others = scored.select("row", F.inline("pairs")).select("row", "pair", F.lit(0).alias("seen"), "n", F.lit(0).alias("word"))
        levels = counts.filter("pair").select(F.col("key").alias("pair"), F.pow(F.lit(2.0), highest_level("n")).cast("long").alias("level"))
        asked = asked.unionByName(others).join(levels, "pair", "left")
        asked = asked.withColumn("seen", F.greatest("seen", "level"))

    n = F.coalesce("n", F.lit(0))
    base = (n + 0.5) / model.norm
    gain = F.log10(1 + F.col("seen") / (PRIOR * base)) + F.col("word") * F.log10(PRIOR / (n + PRIOR))
    rest = asked.groupBy("row").agg(
        F.sum(F.col("word") * F.log10(base)).alias("rest_base"), F.sum(gain).alias("rest_gain"), F.sum(F.isnull("n").cast("long")).alias("unknown"))
    whole = scored.drop("words", "pairs").join(rest, "row", "left").na.fill(0, ["rest_base", "rest_gain", "unknown"])
    base = F.col("base") + F.col("rest_base")
    return whole.select("id", "n_tokens", (F.col("n_tokens") - F.col("unknown")).alias("n_known"), base.alias("base_score"), (base + F.col("gain") + F.col("rest_gain")).alias("score"))
