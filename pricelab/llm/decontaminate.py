"""Find passages of a benchmark inside documents, exact or slightly changed.

For each benchmark item, windows as long as the item slide over a document's
word shingles.  A window's SimHash is compared with the item's: fingerprints
are cut into one more block than the radius has bits, so two within the radius
agree in a whole block, and an index by block value finds every such item.
What it finds is verified by the exact weighted Jaccard similarity, in which a
shingle weighs as often as it occurs.

Only windows that hold a shingle of the item are looked at; any other has a
similarity of zero.  Items are read in blocks of bounded size, each held against
all documents.

* null, empty and blank texts hold no passage; a benchmark item without words is never found;
* texts shorter than ``width`` words make one shingle of all their words;
* a document shorter than an item is one window as a whole;
* the best window of each item is reported, the first of equal ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordHashes, shingles, text_runs, words_of

#: Similar windows differ in about 10 of 64 bits, and in more than this number in under one case in 1000.
RADIUS = 19
#: Shingles of benchmark items that are held in memory at a time.
BLOCK_SHINGLES = 1 << 22
WINDOWS = 4096
FOUND = "id long, item_id long, similarity double, start long, n_words long"


def signs(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingles: each bit is what most of them have there."""
    ones = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs(hashes), 0, dtype=np.int32)])
    return np.packbits(2 * (ones[size:] - ones[:-size]) > size, axis=1).view(np.uint64)[:, 0]


def block_keys(prints: np.ndarray) -> np.ndarray:
    """The value of each of the RADIUS + 1 blocks, numbered apart."""
    bits = signs(prints)
    parts = np.array_split(np.arange(64), RADIUS + 1)
    return np.stack([bits[:, p] @ (1 << np.arange(len(p))) + 16 * k for k, p in enumerate(parts)], 1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller counts over the sum of the larger ones."""
    found, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    own = np.bincount(np.searchsorted(found, a), minlength=len(found))
    return float(np.minimum(own, counts - own).sum() / np.maximum(own, counts - own).sum())


class Passages:
    """Items of one block, by shingle and by the blocks of their fingerprints."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], width: int):
        self.ids, self.sets, self.width = ids, sets, width
        owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        flat = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(flat, kind="stable")
        self.shingles, self.owners = flat[order], owners[order]
        self.prints = np.array([fingerprints(s, len(s))[0] for s in sets], np.uint64)
        self.index: dict[tuple[int, int], list[int]] = defaultdict(list)
        for item, keys in enumerate(block_keys(self.prints).tolist() if sets else []):
            for key in keys:
                self.index[len(sets[item]), key].append(item)

    def near(self, size: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of window and item, of one size, whose fingerprints differ in at most RADIUS bits."""
        for window, keys in enumerate(block_keys(prints).tolist()):
            items = np.array(sorted({i for key in keys for i in self.index.get((size, key), ())}), np.int64)
            close = np.bitwise_count(self.prints[items] ^ prints[window]) <= RADIUS
            yield from ((window, item) for item in items[close].tolist())

    def inside(self, text: np.ndarray, least: float) -> dict[int, tuple[float, int, int]]:
        """Best similarity, start and size, in shingles, of each item found in a text's shingles."""
        at = np.minimum(np.searchsorted(self.shingles, text), max(len(self.shingles) - 1, 0))
        hits = np.flatnonzero(self.shingles[at] == text) if len(self.shingles) else at[:0]
        starts_of: dict[int, list[np.ndarray]] = defaultdict(list)
        for hit in hits.tolist():
            last = np.searchsorted(self.shingles, text[hit], "right")
            for size in {len(self.sets[i]) for i in self.owners[at[hit] : last].tolist()}:
                starts_of[size].append(hit)
        best: dict[int, tuple[float, int, int]] = {}
        for size, places in starts_of.items():
            span = min(size, len(text))
            starts = np.unique(np.clip(np.array(places)[:, None] - np.arange(span), 0, len(text) - span))
            cuts = np.flatnonzero((np.diff(starts) > 1) | (np.arange(1, len(starts)) % WINDOWS == 0)) + 1
            for run in np.split(starts, cuts):
                for window, item in self.near(size, fingerprints(text[run[0] : run[-1] + span], span)):
                    start = int(run[window])
                    found = weighted_similarity(text[start : start + span], self.sets[item])
                    if found >= least and (item not in best or (found, -start) > (best[item][0], -best[item][1])):
                        best[item] = found, start, span
        return best


def find_passages(df: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row for each document and item found in it: ``id, item_id, similarity``, first word and number of words."""
    docs = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def search(passages: Passages):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                row, found = 0, []
                for texts in text_runs(batch.column(1)):
                    if len(hashes) > 300_000:
                        hashes.clear()
                    for k, value in enumerate(texts):
                        words = hashes.of(words_of(value))
                        for item, (score, start, size) in sorted(passages.inside(shingles(words, width), similarity).items()):
                            found.append((row + k, passages.ids[item], score, start, min(len(words), size + width - 1)))
                    row += len(texts)
                rows, *columns = zip(*found) if found else ((), (), (), (), ())
                types = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)], ["id", "item_id", "similarity", "start", "n_words"])

        return docs.mapInArrow(searched, FOUND)

    parts = [search(Passages(ids, sets, width)) for ids, sets in item_blocks(items.select(F.col(item_id).cast("long"), item_text), width)]
    return reduce(DataFrame.unionAll, parts) if parts else df.sparkSession.createDataFrame([], FOUND)


def item_blocks(items: DataFrame, width: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and shingles of the items, in blocks of at most BLOCK_SHINGLES shingles, or one item."""
    hashes, ids, sets, held = WordHashes(), [], [], 0
    for id, text in items.toLocalIterator():
        members = shingles(hashes.of(words_of(text)), width)
        if ids and held + len(members) > BLOCK_SHINGLES:
            yield ids, sets
            ids, sets, held = [], [], 0
            hashes.clear()
        if len(members) and id is not None:
            ids.append(id)
            sets.append(members)
            held += len(members)
    if ids:
        yield ids, sets
