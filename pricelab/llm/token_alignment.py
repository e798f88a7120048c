"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE file (A) and a sentencepiece model (B) cut a text, with a blank
before it, into tokens.  Where tokens of both end at the same byte, the text is
cut into groups: a common end near the middle is found by bisection, then both
halves are cut in the same way; stretches without a common end become groups.
No token of either reaches from a visible character into the blank after it, so
each such stretch is aligned once however often it occurs.

Two tokens are linked where their bytes overlap.  How often an id of A is linked
with an id of B in all texts tells which ids stand for each other; from those
counts every text gets its own figures.

* null and empty texts, and texts that the tokens of A or B do not give back
  byte by byte, have no tokens: all numbers are 0 and ``groups`` is empty;
* special tokens written out in a text are plain text;
* repeated rows count as often as they occur;
* existing columns named like a new one are replaced, all others are kept.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from .bpe import byte_symbols, joined
from .storage import stored
from .words import list_array, text_runs

#: Aligned stretches that a worker keeps for later texts, about 500 bytes each.
KNOWN_STRETCHES = 200_000
#: Links of the stretches that a worker keeps, which bounds the memory that long ones take.
KNOWN_LINKS = 5_000_000
#: A stretch ends before a blank that follows a visible character, unless only white space is left.
STRETCH_END = re.compile(r"(?<=\S) (?=\s*\S)")
#: White space beside a blank, or at an end of the text.
UNEVEN = re.compile(r" \s|\s |^\s|\s$")

NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
#: For one run of texts, ``pairs`` (in its first row) holds the distinct pairs of linked ids; ``picks`` are places in it.
LINKS = "struct<run: bigint, pairs: array<bigint>, totals: array<bigint>, picks: array<int>, times: array<int>>"
ALIGNED = f"struct<{', '.join(f'{n}: bigint' for n in NUMBERS)}, groups: string, links: {LINKS}>"


def cut_at_common_ends(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups of tokens, as ranges of A's and of B's, from the byte offsets at which the tokens end."""
    groups, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        middle = (a0 + a1) // 2 - 1
        for step in range(1, a1 - a0) if b1 - b0 > 1 else ():
            place = middle + (-(step // 2) if step & 1 else step // 2)
            at = bisect_left(b, a[place], b0, b1 - 1)
            if b[at] == a[place]:
                waiting += (place + 1, a1, at + 1, b1), (a0, place + 1, b0, at + 1)
                break
        else:
            groups.append((a0, a1, b0, b1))
    return groups


@lru_cache(maxsize=None)
def group_ends(a: bytes, b: bytes) -> tuple[bytes, bytes]:
    """For each of A's tokens and of B's, whether a group ends with it, from the tokens' sizes as 32-bit numbers."""
    ends = [list(accumulate(memoryview(sizes).cast("i"))) for sizes in (a, b)]
    last = bytearray(len(ends[0])), bytearray(len(ends[1]))
    for _, j, _, m in cut_at_common_ends(*ends) if a else ():
        last[0][j - 1] = last[1][m - 1] = 1
    return bytes(last[0]), bytes(last[1])


def overlapping(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of A and of B that share a byte, from the offsets at which they end."""
    # What two tokens share is one piece of text, and it ends where either of them does.
    ends = np.sort(np.concatenate([a, b]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(a, ends), np.searchsorted(b, ends)


def flattened(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The members of all lists in a row, and the length of each list."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int64, lengths.sum()), lengths


class Aligner:
    """Both tokenizers, and the stretches aligned so far."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # A task has one core, where the library's own threads only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        back = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
        names = {i: name for name, i in self.a.get_vocab().items()}
        self.a_bytes = [b"".join(back.get(c, c.encode()) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, names)), np.int32) for names in (self.a_bytes, self.b_bytes))
        # Each id in decimals, followed by what may come after it in a list of groups.
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in (",", "|", ";", "")])
        self.forget()

    def given_back(self, stretches: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether the tokens of both, joined, are the bytes of the stretches."""
        whole = "".join([" " + s for s in stretches]).encode()
        return all(b"".join(map(names.__getitem__, chain.from_iterable(ids))) == whole for names, ids in ((self.a_bytes, a), (self.b_bytes, b)))

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.groups = pa.array([], pa.string())
        group_ends.cache_clear()
        self.numbers, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def learn(self, stretches: list[str]) -> None:
        """Align stretches given without their first blank; those not given back by their tokens get none."""
        a_ids = [t.ids for t in self.a.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False)]
        b_ids = self.b.encode(stretches, num_threads=1)
        if not self.given_back(stretches, a_ids, b_ids):
            for k, stretch in enumerate(stretches):
                if not self.given_back([stretch], a_ids[k : k + 1], b_ids[k : k + 1]):
                    a_ids[k], b_ids[k] = [], []
        (a, n_a), (b, n_b) = flattened(a_ids), flattened(b_ids)
        a_last, b_last = self.cut(a, n_a, b, n_b)
        stretch_of = np.repeat(np.arange(len(stretches)), n_a)
        i, j = overlapping(np.cumsum(self.a_sizes[a], dtype=np.int64), np.cumsum(self.b_sizes[b], dtype=np.int64))
        n_groups, n_links = (np.bincount(stretch_of[places], minlength=len(stretches)) for places in (np.flatnonzero(a_last), i))
        self.numbers = np.concatenate([self.numbers, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.pairs = np.concatenate([self.pairs, b[j] << 32 | a[i]])
        self.groups = pa.concat_arrays([self.groups, self.listed(a, a_last, n_a, b, b_last, n_b)])

    def cut(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether a group ends with each token.  Only the tokens' sizes matter, and many stretches share those."""
        sizes = self.a_sizes[a].tobytes(), self.b_sizes[b].tobytes()
        a_stops, b_stops = ((4 * np.cumsum(n)).tolist() for n in (n_a, n_b))
        found = [group_ends(sizes[0][i:j], sizes[1][k:m]) for i, j, k, m in zip([0, *a_stops], a_stops, [0, *b_stops], b_stops)]
        a_last, b_last = (np.frombuffer(b"".join([last[side] for last in found]), np.uint8).astype(np.int64) for side in (0, 1))
        return a_last, b_last

    def listed(self, a: np.ndarray, a_last: np.ndarray, n_a: np.ndarray, b: np.ndarray, b_last: np.ndarray, n_b: np.ndarray) -> pa.Array:
        """The groups of each stretch in writing."""
        marks = 2 * b_last
        marks[np.cumsum(n_b)[n_b > 0] - 1] = 3
        # A group's tokens of A come after all earlier groups, those of B after A's of the same group.
        a_stops, b_stops = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.concatenate([[0], b_stops])[np.cumsum(a_last) - a_last]] = 4 * a + a_last
        written[np.arange(len(b)) + a_stops[np.cumsum(b_last) - b_last]] = 4 * b + marks
        return pc.binary_join(list_array(self.written.take(pa.array(written)), n_a + n_b, pa.string()), "")

    def align(self, texts: list[str | None], run: int) -> pa.Array:
        """One row a text, as ``ALIGNED``."""
        if len(self.known) > KNOWN_STRETCHES or len(self.pairs) > KNOWN_LINKS:
            self.forget()
        known = len(self.known)
        rows = [list(map(self.known.__getitem__, STRETCH_END.split(t) if UNEVEN.search(t) else t.split(" "))) if t else [] for t in texts]
        self.learn(list(islice(self.known, known, None)))
        flat, lengths = flattened(rows)
        text_of = np.repeat(np.arange(len(rows)), lengths)
        whole = np.bincount(text_of[self.numbers[flat, 0] == 0], minlength=len(rows)) == 0
        flat, text_of, lengths = flat[whole[text_of]], text_of[whole[text_of]], np.where(whole, lengths, 0)
        sums = [np.bincount(text_of, self.numbers[flat, k], len(rows)).astype(np.int64) for k in range(4)]
        groups = pc.binary_join(list_array(self.groups.take(pa.array(flat)), lengths, pa.string()), ";")

        pairs, sizes = joined(self.pairs, self.numbers[:, 3], flat, lengths)
        distinct, place, totals = np.unique(pairs, return_inverse=True, return_counts=True)
        picked, times = np.unique(np.repeat(np.arange(len(rows)), sizes) * max(len(distinct), 1) + place, return_counts=True)
        picks = np.bincount(picked // max(len(distinct), 1), minlength=len(rows))
        first = np.where(np.arange(len(rows)) == 0, len(distinct), 0)
        links = pa.StructArray.from_arrays([
            pa.array(np.full(len(rows), run)), list_array(distinct, first, pa.int64()), list_array(totals, first, pa.int64()),
            list_array((picked % max(len(distinct), 1)).astype(np.int32), picks, pa.int32()), list_array(times.astype(np.int32), picks, pa.int32()),
        ], ["run", "pairs", "totals", "picks", "times"])
        return pa.StructArray.from_arrays([*map(pa.array, sums), groups, links], [*NUMBERS, "groups", "links"])


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align(df: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """Add the tokens' groups and numbers to each text.

    ``definition`` and ``model`` are the contents of A's JSON file and B's model
    file.  ``n_a`` and ``n_b`` count tokens, ``n_links`` overlapping pairs;
    ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``.  ``links`` is what
    ``with_link_counts`` needs.
    """

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = count(TaskContext.get().partitionId() << 32)
        for column in batches:
            for texts in text_runs(column, 1 << 21):
                yield aligner(definition, model).align(texts, next(run))

    new = [*NUMBERS, "groups", "links"]
    both = df.drop(*new).withColumn("__aligned", aligned(F.col(text)))
    return both.select(*df.drop(*new).columns, "__aligned.*")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by figures that depend on all texts of ``aligned``.

    The count of a pair of ids is the number of links between them in all texts.
    ``count_sum`` adds up the counts over a text's links; ``n_best`` is the number
    of links whose count no other pair with the same id of B exceeds.

    Counts are looked up once for each run of texts, not for each text, so what
    is shuffled grows with the runs' distinct pairs.
    """
    aligned = stored(aligned, "alignments", free_shuffles=True)
    zipped = F.arrays_zip("links.pairs", "links.totals")
    pairs = aligned.select(F.col("links.run").alias("run"), F.posexplode(zipped).alias("place", "pair")).select("run", "place", "pair.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("totals").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    found = pairs.join(counts.withColumn("best", F.col("n") == highest), F.col("pairs") == F.col("pair")).select("run", "place", "n", "best")
    kept = aligned.select(*aligned.drop("links").columns, F.col("links.run").alias("__run"), F.col("links.picks").alias("__picks"), F.col("links.times").alias("__times"))
    schema = StructType(aligned.drop("links", "n_best", "count_sum").schema.fields).add("n_best", LongType()).add("count_sum", LongType())

    def summed(texts: pa.Table, known: pa.Table) -> pa.Table:
        place = known["place"].to_numpy()
        values = np.zeros((2, len(place)), np.int64)
        values[0, place], values[1, place] = known["best"].to_numpy(), known["n"].to_numpy()
        picks, times = (texts[c].combine_chunks() for c in ("__picks", "__times"))
        weighted = values[:, picks.flatten().to_numpy()] * times.flatten().to_numpy()
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(weighted, axis=1)], axis=1)
        ends = np.concatenate([[0], np.cumsum(picks.value_lengths().to_numpy())])
        best, total = np.diff(sums[:, ends], axis=1)
        rest = texts.select([f.name for f in schema.fields[:-2]])
        return rest.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))

    return kept.groupBy("__run").cogroup(found.groupBy("run")).applyInArrow(summed, schema)
