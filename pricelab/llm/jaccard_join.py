"""Groups of documents whose word shingles overlap, found without comparing all pairs.

Two documents link when their sets of ``width``-word shingles have a Jaccard
similarity of at least ``percent``; the result names each document's connected
group.  No link between different groups is lost.

* Documents with equal sets are one set from the start.
* Each set's shingles stand in one order for all: rare ones first.  Linked sets
  share a shingle among the first few, so an index list is kept for those only.
  A list is ordered by position; where two sets' first common shingle stands
  tells how many shingles they differ in at least, so runs of the list that lie
  too far apart are skipped without a look at the sets.
* The answers of a set are derived from those of a highly similar one.  First,
  each set is compared with one leader: of the heads of its lists, the one whose
  sketch is least different.  A set that links to its leader takes over the
  leader's group, and with it all links inside the group.  Then only pairs that
  stand in one list but in different groups are compared, one for two groups at
  first, as a single link makes them one.

Texts shorter than ``width`` words make one shingle of all their words.  Null,
empty and blank texts have no shingles and link with nothing.  Rows without an
id get no group.  Repeated ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .words import WordHashes, shingles, text_runs, words_of

#: Shingles that are known to be frequent, 8 bytes each in every task; the others count as rare.
#: Any choice gives the same groups, a better one shorter lists.
FREQUENT = 1 << 18
#: A shingle is frequent once it stands in so many documents of one batch.
OFTEN = 6
#: Bits of the sketch of a set; sets of over twice as many shingles have longer ones, by powers of two.
SKETCH = 1024


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, as sorted hashes."""
    hashes = WordHashes()
    for text in texts:
        yield np.unique(shingles(hashes.of(words_of(text)), width))


def difference(percent: int, sizes: np.ndarray) -> np.ndarray:
    """How many shingles two linked sets, of ``sizes`` together, can have that the other lacks."""
    return (100 - percent) * sizes // (100 + percent)


def frequent_shingles(df: DataFrame, width: int) -> np.ndarray:
    """Shingles that many documents share, the most frequent last."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts, width)]), return_counts=True)
                many = counts >= OFTEN
                yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(counts[many].astype(np.int64))], ["shingle", "n"])

    counted = df.select("text").mapInArrow(often, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def _positions(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each text its set's key, size and sketch, and the shingles that come first in the common order.

    A bit of the sketch tells whether an odd number of the shingles falls on it,
    so a shingle that only one of two sets has changes one bit at most.
    """
    order = np.argsort(frequent)
    ranked = frequent[order]
    for batch in batches:
        row = 0
        for texts in text_runs(batch.column(1)):
            keys, sizes, sketches, firsts = [], [], [], []
            for members in shingle_sets(texts, width):
                keys.append(int.from_bytes(xxhash.xxh3_64_digest(members.tobytes()), "little", signed=True))
                sizes.append(len(members))
                size = max(SKETCH, 1 << (len(members) // 2).bit_length())
                odd = np.bincount((members % np.uint64(size)).astype(np.int64), minlength=size) & 1
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
                if len(ranked):
                    at = np.minimum(np.searchsorted(ranked, members), len(ranked) - 1)
                    members = members[np.argsort(np.where(ranked[at] == members, order[at], -1), kind="stable")]
                firsts.append(members[: len(members) - -(-percent * len(members) // 100) + 1].view(np.int64))
            ids = batch.column(0).slice(row, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), *(pa.array(x, pa.list_(pa.int64())) for x in (sketches, firsts))], ["id", "key", "n", "sketch", "firsts"])
            row += len(texts)


def _cross_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of one list that are in different groups and may link; lists come whole, each by rising position."""
    held = [np.zeros(0, np.int64)] * 5
    for batch in chain(batches, [None]):
        rows = [held] if batch is None else [held, [c.to_numpy() for c in batch.columns]]
        columns = [np.concatenate(parts) for parts in zip(*rows)]
        # The last list may go on in the next batch.
        end = len(columns[0]) if batch is None else np.searchsorted(columns[0], columns[0][-1:]).sum()
        held = [c[end:] for c in columns]
        shingle, at, n, group, ids = (c[:end].astype(np.int64) for c in columns)
        found = [np.zeros((0, 2), np.int64)]
        furthest = difference(percent, n + n * 100 // percent) - at
        here, ahead = np.arange(end), 0
        while len(here):
            # Later positions differ more: behind the last that can still match, the list is skipped.
            ahead += 1
            here = here[here + ahead < end]
            other = here + ahead
            near = (shingle[here] == shingle[other]) & (at[other] <= furthest[here])
            here, other = here[near], other[near]
            pairs = (group[here] != group[other]) & may_link(at[here], n[here], at[other], n[other], percent)
            found.append(np.sort(np.stack([ids[here[pairs]], ids[other[pairs]]], 1), 1))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def may_link(at, n, other_at, other_n, percent: int):
    """Whether sets of sizes ``n`` can link if the shingles at these positions are the first they share."""
    before, behind = at + other_at, (n - at) - (other_n - other_at)
    most = (100 - percent) * (n + other_n)
    return ((before + behind) * (100 + percent) <= most) & ((before - behind) * (100 + percent) <= most)


def alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add how many bits the sketches of ``a`` and ``b`` differ in; leave out pairs that differ in more than linked sets can."""
    a, b = (sets.select(F.col("id").alias(c), F.struct("n", "sketch").alias(f"{c}_set")) for c in ("a", "b"))
    sketches = (_folded(F.col(f"{x}_set.sketch"), F.col(f"{y}_set.sketch")) for x, y in ("ab", "ba"))
    apart = F.aggregate(F.zip_with(*sketches, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    within = F.col("apart") * (100 + percent) <= (F.col("a_set.n") + F.col("b_set.n")) * (100 - percent)
    return pairs.join(a, "a").join(b, "b").withColumn("apart", apart).filter(within).select("a", "b", "apart")


def _folded(sketch: Column, other: Column) -> Column:
    """A sketch in half its length if the other is shorter; sets that may link are within one power of two."""
    half = (F.size(sketch) / 2).cast("int")
    both = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > F.size(other), both).otherwise(sketch)


def linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar enough, counted exactly."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        hashes, sets = WordHashes(), {}

        def members(text: str) -> np.ndarray:
            if text not in sets:
                sets[text] = np.unique(shingles(hashes.of(words_of(text)), width))
            return sets[text]

        out = []
        for a, b in zip(left, right):
            x, y = members(a.as_py()), members(b.as_py())
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
            if len(sets) > 200:
                sets.clear()
        return pa.array(out, pa.bool_())

    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = stored(texts.join(asked, "id", "left_semi"), "texts")
    a, b = (needed.select(F.col("id").alias(c), F.col("text").alias(f"{c}_text")) for c in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").filter(similar("a_text", "b_text")).select("a", "b")


def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Columns ``id, n_shingles, component_id``: the smallest id that each document is linked with, directly or not."""
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    frequent = frequent_shingles(texts, width)
    sets = stored(texts.mapInArrow(lambda b: _positions(b, width, percent, frequent), "id long, key long, n int, sketch array<long>, firsts array<long>"), "sets")

    members = sets.select("id", "n", F.when(F.col("n") > 0, F.col("key")).otherwise(F.col("id")).alias("key"))
    first = members.groupBy("key", "n").agg(F.min("id").alias("first"))
    distinct = sets.join(first.select(F.col("first").alias("id"), "n"), ["id", "n"], "left_semi").filter("n > 0")
    postings = distinct.select("id", "n", F.posexplode("firsts").alias("at", "shingle"))

    by_position = Window.partitionBy("shingle").orderBy("at", "n", "id")
    headed = postings.withColumn("head", F.first(F.struct("id", "n", "at")).over(by_position))
    lists = stored(headed.filter("head.id <> id"), "lists")

    entries = lists.select("shingle", "id", "n", "at").union(lists.select("shingle", "head.id", "head.n", "head.at").distinct())
    texts = stored(texts.join(entries.select("id").distinct(), "id", "left_semi"), "texts")

    fit = may_link(F.col("at"), F.col("n"), F.col("head.at"), F.col("head.n"), percent)
    heads = lists.filter(fit).select(F.col("id").alias("a"), F.col("head.id").alias("b")).distinct()
    leaders = alike(heads, distinct, percent).groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    links = stored(linked(leaders, texts, width, percent), "links")
    groups = components(links)

    grouped = entries.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("shingle")
    split = grouped.join(mixed, "shingle", "left_semi").select("shingle", "at", "n", "component", "id")
    by_list = split.repartition("shingle").sortWithinPartitions("shingle", "at", "id")
    pairs = by_list.mapInArrow(lambda b: _cross_pairs(b, percent), "a long, b long").distinct()
    pairs = stored(alike(pairs, distinct, percent), "pairs")
    texts = stored(texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"), "texts")

    # One link joins two groups: compare their likeliest pairs first, more each time, until no pair is left.
    taken = 1
    while not pairs.isEmpty():
        a, b = (groups.select(F.col("id").alias(c), F.col("component").alias(f"{c}_group")) for c in ("a", "b"))
        apart = pairs.join(a, "a", "left").join(b, "b", "left").withColumns({f"{c}_group": F.coalesce(f"{c}_group", c) for c in ("a", "b")})
        between = Window.partitionBy(F.least("a_group", "b_group"), F.greatest("a_group", "b_group")).orderBy("apart", "a", "b")
        ranked = stored(apart.filter("a_group <> b_group").select("a", "b", "apart", F.row_number().over(between).alias("place")), "ranked")
        links = stored(links.union(linked(ranked.filter(F.col("place") <= taken).select("a", "b"), texts, width, percent)), "links")
        pairs = ranked.filter(F.col("place") > taken).select("a", "b", "apart")
        groups = components(links)
        taken *= 16

    named = first.join(groups, first["first"] == groups["id"], "left").select("key", "n", F.coalesce("component", "first").alias("component_id"))
    return members.join(named, ["key", "n"]).select("id", F.col("n").cast("long").alias("n_shingles"), "component_id")
