"""Approximate nearest neighbours by a neighbour graph and greedy search in it.

NN-descent starts from a rough graph and improves it by a simple rule: two
neighbours of one node are likely neighbours of each other.  Each round joins
every node with its nearest neighbours, and with the nodes that have it as
theirs, compares these among themselves, and keeps each node's ``DEGREE`` best.
The rough start comes from sorting the vectors by random projections, several
times, and comparing them in runs of ``RUN``; runs have one size however the
vectors are spread.

A query walks the graph: it holds the ``BEAM`` nearest nodes seen, looks up the
neighbours of those not yet visited, and ends when all were.  All queries walk
together, one join a step.

Distances are Euclidean.  The graph compares vectors rounded to bytes, each in a
scale of its own, the search the original ones in double precision.  Equal vectors
are one node.
Vectors that are null, zero, empty or hold null or non-finite numbers take no
part, nor do those of another length than most, and rows without an id; repeated
ids count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

DEGREE = 24
RUN = 1000
SORTS = 8
#: Rounds end when no more than this share of the nodes got other neighbours.
SETTLED = 0.2
BEAM = 64
#: Better neighbours that one comparison of neighbours can propose to a node.
PROPOSALS = 6
NEAR = "array<struct<d: float, id: long>>"


def valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def nearest_first(lists: Column, size: int) -> Column:
    """The ``size`` best of several lists of neighbours, each once."""
    return F.slice(F.sort_array(F.array_distinct(F.flatten(lists))), 1, size)


def as_bytes(vectors: np.ndarray, usual: float) -> list[bytes]:
    """Each vector's own scale, in units of the ``usual`` one, and its numbers as bytes in that scale."""
    most = np.abs(vectors).max(axis=1, keepdims=True)
    scales = (most / usual / 127).clip(1e-15, 1e15).astype(np.float32)
    return [s.tobytes() + v.tobytes() for s, v in zip(scales, np.round(vectors / most * 127).astype(np.int8))]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _lists(ids: np.ndarray, rows: np.ndarray, near: np.ndarray, squares: np.ndarray) -> pa.RecordBatch:
    """Lists of neighbours: ``near`` holds, row by row, their places among ``ids``; infinite squares are left out."""
    held = np.isfinite(squares)
    bounds = np.concatenate([[0], np.cumsum(held.sum(1))]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(squares[held].astype(np.float32)), pa.array(ids[near[held]])], ["d", "id"])
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.ListArray.from_arrays(pa.array(bounds), pairs)], ["id", "near"])


def _best(squares: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    size = min(size, squares.shape[1])
    near = np.argpartition(squares, size - 1, axis=1)[:, :size]
    return near, np.take_along_axis(squares, near, 1)


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch.column("sort").to_numpy())) + 1
        runs = [run for rows in np.split(np.arange(batch.num_rows), cuts) for run in np.array_split(rows, max(1, round(len(rows) / RUN)))]
        for rows in runs:
            if len(rows) > 1:
                part = batch.slice(rows[0], len(rows))
                ids, vectors = part.column("id").to_numpy(), _matrix(part.column("bytes"))
                squares = _squares(vectors, vectors)
                np.fill_diagonal(squares, np.inf)
                yield _lists(ids, np.arange(len(ids)), *_best(squares, DEGREE))


def _matrix(column: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1)
    return rows[:, 4:] * rows[:, :4].copy().view(np.float32)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members in batch.column("members"):
            rows = members.values
            ids, worst, vectors = rows.field("id").to_numpy(), rows.field("worst").to_numpy(), _matrix(rows.field("bytes"))
            squares = _squares(vectors, vectors)
            squares[(squares >= worst[:, None]) | (ids[:, None] == ids)] = np.inf
            near, squares = _best(squares, PROPOSALS)
            better = np.flatnonzero(np.isfinite(squares).any(1))
            if len(better):
                yield _lists(ids, better, near[better], squares[better])


def build_graph(nodes: DataFrame) -> DataFrame:
    """Columns ``id, near``: the nearest neighbours found of each of the distinct vectors ``id, vector``."""
    largest = F.array_max(F.transform("vector", F.abs))
    total, width, usual = nodes.agg(F.count("*"), F.max(F.size("vector")), F.percentile_approx(largest, 0.5)).first()
    planes = np.random.default_rng(0).normal(size=(SORTS, max(1, (total // RUN).bit_length()) + 1, width or 1))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for each sort: on which sides of random planes it lies, then how far along another."""
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            packed = pa.array(as_bytes(vectors, usual), pa.binary())
            for sort, normals in enumerate(planes):
                sides = vectors @ normals.T
                side = (sides[:, 1:] > 0) @ (1 << np.arange(sides.shape[1] - 1))
                yield pa.RecordBatch.from_arrays([batch.column("id"), packed, pa.array(np.full(len(side), sort)), pa.array(side.astype(np.int64)), pa.array(sides[:, 0])], ["id", "bytes", "sort", "side", "along"])

    keyed = stored(nodes.select("id", "vector").mapInArrow(projected, "id long, bytes binary, sort long, side long, along double"), "projections")
    keys = ["sort", "side", "along", "id"]
    tasks = max(1, total * SORTS // (10 * RUN))
    started = keyed.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).select("id", "bytes", "sort").mapInArrow(_compare_runs, f"id long, near {NEAR}")
    graph = stored(started.groupBy("id").agg(nearest_first(F.collect_list("near"), DEGREE).alias("near")), "graph")
    packed = keyed.filter("sort = 0").select("id", "bytes")

    changed = total if total > RUN else 0
    while changed > SETTLED * total:
        worst = F.when(F.size("near") < DEGREE, float("inf")).otherwise(F.element_at("near", -1)["d"]).cast("float")
        members = packed.join(graph.select("id", worst.alias("worst")), "id")
        links = graph.select(F.col("id").alias("a"), F.inline("near")).withColumnRenamed("id", "b")
        back = links.withColumn("place", F.row_number().over(Window.partitionBy("b").orderBy("d", "a"))).filter(F.col("place") <= DEGREE)
        around = links.select(F.col("a").alias("hub"), F.col("b").alias("id")).union(back.select("b", "a")).distinct()
        met = around.join(members, "id").groupBy("hub").agg(F.collect_list(F.struct("id", "worst", "bytes")).alias("members"))
        proposed = met.select("members").mapInArrow(_compare_neighbours, f"id long, near {NEAR}")
        old = graph.select("id", F.col("near.id").alias("old"))
        graph = stored(graph.union(proposed).groupBy("id").agg(nearest_first(F.collect_list("near"), DEGREE).alias("near")), "graph")
        changed = graph.join(old, "id").filter(F.col("near.id") != F.col("old")).count()
    return graph


def nearest(df: DataFrame, queries: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that ``queries`` picks its ``k`` nearest other rows: ``query_id, rank, id, score``."""
    picked = df.select(F.col(id).cast("long").alias("own"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    able = picked.filter(F.col("own").isNotNull() & valid(F.col("vector")))
    length = able.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = able.filter(F.size("vector") == F.lit(length)).dropDuplicates(["own"])
    # Of equal vectors no more than k + 1 can be among anyone's k nearest; the first stands for all in the graph.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("own"))
    alike = stored(rows.withColumn("place", place).filter(F.col("place") <= k + 1), "vectors")
    nodes = alike.filter("place = 1").select(F.col("own").alias("id"), "vector")
    graph = build_graph(nodes)

    asking = rows.filter("asks").select("own", "vector").join(nodes.select(F.col("id").alias("start"), "vector"), "vector")
    seen = F.array(F.struct(F.lit(0.0).alias("d"), F.col("start").alias("id"), F.lit(False).alias("visited")))
    walks = stored(asking.select("own", "vector", seen.alias("beam")), "walks")
    steps = graph.select("id", F.col("near.id").alias("next"))
    while True:
        visits = walks.select("own", F.explode(F.filter("beam", lambda b: ~b["visited"])["id"]).alias("id"))
        if visits.isEmpty():
            break
        reached = visits.join(steps, "id").select("own", F.explode("next").alias("id")).distinct()
        found = reached.join(nodes, "id").join(walks.select("own", F.col("vector").alias("asked")), "own")
        found = found.select("own", F.struct(distance(F.col("asked"), F.col("vector")).alias("d"), "id", F.lit(False).alias("visited")).alias("f"))
        fresh = found.groupBy("own").agg(F.slice(F.sort_array(F.collect_list("f")), 1, 2 * BEAM).alias("fresh"))
        old = F.transform("beam", lambda b: F.struct(b["d"].alias("d"), b["id"].alias("id"), F.lit(True).alias("visited")))
        new = F.filter(F.coalesce("fresh", F.array().cast("array<struct<d: double, id: long, visited: boolean>>")), lambda f: ~F.array_contains(F.col("beam.id"), f["id"]))
        walks = stored(walks.join(fresh, "own", "left").select("own", "vector", F.slice(F.sort_array(F.concat(old, new)), 1, BEAM).alias("beam")), "walks")

    ends = walks.select("own", F.inline("beam")).join(alike.select("own", "vector").withColumnRenamed("own", "other").join(nodes, "vector").select("id", "other"), "id")
    rank = F.row_number().over(Window.partitionBy("own").orderBy("d", "other"))
    return ends.filter("own <> other").withColumn("rank", rank).filter(F.col("rank") <= k).select(F.col("own").alias("query_id"), "rank", F.col("other").alias("id"), F.col("d").alias("score"))
