"""Batch-versioned, append-only tables written from ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same rows.  Each run of a batch handler is an attempt: it
writes its outputs under ``<table>/batch=N/attempt=A`` (always a new folder)
and finishes by writing a done marker ``_done/batch=N/attempt=A``.  Readers
use, per batch, the attempt marked done last, and "the state before batch N"
is the newest done version older than N, so a half-written attempt is never
read and nothing is ever deleted or overwritten.

State that holds one row per key is kept in hash buckets.  A batch writes anew
only the buckets that its keys fall into, and with them a small table of where
each bucket's newest rows are, so a small batch over a large state reads and
writes little.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..files import children, exists
from ..plans.warehouse import new_attempt
from ..schemas import KEY, struct_type

PLACES_SCHEMA = "buckets int, bucket int, batch bigint, attempt string"


@dataclass
class BatchLog:
    """The tables under ``root``; ``buckets`` counts only until a keyed table has its first batch."""

    spark: SparkSession
    root: str
    buckets: int = 32

    def _path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/batch={int(batch_id)}/attempt={attempt}"

    def begin(self) -> str:
        """A new attempt id for one run of a batch handler."""
        return new_attempt()

    def done(self) -> dict[int, str]:
        """Per finished batch, its attempt marked done last."""
        base = f"{self.root.rstrip('/')}/_done"
        out = {}
        for b in children(self.spark, base, "batch="):
            if b.isdigit():
                attempts = sorted(children(self.spark, f"{base}/batch={b}", "attempt="))
                if attempts:
                    out[int(b)] = attempts[-1]
        return out

    def mark_done(self, batch_id: int, attempt: str) -> None:
        self.spark.range(1).write.mode("errorifexists").parquet(
            f"{self.root.rstrip('/')}/_done/batch={int(batch_id)}/attempt={attempt}"
        )

    def write(self, table: str, batch_id: int, attempt: str, rows: DataFrame) -> DataFrame:
        path = self._path(table, batch_id, attempt)
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _done_paths(self, table: str, before: int | None = None, after: int | None = None) -> list[tuple[int, str]]:
        out = []
        for b, attempt in sorted(self.done().items()):
            if (before is None or b < before) and (after is None or b > after):
                path = self._path(table, b, attempt)
                if exists(self.spark, path):
                    out.append((b, path))
        return out

    def version_before(self, table: str, batch_id: int, schema) -> DataFrame:
        """The newest done version of a whole-table state older than ``batch_id`` (empty if none)."""
        paths = self._done_paths(table, before=batch_id)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(paths[-1][1])

    def _places(self, table: str, before: int) -> tuple[int, dict[int, tuple[int, str]]]:
        """How many buckets a keyed table has, and the batch and attempt that wrote each one last."""
        rows = self.version_before(f"{table}_buckets", before, struct_type(PLACES_SCHEMA)).collect()
        count = rows[0]["buckets"] if rows else self.buckets
        return count, {r["bucket"]: (r["batch"], r["attempt"]) for r in rows}

    def touched_buckets(self, table: str, batch_id: int, rows: DataFrame) -> list[int]:
        """The buckets of a keyed table that the keys of ``rows`` fall into."""
        count, _ = self._places(table, batch_id)
        return sorted(r[0] for r in rows.select(_bucket(count)).distinct().collect())

    def keyed(self, table: str, schema, before: int = 2**62, buckets: list[int] | None = None) -> DataFrame:
        """A keyed table as it stood before a batch, whole or only the given buckets."""
        _, places = self._places(table, before)
        paths = [
            f"{self._path(table, *place)}/bucket={b}"
            for b, place in sorted(places.items()) if buckets is None or b in buckets
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_keyed(self, table: str, batch_id: int, attempt: str, rows: DataFrame, buckets: list[int]) -> None:
        """Replace ``buckets`` of a keyed table by ``rows``, which hold at least one row for each of them."""
        count, places = self._places(table, batch_id)
        placed = rows.withColumn("bucket", _bucket(count)).repartition("bucket")
        placed.write.mode("errorifexists").partitionBy("bucket").parquet(self._path(table, batch_id, attempt))
        places.update({b: (int(batch_id), attempt) for b in buckets})
        found = [(count, b, *place) for b, place in sorted(places.items())]
        index = self.spark.createDataFrame(found, struct_type(PLACES_SCHEMA)).coalesce(1)
        self.write(f"{table}_buckets", batch_id, attempt, index)

    def appended(self, table: str, schema, before: int | None = None, after: int | None = None) -> DataFrame:
        """The union of a per-batch append table over done batches, optionally in ``(after, before)``."""
        paths = [p for _, p in self._done_paths(table, before=before, after=after)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _bucket(count: int) -> Column:
    return F.pmod(F.hash(*KEY), F.lit(count))


def glob_of(path: str) -> str:
    """A glob that matches exactly ``path``: a file source needs a folder or a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
