"""Run-versioned, append-only table folders on top of a read-only starting set of tables.

Parquet has no transactions or ``MERGE``, and a job must not rewrite what it
reads.  Under the warehouse root every table is partitioned by ``run_id`` and
by ``attempt`` (a fresh id per load attempt):

* fact tables (``prices``, ``price_changes``) hold the rows *of* a run;
* versioned tables (``products``, ``categories``, ``product_categories``,
  ``latest_prices``, ``volatility_metrics``) hold the whole table *as of* a
  run;
* ``runs/run_id=N/attempt=A`` holds the run's row, the commit time and the names
  of the tables that the attempt wrote, and is written last: it is the commit.
  Readers use, per run and table, the attempt committed last, so a failed
  attempt is never read, a retry replaces what it wrote again, and a job that
  writes one table leaves the others as they are.  Nothing is ever deleted or
  overwritten.

Some jobs change many runs or tables that belong together.  They write first, then one row in
``commits``, which makes all of it visible at once: the runs whose prices were rebuilt, the parts
of the change log, and the published tables of the site.

The starting tables (the ``base`` folder, one ``<table>.parquet`` each) are
read in place, never copied.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..files import exists
from ..sources.tables import TABLE_SCHEMAS, conform, table_path

EXTRA_SCHEMAS = {"latest_prices": schemas.PRICES}


#: One row per commit of several runs or tables: the runs whose prices it rebuilt, the parts that
#: make up the change log and the search postings, and whether it published the site's tables.
COMMITS = "committed_at timestamp, runs array<bigint>, log array<string>, postings array<string>, site boolean, attempt string"


def _ddl(name: str) -> str:
    return EXTRA_SCHEMAS.get(name) or TABLE_SCHEMAS[name]


def new_attempt() -> str:
    """A fresh attempt id; ids sort by creation time and always read back as text."""
    return "a" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:8]


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    base: str | None = None

    # ------------------------------------------------------------ locations
    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def partition(self, table: str, run_id: int, attempt: str) -> str:
        return f"{self.path(table)}/run_id={int(run_id)}/attempt={attempt}"

    def _base(self, table: str) -> DataFrame | None:
        if not self.base:
            return None
        path = table_path(self.base, table)
        if not exists(self.spark, path):
            return None
        return conform(self.spark.read.parquet(path), _ddl(table))

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], schemas.struct_type(_ddl(table)))

    # ------------------------------------------------------------------ runs
    def _commits(self) -> DataFrame | None:
        if not exists(self.spark, self.path("runs")):
            return None
        return self.spark.read.schema(
            "timestamp timestamp, committed_at timestamp, tables array<string>, run_id bigint, attempt string"
        ).parquet(self.path("runs"))

    def committed_attempts(self, table: str) -> dict[int, str]:
        """Per run, the attempt committed last among those that wrote ``table`` (one small row per run)."""
        found = []
        commits = self._commits()
        if commits is not None:
            wrote = commits.filter(F.col("tables").isNull() | F.array_contains("tables", table))
            found.append(wrote.select("run_id", "committed_at", "attempt"))
        if table == "prices" and exists(self.spark, self.path("commits")):
            rebuilt = self.spark.read.schema(COMMITS).parquet(self.path("commits"))
            found.append(rebuilt.select(F.explode("runs").alias("run_id"), "committed_at", "attempt"))
        if not found:
            return {}
        newest = reduce(DataFrame.unionByName, found).groupBy("run_id").agg(F.max(F.struct("committed_at", "attempt")).alias("m"))
        return {int(r["run_id"]): r["m"]["attempt"] for r in newest.collect()}

    def commit(self, attempt: str, runs=None, log=None, postings=None, site: bool = False) -> None:
        """Make visible at once all that ``attempt`` wrote for several runs or tables."""
        columns = {"runs": "array<bigint>", "log": "array<string>", "postings": "array<string>"}
        given = [F.lit(v).cast(columns[k]).alias(k) for k, v in (("runs", runs), ("log", log), ("postings", postings))]
        row = self.spark.range(1).select(F.current_timestamp().alias("committed_at"), *given, F.lit(site).alias("site"))
        row.write.mode("errorifexists").parquet(f"{self.path('commits')}/attempt={attempt}")

    def last_commit(self, condition: str) -> Row | None:
        """The newest row of ``commits`` that meets ``condition``."""
        if not exists(self.spark, self.path("commits")):
            return None
        return self.spark.read.schema(COMMITS).parquet(self.path("commits")).filter(condition).orderBy(F.desc("committed_at"), F.desc("attempt")).first()

    def prices_changed_since(self, attempt: str) -> bool:
        """Whether prices of any run, or outside any run, were committed after ``attempt`` began."""
        marks = f"{self._unrun_path('prices')}/_commits"
        later = [a for a in self.committed_attempts("prices").values() if a > attempt]
        return bool(later) or exists(self.spark, marks) and not self.spark.read.parquet(marks).filter(F.col("attempt") > attempt).isEmpty()

    def committed_runs(self) -> DataFrame:
        """All runs: the starting ones and those committed under the root."""
        parts = []
        base = self._base("runs")
        if base is not None:
            parts.append(base)
        commits = self._commits()
        if commits is not None:
            latest = commits.groupBy("run_id").agg(F.max(F.struct("committed_at", "timestamp")).alias("m"))
            parts.append(latest.select(F.col("run_id").alias("id"), F.col("m.timestamp").alias("timestamp")))
        if not parts:
            return self._empty("runs")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(F.col("id").cast("bigint").alias("id"), "timestamp").dropDuplicates(["id"])

    def next_run_id(self, run_ts) -> int:
        """The id of the run stamped ``run_ts``: its committed id if it exists, else ``max(id) + 1``."""
        from ..functions.timefmt import ts_lit

        row = self.committed_runs().agg(
            F.max(F.when(F.col("timestamp") == ts_lit(run_ts), F.col("id"))).alias("same"),
            F.max("id").alias("top"),
        ).first()
        if row["same"] is not None:
            return int(row["same"])
        return int(row["top"] or 0) + 1

    def commit_run(self, run_id: int, run_ts, attempt: str, tables: list[str] | None = None) -> None:
        """Make ``attempt`` the visible state of run ``run_id``: of all tables, or of ``tables`` only."""
        from ..functions.timefmt import ts_lit

        row = self.spark.range(1).select(
            ts_lit(run_ts).alias("timestamp"), F.current_timestamp().alias("committed_at"),
            F.lit(tables).cast("array<string>").alias("tables"),
        )
        row.write.mode("errorifexists").parquet(self.partition("runs", run_id, attempt))

    # -------------------------------------------------------------- reading
    def last_version(self, table: str, before_run: int) -> tuple[int, str] | None:
        """Run and attempt of the newest committed version of ``table`` older than ``before_run``, if any."""
        for prior, attempt in sorted(self.committed_attempts(table).items(), reverse=True):
            if prior < before_run and exists(self.spark, self.partition(table, prior, attempt)):
                return prior, attempt
        return None

    def version_before(self, table: str, run_id: int) -> DataFrame | None:
        """The newest committed version of ``table`` older than ``run_id``, if any."""
        found = self.last_version(table, run_id)
        return conform(self.spark.read.parquet(self.partition(table, *found)), _ddl(table)) if found else None

    def open_version(self, table: str, run_id: int, attempt: str) -> DataFrame:
        """A versioned table as one attempt wrote it, committed or not."""
        return conform(self.spark.read.parquet(self.partition(table, run_id, attempt)), _ddl(table))

    def table_before(self, table: str, run_id: int) -> DataFrame:
        """A versioned table as of the last committed run before ``run_id`` (else the starting table)."""
        version = self.version_before(table, run_id)
        if version is not None:
            return version
        base = self._base(table)
        return base if base is not None else self._empty(table)

    def current(self, table: str) -> DataFrame:
        return self.table_before(table, 2**62)

    def facts(
        self, table: str, before_run: int | None = None, exclude_run: int | None = None,
        include: tuple[int, str] | None = None, rebuilt: dict[int, str] | None = None,
    ) -> DataFrame:
        """A fact table: starting rows, rows of committed attempts, and optionally those of open ones.

        ``include`` names one run's open attempt, ``rebuilt`` those of several runs.

        A run written under the root replaces its starting rows.

        Attempts are selected by a semi join on ``(run_id, attempt)`` with the
        (small) commit table, which Spark turns into partition pruning.
        """
        parts = []
        base = self._base(table)
        if base is not None:
            parts.append(base)
        if exists(self.spark, self.path(table)):
            visible = self.committed_attempts(table)
            if include is not None:
                visible[int(include[0])] = include[1]
            visible |= rebuilt or {}
            if visible:
                keys = self.spark.createDataFrame(
                    [(k, v) for k, v in visible.items()], "run_id bigint, attempt string"
                )
                rows = self.spark.read.parquet(self.path(table)).join(
                    F.broadcast(keys), on=["run_id", "attempt"], how="left_semi"
                )
                parts = [p.join(F.broadcast(keys.select("run_id")), "run_id", "left_anti").select(p.columns) for p in parts]
                parts.append(conform(rows, _ddl(table)))
        unrun = self.current_unrun(table)
        if unrun is not None:
            parts.append(unrun)
        out = parts[0] if parts else self._empty(table)
        for p in parts[1:]:
            out = out.unionByName(p)
        if before_run is not None:
            out = out.filter(F.col("run_id").isNull() | (F.col("run_id") < F.lit(before_run)))
        if exclude_run is not None:
            out = out.filter(F.col("run_id").isNull() | (F.col("run_id") != F.lit(exclude_run)))
        return out

    def run_rows(self, table: str, run_id: int, attempt: str) -> DataFrame:
        """The rows one attempt of a run wrote to a fact table, committed or not."""
        return conform(
            self.spark.read.parquet(self.partition(table, run_id, attempt))
            .withColumn("run_id", F.lit(run_id).cast("bigint")),
            _ddl(table),
        )

    def committed_run_rows(self, table: str, run_id: int) -> DataFrame:
        return self.run_rows(table, run_id, self.committed_attempts(table)[int(run_id)])

    # -------------------------------------------------------------- writing
    def write_run_facts(self, table: str, rows: DataFrame, run_id: int, attempt: str) -> None:
        """Write the rows of one attempt of a run to a fact table."""
        conform(rows, _ddl(table)).drop("run_id").write.mode("errorifexists").parquet(
            self.partition(table, run_id, attempt)
        )

    def write_rebuilt_runs(self, table: str, rows: DataFrame, attempt: str) -> None:
        """Write the rows of many runs to a fact table as one attempt."""
        conform(rows, _ddl(table)).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("run_id", "attempt").parquet(self.path(table))

    def write_part(self, table: str, rows: DataFrame, attempt: str) -> DataFrame:
        """Write one part of a table that ``commits`` puts together, and return it read back."""
        rows.write.mode("errorifexists").parquet(f"{self.path(table)}/attempt={attempt}")
        return self.parts(table, [attempt])

    def parts(self, table: str, attempts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path(table)}/attempt={a}" for a in attempts])

    def change_log(self) -> DataFrame | None:
        """The stored log of all price changes as committed last, if any job keeps one."""
        last = self.last_commit("log IS NOT NULL")
        return conform(self.parts("change_log", last["log"]), _ddl("price_changes")) if last else None

    def write_version(self, table: str, rows: DataFrame, run_id: int, attempt: str) -> DataFrame:
        """Write the whole table as of one attempt of a run and return it read back."""
        path = self.partition(table, run_id, attempt)
        conform(rows, _ddl(table)).write.mode("errorifexists").parquet(path)
        return conform(self.spark.read.parquet(path), _ddl(table))

    def write_staging(self, name: str, rows: DataFrame, run_id: int, attempt: str) -> DataFrame:
        """Keep an intermediate of one attempt as a table (cuts lineage, fixes its rows)."""
        path = self.partition(name, run_id, attempt)
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def staged(self, name: str, run_id: int, attempt: str) -> DataFrame | None:
        """An intermediate that one attempt kept, if it did."""
        path = self.partition(name, run_id, attempt)
        return self.spark.read.parquet(path) if exists(self.spark, path) else None

    # ------------------------------------------------- rows outside any run
    def _unrun_path(self, table: str) -> str:
        return f"{self.path(table)}_unrun"

    def current_unrun(self, table: str) -> DataFrame | None:
        """The rows of every source appended outside any run, each as appended last."""
        marks = f"{self._unrun_path(table)}/_commits"
        if not exists(self.spark, marks):
            return None
        commits = self.spark.read.schema("committed_at timestamp, attempt string, source string").parquet(marks)
        last = commits.groupBy("source").agg(F.max(F.struct("committed_at", "attempt")).alias("m")).collect()
        paths = [f"{self._unrun_path(table)}/attempt={row['m']['attempt']}" for row in last]
        return conform(self.spark.read.parquet(*paths), _ddl(table))

    def write_unrun_facts(self, table: str, rows: DataFrame, source: str) -> DataFrame:
        """Append rows that belong to no run (an old store's history) and return them.

        ``source`` names where they come from; appending it again replaces its rows.
        """
        attempt = new_attempt()
        path = f"{self._unrun_path(table)}/attempt={attempt}"
        conform(rows, _ddl(table)).write.mode("errorifexists").parquet(path)
        self.spark.range(1).select(
            F.current_timestamp().alias("committed_at"), F.lit(attempt).alias("attempt"), F.lit(source).alias("source")
        ).write.mode("append").parquet(f"{self._unrun_path(table)}/_commits")
        return conform(self.spark.read.parquet(path), _ddl(table))


def open_warehouse(spark: SparkSession, base: str | None, root: str | None = None) -> Warehouse:
    """A warehouse rooted at ``root`` (default: a fresh folder under the shared checkpoint folder)."""
    from ..session import scratch_folder

    return Warehouse(spark, root or scratch_folder(spark, "warehouse"), base)
