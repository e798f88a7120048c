"""Giving every observation from before runs existed a run, so that reports per run cover it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import parse_legacy_timestamp
from ..operators import prices as px
from .load import upgrade_legacy_prices

CARRIED = ("categories", "products", "product_categories")


def find_loads(times: DataFrame, gap_minutes: int, first_id: int) -> DataFrame:
    """``slot, run_id, started``: the loads that observation times form, numbered in time order from ``first_id``.

    A load ends where the next time is more than the gap later.  Times are first
    reduced to slots as long as the gap: those within one always belong together.
    So the only ordering over all loads sees one row per slot, which the length of
    the history bounds (some 9,000 a year for an hour's gap), not its rows.
    """
    gap = gap_minutes * 60_000_000
    slots = times.groupBy(time_slot(gap_minutes).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    in_order = Window.orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause <= gap, 0).otherwise(1)
    numbered = slots.withColumn("begins", begins).withColumn("number", F.sum("begins").over(in_order))
    return numbered.select(
        "slot", (F.col("number") + F.lit(first_id - 1)).cast("bigint").alias("run_id"),
        F.min("first").over(Window.partitionBy("number")).alias("started"),
    )


def time_slot(gap_minutes: int):
    return F.floor(F.unix_micros("timestamp") / F.lit(gap_minutes * 60_000_000))


def migrate_old_history(
    tables: dict[str, DataFrame], folder: str, gap_minutes: int = 60
) -> DataFrame:
    """Write the stored tables anew to ``folder`` with every old observation under a run; returns the prices.

    Old are the rows of ``legacy_prices`` and the ``prices`` without a run.  One
    made at the time of a run joins it (the lowest id, if several); the others form
    loads, each a new run stamped with its earliest time, which all its rows take.
    Old rows without a readable time go as text to ``undated_prices``.

    ``folder`` must be new or empty.  It then holds a whole starting set of
    tables, with the change log of the longer history and nothing left in
    ``legacy_prices``: migrating it again gives the same tables.  The tables
    read are left as they are, so a migration that stopped is run again into
    another folder.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    runs, prices, legacy = tables["runs"], tables["prices"], tables["legacy_prices"]
    spark = prices.sparkSession

    def kept(name: str, rows: DataFrame) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        rows.write.mode("errorifexists").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    old_columns = [c for c in px.PRICE_COLUMNS if c != "run_id"]

    def as_text(rows):
        return rows.select(*[F.col(c).cast("string").alias(c) for c in old_columns])

    unrun = prices.filter(F.col("run_id").isNull())
    undated = as_text(legacy.filter(parse_legacy_timestamp(F.col("timestamp")).isNull()))
    kept("undated_prices", undated.unionByName(as_text(unrun.filter(F.col("timestamp").isNull()))))

    old = unrun.select(*old_columns).unionByName(upgrade_legacy_prices(legacy).select(*old_columns))
    old = old.filter(F.col("timestamp").isNotNull())
    by_time = runs.groupBy("timestamp").agg(F.min("id").alias("run_id"))
    top = runs.agg(F.max("id")).first()[0]
    loads = kept("loads", find_loads(old.join(by_time, "timestamp", "left_anti"), gap_minutes, int(top or 0) + 1))
    kept("runs", runs.select("id", "timestamp").unionByName(
        loads.select(F.col("run_id").alias("id"), F.col("started").alias("timestamp")).distinct()
    ))

    in_run = old.join(by_time, "timestamp").select(*px.PRICE_COLUMNS)
    in_load = (
        old.join(by_time, "timestamp", "left_anti").withColumn("slot", time_slot(gap_minutes)).join(loads, "slot")
        .withColumn("timestamp", F.col("started")).select(*px.PRICE_COLUMNS)
    )
    had_run = prices.filter(F.col("run_id").isNotNull()).select(*px.PRICE_COLUMNS)
    migrated = kept("prices", had_run.unionByName(in_run).unionByName(in_load))
    kept("price_changes", px.backfill_price_changes(migrated))
    for name in CARRIED:
        kept(name, tables[name])
    kept("legacy_prices", legacy.limit(0))
    return migrated
