"""Old observations under runs: a plain reading of the rule, and a second migration that changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from pricelab import jobs
from pricelab.operators import prices as px
from pricelab.plans.load import upgrade_legacy_prices
from pricelab.plans.migrate import find_loads
from pricelab.session import scratch_folder
from pricelab.sources.tables import read_table

from .conftest import tables_dir

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def plain_migration(prices, legacy, runs, gap):
    ids = {}
    for run in runs:
        ids[run["timestamp"]] = min(run["id"], ids.get(run["timestamp"], run["id"]))
    old = [r for r in prices if r["run_id"] is None] + legacy
    old = [r for r in old if r["timestamp"] is not None]
    number, started, last, place = max((r["id"] for r in runs), default=0), None, None, {}
    for t in sorted({r["timestamp"] for r in old} - set(ids)):
        if last is None or t - last > gap:
            number, started = number + 1, t
        place[t], last = (number, started), t
    out = [tuple(r) for r in prices if r["run_id"] is not None]
    for r in old:
        run, t = (ids[r["timestamp"]], r["timestamp"]) if r["timestamp"] in ids else place[r["timestamp"]]
        out.append((*tuple(r)[:5], t, run))
    return sorted(map(repr, out)), number


def test_migration_follows_the_rule_and_can_be_repeated(spark):
    for scale in ("sf0.001", "odd"):
        tables = tables_dir(scale)
        prices = read_table(spark, tables, "prices").select(*px.PRICE_COLUMNS)
        legacy = upgrade_legacy_prices(read_table(spark, tables, "legacy_prices")).select(*px.PRICE_COLUMNS)
        runs = read_table(spark, tables, "runs")
        expected, top = plain_migration(prices.collect(), legacy.collect(), runs.collect(), dt.timedelta(hours=1))
        first, second = scratch_folder(spark, "migrated"), scratch_folder(spark, "migrated")
        got = jobs.migrate_old_history(spark, tables, first)
        assert sorted(repr(tuple(r)) for r in got.collect()) == expected
        assert read_table(spark, first, "runs").agg(F.max("id")).first()[0] == top
        undated = spark.read.parquet(f"{first}/undated_prices.parquet").count()
        assert undated == legacy.filter("timestamp is null").count() + prices.filter("run_id is null and timestamp is null").count()
        jobs.migrate_old_history(spark, first, second)
        for name in ("runs", "prices", "price_changes", "products", "legacy_prices"):
            assert rows(spark.read.parquet(f"{first}/{name}.parquet")) == rows(spark.read.parquet(f"{second}/{name}.parquet"))


def test_a_load_ends_after_more_than_the_gap(spark):
    start = dt.datetime(2020, 1, 1, 0, 50, tzinfo=UTC)
    minutes = [0, 0, 60, 100, 160, 221, 500]
    times = spark.createDataFrame([(start + dt.timedelta(minutes=m),) for m in minutes], "timestamp timestamp")
    got = find_loads(times, 60, 7).select("run_id", "started").distinct().orderBy("run_id").collect()
    micros = [(r["run_id"], r["started"].astimezone(UTC).replace(tzinfo=UTC)) for r in got]
    assert micros == [(7, start), (8, start + dt.timedelta(minutes=221)), (9, start + dt.timedelta(minutes=500))]
    assert find_loads(times.limit(0), 60, 1).count() == 0
