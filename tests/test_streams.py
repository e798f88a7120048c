"""Streams equal their batch jobs, across restarts and replays of a micro-batch."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from pricelab import schemas
from pricelab.operators import prices as px
from pricelab.operators import reports as rep
from pricelab.session import scratch_folder
from pricelab.streaming import prices as sp
from pricelab.streaming.batchlog import BatchLog

UTC = dt.timezone.utc


def history(spark):
    rows = []
    for run in range(1, 9):
        t = dt.datetime(2026, 11, run, 3, 0, tzinfo=UTC)
        for sku in range(4):
            price = None if (run + sku) % 5 == 0 else D(str(10 + (run * (sku + 1)) % 4))
            rows.append((str(sku), "e", price, price, sku % 2 == 0, t, run))
        rows.append(("hot", "e", D(str(run % 3)), None, True, t, run))
        rows.append(("hot", "e", D(str(run % 3)), None, True, t, run))
    return spark.createDataFrame(rows, schemas.struct_type(schemas.PRICES))


def land(df, folder, runs):
    """Write each run's rows as its own file; late rows of run 3 land after run 8."""
    for run in runs:
        df.filter(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(folder)


def same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_streams_across_a_restart_equal_batch(spark):
    df = history(spark)
    landing = scratch_folder(spark, "landing")
    work = scratch_folder(spark, "streams")
    land(df, landing, [1, 2, 3, 4])
    opts = {"max_files_per_trigger": 1}
    for name in ("latest", "changes", "runs"):
        job = {"latest": sp.stream_latest_prices, "changes": sp.stream_price_changes, "runs": sp.stream_run_summary}[name]
        job(spark, landing, f"{work}/{name}", f"{work}/{name}-ck", **opts)
    land(df, landing, [5, 6, 7, 8])
    latest = sp.stream_latest_prices(spark, landing, f"{work}/latest", f"{work}/latest-ck", **opts)
    changes = sp.stream_price_changes(spark, landing, f"{work}/changes", f"{work}/changes-ck", **opts)
    runs = sp.stream_run_summary(spark, landing, f"{work}/runs", f"{work}/runs-ck", **opts)
    same(latest, px.latest_prices(df))
    same(changes, px.backfill_price_changes(df))
    summary = rep.run_summary(
        df.select(F.col("run_id").alias("id"), "timestamp").distinct(), df, px.backfill_price_changes(df)
    ).select("run_id", "price_rows", "skus")
    same(runs, summary)


def test_late_rows_do_not_replace_or_emit(spark):
    df = history(spark)
    landing = scratch_folder(spark, "landing")
    work = scratch_folder(spark, "streams")
    land(df, landing, [1, 2, 4, 5])
    sp.stream_price_changes(spark, landing, f"{work}/c", f"{work}/c-ck", max_files_per_trigger=1)
    sp.stream_latest_prices(spark, landing, f"{work}/l", f"{work}/l-ck", max_files_per_trigger=1)
    land(df, landing, [3])
    changes = sp.stream_price_changes(spark, landing, f"{work}/c", f"{work}/c-ck", max_files_per_trigger=1)
    latest = sp.stream_latest_prices(spark, landing, f"{work}/l", f"{work}/l-ck", max_files_per_trigger=1)
    assert changes.filter("run_id = 3").count() == 0
    same(latest, px.latest_prices(df.filter("run_id <= 5")))


def test_replayed_batch_writes_the_same_state(spark):
    df = history(spark)
    log = BatchLog(spark, scratch_folder(spark, "replay"))
    sp.price_changes_batch(log, df.filter("run_id <= 4"), 0)
    sp.price_changes_batch(log, df.filter("run_id > 4"), 1)
    first = sorted(map(repr, log.appended("changes", schemas.struct_type(schemas.PRICE_CHANGES)).collect()))
    sp.price_changes_batch(log, df.filter("run_id > 4"), 1)
    assert sorted(map(repr, log.appended("changes", schemas.struct_type(schemas.PRICE_CHANGES)).collect())) == first


def test_a_small_batch_writes_only_the_buckets_of_its_keys(spark):
    df = history(spark).unionByName(
        spark.range(200).select(
            F.concat(F.lit("s"), "id").alias("sku"), F.lit("e").alias("ean"), F.lit(5).cast("decimal(18,4)").alias("price"),
            F.lit(None).cast("decimal(18,4)").alias("list_price"), F.lit(True).alias("available"),
            F.lit(dt.datetime(2026, 11, 1, 3, tzinfo=UTC)).alias("timestamp"), F.lit(1).cast("bigint").alias("run_id"),
        )
    )
    late = df.filter("run_id > 1 and sku = 'hot'")
    seen = df.filter("run_id = 1").unionByName(late)
    for table, handler in (("state", sp.price_changes_batch), ("latest", sp.latest_prices_batch)):
        root = scratch_folder(spark, f"buckets-{table}")
        log = BatchLog(spark, root)
        handler(log, df.filter("run_id = 1"), 0)
        handler(log, late, 1)
        handler(log, late.limit(0), 2)
        log = BatchLog(spark, root, buckets=7)  # a stored table keeps the number it began with
        count, places = log._places(table, 3)
        assert count == 32
        batches = [batch for batch, _ in places.values()]
        assert batches.count(1) == 1 and set(batches) == {0, 1}
        if table == "latest":
            same(log.keyed("latest", schemas.struct_type(schemas.PRICES)), px.latest_prices(seen))
        else:
            same(log.appended("changes", schemas.struct_type(schemas.PRICE_CHANGES)), px.backfill_price_changes(seen))


def test_continuous_stream_resumes_from_its_checkpoint(spark):
    df = history(spark)
    landing = scratch_folder(spark, "landing")
    work = scratch_folder(spark, "streams")
    land(df, landing, [1, 2, 3, 4, 5, 6, 7, 8])
    query = sp.start_price_stream(spark, "changes", landing, f"{work}/c", f"{work}/c-ck", trigger_seconds=1)
    query.processAllAvailable()
    query.stop()
    changes = BatchLog(spark, f"{work}/c").appended("changes", schemas.struct_type(schemas.PRICE_CHANGES))
    same(changes, px.backfill_price_changes(df))
