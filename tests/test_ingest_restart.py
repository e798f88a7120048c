"""Ingesting landed responses as a stream survives a stop and restart and equals one batch load."""

from pyspark.sql import functions as F

from pricelab.plans.load import collect_catalog_snapshot, load_catalog_run
from pricelab.plans.warehouse import open_warehouse
from pricelab.session import scratch_folder
from pricelab.sources.tables import read_table
from pricelab.streaming.ingest import stream_ingest

from .conftest import tables_dir

RUN_TS = "2026-11-30 06:00:00"


def test_restarted_ingest_equals_batch_load(spark):
    tables = tables_dir("sf0.01")
    responses = read_table(spark, tables, "search_responses").orderBy("fetched_at")
    cut = responses.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5).alias("m")).first()["m"]
    landing = scratch_folder(spark, "landing")
    first = responses.filter(F.unix_micros("fetched_at") <= cut)
    second = responses.filter(F.unix_micros("fetched_at") > cut)
    for part in range(3):
        first.filter(F.pmod(F.hash("fetched_at"), F.lit(3)) == part).write.mode("append").parquet(landing)

    stream_wh = open_warehouse(spark, tables, scratch_folder(spark, "wh-stream"))
    checkpoint = f"{stream_wh.root}/_checkpoint"
    stream_ingest(spark, landing, stream_wh, checkpoint, RUN_TS, 288, "https://loja.example",
                  commit_every=100, max_files_per_trigger=1)
    second.write.mode("append").parquet(landing)
    streamed = stream_ingest(spark, landing, stream_wh, checkpoint, RUN_TS, 288, "https://loja.example",
                             commit_every=100, max_files_per_trigger=1)

    batch_wh = open_warehouse(spark, tables, scratch_folder(spark, "wh-batch"))
    snapshot, rejected = collect_catalog_snapshot(read_table(spark, tables, "search_responses"), "https://loja.example")
    _, _, batch = load_catalog_run(batch_wh, snapshot, RUN_TS, run_id=288, rejected=rejected)

    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    for name in ("products", "categories", "product_categories", "latest_prices"):
        assert sorted(map(repr, stream_wh.current(name).collect())) == sorted(map(repr, batch_wh.current(name).collect()))
    assert sorted(map(repr, stream_wh.committed_run_rows("price_changes", 288).collect())) == \
        sorted(map(repr, batch_wh.committed_run_rows("price_changes", 288).collect()))
