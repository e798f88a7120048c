"""Loading landed search responses as they arrive, under one run.

Each micro-batch parses and checks its responses and stages the extracted
products (and the rejects) in batch-versioned tables, one set of them for each
run.  The run is loaded once ``commit_every`` products are staged, and again
whenever as many have come in since as it held then, so all loads together cost
no more than about twice the last one; after the last batch the remainder is
flushed and volatility is refreshed.  The checkpoint belongs to the source: a
later run reads only what has landed since.  A load is a pure function
of the tables before the run and of the snapshot, and the run id comes from
the job's parameters, so replays and restarts converge to the same tables as
one batch load of the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import extract as ex
from ..plans.load import load_catalog_run, refresh_volatility
from ..plans.warehouse import Warehouse
from ..sources.responses import read_search_responses
from .batchlog import BatchLog

STAGED_SCHEMA = (
    "page int, pos int, product_id string, product_name string, brand string, url string, "
    f"categories array<string>, items array<{schemas.SNAPSHOT_ITEM}>, fetched_at timestamp"
)
REJECT_SCHEMA = "page int, pos int, product_id string, reason string, doc string, fetched_at timestamp"
LOADS_SCHEMA = "loaded_through bigint, products bigint"


def _snapshot(log: BatchLog, before: int | None = None) -> DataFrame:
    staged = log.appended("staged", schemas.struct_type(STAGED_SCHEMA), before=before)
    return ex.dedupe_products(staged).select(*schemas.column_names(schemas.SNAPSHOT))


def _loaded_and_pending(log: BatchLog, batch_id: int) -> tuple[int, int]:
    """Products that the last load before ``batch_id`` held, and those staged since by done batches."""
    loads = log.appended("loads", schemas.struct_type(LOADS_SCHEMA), before=batch_id)
    last = loads.agg(F.max(F.struct("loaded_through", "products")).alias("m")).first()["m"]
    after, loaded = (int(last["loaded_through"]), int(last["products"])) if last else (-1, 0)
    return loaded, log.appended("staged", schemas.struct_type(STAGED_SCHEMA), before=batch_id, after=after).count()


def ingest_batch(
    log: BatchLog, wh: Warehouse, responses: DataFrame, batch_id: int, run_ts, run_id: int,
    base_url: str, commit_every: int,
) -> None:
    attempt = log.begin()
    docs = read_search_responses(responses.filter(F.col("page").isNotNull()))
    checked = ex.split_malformed(docs)
    log.write("rejected", batch_id, attempt, checked.filter(~F.col("ok")).select(*schemas.column_names(REJECT_SCHEMA)))
    kept = checked.filter(F.col("ok")).drop("ok", "reason")
    staged = log.write("staged", batch_id, attempt, ex.extract_products(kept, base_url).select(*schemas.column_names(STAGED_SCHEMA)))
    loaded, pending = _loaded_and_pending(log, batch_id)
    pending += staged.count()
    if pending >= max(commit_every, loaded):
        snapshot = ex.dedupe_products(
            log.appended("staged", schemas.struct_type(STAGED_SCHEMA), before=batch_id).unionByName(staged)
        ).select(*schemas.column_names(schemas.SNAPSHOT))
        load_catalog_run(wh, snapshot, run_ts, run_id=run_id, commit=True)
        log.write("loads", batch_id, attempt, log.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("loaded_through"), F.lit(loaded + pending).cast("bigint").alias("products")))
    log.mark_done(batch_id, attempt)


def stream_ingest(
    spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, run_ts, run_id: int,
    base_url: str, commit_every: int = 100, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every landed response available now, flush, refresh volatility; return the run's prices."""
    log = BatchLog(spark, wh.path(f"ingest/run={run_id}"))
    reader = spark.readStream.schema(schemas.SEARCH_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, bid: ingest_batch(log, wh, df, bid, run_ts, run_id, base_url, commit_every)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rejected = log.appended("rejected", schemas.struct_type(REJECT_SCHEMA))
    _, attempt, _ = load_catalog_run(wh, _snapshot(log), run_ts, run_id=run_id, commit=False, rejected=rejected)
    refresh_volatility(wh, run_ts, run_id, attempt, include_open_run=True)
    wh.commit_run(run_id, run_ts, attempt)
    return wh.run_rows("prices", run_id, attempt)
