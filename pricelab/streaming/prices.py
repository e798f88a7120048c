"""Streams over price observations.

All three jobs read ``prices`` rows as they land and keep their state in
batch-versioned tables (``batchlog``).  Each micro-batch is first reduced
with DataFrame aggregations (map-side partial aggregation), so a key that
holds a large share of the rows never lands whole in one task.  Only then is
it joined to the state, of which it reads and writes the buckets of its keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import prices as px
from ..schemas import KEY
from .batchlog import BatchLog

STATE_SCHEMA = "sku string, ean string, last_ts timestamp, last_price decimal(18,4)"
PAIRS_SCHEMA = "run_id bigint, sku string, ean string"
ROWS_SCHEMA = "run_id bigint, n bigint"


def price_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PRICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, trigger_seconds: int = 30):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------- latest prices

def latest_prices_batch(log: BatchLog, rows: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the latest-price table: per key, the newer of stored and arrived."""
    attempt = log.begin()
    arrived = px.latest_prices(rows.select(*px.PRICE_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    touched = log.touched_buckets("latest", batch_id, arrived)
    state = log.keyed("latest", schemas.struct_type(schemas.PRICES), batch_id, touched)
    log.write_keyed("latest", batch_id, attempt, px.latest_prices(state.unionByName(arrived)), touched)
    log.mark_done(batch_id, attempt)
    arrived.unpersist()


def stream_latest_prices(spark: SparkSession, source: str, root: str, checkpoint: str, **opts) -> DataFrame:
    """Bring the latest-price table up to date with every landed observation; returns the table.

    Runs the stream until all available files are processed (see
    ``start_price_stream`` for continuous operation).
    """
    log = BatchLog(spark, root)
    _run(price_stream(spark, source, opts.get("max_files_per_trigger")),
         lambda df, bid: latest_prices_batch(log, df, bid), checkpoint)
    return log.keyed("latest", schemas.struct_type(schemas.PRICES))


# ------------------------------------------------------------- price changes

def price_changes_batch(log: BatchLog, rows: DataFrame, batch_id: int) -> None:
    """Emit the changes of a micro-batch against each key's last price, then advance the state.

    Rows not newer than the key's last processed timestamp emit nothing.  The
    state keeps ``(last_ts, last_price)`` per key, where ``last_price`` is the
    representative (largest non-null) price at ``last_ts``, null included.
    The batch is read once: its rows, reduced per ``(K, timestamp, run_id,
    price)``, are cached for the state's buckets, the changes and the new state
    (a lost cache block is recomputed from the batch's source files).
    """
    attempt = log.begin()
    grouped = rows.groupBy(*KEY, "timestamp", "run_id", "price").agg(F.count(F.lit(1)).alias("n"))
    grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
    touched = log.touched_buckets("state", batch_id, grouped)
    state = log.keyed("state", schemas.struct_type(STATE_SCHEMA), batch_id, touched)
    fresh = grouped.join(state, on=KEY, how="left").filter(
        F.col("last_ts").isNull() | (F.col("timestamp") > F.col("last_ts"))
    ).select(*grouped.columns)
    known = state.select(
        *KEY, F.col("last_ts").alias("timestamp"), F.lit(None).cast("bigint").alias("run_id"),
        F.col("last_price").alias("price"), F.lit(0).cast("bigint").alias("n"),
    )
    both = fresh.unionByName(known)
    log.write("changes", batch_id, attempt, px.changes_from_grouped(both))
    newest = both.groupBy(*KEY).agg(F.max(F.struct("timestamp", "price")).alias("m")).select(
        *KEY, F.col("m.timestamp").alias("last_ts"), F.col("m.price").alias("last_price")
    )
    log.write_keyed("state", batch_id, attempt, newest, touched)
    log.mark_done(batch_id, attempt)
    grouped.unpersist()


def stream_price_changes(spark: SparkSession, source: str, root: str, checkpoint: str, **opts) -> DataFrame:
    """Emit price changes continuously; returns every change emitted so far (append-only log)."""
    log = BatchLog(spark, root)
    _run(price_stream(spark, source, opts.get("max_files_per_trigger")),
         lambda df, bid: price_changes_batch(log, df, bid), checkpoint)
    return log.appended("changes", schemas.struct_type(schemas.PRICE_CHANGES))


# --------------------------------------------------------------- run counts

def run_counts_batch(log: BatchLog, rows: DataFrame, batch_id: int) -> None:
    """Record a micro-batch's row counts per run and the run's keys not seen in earlier batches.

    The batch is read once, reduced to row counts per ``(run_id, K)`` and cached.
    """
    attempt = log.begin()
    per_pair = rows.filter(F.col("run_id").isNotNull()).groupBy("run_id", *KEY).agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_pair.persist(StorageLevel.MEMORY_AND_DISK)
    log.write("rows", batch_id, attempt, per_pair.groupBy("run_id").agg(F.sum("n").alias("n")))
    touched = per_pair.select("run_id").distinct()
    seen = log.appended("pairs", schemas.struct_type(PAIRS_SCHEMA), before=batch_id).join(
        touched, on="run_id", how="left_semi"
    )
    new_pairs = per_pair.select("run_id", *KEY).join(seen, on=["run_id", *KEY], how="left_anti")
    log.write("pairs", batch_id, attempt, new_pairs)
    log.mark_done(batch_id, attempt)
    per_pair.unpersist()


def run_counts(log: BatchLog) -> DataFrame:
    rows = log.appended("rows", schemas.struct_type(ROWS_SCHEMA)).groupBy("run_id").agg(
        F.sum("n").cast("bigint").alias("price_rows")
    )
    keys = log.appended("pairs", schemas.struct_type(PAIRS_SCHEMA)).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("skus")
    )
    return rows.join(keys, on="run_id", how="left").select(
        "run_id", "price_rows", F.coalesce("skus", F.lit(0)).cast("bigint").alias("skus")
    )


def stream_run_summary(spark: SparkSession, source: str, root: str, checkpoint: str, **opts) -> DataFrame:
    """Running per-run row and distinct-key counts; returns the counts so far."""
    log = BatchLog(spark, root)
    _run(price_stream(spark, source, opts.get("max_files_per_trigger")),
         lambda df, bid: run_counts_batch(log, df, bid), checkpoint)
    return run_counts(log)


# ------------------------------------------------------------- continuous use

HANDLERS = {"latest": latest_prices_batch, "changes": price_changes_batch, "runs": run_counts_batch}


def start_price_stream(
    spark: SparkSession, kind: str, source: str, root: str, checkpoint: str,
    trigger_seconds: int = 30, max_files_per_trigger: int | None = None,
):
    """Run one of the price streams continuously and return its ``StreamingQuery``.

    ``kind`` is ``latest``, ``changes`` or ``runs``.  While it runs, readers
    use ``BatchLog(spark, root)``: ``keyed("latest", ...)``,
    ``appended("changes", ...)`` or ``run_counts(log)``.  Stop it with
    ``query.stop()``; a later start with the same checkpoint resumes.
    """
    handler = HANDLERS[kind]
    log = BatchLog(spark, root)
    return _run(price_stream(spark, source, max_files_per_trigger),
                lambda df, bid: handler(log, df, bid), checkpoint, available_now=False,
                trigger_seconds=trigger_seconds)
