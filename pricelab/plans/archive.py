"""Rebuilding the prices of past runs from their archived pages, after a loader fault or data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import crawls
from ..operators import extract as ex
from ..operators import prices as px
from .warehouse import Warehouse, new_attempt


def rebuild_from_archive(wh: Warehouse, responses: DataFrame, base_url: str) -> DataFrame:
    """Replace the prices of every archived run by what its pages show, and correct the change log.

    A crawl of an unknown run, or without any SKU, changes nothing.  Rejected
    documents go to the table ``rebuild_rejects`` with run and reason.  New rows and
    the new change log are written beside the old ones and become visible with one
    commit, so a stop midway leaves the old history, and repairing twice equals
    repairing once.  Returns all prices after the repair.
    """
    attempt = new_attempt()
    checked = wh.write_part("rebuild_documents", crawls.checked_documents(responses), attempt)
    rejected = checked.filter("NOT ok").select("run_id", "page", "pos", "product_id", "reason", "doc", "fetched_at")
    wh.write_part("rebuild_rejects", rejected, attempt)

    skus = ex.flatten_skus(crawls.crawl_snapshots(checked, base_url), per=("run_id",))
    runs = wh.committed_runs().select(F.col("id").alias("run_id"), "timestamp")
    wh.write_rebuilt_runs("prices", skus.join(runs, "run_id").select(*px.PRICE_COLUMNS), attempt)
    written = wh.spark.read.schema(f"{schemas.PRICES}, attempt string").parquet(wh.path("prices")).filter(F.col("attempt") == attempt)
    rebuilt = [int(r["run_id"]) for r in written.select("run_id").distinct().collect()]
    if not rebuilt:
        return wh.facts("prices")

    # A key's changes depend on its own rows only: keys that neither the old nor the new rows hold keep theirs.
    log = wh.change_log()
    after = wh.facts("prices", rebuilt={run: attempt for run in rebuilt})
    if log is None or wh.prices_changed_since(wh.last_commit("log IS NOT NULL")["attempt"]):
        corrected = px.backfill_price_changes(after)
    else:
        in_rebuilt = F.col("run_id").isin(rebuilt)
        touched = wh.facts("prices").filter(in_rebuilt).select("sku", "ean").union(after.filter(in_rebuilt).select("sku", "ean")).distinct()
        again = px.backfill_price_changes(after.join(touched, ["sku", "ean"], "left_semi"))
        corrected = log.join(touched, ["sku", "ean"], "left_anti").select(*px.CHANGE_COLUMNS).unionByName(again)
    wh.write_part("change_log", corrected, attempt)
    wh.commit(attempt, runs=rebuilt, log=[attempt])
    return wh.facts("prices")
