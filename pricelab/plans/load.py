"""Loading one catalog snapshot as a collection run, and refreshing volatility.

A load is a pure function of the tables as they stood before the run and of
the snapshot, written to a new attempt of the run; the run row that makes the
attempt visible is written last.  Loading the same run again therefore leaves
every table as after one load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timefmt import ts_lit
from ..operators import catalog as cat
from ..operators import extract as ex
from ..operators import prices as px
from ..operators import volatility as vol
from ..sources import catalog_json
from ..sources.responses import read_search_responses
from .warehouse import Warehouse, new_attempt


def collect_catalog_snapshot(
    responses: DataFrame, base_url: str, stage_checked: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``(snapshot, rejected)`` from one crawl's landed listing pages.

    With ``stage_checked`` the documents and their verdicts are kept once as
    a table (under the shared checkpoint folder), so writing both the
    snapshot and the quarantine parses the crawl's JSON only once.
    """
    docs = read_search_responses(responses.filter(F.col("page").isNotNull()))
    checked = ex.split_malformed(docs)
    if stage_checked:
        from ..session import scratch_folder

        path = scratch_folder(responses.sparkSession, "checked-docs")
        checked.write.mode("errorifexists").parquet(path)
        checked = responses.sparkSession.read.parquet(path)
    return ex.snapshot_from_checked(checked, base_url)


def write_snapshot(
    wh: Warehouse, snapshot: DataFrame, rejected: DataFrame | None, run_id: int, attempt: str
) -> DataFrame:
    """Write the snapshot as JSON and the rejects to quarantine; return the snapshot read back."""
    path = wh.partition("snapshots", run_id, attempt)
    catalog_json.write_catalog_json(snapshot, path)
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(wh.partition("quarantine", run_id, attempt))
    return catalog_json.read_catalog_json(wh.spark, path)


def latest_before(wh: Warehouse, run_id: int, attempt: str) -> DataFrame:
    """Each key's latest price row before the run.

    Normally the stored latest-price state of the previous run, with the rows of
    runs written after it.  When there is none yet (the first load over an
    existing history), or an earlier run was rewritten since, it is computed once
    from the history and kept as a table of the attempt, so the change log and
    the new state do not each scan the history.
    """
    found = wh.last_version("latest_prices", run_id)
    if found is not None:
        # Prices can have been written since by jobs that do not keep this state.
        kept_run, kept_attempt = found
        written = {r: a for r, a in wh.committed_attempts("prices").items() if r < run_id}
        if not any(r <= kept_run and a > kept_attempt for r, a in written.items()):
            missed = [wh.run_rows("prices", r, a) for r, a in written.items() if r > kept_run]
            unrun = wh.current_unrun("prices")
            state = wh.version_before("latest_prices", run_id)
            more = missed + ([unrun] if unrun is not None else [])
            return px.latest_prices(reduce(DataFrame.unionByName, more, state)) if more else state
    computed = px.latest_and_compared(wh.facts("prices", before_run=run_id))
    return wh.write_staging("staging_latest_before", computed, run_id, attempt).select(*px.PRICE_COLUMNS)


def run_price_rows(sku_rows: DataFrame, run_ts, run_id: int) -> DataFrame:
    return sku_rows.select(
        *schemas.KEY, "price", "list_price", "available",
        ts_lit(run_ts).alias("timestamp"), F.lit(run_id).cast("bigint").alias("run_id"),
    )


def load_catalog_run(
    wh: Warehouse, snapshot: DataFrame, run_ts, run_id: int | None = None, commit: bool = True,
    rejected: DataFrame | None = None,
) -> tuple[int, str, DataFrame]:
    """Load a snapshot as run ``run_id`` (default: the run stamped ``run_ts`` or the next id).

    Each call is a new attempt.  It writes, in order: the snapshot JSON, the
    staged SKU rows, categories with unseen paths added, products merged, the
    run's prices and price changes, each key's latest price, the category
    links, and finally (with ``commit``) the run row that makes the attempt
    visible.  Returns the run id, the attempt and the price rows appended.
    """
    if run_id is None:
        run_id = wh.next_run_id(run_ts)
    attempt = new_attempt()
    snapshot = write_snapshot(wh, snapshot, rejected, run_id, attempt)
    sku_rows = wh.write_staging("staging_sku_rows", ex.flatten_skus(snapshot), run_id, attempt)

    categories = cat.upsert_categories(wh.table_before("categories", run_id), cat.category_paths(snapshot))
    categories = wh.write_version("categories", categories, run_id, attempt)
    products = cat.upsert_products(wh.table_before("products", run_id), sku_rows, run_ts)
    wh.write_version("products", products, run_id, attempt)

    wh.write_run_facts("prices", run_price_rows(sku_rows, run_ts, run_id), run_id, attempt)
    appended = wh.run_rows("prices", run_id, attempt)

    before = latest_before(wh, run_id, attempt)
    wh.write_run_facts("price_changes", px.detect_price_changes(appended, before), run_id, attempt)
    latest = px.latest_prices(before.unionByName(appended.select(*px.PRICE_COLUMNS)))
    wh.write_version("latest_prices", latest, run_id, attempt)

    links = cat.link_product_categories(wh.table_before("product_categories", run_id), sku_rows, categories)
    wh.write_version("product_categories", links, run_id, attempt)
    if commit:
        wh.commit_run(run_id, run_ts, attempt)
    return run_id, attempt, appended


def refresh_volatility(
    wh: Warehouse, as_of, run_id: int, attempt: str, include_open_run: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Recompute all windows at ``as_of`` in one scan and store them as the metrics of the attempt.

    With ``include_open_run`` the attempt's own (not yet committed) price rows
    count.  Returns ``(fresh, merged)``; keys that no longer qualify keep their
    old rows.  Commit the attempt for ``volatility_metrics`` alone if it wrote nothing else.
    """
    prices = wh.facts("prices", include=(run_id, attempt) if include_open_run else None)
    fresh = wh.write_staging("staging_volatility", vol.compute_volatility(prices, as_of), run_id, attempt)
    fresh = fresh.select(*vol.METRIC_COLUMNS)
    merged = vol.upsert_volatility(wh.table_before("volatility_metrics", run_id), fresh)
    return fresh, wh.write_version("volatility_metrics", merged, run_id, attempt)


def scheduled_collection_run(wh: Warehouse, responses: DataFrame, run_ts, base_url: str) -> DataFrame:
    """The twice-daily job: snapshot, load as a run, refresh volatility at ``run_ts``, then commit.

    The run row is written only after the metrics, so readers never see a
    run whose volatility refresh failed.  Returns the fresh metrics.
    """
    snapshot, rejected = collect_catalog_snapshot(responses, base_url, stage_checked=True)
    run_id, attempt, _ = load_catalog_run(wh, snapshot, run_ts, commit=False, rejected=rejected)
    fresh, _ = refresh_volatility(wh, run_ts, run_id, attempt, include_open_run=True)
    wh.commit_run(run_id, run_ts, attempt)
    return fresh


def upgrade_legacy_prices(legacy: DataFrame) -> DataFrame:
    """The old store's rows in the current prices layout.

    Null ``ean`` becomes ``''``; prices are rounded half-up to 4 places; the
    text timestamps are parsed as UTC in any of the old layouts (others give
    null); ``run_id`` is null.
    """
    from ..functions.timefmt import parse_legacy_timestamp

    return legacy.select(
        "sku",
        F.coalesce(F.col("ean"), F.lit("")).alias("ean"),
        F.col("price").cast("decimal(18,4)").alias("price"),
        F.col("list_price").cast("decimal(18,4)").alias("list_price"),
        F.col("available").cast("boolean").alias("available"),
        parse_legacy_timestamp(F.col("timestamp")).alias("timestamp"),
        F.lit(None).cast("bigint").alias("run_id"),
    )
