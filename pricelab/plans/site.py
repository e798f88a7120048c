"""The stored tables that the web pages read, published together after each run.

A publication holds the product table with each key's price, last change and
volatility, the search postings, the change log and the metrics.  The next one is
made from it and the new run's rows alone.  Only when prices were written in any
other way since, or the run is not the newest, is everything computed from the
whole history again; both ways give the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import ts_lit
from ..operators import prices as px
from ..operators import search as se
from ..schemas import KEY
from .load import load_catalog_run, refresh_volatility
from .warehouse import Warehouse

LATEST = ["price", "list_price", "available", "timestamp", "run_id"]
CHANGE = ["old_price", "change_percent", "changed_at"]
PRODUCT_COLUMNS = [*KEY, "name", "brand", "url", "image", "price", "list_price", "available", *CHANGE, "cv_7", "cv_30", "cv_90"]


def newest_changes(changes: DataFrame) -> DataFrame:
    """Each key's newest price change."""
    newest = F.max(F.struct("timestamp", "old_price", "change_percent")).alias("c")
    return changes.groupBy(*KEY).agg(newest).select(*KEY, "c.old_price", "c.change_percent", F.col("c.timestamp").alias("changed_at"))


def latest_after_run(wh: Warehouse, run_id: int, attempt: str, run_ts, appended: DataFrame) -> DataFrame:
    """``latest_and_compared`` of all prices, the open run's included.

    A load that found no stored latest prices has just computed them from the
    history.  If the run is newer than all of it, only its own rows are added;
    otherwise the history is read again.
    """
    before = wh.staged("staging_latest_before", run_id, attempt)
    if before is not None and before.filter(F.col("timestamp") >= ts_lit(run_ts)).isEmpty():
        if wh.facts("prices").filter(F.col("run_id") >= run_id).isEmpty():
            new = appended.withColumn("compared", F.col("price"))
            return px.latest_rows(before.unionByName(new), [*LATEST, "compared"])
    return px.latest_and_compared(wh.facts("prices", include=(run_id, attempt)))


def price_state(latest: DataFrame, changes: DataFrame) -> DataFrame:
    """Per key, its latest row, the price that a later one is compared with, and its last change."""
    return latest.join(newest_changes(changes), KEY, "left")


def state_after_run(state: DataFrame, appended: DataFrame, changes: DataFrame) -> DataFrame:
    """``price_state`` after a run that is newer than all rows behind ``state``."""
    new = appended.select(*KEY, F.struct(*LATEST, F.col("price").alias("compared")).alias("new"))
    changed = newest_changes(changes).select(*KEY, F.struct(*CHANGE).alias("change"))
    old = state.select(*KEY, F.struct(*LATEST, "compared").alias("old"), F.struct(*CHANGE).alias("last"))
    both = old.join(new, KEY, "full").join(changed, KEY, "left")
    return both.select(*KEY, F.coalesce("new", "old").alias("p"), F.coalesce("change", "last").alias("c")).select(*KEY, "p.*", "c.*")


def product_table(products: DataFrame, state: DataFrame, fresh_metrics: DataFrame) -> DataFrame:
    """One row per product row with its key's price, last change and fresh ``cv`` of each window."""
    cv = fresh_metrics.groupBy(*KEY).agg(*[F.max(F.when(F.col("window_days") == w, F.col("cv"))).alias(f"cv_{w}") for w in (7, 30, 90)])
    return products.join(state, KEY, "left").join(cv, KEY, "left").select(*PRODUCT_COLUMNS)


#: The change log and the postings are stored as one part per publication; beyond this many they are written whole.
MAX_PARTS = 60


@dataclass
class Site:
    """The tables of one publication; pages need no others."""

    products: DataFrame
    latest_prices: DataFrame
    changes: DataFrame
    postings: DataFrame
    metrics: DataFrame


def published_site(wh: Warehouse) -> Site | None:
    """What was published last, all of one run, or nothing before the first publication."""
    last = wh.last_commit("site")
    if last is None:
        return None
    own = lambda name: wh.parts(name, [last["attempt"]])
    return Site(own("site_products"), own("site_prices"), wh.parts("change_log", last["log"]), wh.parts("site_postings", last["postings"]), own("site_metrics"))


def publish_site_tables(wh: Warehouse, snapshot: DataFrame, run_ts, rejected: DataFrame | None = None) -> DataFrame:
    """Load a snapshot as the run stamped ``run_ts``, refresh volatility, then publish the site's tables.

    Readers see the old publication until a single commit shows the new one; a
    retry publishes the same tables.  Returns the product table.
    """
    last = wh.last_commit("site")
    run_id = wh.next_run_id(run_ts)
    is_new = wh.committed_runs().filter(F.col("id") >= run_id).isEmpty()
    run_id, attempt, appended = load_catalog_run(wh, snapshot, run_ts, run_id, commit=False, rejected=rejected)
    fresh, metrics = refresh_volatility(wh, run_ts, run_id, attempt, include_open_run=True)

    follows = last is not None and is_new and not wh.prices_changed_since(last["attempt"])
    state = wh.parts("site_prices", [last["attempt"]]) if follows else None
    if follows and state.filter(F.col("timestamp") >= ts_lit(run_ts)).isEmpty():
        changes = px.detect_price_changes(appended, state.select(*KEY, F.col("compared").alias("price")))
        log = last["log"]
        if len(log) >= MAX_PARTS:
            changes, log = changes.unionByName(wh.parts("change_log", log)), []
        changes, log = wh.write_part("change_log", changes, attempt), [*log, attempt]
        state = state_after_run(state, appended, changes.filter(F.col("timestamp") == ts_lit(run_ts)))
    else:
        history = wh.facts("prices", include=(run_id, attempt))
        changes = wh.write_part("change_log", px.backfill_price_changes(history), attempt)
        state, log = price_state(latest_after_run(wh, run_id, attempt, run_ts, appended), changes), [attempt]
    state = wh.write_part("site_prices", state, attempt)

    # A known key keeps its name and brand, so only new keys need postings.
    products = wh.open_version("products", run_id, attempt)
    unindexed, postings = products, [attempt]
    if follows and len(last["postings"]) < MAX_PARTS:
        indexed = wh.parts("site_products", [last["attempt"]]).select(*KEY)
        unindexed, postings = products.join(indexed, KEY, "left_anti"), [*last["postings"], attempt]
    wh.write_part("site_postings", se.build_search_index(unindexed), attempt)
    wh.write_part("site_metrics", metrics, attempt)
    published = wh.write_part("site_products", product_table(products, state, fresh), attempt)
    wh.commit_run(run_id, run_ts, attempt)
    wh.commit(attempt, log=log, postings=postings, site=True)
    return published
