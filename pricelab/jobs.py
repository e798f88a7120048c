"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of the scheduled work (the collection of 2026-11-30, volatility as
of its midnight).  Each applies the library's session settings first
(``session.configure``: UTC session zone, adaptive execution).  Jobs that
write take their output folder from the ``warehouse`` argument or, when it is
omitted, make a fresh one under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import catalog as cat
from .operators import prices as px
from .operators import reports as rep
from .operators import volatility as vol
from .session import configure
from .sources.tables import read_table

AS_OF = "2026-11-30 00:00:00"
PREVIOUS_AS_OF = "2026-11-23 00:00:00"
PRICE_AS_OF = "2026-10-01 00:00:00"
FORECAST_AS_OF = "2026-11-15 00:00:00"
RUN_TS = "2026-11-30 06:00:00"
HISTORY_START = "2026-07-02 00:00:00"
BASE_URL = "https://loja.example"
SAMPLE_SKU = "500001"
SAMPLE_EAN = "7891000005019"
SAMPLE_QUERY = "café"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- price series

def latest_prices(spark, tables_dir, before_run: int | None = None) -> DataFrame:
    """The newest price row per key, even when its price is null."""
    return px.latest_prices(_t(spark, tables_dir, "prices"), before_run)


def price_as_of(spark, tables_dir, at=PRICE_AS_OF) -> DataFrame:
    """Each key's price as it stood at instant ``at``."""
    return px.price_as_of(_t(spark, tables_dir, "prices"), at)


def backfill_price_changes(spark, tables_dir) -> DataFrame:
    """All price changes of the whole history in one pass."""
    return px.backfill_price_changes(_t(spark, tables_dir, "prices"))


def replay_runs_changes(spark, tables_dir) -> DataFrame:
    """The change log as loading the runs in time order would build it."""
    return px.replay_runs_changes(_t(spark, tables_dir, "prices"))


def dedupe_prices_per_run(spark, tables_dir) -> DataFrame:
    """History repaired to one observation per key per run."""
    return px.dedupe_prices_per_run(_t(spark, tables_dir, "prices"))


def availability_changes(spark, tables_dir) -> DataFrame:
    """When each key went out of stock or came back."""
    return px.availability_changes(_t(spark, tables_dir, "prices"))


def price_history(spark, tables_dir, sku: str = SAMPLE_SKU, ean: str | None = None) -> DataFrame:
    """All observations of one SKU, oldest first."""
    return px.price_history(_t(spark, tables_dir, "prices"), sku, ean)


def history_window(spark, tables_dir, sku: str = SAMPLE_SKU, days: int = 7, as_of=AS_OF) -> DataFrame:
    """One SKU's history cut to the last ``days`` days, with chart labels."""
    return px.history_window(px.price_history(_t(spark, tables_dir, "prices"), sku), as_of, days)


def product_summary(spark, tables_dir) -> DataFrame:
    """Each SKU's page header: last observation, shown list price, availability."""
    return px.product_summary(_t(spark, tables_dir, "prices"))


# ------------------------------------------------------------------ volatility

def compute_volatility(spark, tables_dir, as_of=AS_OF, windows=vol.WINDOWS, min_sample=vol.MIN_SAMPLE) -> DataFrame:
    """Price volatility per key over trailing 7, 30 and 90 days."""
    return vol.compute_volatility(_t(spark, tables_dir, "prices"), as_of, windows, min_sample)


def upsert_volatility(spark, tables_dir, as_of_old=PREVIOUS_AS_OF, as_of=AS_OF) -> DataFrame:
    """Stored metrics (as of the previous week) merged with fresh ones."""
    prices = _t(spark, tables_dir, "prices")
    return vol.upsert_volatility(vol.compute_volatility(prices, as_of_old), vol.compute_volatility(prices, as_of))


def volatility_refresh_report(spark, tables_dir, as_of_old=PREVIOUS_AS_OF, as_of=AS_OF) -> DataFrame:
    """Per window, what merging fresh metrics into the stored ones wrote and what it left stale."""
    prices = _t(spark, tables_dir, "prices")
    return vol.volatility_refresh_report(vol.compute_volatility(prices, as_of_old), vol.compute_volatility(prices, as_of))


def volatility_backfill_daily(spark, tables_dir, first_day=HISTORY_START, last_day=AS_OF) -> DataFrame:
    """Volatility as it would have been computed at every midnight of the history."""
    return vol.volatility_backfill_daily(_t(spark, tables_dir, "prices"), first_day, last_day)


def top_volatility(spark, tables_dir, window_days: int = 30, limit: int = 50, as_of=AS_OF) -> DataFrame:
    """The most volatile keys of one window, with product details."""
    windows = (window_days,) if window_days in vol.WINDOWS else vol.WINDOWS
    metrics = vol.compute_volatility(_t(spark, tables_dir, "prices"), as_of, windows)
    return vol.top_volatility(metrics, _t(spark, tables_dir, "products"), window_days, limit)


def volatility_leaderboard(spark, tables_dir, window_days: int = 30, limit: int = 50, as_of=AS_OF) -> DataFrame:
    """The volatility page: top keys numbered and scaled to the leader."""
    return vol.volatility_leaderboard(top_volatility(spark, tables_dir, window_days, limit, as_of))


def sku_volatility(spark, tables_dir, sku: str = SAMPLE_SKU, ean: str = SAMPLE_EAN, as_of=AS_OF) -> DataFrame:
    """The volatility rows of one key, by window."""
    prices = _t(spark, tables_dir, "prices").filter((F.col("sku") == sku) & (F.col("ean") == ean))
    return vol.sku_volatility(vol.compute_volatility(prices, as_of), sku, ean)


def volatility_cards(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Per key with any metric, one card per window."""
    return vol.volatility_cards(vol.compute_volatility(_t(spark, tables_dir, "prices"), as_of))


# --------------------------------------------------------------------- catalog

def current_catalog(spark, tables_dir) -> DataFrame:
    """Every product with its latest price, null if never priced."""
    return cat.current_catalog(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "prices"))


def current_discounts(spark, tables_dir) -> DataFrame:
    """Products whose latest list price is above their latest price."""
    return cat.current_discounts(current_catalog(spark, tables_dir))


def list_products(spark, tables_dir, limit: int = 20) -> DataFrame:
    """The first products of the catalog by key."""
    return cat.list_products(_t(spark, tables_dir, "products"), limit)


def register_run(spark, tables_dir, run_ts=RUN_TS) -> DataFrame:
    """The runs table with the next run added."""
    return cat.register_run(_t(spark, tables_dir, "runs"), run_ts)


def category_sku_counts(spark, tables_dir) -> DataFrame:
    """Distinct keys per category path."""
    return cat.category_sku_counts(_t(spark, tables_dir, "categories"), _t(spark, tables_dir, "product_categories"))


# --------------------------------------------------------------------- reports

def recent_price_changes(spark, tables_dir, limit: int = 50) -> DataFrame:
    """The newest price changes with product details."""
    changes = px.price_change_groups(_t(spark, tables_dir, "prices"))
    return rep.recent_price_changes(changes, _t(spark, tables_dir, "products"), limit)


def changes_by_direction(spark, tables_dir, direction: str = "all") -> DataFrame:
    """The price-change page: latest 100 changes filtered by direction."""
    return rep.changes_by_direction(recent_price_changes(spark, tables_dir, 100), direction)


def biggest_price_drops(spark, tables_dir, days: int = 7, limit: int = 50, as_of=AS_OF) -> DataFrame:
    """The deepest price cuts of the last days."""
    return rep.biggest_price_drops(_t(spark, tables_dir, "prices"), _t(spark, tables_dir, "products"), as_of, days, limit)


def category_change_summary(spark, tables_dir, days: int = 30, as_of=AS_OF) -> DataFrame:
    """Price rises and cuts per top-level category over a period."""
    return rep.category_change_summary(
        _t(spark, tables_dir, "prices"), _t(spark, tables_dir, "product_categories"),
        _t(spark, tables_dir, "categories"), as_of, days,
    )


def run_summary(spark, tables_dir) -> DataFrame:
    """Per run: keys loaded, price rows, null prices and changes."""
    prices = _t(spark, tables_dir, "prices")
    return rep.run_summary(_t(spark, tables_dir, "runs"), prices, px.price_change_groups(prices))


def catalog_churn_by_run(spark, tables_dir) -> DataFrame:
    """Keys appearing for the first time and keys disappearing, per run."""
    return rep.catalog_churn_by_run(_t(spark, tables_dir, "prices"), _t(spark, tables_dir, "runs"))


def approx_distinct_keys_per_run(spark, tables_dir) -> DataFrame:
    """Approximate distinct keys per run."""
    return rep.approx_distinct_keys_per_run(_t(spark, tables_dir, "prices"))


def approx_category_price_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate median and 90th percentile of current prices per top-level category."""
    return rep.approx_category_price_quantiles(
        current_catalog(spark, tables_dir), _t(spark, tables_dir, "product_categories"),
        _t(spark, tables_dir, "categories"),
    )


def check_constraints(spark, tables_dir) -> DataFrame:
    """Rows that break the stored tables' key and reference rules."""
    return rep.check_constraints(
        _t(spark, tables_dir, "products"), _t(spark, tables_dir, "prices"), _t(spark, tables_dir, "runs"),
        _t(spark, tables_dir, "categories"), _t(spark, tables_dir, "product_categories"),
    )


# ------------------------------------------------------------------- documents

def _responses(spark, tables_dir):
    return _t(spark, tables_dir, "search_responses")


def _listing_docs(spark, tables_dir):
    from .sources.responses import read_search_responses

    return read_search_responses(_responses(spark, tables_dir).filter(F.col("page").isNotNull()))


def read_search_responses(spark, tables_dir) -> DataFrame:
    """Landed search responses unnested into product documents with page and position."""
    from .sources.responses import read_search_responses as read

    return read(_responses(spark, tables_dir)).drop("fetched_at")


def split_malformed(spark, tables_dir, warehouse: str | None = None) -> DataFrame:
    """Each product document marked usable or not, with the reason; the rejected ones are kept in quarantine."""
    from .operators.extract import split_malformed as split
    from .session import scratch_folder
    from .sources.responses import read_search_responses as read

    base = warehouse or scratch_folder(spark, "warehouse")
    checked = scratch_folder(spark, "checked-docs")
    split(read(_responses(spark, tables_dir))).write.parquet(checked)
    docs = spark.read.parquet(checked)
    docs.filter(~F.col("ok")).write.mode("append").parquet(f"{base}/rejected_products")
    return docs.select("page", "pos", "product_id", "ok", "reason")


def _kept_docs(spark, tables_dir):
    from .operators.extract import split_malformed as split
    from .sources.responses import read_search_responses as read

    return split(read(_responses(spark, tables_dir))).filter("ok").drop("ok", "reason")


def extract_products(spark, tables_dir, base_url: str = BASE_URL) -> DataFrame:
    """Usable product documents in the slim catalog layout."""
    from .operators.extract import extract_products as extract

    return extract(_kept_docs(spark, tables_dir), base_url).drop("fetched_at")


def extract_products_full(spark, tables_dir, base_url: str = BASE_URL) -> DataFrame:
    """Usable product documents with their identifiers, texts, seller fields, images and raw JSON.

    ``operators.extract.extract_products_full`` keeps every field; this job
    returns the identifying and descriptive subset together with ``raw``.
    """
    from .operators.extract import extract_products_full as extract

    full = extract(_kept_docs(spark, tables_dir), base_url)
    items = F.transform(
        "items",
        lambda it: F.struct(
            *[it[c].alias(c) for c in (
                "sku", "ean", "price", "seller", "seller_id", "available_quantity", "dimensions",
                "unit_multiplier", "images",
            )]
        ),
    )
    return full.select(
        "product_id", "brand_id", "link_text", "url", "description", "release_date", items.alias("items"), "raw"
    )


def dedupe_products(spark, tables_dir, base_url: str = BASE_URL) -> DataFrame:
    """One extracted product per id, the last in page order winning."""
    from .operators.extract import dedupe_products as dedupe
    from .operators.extract import extract_products as extract

    return dedupe(extract(_kept_docs(spark, tables_dir), base_url)).select("product_id", "page", "pos", "product_name")


def _snapshot(spark, tables_dir, base_url: str = BASE_URL, stage_checked: bool = False):
    from .plans.load import collect_catalog_snapshot as collect

    return collect(_responses(spark, tables_dir), base_url, stage_checked)


def collect_catalog_snapshot(spark, tables_dir, base_url: str = BASE_URL, warehouse: str | None = None) -> DataFrame:
    """The deduplicated catalog snapshot of one crawl, written as JSON with rejects quarantined."""
    from .plans.load import write_snapshot
    from .plans.warehouse import new_attempt, open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    snapshot, rejected = _snapshot(spark, tables_dir, base_url, stage_checked=True)
    return write_snapshot(wh, snapshot, rejected, _new_run(spark, tables_dir, RUN_TS), new_attempt())


def write_catalog_json(spark, tables_dir, path: str | None = None) -> DataFrame:
    """Write the snapshot to ``path``, replacing what readers find there, and read it back."""
    from .session import scratch_folder
    from .sources.catalog_json import read_catalog_json as read
    from .sources.catalog_json import write_catalog_json as write

    path = path or scratch_folder(spark, "catalog-json")
    write(_snapshot(spark, tables_dir)[0], path)
    return read(spark, path)


def read_catalog_json(spark, tables_dir, path: str | None = None) -> DataFrame:
    """Read the snapshot in ``path``, or the crawl's one written for it, as JSON Lines or one array."""
    from .session import scratch_folder
    from .sources.catalog_json import read_catalog_json as read
    from .sources.catalog_json import write_catalog_json as write

    if path is None:
        path = scratch_folder(spark, "catalog-json")
        write(_snapshot(spark, tables_dir)[0], path)
    return read(spark, path)


def flatten_skus(spark, tables_dir) -> DataFrame:
    """One row per SKU of the snapshot."""
    from .operators.extract import flatten_skus as flatten

    return flatten(_snapshot(spark, tables_dir)[0])


def category_paths(spark, tables_dir) -> DataFrame:
    """Distinct category paths of the snapshot with their three levels."""
    return cat.category_paths(_snapshot(spark, tables_dir)[0])


def match_requested_products(spark, tables_dir) -> DataFrame:
    """For each single-product lookup, the hit whose id equals the requested id."""
    from .sources.responses import match_requested_products as match
    from .sources.responses import read_search_responses as read

    lookups = _responses(spark, tables_dir).filter(F.col("requested_id").isNotNull())
    return match(read(lookups))


def list_product_sitemaps(spark, tables_dir) -> DataFrame:
    """Product sitemap URLs listed in sitemap index documents."""
    from .sources.sitemaps import list_product_sitemaps as listed

    return listed(_t(spark, tables_dir, "sitemap_docs"))


def sitemap_product_ids(spark, tables_dir) -> DataFrame:
    """Product ids found in the listed product sitemaps."""
    from .sources import sitemaps as sm

    docs = _t(spark, tables_dir, "sitemap_docs")
    return sm.sitemap_product_ids(docs, sm.list_product_sitemaps(docs))


def distinct_product_ids(spark, tables_dir) -> DataFrame:
    """Distinct product ids over all product sitemaps."""
    from .sources import sitemaps as sm

    return sm.distinct_product_ids(sitemap_product_ids(spark, tables_dir))


# ---------------------------------------------------------------- table upkeep

def _new_run(spark, tables_dir, run_ts):
    runs = _t(spark, tables_dir, "runs")
    same = runs.filter(F.col("timestamp") == _ts(run_ts)).agg(F.max("id")).first()[0]
    if same is not None:
        return int(same)
    top = runs.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def _ts(value):
    from .functions.timefmt import ts_lit

    return ts_lit(value)


def upsert_categories(spark, tables_dir) -> DataFrame:
    """Categories with the snapshot's unseen paths added."""
    return cat.upsert_categories(_t(spark, tables_dir, "categories"), category_paths(spark, tables_dir))


def upsert_products(spark, tables_dir, run_ts=RUN_TS) -> DataFrame:
    """Products merged with the snapshot's SKUs."""
    return cat.upsert_products(_t(spark, tables_dir, "products"), flatten_skus(spark, tables_dir), run_ts)


def link_product_categories(spark, tables_dir) -> DataFrame:
    """Existing category links plus links of the snapshot's SKUs to known paths."""
    categories = upsert_categories(spark, tables_dir)
    return cat.link_product_categories(
        _t(spark, tables_dir, "product_categories"), flatten_skus(spark, tables_dir), categories
    )


def _new_price_rows(spark, tables_dir, run_ts, run_id):
    from .plans.load import run_price_rows

    return run_price_rows(flatten_skus(spark, tables_dir), run_ts, run_id)


def detect_price_changes(spark, tables_dir, run_ts=RUN_TS) -> DataFrame:
    """Changes of the snapshot's prices against each key's latest earlier row."""
    run_id = _new_run(spark, tables_dir, run_ts)
    latest = px.latest_prices(
        _t(spark, tables_dir, "prices").filter(F.col("run_id").isNull() | (F.col("run_id") < run_id))
    )
    return px.detect_price_changes(_new_price_rows(spark, tables_dir, run_ts, run_id), latest)


def append_prices(spark, tables_dir, run_ts=RUN_TS, run_id: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Prices with the run's rows written as a new attempt of its partition, replacing its old rows."""
    from .plans.warehouse import new_attempt, open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    run_id = run_id if run_id is not None else wh.next_run_id(run_ts)
    attempt = new_attempt()
    wh.write_run_facts("prices", _new_price_rows(spark, tables_dir, run_ts, run_id), run_id, attempt)
    wh.commit_run(run_id, run_ts, attempt, tables=["prices"])
    return wh.facts("prices")


def append_price_changes(spark, tables_dir, run_ts=RUN_TS, warehouse: str | None = None) -> DataFrame:
    """The change log with the run's detected changes written as a new attempt, replacing its old rows."""
    from .plans.warehouse import new_attempt, open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    run_id = wh.next_run_id(run_ts)
    attempt = new_attempt()
    wh.write_run_facts("price_changes", detect_price_changes(spark, tables_dir, run_ts), run_id, attempt)
    wh.commit_run(run_id, run_ts, attempt, tables=["price_changes"])
    history = px.backfill_price_changes(_t(spark, tables_dir, "prices"))
    kept = history.filter(F.col("run_id").isNull() | (F.col("run_id") != run_id))
    return kept.unionByName(wh.run_rows("price_changes", run_id, attempt))


def load_catalog_run(spark, tables_dir, run_ts=RUN_TS, base_url: str = BASE_URL, warehouse: str | None = None) -> DataFrame:
    """Load the crawl's snapshot as a new run; returns the run's price rows."""
    from .plans.load import load_catalog_run as load
    from .plans.warehouse import open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    snapshot, rejected = _snapshot(spark, tables_dir, base_url, stage_checked=True)
    return load(wh, snapshot, run_ts, rejected=rejected)[2]


def sitemap_catalog_load(spark, tables_dir, run_ts=RUN_TS, base_url: str = BASE_URL, warehouse: str | None = None) -> DataFrame:
    """Load a run from sitemap ids and lookups; returns the run's price rows."""
    from .plans.sitemap import sitemap_catalog_load as load
    from .plans.warehouse import open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    return load(wh, _t(spark, tables_dir, "sitemap_docs"), _responses(spark, tables_dir), run_ts, base_url)[2]


def refresh_volatility(spark, tables_dir, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Recompute volatility at ``as_of`` and upsert it into the metrics of the latest run."""
    from .plans.load import refresh_volatility as refresh
    from .plans.warehouse import new_attempt, open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    top = wh.committed_runs().agg(F.max(F.struct("id", "timestamp")).alias("m")).first()["m"]
    run_id, run_ts = (int(top["id"]), top["timestamp"]) if top else (0, as_of)
    attempt = new_attempt()
    merged = refresh(wh, as_of, run_id, attempt)[1]
    wh.commit_run(run_id, run_ts, attempt, tables=["volatility_metrics"])
    return merged


def scheduled_collection_run(spark, tables_dir, run_ts=RUN_TS, base_url: str = BASE_URL, warehouse: str | None = None) -> DataFrame:
    """Snapshot, load and volatility refresh at ``run_ts``; returns the fresh metrics."""
    from .plans.load import scheduled_collection_run as scheduled
    from .plans.warehouse import open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    return scheduled(wh, _responses(spark, tables_dir), run_ts, base_url)


def publish_site_tables(spark, tables_dir, run_ts=RUN_TS, base_url: str = BASE_URL, warehouse: str | None = None) -> DataFrame:
    """Load the crawl as a run and publish the tables that the web pages read; returns the product table."""
    from .plans.site import publish_site_tables as publish
    from .plans.warehouse import open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    snapshot, rejected = _snapshot(spark, tables_dir, base_url, stage_checked=True)
    return publish(wh, snapshot, run_ts, rejected)


def rebuild_from_archive(spark, tables_dir, base_url: str = BASE_URL, warehouse: str | None = None) -> DataFrame:
    """Replace the prices of archived runs by what their raw pages show; returns all prices after that."""
    from .plans.archive import rebuild_from_archive as rebuild
    from .plans.warehouse import open_warehouse

    return rebuild(open_warehouse(spark, tables_dir, warehouse), _t(spark, tables_dir, "archived_responses"), base_url)


def upgrade_legacy_tables(spark, tables_dir, warehouse: str | None = None, source: str | None = None) -> DataFrame:
    """The old store's price rows in the prices layout, appended beside the run partitions.

    ``source`` names the store (default: its folder); upgrading it again replaces its rows.
    """
    from .plans.load import upgrade_legacy_prices
    from .plans.warehouse import open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    return wh.write_unrun_facts("prices", upgrade_legacy_prices(_t(spark, tables_dir, "legacy_prices")), source or tables_dir)


# ---------------------------------------------------------------------- search

def build_search_index(spark, tables_dir) -> DataFrame:
    """Postings of product name and brand terms."""
    from .operators.search import build_search_index as build

    return build(_t(spark, tables_dir, "products"))


def _search(spark, tables_dir, q, limit, order):
    from .operators import search as se

    products = _t(spark, tables_dir, "products")
    return se.search_products(se.build_search_index(products), products, _t(spark, tables_dir, "prices"), q, limit, order)


def search_products(spark, tables_dir, q: str = SAMPLE_QUERY, limit: int = 20) -> DataFrame:
    """Products whose name or brand hold every query term, by key, with latest prices."""
    return _search(spark, tables_dir, q, limit, "key")


def search_products_ranked(spark, tables_dir, q: str = SAMPLE_QUERY, limit: int = 20) -> DataFrame:
    """The same search ordered by relevance."""
    return _search(spark, tables_dir, q, limit, "rank")


def search_suggestions(spark, tables_dir, q: str = SAMPLE_QUERY) -> DataFrame:
    """The five suggestions shown while typing."""
    from .operators.search import search_suggestions as suggest

    return suggest(_search(spark, tables_dir, (q or "").strip(), 5, "key"))


def browse_results(spark, tables_dir, q: str = SAMPLE_QUERY, sort: str = "relevance", page: int = 1, page_size: int = 40) -> DataFrame:
    """Search with 200 hits, then sort and page them as the results page does."""
    from .operators import search as se

    hits = se.with_positions(_search(spark, tables_dir, q, 200, "key"), ["sku", "ean"])
    return se.browse_results(hits, sort, page, page_size)


def search_page(spark, tables_dir, q: str = SAMPLE_QUERY, sort: str = "price_asc", page: int = 1) -> DataFrame:
    """The results page for a trimmed query: 200 hits, sorted and paged by 40."""
    return browse_results(spark, tables_dir, (q or "").strip(), sort, page, 40)


def product_page(spark, tables_dir, sku: str = SAMPLE_SKU, days: int = 30, as_of=AS_OF) -> DataFrame:
    """One SKU's page as rows: its header, its windowed history and its volatility cards.

    ``section`` tells the three apart; columns not used by a section are null.
    """
    prices = _t(spark, tables_dir, "prices").filter(F.col("sku") == sku)
    header = px.product_summary(prices).select(
        F.lit("summary").alias("section"), "ean", "price", "shown_list_price", "available", "timestamp",
    )
    history = px.history_window(px.price_history(prices, sku), as_of, days).select(
        F.lit("history").alias("section"), "price", "list_price", "available", "timestamp", "label",
    )
    cards = vol.volatility_cards(vol.compute_volatility(prices, as_of)).select(
        F.lit("volatility").alias("section"), "ean", "window_days", "has_data", "cv_pct", "mean_price",
        "stddev_price", "sample_size",
    )
    return header.unionByName(history, allowMissingColumns=True).unionByName(cards, allowMissingColumns=True)


# ------------------------------------------------------------------- streaming

def _stream_folders(spark, purpose, root, checkpoint):
    from .session import scratch_folder

    configure(spark)
    base = scratch_folder(spark, purpose)
    return root or f"{base}/tables", checkpoint or f"{base}/checkpoint"


def stream_latest_prices(spark, tables_dir, root: str | None = None, checkpoint: str | None = None, **opts) -> DataFrame:
    """Stream the prices table into a latest-price-per-key table; returns that table."""
    from .sources.tables import table_path
    from .streaming import prices as sp
    from .streaming.batchlog import glob_of

    root, checkpoint = _stream_folders(spark, "stream-latest", root, checkpoint)
    return sp.stream_latest_prices(spark, glob_of(table_path(tables_dir, "prices")), root, checkpoint, **opts)


def stream_price_changes(spark, tables_dir, root: str | None = None, checkpoint: str | None = None, **opts) -> DataFrame:
    """Stream the prices table through the change detector; returns the emitted changes."""
    from .sources.tables import table_path
    from .streaming import prices as sp
    from .streaming.batchlog import glob_of

    root, checkpoint = _stream_folders(spark, "stream-changes", root, checkpoint)
    return sp.stream_price_changes(spark, glob_of(table_path(tables_dir, "prices")), root, checkpoint, **opts)


def stream_run_summary(spark, tables_dir, root: str | None = None, checkpoint: str | None = None, **opts) -> DataFrame:
    """Stream the prices table into running per-run counts; returns the counts."""
    from .sources.tables import table_path
    from .streaming import prices as sp
    from .streaming.batchlog import glob_of

    root, checkpoint = _stream_folders(spark, "stream-runs", root, checkpoint)
    return sp.stream_run_summary(spark, glob_of(table_path(tables_dir, "prices")), root, checkpoint, **opts)


def stream_ingest(
    spark, tables_dir, run_ts=RUN_TS, base_url: str = BASE_URL, warehouse: str | None = None,
    checkpoint: str | None = None, source: str | None = None, run_id: int | None = None, **opts,
) -> DataFrame:
    """Ingest landed search responses as a stream under one run; returns the run's prices."""
    from .plans.warehouse import open_warehouse
    from .sources.tables import table_path
    from .streaming.batchlog import glob_of
    from .streaming.ingest import stream_ingest as ingest

    configure(spark)
    wh = open_warehouse(spark, tables_dir, warehouse)
    checkpoint = checkpoint or f"{wh.root}/_checkpoint/ingest"
    run_id = run_id if run_id is not None else wh.next_run_id(run_ts)
    source = source or glob_of(table_path(tables_dir, "search_responses"))
    return ingest(spark, source, wh, checkpoint, run_ts, run_id, base_url, **opts)


# ------------------------------------------------------------ tracker reports

def price_extremes(spark, tables_dir, days: int = 90, as_of=AS_OF) -> DataFrame:
    """Trailing low and high price per key, the latest price and whether it is at the low."""
    prices = _t(spark, tables_dir, "prices")
    latest = px.latest_prices(prices.filter(F.col("timestamp") <= _ts(as_of)))
    return rep.price_extremes(prices, latest, as_of, days)


def changes_page(spark, tables_dir, direction: str = "all") -> DataFrame:
    """The price-change page as shown: one card per change."""
    return rep.changes_page(recent_price_changes(spark, tables_dir, limit=100), direction)


def seller_mix(spark, tables_dir, shop_seller_id: str = "1") -> DataFrame:
    """Per archived crawl, how many SKUs a seller other than the shop offers."""
    from .operators.sellers import seller_mix as mix

    return mix(_t(spark, tables_dir, "archived_responses"), shop_seller_id)


def product_versions(spark, tables_dir, base_url: str = BASE_URL) -> DataFrame:
    """How each product's name, brand, link and categories changed over the archived crawls."""
    from .operators import crawls

    checked = crawls.checked_documents(_t(spark, tables_dir, "archived_responses"))
    return crawls.product_versions(crawls.crawl_snapshots(checked, base_url))


def stock_movements(spark, tables_dir) -> DataFrame:
    """Units sold and restocked per key, estimated from the stock seen at successive crawls."""
    from .operators import crawls

    return crawls.stock_movements(crawls.crawl_offers(_t(spark, tables_dir, "archived_responses")))


def installment_offers(spark, tables_dir, run_id: int | None = None) -> DataFrame:
    """How each key of one crawl (default: the newest) can be paid in instalments."""
    from .operators import crawls

    responses = _t(spark, tables_dir, "archived_responses")
    newest = responses.agg(F.max("run_id").alias("run_id")) if run_id is None else spark.range(1).select(F.lit(run_id).alias("run_id"))
    return crawls.installment_offers(crawls.crawl_offers(responses.join(F.broadcast(newest), "run_id", "left_semi")))


def promotion_periods(spark, tables_dir) -> DataFrame:
    """When each key was on promotion, for how long and how deep."""
    from .operators.promotions import promotion_periods as periods

    return periods(_t(spark, tables_dir, "prices"))


def discount_check(spark, tables_dir, days: int = 90) -> DataFrame:
    """Each advertised discount against the prices really asked in the ``days`` before it."""
    from .operators.promotions import discount_check as check

    return check(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "prices"), days)


def unit_prices(spark, tables_dir) -> DataFrame:
    """The products of each category ranked by price per kilo or litre."""
    from .operators.unit_prices import unit_prices as ranked

    catalog = cat.current_catalog(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "prices"))
    return ranked(catalog, _t(spark, tables_dir, "product_categories"), _t(spark, tables_dir, "categories"))


def delisted_products(spark, tables_dir) -> DataFrame:
    """Products missing from the latest run with prices, and how many runs they missed."""
    return rep.delisted_products(
        _t(spark, tables_dir, "products"), _t(spark, tables_dir, "runs"), _t(spark, tables_dir, "prices")
    )


def price_drop_alerts(spark, tables_dir, days: int = 30, as_of=AS_OF) -> DataFrame:
    """Keys whose latest price of the last ``days`` is below their earlier low of that period."""
    return rep.price_drop_alerts(_t(spark, tables_dir, "prices"), as_of, days)


def category_price_index(spark, tables_dir, first_day=HISTORY_START, last_day=AS_OF) -> DataFrame:
    """Median current price per top-level category at every midnight of the history."""
    return rep.category_price_index(
        _t(spark, tables_dir, "prices"), _t(spark, tables_dir, "product_categories"),
        _t(spark, tables_dir, "categories"), first_day, last_day,
    )


def inflation_index(spark, tables_dir) -> DataFrame:
    """How much dearer the same goods became from month to month, for the shop and every category."""
    from .operators.inflation import inflation_index as index

    return index(
        _t(spark, tables_dir, "prices"), _t(spark, tables_dir, "product_categories"), _t(spark, tables_dir, "categories")
    )


def crawl_audit(spark, tables_dir, warehouse: str | None = None) -> DataFrame:
    """A crawl's products against sitemaps, lookups and catalog; the pages that failed are kept as a table of the run."""
    from .operators.crawl_audit import crawl_audit as audit
    from .operators.crawl_audit import failed_pages
    from .operators.extract import split_malformed as split
    from .plans.warehouse import new_attempt, open_warehouse

    wh = open_warehouse(spark, tables_dir, warehouse)
    failed = failed_pages(_responses(spark, tables_dir))
    wh.write_staging("failed_pages", failed, _new_run(spark, tables_dir, RUN_TS), new_attempt())
    return audit(
        split(_listing_docs(spark, tables_dir)), distinct_product_ids(spark, tables_dir),
        match_requested_products(spark, tables_dir), _t(spark, tables_dir, "products"),
    )


def price_drop_forecast(spark, tables_dir, as_of=FORECAST_AS_OF, days: int = 14) -> DataFrame:
    """Buy now or wait: how likely each product is to become cheaper within ``days`` days."""
    from .operators.forecast import price_drop_forecast as forecast

    return forecast(_t(spark, tables_dir, "prices"), as_of, days)


def migrate_old_history(spark, tables_dir, folder: str | None = None, gap_minutes: int = 60) -> DataFrame:
    """All prices with every observation from before runs existed under a run; ``folder`` then holds the new tables."""
    from .plans.migrate import CARRIED
    from .plans.migrate import migrate_old_history as migrate
    from .session import scratch_folder

    names = ("runs", "prices", "legacy_prices", *CARRIED)
    tables = {name: _t(spark, tables_dir, name) for name in names}
    return migrate(tables, folder or scratch_folder(spark, "migrated"), gap_minutes)
