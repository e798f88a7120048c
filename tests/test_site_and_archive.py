"""Published site tables and rebuilt runs against what the whole history gives."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricelab import jobs
from pricelab.operators import catalog as cat
from pricelab.operators import prices as px
from pricelab.operators import reports as rep
from pricelab.operators import search as se
from pricelab.operators import volatility as vol
from pricelab.plans import archive, site
from pricelab.plans.load import load_catalog_run, run_price_rows
from pricelab.plans.warehouse import new_attempt, open_warehouse
from pricelab.schemas import SNAPSHOT

from .conftest import rows_of_spark

KEY = ["sku", "ean"]


def crawl(spark, **prices):
    """A made-up crawl: one product for each name, with its price (None: listed without a price)."""
    item = lambda k, p: (k, "7", k, None if p is None else str(p), "20", p is not None, None)
    rows = [(f"p{k}", f"Café {k}", "Marca", f"u/{k}", ["/A/B/C/"], [item(k, p)]) for k, p in prices.items()]
    text = SNAPSHOT.replace("decimal(18,4)", "string")
    df = spark.createDataFrame(rows, text)
    from pricelab.schemas import struct_type

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_type(SNAPSHOT)])


def day(n):
    return f"2026-03-{n:02d} 06:00:00"


def from_history(wh, as_of):
    """The product table computed from the whole history with the read jobs."""
    prices, products = wh.facts("prices"), wh.current("products")
    changes = px.backfill_price_changes(prices)
    newest = changes.groupBy(*KEY).agg(F.max("timestamp").alias("timestamp"))
    changes = changes.join(newest, [*KEY, "timestamp"]).dropDuplicates(KEY).select(*KEY, "old_price", "change_percent", F.col("timestamp").alias("changed_at"))
    out = cat.current_catalog(products, prices).join(changes, KEY, "left")
    metrics = vol.compute_volatility(prices, as_of)
    for w in (7, 30, 90):
        out = out.join(metrics.filter(F.col("window_days") == w).select(*KEY, F.col("cv").alias(f"cv_{w}")), KEY, "left")
    return out.select(*site.PRODUCT_COLUMNS)


def check(wh, published, as_of):
    assert rows_of_spark(published) == rows_of_spark(from_history(wh, as_of))
    now = site.published_site(wh)
    assert rows_of_spark(now.products) == rows_of_spark(published)
    assert rows_of_spark(now.changes.select(*px.CHANGE_COLUMNS)) == rows_of_spark(px.backfill_price_changes(wh.facts("prices")).select(*px.CHANGE_COLUMNS))
    assert rows_of_spark(now.postings) == rows_of_spark(se.build_search_index(wh.current("products")))


def test_publications_equal_the_whole_history_after_any_runs(spark, monkeypatch):
    monkeypatch.setattr(site, "MAX_PARTS", 2)
    wh = open_warehouse(spark, None)
    for n, prices in enumerate([dict(a=10, b=5, c=None), dict(a=12, b=None, c=3, d=4), dict(b=6, c=4)], start=1):
        last = site.publish_site_tables(wh, crawl(spark, **prices), day(n))
    check(wh, last, day(3))
    # A run that is loaded but not published counts in the next publication; a retry publishes the same tables.
    load_catalog_run(wh, crawl(spark, a=8, e=2), day(4))
    last = site.publish_site_tables(wh, crawl(spark, a=7, f=2), day(5))
    check(wh, last, day(5))
    assert rows_of_spark(site.publish_site_tables(wh, crawl(spark, a=7, f=2), day(5))) == rows_of_spark(last)


@pytest.mark.parametrize(("old_day", "passes"), [(1, 1), (9, 2)])
def test_a_first_publication_reduces_the_history_to_latest_prices_once(spark, monkeypatch, old_day, passes):
    wh, calls, reduce_history = open_warehouse(spark, None), [], px.latest_and_compared
    monkeypatch.setattr(px, "latest_and_compared", lambda prices: calls.append(1) or reduce_history(prices))
    # Made-up observations outside any run, two of them at one time; those of day 9 are newer than the run.
    old = [("a", "10", day(1)), ("a", "12", day(old_day)), ("b", "5", day(old_day)), ("b", "6", day(old_day)), ("c", None, day(old_day))]
    rows = spark.createDataFrame(old, "sku string, price string, timestamp string").selectExpr(
        "sku", "'7' ean", "price", "null list_price", "true available", "timestamp(timestamp) timestamp", "null run_id"
    )
    wh.write_unrun_facts("prices", rows, "old")
    check(wh, site.publish_site_tables(wh, crawl(spark, a=13, c=3), day(3)), day(3))
    assert len(calls) == passes
    check(wh, site.publish_site_tables(wh, crawl(spark, a=12, b=6), day(10)), day(10))


def test_pages_read_the_published_tables_alone(spark):
    wh = open_warehouse(spark, None)
    earlier = [("a", "7", 10 + n % 3, n) for n in range(1, 11)]
    history = spark.createDataFrame(earlier, "sku string, ean string, price int, day int").selectExpr("*", "price AS list_price", "true AS available", "make_timestamp(2026, 3, day, 6, 0, 0) AS timestamp", "CAST(NULL AS bigint) AS run_id")
    wh.write_unrun_facts("prices", history, "an older store")
    site.publish_site_tables(wh, crawl(spark, a=13, b=5), day(11))
    now, prices, products = site.published_site(wh), wh.facts("prices"), wh.current("products")
    found = se.search_products(now.postings, now.products, now.latest_prices, "café a")
    assert rows_of_spark(found) == rows_of_spark(se.search_products(se.build_search_index(products), products, prices, "café a")) != []
    assert rows_of_spark(rep.recent_price_changes(now.changes, now.products)) == rows_of_spark(rep.recent_price_changes(px.backfill_price_changes(prices), products)) != []
    assert rows_of_spark(vol.top_volatility(now.metrics, now.products)) == rows_of_spark(vol.top_volatility(vol.compute_volatility(prices, day(11)), products)) != []


def test_a_stop_midway_leaves_the_old_publication(spark, monkeypatch):
    wh = open_warehouse(spark, None)
    before = rows_of_spark(site.publish_site_tables(wh, crawl(spark, a=10), day(1)))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("product_table", "refresh_volatility"):
        with monkeypatch.context() as patched:
            patched.setattr(site, step, stop)
            with pytest.raises(RuntimeError):
                site.publish_site_tables(wh, crawl(spark, a=11), day(2))
        assert rows_of_spark(site.published_site(wh).products) == before
    check(wh, site.publish_site_tables(wh, crawl(spark, a=11), day(2)), day(2))


def test_a_load_compares_with_prices_that_other_jobs_wrote(spark):
    wh = open_warehouse(spark, None)
    load_catalog_run(wh, crawl(spark, a=10), day(1))
    attempt = new_attempt()
    from pricelab.operators.extract import flatten_skus

    wh.write_run_facts("prices", run_price_rows(flatten_skus(crawl(spark, a=12)), day(2), 2), 2, attempt)
    wh.commit_run(2, day(2), attempt, tables=["prices"])
    run_id, _, _ = load_catalog_run(wh, crawl(spark, a=12), day(3))
    assert run_id == 3 and wh.committed_run_rows("price_changes", 3).isEmpty()


def pages(spark, crawls):
    """Made-up listing pages: one crawl per run id, with prices by sku; a price of "bad" makes a rejected product."""
    rows = []
    for run, prices in crawls.items():
        product = lambda k, p: {"productId": k, "productName": k, "items": [{"itemId": k, "ean": "7", "images": [], "sellers": [] if p == "bad" else [{"commertialOffer": {"Price": p, "ListPrice": 20, "IsAvailable": True}}]}]}
        rows.append((run, 1, 200, json.dumps({"products": [product(k, p) for k, p in prices.items()]}), dt.datetime(2026, 3, 1)))
    return spark.createDataFrame(rows, "run_id long, page int, status int, body string, fetched_at timestamp")


def test_rebuilt_runs_replace_all_their_rows_and_correct_later_changes(spark):
    wh = open_warehouse(spark, None)
    for n, price in enumerate([10, 99, 12], start=1):
        site.publish_site_tables(wh, crawl(spark, a=price, b=5), day(n))
    found = pages(spark, {2: {"a": 11, "x": "bad"}, 3: {"y": "bad"}, 77: {"a": 1}})
    rebuilt = archive.rebuild_from_archive(wh, found, "https://loja.example")
    prices = {(r.run_id, r.sku): float(r.price) for r in rebuilt.collect()}
    assert prices == {(1, "a"): 10, (1, "b"): 5, (2, "a"): 11, (3, "a"): 12, (3, "b"): 5}
    assert rows_of_spark(wh.change_log()) == rows_of_spark(px.backfill_price_changes(rebuilt)) and wh.change_log().count() == 2
    rejects = spark.read.parquet(wh.path("rebuild_rejects")).collect()
    assert {(r.run_id, r.reason) for r in rejects} == {(2, "sellers_empty"), (3, "sellers_empty")}
    again = archive.rebuild_from_archive(wh, found, "https://loja.example")
    assert rows_of_spark(again) == rows_of_spark(rebuilt) and wh.change_log().count() == 2
    # The next publication and the next load start from the repaired history.
    check(wh, site.publish_site_tables(wh, crawl(spark, a=12, b=6), day(4)), day(4))


def test_a_stop_before_the_commit_leaves_the_old_history(spark, monkeypatch):
    wh = open_warehouse(spark, None)
    load_catalog_run(wh, crawl(spark, a=10), day(1))
    before = rows_of_spark(wh.facts("prices"))
    with monkeypatch.context() as patched:
        patched.setattr(type(wh), "commit", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            archive.rebuild_from_archive(wh, pages(spark, {1: {"a": 11}}), "https://loja.example")
    assert rows_of_spark(wh.facts("prices")) == before
    assert archive.rebuild_from_archive(wh, pages(spark, {1: {"z": "bad"}}), "https://loja.example").count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilding_the_stored_runs_keeps_all_other_rows(spark, scale):
    from .conftest import tables_dir
    from .test_brute_force_documents import dec
    from .test_crawls_and_offers import brute_offers

    got = jobs.rebuild_from_archive(spark, tables_dir(scale))
    archived = {run for run, *_ in brute_offers(scale)}
    old = jobs._t(spark, tables_dir(scale), "prices")
    kept = lambda df: df.filter(F.col("run_id").isNull() | ~F.col("run_id").isin(list(archived)))
    assert rows_of_spark(kept(got)) == rows_of_spark(kept(old))
    expected = {key: {dec(offer.get("Price")) for _, offer in offers} for key, offers in brute_offers(scale).items()}
    new = got.filter(F.col("run_id").isin(list(archived))).collect()
    assert len(new) == len(expected) and all(r.price in expected[r.run_id, r.sku, r.ean] for r in new)
