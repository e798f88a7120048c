"""The crawl audit and the like-for-like index on small tables with known answers."""

import datetime as dt
from decimal import Decimal as D

from pricelab import schemas
from pricelab.operators.crawl_audit import crawl_audit, failed_pages
from pricelab.operators.inflation import inflation_index

UTC = dt.timezone.utc


def test_audit_puts_all_sources_together(spark):
    t = dt.datetime(2026, 11, 1, tzinfo=UTC)
    checked = spark.createDataFrame(
        [("1", True), ("1", False), ("2", False), ("2", False), (None, True)], "product_id string, ok boolean"
    )
    ids = "product_id string"
    sitemap = spark.createDataFrame([("1",), ("3",), ("3",), ("03",)], ids)
    lookups = spark.createDataFrame([("2",), ("4",)], ids)
    products = spark.createDataFrame(
        [("1", t), ("1", t + dt.timedelta(days=1)), ("5", None), (None, t)], "product_id string, last_seen timestamp"
    )
    got = {r[0]: tuple(r)[1:5] + (r["last_seen"] is not None,) for r in crawl_audit(checked, sitemap, lookups, products).collect()}
    assert got == {
        "1": ("kept", True, False, True, True),
        "2": ("rejected", False, True, False, False),
        "3": ("missed", True, False, False, False),
        "03": ("missed", True, False, False, False),
        "4": ("missed", False, True, False, False),
        "5": ("missed", False, False, True, False),
    }
    newest = crawl_audit(checked, sitemap, lookups, products).filter("product_id = '1'")
    assert newest.filter("last_seen = timestamp'2026-11-02 00:00:00'").count() == 1
    assert crawl_audit(checked.limit(0), sitemap.limit(0), lookups.limit(0), products.limit(0)).count() == 0


def test_failed_pages_have_no_readable_response(spark):
    rows = [  # made up for the test: error bodies and cut or trailing text
        (1, 200, '{"products": []}'), (2, 200, "{}"), (3, 500, "{}"), (3, 200, "{}"), (4, 500, "{}"), (4, 200, None),
        (5, 200, '{"products": ['), (6, 200, "<html>"), (7, 200, "[]"), (8, 200, "{} x"), (9, 200, ""), (None, 500, ""),
    ]
    got = failed_pages(spark.createDataFrame(rows, "page int, status int, body string")).collect()
    assert {r["page"]: r["responses"] for r in got} == {4: 2, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1}


def test_index_chains_over_gaps_and_ignores_repeats(spark):
    def row(sku, month, day, price):
        return sku, "", None if price is None else D(price), None, True, dt.datetime(2026, month, day, tzinfo=UTC), 1

    rows = [
        row("a", 1, 1, "10"), row("a", 1, 1, "10"), row("a", 1, 31, "30"),  # mean 20, the repeat counts once
        row("a", 2, 1, "40"), row("a", 4, 1, "40"), row("a", 5, 1, "20"),  # no March: April is not compared
        row("b", 1, 5, "5"), row("b", 2, 5, "2.5"), row("b", 3, 5, "0"), row("b", 3, 6, None),
    ]
    prices = spark.createDataFrame(rows, schemas.struct_type(schemas.PRICES))
    links = spark.createDataFrame([("a", "", 1), ("a", "", 1), ("b", "", 2), ("c", "", 2)], "sku string, ean string, category_id bigint")
    categories = spark.createDataFrame([(1, "/x/"), (2, "/y/"), (3, "/z/")], "id bigint, category_path string")
    got = {
        (r["category_id"], r["category_path"], r["month"].month): (r["keys"], round(r["ratio"], 9), round(r["index"], 9))
        for r in inflation_index(prices, links, categories).collect()
    }
    assert got == {
        (None, None, 2): (2, 1.0, 100.0), (None, None, 5): (1, 0.5, 50.0),
        (1, "/x/", 2): (1, 2.0, 200.0), (1, "/x/", 5): (1, 0.5, 100.0),
        (2, "/y/", 2): (1, 0.5, 50.0),
    }
    assert inflation_index(prices.limit(0), links, categories).count() == 0
