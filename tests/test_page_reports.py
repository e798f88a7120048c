"""Reports on sellers, change pages, metric refreshes and products no longer seen, on small worked cases."""

import datetime as dt
import json

from pricelab.operators import reports, sellers, volatility


def utc(day, hour=3):
    return dt.datetime(2026, 11, day, hour, 12, tzinfo=dt.timezone.utc)


def product(id, *items):
    return {"productId": id, "items": [{"itemId": sku, "sellers": [{"sellerId": s, "commertialOffer": {"Price": 1}} for s in who], "images": []} for sku, who in items]}


def page(run, number, products, hour=1, status=200):
    return run, number, status, json.dumps({"products": products}), utc(1, hour)


def test_first_sellers_other_than_the_shop_count(spark):
    # Made up for the test.
    rows = [
        page(1, 1, [product("p", ("a", ["1", "x"]), ("b", ["x"])), product("q", ("c", ["y", "1"]), ("", ["x"]), ("d", [""]))]),
        page(1, 2, [product("r", ("e", ["x"]))], hour=1), page(1, 2, [product("r", ("e", ["1"]))], hour=2),
        page(2, 1, [{"productId": "p", "items": None}]), page(3, 1, [], status=500),
    ]
    df = spark.createDataFrame(rows, "run_id long, page int, status int, body string, fetched_at timestamp")
    got = {r.run_id: tuple(r)[1:] for r in sellers.seller_mix(df).collect()}
    assert got == {1: (5, 2, 2, 40.0), 2: (0, 0, 0, None), 3: (0, 0, 0, None)}


def test_change_page_cards(spark):
    rows = [("1", "a", "Café", "Nativa", 10.0, 1234.555, 2.5, utc(29, 15)), ("2", "a", None, None, 2.0, 1.0, -50.0, utc(30))]
    df = spark.createDataFrame(rows, "sku string, ean string, name string, brand string, old_price double, new_price double, change_percent double, timestamp timestamp")
    cards = [tuple(r) for r in reports.changes_page(df).orderBy("position").collect()]
    assert cards[0] == (1, "2", "a", "—", " · 30/11, 00:12", "R$ 1,00", "R$ 2,00", "-50.00%")
    assert cards[1] == (2, "1", "a", "Café", "Nativa · 29/11, 12:12", "R$ 1.234,56", "R$ 10,00", "+2.50%")
    assert reports.changes_page(df, "up").count() == 1


def test_refresh_report_counts(spark):
    ddl = "sku string, ean string, window_days int, stddev_price decimal(24,6), mean_price decimal(24,6), cv decimal(24,6), sample_size long, computed_at timestamp"
    row = lambda sku, window, cv=1: (sku, "", window, None, None, None if cv is None else dt_decimal(cv), 10, utc(1))
    old = spark.createDataFrame([row("a", 7), row("b", 7, None), row("a", 30)], ddl)
    new = spark.createDataFrame([row("a", 7), row("c", 7, None)], ddl)
    got = sorted(map(tuple, volatility.volatility_refresh_report(old, new).collect()))
    assert got == [(7, 2, 1, 1, 3, 2), (30, 0, 0, 1, 1, 0), (90, 0, 0, 0, 0, 0)]


def dt_decimal(value):
    from decimal import Decimal

    return Decimal(value)


def test_missed_runs_are_counted_after_any_last_sighting(spark):
    runs = spark.createDataFrame([(1, utc(1)), (2, utc(2)), (3, utc(3)), (4, utc(4))], "id long, timestamp timestamp")
    prices = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "run_id long")
    seen = [("now", utc(3)), ("once", utc(1)), ("between", utc(1, 9)), ("never", None), ("late", utc(4))]
    products = spark.createDataFrame([(k, "", t) for k, t in seen], "sku string, ean string, last_seen timestamp")
    got = {r.sku: r.missed_runs for r in reports.delisted_products(products, runs, prices).collect()}
    assert got == {"once": 2, "between": 2, "never": 3}
