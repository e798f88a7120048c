"""The price drop forecast: its prices against a plain reading, its probabilities against what came after."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from pricelab import schemas
from pricelab.operators.forecast import price_drop_forecast
from pricelab.sources.tables import read_table

from .conftest import tables_dir

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale, as_of, bound", [
    ("sf0.1", dt.datetime(2026, 11, 15, tzinfo=UTC), 0.95), ("sf0.1", dt.datetime(2026, 10, 4, tzinfo=UTC), 0.95),
    ("sf0.01", dt.datetime(2026, 11, 15, tzinfo=UTC), 1.0),
])
def test_forecast_beats_the_mean_rate(spark, scale, as_of, bound):
    prices = read_table(spark, tables_dir(scale), "prices").filter("price > 0")
    got = price_drop_forecast(prices, as_of).toPandas()
    assert not got.duplicated(["sku", "ean"]).any() and got["drop_probability"].between(0, 1).all()
    later = prices.filter((F.col("timestamp") > F.lit(as_of)) & (F.col("timestamp") <= F.lit(as_of + dt.timedelta(14))))
    lows = later.groupBy("sku", "ean").agg(F.min("price").alias("low")).toPandas()
    both = got.merge(lows, on=["sku", "ean"])
    dropped = (both["low"] < both["price"]).astype(float)
    error = ((both["drop_probability"] - dropped) ** 2).mean()
    assert len(both) >= 200 and error < bound * dropped.mean() * (1 - dropped.mean())


def test_price_rule_odd_rows_and_the_future(spark):
    as_of = dt.datetime(2026, 11, 15, tzinfo=UTC)

    def row(sku, days_ago, price):
        return sku, "", None if price is None else D(price), None, True, as_of - dt.timedelta(days=days_ago), 1

    rows = [
        row("a", 0, "9"), row("a", 0, "8"), row("a", 0, "8"), row("a", 3, "2"),  # lowest at the latest time
        row("b", 7, "5"), row("b", 1, None), row("b", 2, "0"),  # the edge counts, null and 0 do not
        row("c", 7.01, "5"), row("d", -1, "5"), row("e", 30, "5"), row("e", 6, "7"),
    ]
    prices = spark.createDataFrame(rows, schemas.struct_type(schemas.PRICES))
    for days in (1, 14, 60):
        got = sorted(map(tuple, price_drop_forecast(prices, as_of, days).collect()))
        assert [(r[0], r[2]) for r in got] == [("a", D("8.0000")), ("b", D("5.0000")), ("e", D("7.0000"))]
        past = price_drop_forecast(prices.filter(F.col("timestamp") <= F.lit(as_of)), as_of, days)
        assert got == sorted(map(tuple, past.collect())) and all(0 <= r[3] <= 1 for r in got)
    assert price_drop_forecast(prices.limit(0), as_of).count() == 0
