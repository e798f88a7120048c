"""How likely each product is to become cheaper soon, learned from the price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import MICROS_PER_DAY, days_before, ts_lit
from ..schemas import KEY

RECENT_DAYS = 7
SPAN = 3  # periods looked back on for a key's low and high
LOW_STEPS, HIGH_STEPS = 4, 5
CELLS = LOW_STEPS * HIGH_STEPS
PRIOR_CASES = 20


def _newest(when: Column | None = None) -> Column:
    """The lowest price at the latest time, as a struct of the time and the negated price."""
    found = F.struct("timestamp", (-F.col("price")).alias("negated"))
    return F.max(found if when is None else F.when(when, found)).alias("newest")


def _cell(price: Column, low: Column, high: Column) -> Column:
    """Where a price stands: tenths above the span's low, and twentieths that its high lies above it."""
    price, low, high = (c.cast("double") for c in (price, low, high))
    above = F.least(F.lit(LOW_STEPS - 1), F.floor((price / low - 1) * 10))
    below = F.least(F.lit(HIGH_STEPS - 1), F.floor((high / price - 1) * 20))
    return (above * HIGH_STEPS + below).cast("int")


def drop_rates(prices: DataFrame, as_of, days: int) -> DataFrame:
    """``cell, drop_probability``: how often a price that stood so was undercut in the next ``days`` days.

    The history up to ``as_of`` is cut into periods of ``days`` days, counted
    back from ``as_of``, and reduced to one row per key and period.  Each period
    that another one follows is a case: its last price, against the low and high
    of that and the two periods before, and whether the next one went below it.
    Cells with few cases lean towards the overall rate (one half without any case).
    """
    age = F.unix_micros(ts_lit(as_of)) - F.unix_micros("timestamp")
    period = F.floor(age / (days * MICROS_PER_DAY)).cast("int").alias("period")
    known = prices.filter((F.col("price") > 0) & (F.col("timestamp") <= ts_lit(as_of)))
    periods = known.groupBy(*KEY, period).agg(F.min("price").alias("low"), F.max("price").alias("high"), _newest())
    by_key = Window.partitionBy(*KEY).orderBy("period")
    span = by_key.rangeBetween(0, SPAN - 1)
    cases = periods.select(
        _cell(-F.col("newest.negated"), F.min("low").over(span), F.max("high").over(span)).alias("cell"),
        (F.lag("low").over(by_key) < -F.col("newest.negated")).cast("int").alias("dropped"),
        (F.lag("period").over(by_key) == F.col("period") - 1).alias("followed"),
    ).filter("followed")
    counts = cases.groupBy("cell").agg(F.sum("dropped").alias("drops"), F.count(F.lit(1)).alias("cases"))
    grid = prices.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell"))
    filled = grid.join(counts, "cell", "left").fillna(0, ["drops", "cases"])
    every = Window.partitionBy(F.lit(0))  # the grid's few rows
    overall = F.coalesce(F.try_divide(F.sum("drops").over(every), F.sum("cases").over(every)), F.lit(0.5))
    return filled.select(
        "cell", ((F.col("drops") + PRIOR_CASES * overall) / (F.col("cases") + PRIOR_CASES)).alias("drop_probability")
    )


def price_drop_forecast(prices: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per key priced in the last 7 days: its price and how likely a lower one is within ``days`` days.

    The price is the lowest one above 0 at the key's latest time.  Rows after
    ``as_of`` are not read.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    since = days_before(as_of, max(SPAN * days, RECENT_DAYS))
    span = prices.filter(
        (F.col("price") > 0) & (F.col("timestamp") >= ts_lit(since)) & (F.col("timestamp") <= ts_lit(as_of))
    )
    recent = F.col("timestamp") >= ts_lit(days_before(as_of, RECENT_DAYS))
    current = span.groupBy(*KEY).agg(F.min("price").alias("low"), F.max("price").alias("high"), _newest(recent))
    priced = current.filter(F.col("newest").isNotNull()).withColumn("price", (-F.col("newest.negated")).cast("decimal(18,4)"))
    standing = priced.select(*KEY, "price", _cell(F.col("price"), F.col("low"), F.col("high")).alias("cell"))
    # One row for each of the grid's cells, whatever the history's size.
    rates = F.broadcast(drop_rates(prices, as_of, days))
    return standing.join(rates, "cell").select(*KEY, "price", "drop_probability")
