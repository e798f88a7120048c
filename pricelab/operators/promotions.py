"""Promotions over time, and whether advertised discounts are real.

Both jobs first reduce the history to one row per key and timestamp, partly on the
tasks that read it, so a key with very many repeated rows is never sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KEY
from .catalog import current_catalog, current_discounts


def promotion_periods(prices: DataFrame) -> DataFrame:
    """Longest stretches of successive timestamps at which a key sold below its list price.

    Rows without a positive price and list price say nothing: timestamps with only
    such rows do not end a promotion.  A promotion is ``ongoing`` if the key has no
    later timestamp that says anything.
    """
    telling = prices.filter((F.col("price") > 0) & (F.col("list_price") > 0) & F.col("timestamp").isNotNull())
    cut = F.col("list_price") > F.col("price")
    pct = (F.col("list_price") - F.col("price")).cast("double") / F.col("list_price").cast("double") * 100
    moments = telling.groupBy(*KEY, "timestamp").agg(F.min(F.when(cut, F.col("price"))).alias("lowest"), F.max(F.when(cut, pct)).alias("deepest"))
    by_time = Window.partitionBy(*KEY).orderBy("timestamp")
    # Moments of one promotion have the same number of full-price moments before them.
    placed = moments.withColumn("ended", F.count_if(F.col("lowest").isNull()).over(by_time)).withColumn("last", F.max("timestamp").over(Window.partitionBy(*KEY)))
    periods = placed.filter("lowest IS NOT NULL").groupBy(*KEY, "ended").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("last_seen"), F.count("*").alias("observations"),
        F.min("lowest").alias("lowest_price"), F.max("deepest").alias("deepest_pct"), F.max("last").alias("last"),
    )
    return periods.withColumn("ongoing", F.col("last_seen") == F.col("last")).drop("ended", "last")


def discount_check(products: DataFrame, prices: DataFrame, days: int = 90) -> DataFrame:
    """Every current discount with the highest price asked in the ``days`` before the key's latest row.

    A discount is ``genuine`` if the list price, or more, was really asked then.
    ``real_pct`` is the discount from that highest price; without earlier prices
    both are null.
    """
    offered = current_discounts(current_catalog(products, prices)).select(*KEY, "name", "price", "list_price")
    moments = prices.groupBy(*KEY, "timestamp").agg(F.max("price").alias("asked"))
    latest = moments.groupBy(*KEY).agg(F.max("timestamp").alias("latest"))
    span = F.expr(f"INTERVAL {int(days) * 24} HOURS")
    earlier = moments.join(latest, KEY).filter((F.col("timestamp") < F.col("latest")) & (F.col("timestamp") >= F.col("latest") - span))
    top = earlier.groupBy(*KEY).agg(F.max("asked").alias("top_price"))
    real = F.when(F.col("top_price") != 0, (F.col("top_price") - F.col("price")).cast("double") / F.col("top_price").cast("double") * 100)
    return offered.join(top, KEY, "left").select(*KEY, "name", "price", "list_price", "top_price", real.alias("real_pct"), (F.col("top_price") >= F.col("list_price")).alias("genuine"))
