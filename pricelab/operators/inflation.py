"""Like-for-like price levels of the shop and its categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KEY


def monthly_relatives(prices: DataFrame) -> DataFrame:
    """``K, month, change``: log of a key's mean price over that of the calendar month before.

    A monthly price is the mean over the key's distinct pairs of time and price
    above 0.  Repeated rows fall together before the shuffle, so a key that
    holds much of the history is not one task's work.  Keys without a price in
    the month before give no row for a month.
    """
    seen = prices.filter(F.col("price") > 0).select(*KEY, "timestamp", "price").distinct()
    month = F.trunc("timestamp", "month").alias("month")
    monthly = seen.groupBy(*KEY, month).agg(F.avg(F.col("price").cast("double")).alias("mean"))
    by_key = Window.partitionBy(*KEY).orderBy("month")
    before = monthly.withColumns({"last_month": F.lag("month").over(by_key), "last_mean": F.lag("mean").over(by_key)})
    return before.filter(F.add_months("last_month", 1) == F.col("month")).select(
        *KEY, "month", F.log(F.col("mean") / F.col("last_mean")).alias("change")
    )


def inflation_index(prices: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Per group and month: keys compared, the geometric mean of their relatives, and the chained index.

    Groups are the whole shop (``category_id`` and ``category_path`` null) and
    every category with the keys linked to it.  As a key counts only where it
    has a price in both months, products that join or leave the assortment do
    not move the index.  A month without compared keys has no row and leaves
    the index as it was; it starts from 100 before a group's first row.
    """
    relatives = monthly_relatives(prices)
    totals = (F.count(F.lit(1)).alias("keys"), F.avg("change").alias("change"))
    shop = relatives.groupBy("month").agg(*totals).select(
        F.lit(None).cast("bigint").alias("category_id"), F.lit(None).cast("string").alias("category_path"),
        "month", "keys", "change",
    )
    members = links.select(*KEY, "category_id").distinct()
    per_category = relatives.join(members, KEY).groupBy("category_id", "month").agg(*totals)
    named = per_category.join(categories.select(F.col("id").alias("category_id"), "category_path"), "category_id")
    groups = shop.unionByName(named)
    so_far = Window.partitionBy("category_id", "category_path").orderBy("month")
    return groups.select(
        "category_id", "category_path", "month", "keys", F.exp("change").alias("ratio"),
        (100 * F.exp(F.sum("change").over(so_far))).alias("index"),
    )
