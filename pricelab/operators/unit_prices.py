"""Prices per kilo and litre, read from the pack sizes in product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import round_half_up
from ..schemas import KEY, MEASURE, MONEY

#: An optional whole number and "x", a number with an optional decimal comma, and the unit.
SIZE = r"(?<![\p{L}\p{N},.])(?:(\d+)\s*[xX]\s*)?(\d+(?:,\d+)?)\s*([kK]?[gG]|[mM]?[lL])(?![\p{L}\p{N}])"


def pack_size(name: Column) -> tuple[Column, Column]:
    """Unit (``kg`` or ``l``) and amount of the last size in a name; null without one."""
    last = lambda group: F.try_element_at(F.regexp_extract_all(name, F.lit(SIZE), F.lit(group)), F.lit(-1))
    unit = F.lower(last(3))
    times = F.when(last(1) == "", F.lit("1")).otherwise(last(1)).try_cast("decimal(9,0)")
    number = F.replace(last(2), F.lit(","), F.lit(".")).try_cast("decimal(18,6)")
    amount = times * number * F.when(unit.isin("g", "ml"), F.lit("0.001")).otherwise("1").cast("decimal(4,3)")
    return F.when(unit.endswith("g"), "kg").otherwise(F.when(unit.isNotNull(), "l")), amount.cast(MEASURE)


def unit_prices(catalog: DataFrame, bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """Priced products with a pack size, ranked by unit price in each of their third-level categories.

    Equal unit prices share a position.  Positions come from counts per distinct
    price, added up within whole currency units first, so that no task holds a
    whole category.
    """
    unit, amount = pack_size(F.col("name"))
    sized = catalog.filter("price > 0").select(*KEY, "name", "price", unit.alias("unit"), amount.alias("amount")).filter("amount > 0")
    per_unit = round_half_up(F.col("price") / F.col("amount"), 4).cast(MONEY)
    leaves = categories.filter("level3 IS NOT NULL").select(F.col("id").alias("category_id")).distinct()
    links = bridge.select(*KEY, "category_id").distinct().join(leaves, "category_id", "left_semi")
    rows = sized.withColumn("unit_price", per_unit).join(links, KEY)

    group = ["category_id", "unit"]
    counts = rows.groupBy(*group, "unit_price").agg(F.count("*").alias("n")).withColumn("band", F.floor("unit_price"))
    before = lambda by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    lower = lambda by: F.coalesce(F.sum("n").over(before(by)), F.lit(0))
    bands = counts.groupBy(*group, "band").agg(F.sum("n").alias("n")).select(*group, "band", lower([*group, "band"]).alias("below"))
    within = counts.select(*group, "band", "unit_price", lower([*group, "band", "unit_price"]).alias("inside"))
    places = within.join(bands, [*group, "band"]).select(*group, "unit_price", (F.lit(1) + F.col("below") + F.col("inside")).alias("position"))
    return rows.join(places, [*group, "unit_price"]).select("category_id", *KEY, "name", "price", "unit", "amount", "unit_price", "position")
