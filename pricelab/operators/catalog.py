"""Catalog dimensions: products, categories, the product-category bridge and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import numbered
from ..functions.paths import path_levels
from ..schemas import KEY
from .prices import latest_rows

PRODUCT_COLUMNS = ["sku", "ean", "product_id", "name", "brand", "url", "image", "first_seen", "last_seen"]


def product_fields(products: DataFrame, fields=("name", "brand", "url", "image")) -> DataFrame:
    """One row per key with its descriptive fields.

    Copies of a key collapse to one row; should a key's rows differ, the
    largest field tuple is taken, so the choice does not depend on row order.
    """
    return products.groupBy(*KEY).agg(F.max(F.struct(*fields)).alias("f")).select(
        *KEY, *[F.col(f"f.{c}").alias(c) for c in fields]
    )


def current_catalog(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Every product with the price, list price and availability of its latest row.

    Keys never priced get nulls.  The latest rows are one aggregate over the
    price history (partial aggregation per map task), joined to products by
    key; Spark picks the join strategy at run time from the measured sizes.
    """
    latest = latest_rows(prices, ["price", "list_price", "available"])
    return products.select(*KEY, "name", "brand", "url", "image").join(latest, on=KEY, how="left")


def current_discounts(catalog: DataFrame) -> DataFrame:
    """Products whose latest list price is above their latest positive price."""
    rows = catalog.filter(
        F.col("price").isNotNull() & (F.col("price") > 0) & (F.col("list_price") > F.col("price"))
    )
    pct = (F.col("list_price") - F.col("price")).cast("double") / F.col("list_price").cast("double") * 100.0
    return rows.select(*KEY, "name", "price", "list_price", pct.alias("discount_pct"))


def list_products(products: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` products by ``(sku, ean)`` as text (a top-k, not a full sort)."""
    return (
        products.select(*KEY, "name", "brand", "url", "image")
        .orderBy(*KEY)
        .limit(limit)
    )


def register_run(runs: DataFrame, run_ts, run_id: int | None = None) -> DataFrame:
    """``runs`` plus the load's row: id ``max(id) + 1`` (1 when empty) unless given."""
    from ..functions.timefmt import ts_lit

    if run_id is None:
        new = runs.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    else:
        new = runs.sparkSession.range(1).select(F.lit(run_id).cast("bigint").alias("id"))
    new = new.select(F.col("id").cast("bigint").alias("id"), ts_lit(run_ts).alias("timestamp"))
    existing = runs.select("id", "timestamp")
    if run_id is not None:
        existing = existing.filter(F.col("id") != F.lit(run_id))
    return existing.unionByName(new)


def category_paths(snapshot: DataFrame) -> DataFrame:
    """Distinct raw category paths of a snapshot (exact text), split into three levels."""
    paths = (
        snapshot.select(F.explode_outer("categories").alias("category_path"))
        .filter(F.col("category_path").isNotNull())
        .distinct()
    )
    return paths.select("category_path", *path_levels(F.col("category_path")))


def upsert_categories(categories: DataFrame, paths: DataFrame) -> DataFrame:
    """Add unseen paths with ids ``max(id) + 1, + 2, ...`` in path order; old rows never change.

    Only the new paths are numbered; the id offset is a single scalar aggregate
    of the existing table.
    """
    new = paths.join(categories.select("category_path"), on="category_path", how="left_anti")
    base = categories.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base")).first()["base"]
    placed = numbered(new, "category_path", "place").withColumn("id", F.lit(base) + F.col("place"))
    cols = ["id", "category_path", "level1", "level2", "level3"]
    return categories.select(*cols).unionByName(placed.select(F.col("id").cast("bigint").alias("id"), *cols[1:]))


def link_product_categories(bridge: DataFrame, sku_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Link every SKU to every known path of its product, keeping all old links.

    Unknown paths are skipped; the result is the distinct union of the old and
    new links.
    """
    wanted = sku_rows.select(*KEY, F.explode("categories").alias("category_path"))
    new = wanted.join(categories.select(F.col("id").alias("category_id"), "category_path"), on="category_path").select(
        *KEY, "category_id"
    )
    return bridge.select(*KEY, "category_id").unionByName(new).distinct()


def upsert_products(products: DataFrame, sku_rows: DataFrame, run_ts) -> DataFrame:
    """Merge a run's SKUs into products.

    A new key gets its fields and ``first_seen = last_seen = run_ts``; a known
    key keeps every stored value (nulls included) and gets
    ``last_seen = run_ts``; keys absent from the run are unchanged.  One full
    outer join on the key, choosing by which side is present (``coalesce``
    would wrongly fill stored nulls).
    """
    from ..functions.timefmt import ts_lit

    ts = ts_lit(run_ts)
    old = products.select(*PRODUCT_COLUMNS, F.lit(True).alias("_old"))
    new = sku_rows.select(
        *KEY,
        *[F.col(c).alias(f"_n_{c}") for c in ("product_id", "name", "brand", "url", "image")],
        F.lit(True).alias("_new"),
    )
    merged = old.join(new, on=KEY, how="full_outer")
    known = F.col("_old").isNotNull()
    seen = F.col("_new").isNotNull()
    out = [F.col("sku"), F.col("ean")]
    for c in ("product_id", "name", "brand", "url", "image"):
        out.append(F.when(known, F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c))
    out.append(F.when(known, F.col("first_seen")).otherwise(ts).alias("first_seen"))
    out.append(F.when(seen, ts).otherwise(F.col("last_seen")).alias("last_seen"))
    return merged.select(*out)


def category_sku_counts(categories: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct keys linked to each category row; repeated links count once, no links count 0."""
    links = bridge.select(*KEY, "category_id").distinct().groupBy("category_id").agg(
        F.count(F.lit(1)).alias("skus")
    )
    cats = categories.select(F.col("id").alias("category_id"), "category_path", "level1")
    return cats.join(links, on="category_id", how="left").select(
        "category_id", "category_path", "level1", F.coalesce(F.col("skus"), F.lit(0)).cast("bigint").alias("skus")
    )


def key_level1(bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct ``(K, level1)`` a key links to; ids missing from categories are ignored."""
    cats = categories.select(F.col("id").alias("category_id"), "level1")
    return bridge.select(*KEY, "category_id").join(cats, on="category_id").select(*KEY, "level1").distinct()
