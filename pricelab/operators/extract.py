"""Raw product documents to the catalog snapshot and its SKU rows.

The input is the output of ``sources.responses.read_search_responses``: one
row per product document with its page and position.  Documents are parsed
with the explicit raw product schema; a semi-structured (variant) parse is
used only to tell a key set to JSON ``null`` from an absent key, which the
reject rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..schemas import KEY

REJECT_REASONS = ("items_null", "sellers_empty", "offer_null", "images_null")


def _is_json_null(v: Column, path: str) -> Column:
    """True when ``path`` exists in variant ``v`` and holds JSON null."""
    return F.coalesce(F.is_variant_null(F.variant_get(v, path, "variant")), F.lit(False))


def reject_reason(doc: Column) -> Column:
    """The first failing reject rule of a raw product document, or null.

    * ``items_null``: ``items`` is JSON null, or the document itself is null or
      cannot be read as one value (a key that occurs twice, say);
    * ``sellers_empty``: an item's ``sellers`` is null or empty;
    * ``offer_null``: an item's first seller has a null ``commertialOffer``;
    * ``images_null``: an item's ``images`` is null.

    Absent keys are fine: they fall back to empty lists or null values.
    """
    v = F.try_parse_json(doc)
    items = F.try_variant_get(v, "$.items", "array<variant>")

    def any_item(pred):
        return F.coalesce(F.exists(items, pred), F.lit(False))

    sellers_bad = any_item(
        lambda it: _is_json_null(it, "$.sellers")
        | F.coalesce(F.array_size(F.try_variant_get(it, "$.sellers", "array<variant>")) == 0, F.lit(False))
    )
    offer_bad = any_item(lambda it: _is_json_null(it, "$.sellers[0].commertialOffer"))
    images_bad = any_item(lambda it: _is_json_null(it, "$.images"))
    return (
        F.when(v.isNull() | F.is_variant_null(v) | _is_json_null(v, "$.items"), F.lit("items_null"))
        .when(sellers_bad, F.lit("sellers_empty"))
        .when(offer_bad, F.lit("offer_null"))
        .when(images_bad, F.lit("images_null"))
    )


def split_malformed(docs: DataFrame) -> DataFrame:
    """Every document with ``ok`` and ``reason`` (null when ok).

    Callers keep ``ok`` rows and write the others to a quarantine table.
    """
    return docs.withColumn("reason", reject_reason(F.col("doc"))).withColumn("ok", F.col("reason").isNull())


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("p", F.from_json("doc", schemas.RAW_PRODUCT))


def _url(base_url: str) -> Column:
    link = F.coalesce(F.col("p.linkText"), F.lit("None"))
    return F.concat(F.lit(base_url.rstrip("/") + "/"), link, F.lit("/p"))


def _first_offer(item: Column) -> Column:
    return F.get(item["sellers"], 0)["commertialOffer"]


def extract_products(docs: DataFrame, base_url: str) -> DataFrame:
    """The slim catalog layout of each document (no dedupe).

    Per item: ``sku = itemId``, ``ean``, ``name``, the **first** seller's
    ``Price``, ``ListPrice`` and ``IsAvailable`` (null without sellers) and
    the first image URL (null when there is none).
    """
    items = F.transform(
        F.col("p.items"),
        lambda it: F.struct(
            it["itemId"].alias("sku"),
            it["ean"].alias("ean"),
            it["name"].alias("name"),
            _first_offer(it)["Price"].alias("price"),
            _first_offer(it)["ListPrice"].alias("list_price"),
            _first_offer(it)["IsAvailable"].alias("available"),
            F.get(it["images"], 0)["imageUrl"].alias("image"),
        ),
    )
    return _parsed(docs).select(
        "page",
        "pos",
        F.col("p.productId").alias("product_id"),
        F.col("p.productName").alias("product_name"),
        F.col("p.brand").alias("brand"),
        _url(base_url).alias("url"),
        F.col("p.categories").alias("categories"),
        F.coalesce(items, F.array().cast(f"array<{schemas.SNAPSHOT_ITEM}>")).alias("items"),
        *[c for c in ("fetched_at", "run_id") if c in docs.columns],
    )


def extract_products_full(docs: DataFrame, base_url: str) -> DataFrame:
    """Every product and item field, opaque objects kept as JSON text, plus the raw document."""
    items = F.transform(
        F.col("p.items"),
        lambda it: F.struct(
            it["itemId"].alias("sku"),
            it["ean"].alias("ean"),
            it["referenceId"].alias("referenceId"),
            it["name"].alias("name"),
            _first_offer(it)["Price"].alias("price"),
            _first_offer(it)["ListPrice"].alias("list_price"),
            _first_offer(it)["PriceWithoutDiscount"].alias("price_without_discount"),
            _first_offer(it)["RewardValue"].alias("reward_value"),
            _first_offer(it)["IsAvailable"].alias("available"),
            _first_offer(it)["AvailableQuantity"].alias("available_quantity"),
            _first_offer(it)["Installments"].alias("installments"),
            F.get(it["sellers"], 0)["sellerName"].alias("seller"),
            F.get(it["sellers"], 0)["sellerId"].alias("seller_id"),
            F.transform(it["images"], lambda im: im["imageUrl"]).alias("images"),
            it["measurementUnit"].alias("dimensions"),
            it["unitMultiplier"].alias("unit_multiplier"),
        ),
    )
    return _parsed(docs).select(
        "page",
        "pos",
        F.col("p.productId").alias("product_id"),
        F.col("p.productName").alias("product_name"),
        F.col("p.brand").alias("brand"),
        F.col("p.brandId").alias("brand_id"),
        F.col("p.linkText").alias("link_text"),
        _url(base_url).alias("url"),
        F.col("p.categories").alias("categories"),
        F.col("p.categoryIds").alias("category_ids"),
        F.col("p.description").alias("description"),
        F.col("p.metaTagDescription").alias("meta_tag_description"),
        F.col("p.releaseDate").alias("release_date"),
        F.col("p.clusterHighlights").alias("cluster_highlights"),
        F.col("p.productClusters").alias("product_clusters"),
        F.col("p.specificationGroups").alias("specification_groups"),
        F.col("p.properties").alias("properties"),
        items.alias("items"),
        F.col("doc").alias("raw"),
    )


def dedupe_products(products: DataFrame, order=("page", "pos", "fetched_at"), per: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``product_id`` (null ids form one group): the greatest ``(page, pos)`` wins.

    Retries of one page tie on ``(page, pos)``; the later fetch wins.  The
    winner is chosen by ``max(struct(order..., row))``, a partial aggregate,
    so a product repeated on many pages is reduced map-side.  ``per`` names
    columns, such as the crawl's ``run_id``, within which products are deduplicated.
    """
    group = [*per, "product_id"]
    order = [c for c in order if c in products.columns]
    rest = [c for c in products.columns if c not in order and c not in group]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return products.groupBy(*group).agg(F.max(packed).alias("m")).select(*group, "m.*")


def flatten_skus(snapshot: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per SKU with its product's fields; null ``ean`` becomes ``''``.

    Items with a null or empty ``sku`` are skipped.  When a key occurs in more
    than one item, one row is kept (the largest by product id and fields), within
    the columns ``per`` if any.
    """
    group = [*per, *KEY]
    items = snapshot.select(
        *per, "product_id", "product_name", "brand", "url", "categories", F.explode("items").alias("it")
    ).filter(F.col("it.sku").isNotNull() & (F.col("it.sku") != ""))
    rows = items.select(
        *per,
        F.col("it.sku").alias("sku"),
        F.coalesce(F.col("it.ean"), F.lit("")).alias("ean"),
        "product_id",
        F.col("product_name").alias("name"),
        "brand",
        "url",
        F.col("it.image").alias("image"),
        F.col("it.price").alias("price"),
        F.col("it.list_price").alias("list_price"),
        F.col("it.available").alias("available"),
        "categories",
    )
    rest = [c for c in rows.columns if c not in group]
    return rows.groupBy(*group).agg(F.max(F.struct(*rest)).alias("m")).select(*group, *[F.col(f"m.{c}").alias(c) for c in rest])


def snapshot_from_checked(checked: DataFrame, base_url: str) -> tuple[DataFrame, DataFrame]:
    """``(snapshot, rejected)`` from documents already marked by ``split_malformed``."""
    rejected = checked.filter(~F.col("ok")).select("page", "pos", "product_id", "reason", "doc", "fetched_at")
    kept = checked.filter(F.col("ok")).drop("ok", "reason")
    extracted = extract_products(kept, base_url)
    snapshot = dedupe_products(extracted).select(*schemas.column_names(schemas.SNAPSHOT))
    return snapshot, rejected


def snapshot_from_docs(docs: DataFrame, base_url: str) -> tuple[DataFrame, DataFrame]:
    """``(snapshot, rejected)`` from listing documents.

    Rejected documents keep their page, position, product id, reason and raw
    text for the quarantine table.
    """
    return snapshot_from_checked(split_malformed(docs), base_url)
