"""What successive archived crawls of the shop say about its products.

Each ``run_id`` of the archived listing pages is one crawl.  Documents are checked,
and reduced to a product's last place in the listing, as in the catalog snapshot,
but within each crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..schemas import KEY, MONEY
from ..sources.responses import read_search_responses
from .extract import dedupe_products, extract_products, split_malformed


def checked_documents(responses: DataFrame) -> DataFrame:
    """Every product document of the archived pages with ``run_id``, ``ok`` and ``reason``."""
    listed = responses.filter(F.col("page").isNotNull()).withColumn("requested_id", F.lit(None).cast("string"))
    return split_malformed(read_search_responses(listed, carry=("run_id",)))


def crawl_snapshots(checked: DataFrame, base_url: str) -> DataFrame:
    """The catalog snapshot of every crawl, with its ``run_id``."""
    products = extract_products(checked.filter("ok").drop("ok", "reason"), base_url)
    return dedupe_products(products, per=("run_id",)).select("run_id", *schemas.column_names(schemas.SNAPSHOT))


def crawl_offers(responses: DataFrame) -> DataFrame:
    """First seller's offer of each key in every crawl: ``run_id, sku, ean, seller, quantity, price, plans``.

    ``plans`` is the offer's instalment plans as JSON text.  Null ``ean`` reads as
    ``''``; items without an id are skipped; should a key repeat in a crawl, the
    largest offer is taken.
    """
    docs = checked_documents(responses).filter("ok").withColumn("p", F.from_json("doc", schemas.RAW_PRODUCT))

    def offer(item: Column) -> Column:
        seller = F.get(item["sellers"], 0)
        terms = seller["commertialOffer"]
        return F.struct(
            item["itemId"].alias("sku"), F.coalesce(item["ean"], F.lit("")).alias("ean"), seller["sellerId"].alias("seller"),
            terms["AvailableQuantity"].alias("quantity"), terms["Price"].alias("price"), terms["Installments"].alias("plans"),
        )

    products = docs.select("run_id", "page", "pos", "fetched_at", F.col("p.productId").alias("product_id"), F.transform("p.items", offer).alias("offers"))
    items = dedupe_products(products, per=("run_id",)).select("run_id", F.inline("offers")).filter("sku <> ''")
    best = items.groupBy("run_id", *KEY).agg(F.max(F.struct("quantity", "seller", "price", "plans")).alias("o"))
    return best.select("run_id", *KEY, "o.*")


def product_versions(snapshots: DataFrame) -> DataFrame:
    """How each product's name, brand, link and categories changed over the crawls.

    Over the crawls that hold a product, in order, a version is a longest stretch
    with equal details, compared exactly (null equals null).  A crawl without the
    product does not end a version; details that come back start a new one.
    """
    details = ["product_name", "brand", "url", "categories"]
    seen = snapshots.filter("product_id IS NOT NULL").select("product_id", "run_id", F.struct(*details).alias("details"))
    by_run = Window.partitionBy("product_id").orderBy("run_id")
    before = F.lag(F.struct("details")).over(by_run)
    marked = seen.withColumn("starts", (before.isNull() | ~before["details"].eqNullSafe(F.col("details"))).cast("int"))
    numbered = marked.withColumn("version", F.sum("starts").over(by_run).cast("int"))
    # Details are equal within a version, so any row's will do.
    versions = numbered.groupBy("product_id", "version").agg(F.first("details").alias("d"), F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    last = F.max("version").over(Window.partitionBy("product_id"))
    return versions.select("product_id", "version", "d.*", "first_run", "last_run", (F.col("version") == last).alias("current"))


def stock_movements(offers: DataFrame) -> DataFrame:
    """Units sold and restocked per key, estimated from its stock at successive crawls.

    A fall between two crawls counts as sold and a rise as restocked, if the same
    known seller offers the key in both; another seller has other stock.
    """
    known = offers.filter("quantity IS NOT NULL")
    by_run = Window.partitionBy(*KEY).orderBy("run_id")
    same = F.lag("seller").over(by_run) == F.col("seller")
    moved = known.withColumn("moved", F.when(same, F.col("quantity") - F.lag("quantity").over(by_run)).otherwise(0))
    return moved.groupBy(*KEY).agg(
        F.count("*").alias("crawls"),
        F.sum(F.greatest(-F.col("moved"), F.lit(0))).alias("sold"),
        F.sum(F.greatest("moved", F.lit(0))).alias("restocked"),
        F.max_by("quantity", "run_id").alias("last_quantity"),
        F.count_if(F.col("quantity") == 0).alias("empty_crawls"),
    )


PLANS = f"array<struct<NumberOfInstallments: int, Value: {MONEY}, InterestRate: double>>"


def installment_offers(offers: DataFrame) -> DataFrame:
    """Per key of one crawl, the longest instalment plan without interest and the longest of all.

    Plans without a number or a value are skipped, and keys without plans left
    out.  A plan whose interest is not given is not free of it.  ``extra_pct`` is
    what the longest plan costs beyond the price.
    """
    plans = F.filter(F.from_json("plans", PLANS), lambda p: p["NumberOfInstallments"].isNotNull() & p["Value"].isNotNull())

    def longest(found: Column) -> Column:
        # The lowest value wins among plans of equal length.
        return F.array_max(F.transform(found, lambda p: F.struct(p["NumberOfInstallments"].alias("count"), (-p["Value"]).alias("less"))))

    free = longest(F.filter(plans, lambda p: F.coalesce(p["InterestRate"] == 0, F.lit(False))))
    found = offers.select(*KEY, "price", free.alias("free"), longest(plans).alias("top")).filter("top IS NOT NULL")
    total = F.col("top.count") * -F.col("top.less")
    extra = F.when(F.col("price") != 0, (total - F.col("price")).cast("double") / F.col("price").cast("double") * 100)
    return found.select(
        *KEY, F.col("free.count").alias("free_count"), (-F.col("free.less")).cast(MONEY).alias("free_value"),
        F.col("top.count").alias("max_count"), (-F.col("top.less")).cast(MONEY).alias("max_value"), extra.alias("extra_pct"),
    )
