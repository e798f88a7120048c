"""Who offers the shop's products: the shop itself or partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..sources.responses import read_search_responses
from .extract import split_malformed

SHOP_SELLER_ID = "1"


def seller_mix(responses: DataFrame, shop_seller_id: str = SHOP_SELLER_ID) -> DataFrame:
    """Per ``run_id``, the SKUs of its crawl and how many of them another seller offers.

    A SKU's seller is the first one listed.  Products are checked and reduced to
    their last place in the listing as in the catalog snapshot; a run without
    usable products has zeros.  SKUs without a known seller count as SKUs only.
    """
    listed = responses.filter(F.col("page").isNotNull()).withColumn("requested_id", F.lit(None).cast("string"))
    docs = split_malformed(read_search_responses(listed, carry=("run_id",))).filter("ok")
    offers = F.transform("p.items", lambda it: F.struct(it["itemId"].alias("sku"), F.get(it["sellers"], 0)["sellerId"].alias("seller")))
    products = docs.withColumn("p", F.from_json("doc", schemas.RAW_PRODUCT)).select(
        "run_id", F.col("p.productId").alias("product_id"), F.struct("page", "pos", "fetched_at", offers.alias("offers")).alias("place")
    )
    last = products.groupBy("run_id", "product_id").agg(F.max("place").alias("place"))
    skus = last.select("run_id", F.inline("place.offers")).filter("sku <> ''")
    other = F.when((F.col("seller") != "") & (F.col("seller") != shop_seller_id), F.col("seller"))
    counts = skus.groupBy("run_id").agg(
        F.count_distinct("sku").alias("skus"),
        F.count_distinct(F.when(other.isNotNull(), F.col("sku"))).alias("other_skus"),
        F.count_distinct(other).alias("sellers"),
    )
    filled = responses.select("run_id").distinct().join(counts, "run_id", "left").fillna(0, ["skus", "other_skus", "sellers"])
    share = F.when(F.col("skus") > 0, F.col("other_skus") / F.col("skus") * 100)
    return filled.select("run_id", "skus", "other_skus", "sellers", share.alias("other_pct"))
