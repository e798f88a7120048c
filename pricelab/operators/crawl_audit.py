"""What a crawl missed: its products against the sitemaps, the lookups and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def failed_pages(responses: DataFrame) -> DataFrame:
    """``page, responses``: listing pages none of whose responses is a JSON object with status 200.

    An object without products is an empty page, not a failed one.
    """
    # Set in brackets, a body counts as one element only if all of it is valid JSON.
    whole = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    good = F.coalesce((F.col("status") == 200) & whole & F.json_object_keys("body").isNotNull(), F.lit(False))
    pages = responses.filter(F.col("page").isNotNull()).groupBy("page")
    return pages.agg(F.count(F.lit(1)).alias("responses"), F.max(good).alias("good")).filter("not good").drop("good")


def crawl_audit(checked: DataFrame, sitemap_ids: DataFrame, lookups: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id known to any source: how the crawl fared with it, and who else knows it.

    ``checked`` holds the listing's documents as marked by ``split_malformed``:
    an id is ``kept`` if any of its documents is usable, ``rejected`` if none
    is, and ``missed`` if the listing had none.  ``last_seen`` is the latest of
    the id's rows in ``products``.  Each source gives marks, which are put
    together by id in one aggregation; repeated rows change nothing and rows
    without an id are left out.
    """
    def marks(rows, listed=F.lit(0), sitemap=False, lookup=False, catalog=False, last_seen=F.lit(None)):
        return rows.filter(F.col("product_id").isNotNull()).select(
            "product_id", listed.alias("listed"), F.lit(sitemap).alias("in_sitemap"), F.lit(lookup).alias("in_lookup"),
            F.lit(catalog).alias("in_catalog"), last_seen.cast("timestamp").alias("last_seen"),
        )

    every = (
        marks(checked, listed=F.when(F.col("ok"), 2).otherwise(1))
        .unionByName(marks(sitemap_ids, sitemap=True))
        .unionByName(marks(lookups, lookup=True))
        .unionByName(marks(products, catalog=True, last_seen=F.col("last_seen")))
    )
    found = every.groupBy("product_id").agg(
        F.max("listed").alias("listed"),
        *[F.max(c).alias(c) for c in ("in_sitemap", "in_lookup", "in_catalog", "last_seen")],
    )
    crawl = F.when(F.col("listed") == 2, "kept").when(F.col("listed") == 1, "rejected").otherwise("missed")
    return found.select("product_id", crawl.alias("crawl"), "in_sitemap", "in_lookup", "in_catalog", "last_seen")
