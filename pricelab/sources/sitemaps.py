"""Landed sitemap documents.

A ``<sitemapindex>`` lists sitemaps; product sitemaps are ``<urlset>``
documents whose ``<loc>`` URLs end in ``-<productId>/p``.  Both must be valid
XML with the sitemap namespace as the root's default namespace.  Images are
listed as ``image:loc`` inside ``image:image`` and are never product URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITEMAP_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"
PRODUCT_SITEMAP_MARK = "/sitemap/product-"
PRODUCT_URL_ID = r"-(\d+)/p$"


def _root_is(tag: str):
    """Whether the root element is ``tag`` in the sitemap namespace, as the default one or under a prefix."""
    before = r"(?s)^\ufeff?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
    root = rf"<(?:{tag}\b[^>]*\sxmlns|([\w.-]+):{tag}\b[^>]*\sxmlns:\1)"
    return F.col("body").rlike(before + root + r"\s*=\s*[\"']" + SITEMAP_NAMESPACE.replace(".", r"\.") + r"[\"']")


def _parse(schema: str):
    return F.from_xml(
        "body", f"{schema}, _corrupt_record string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreNamespace": "true"}
    )


def list_product_sitemaps(sitemap_docs: DataFrame) -> DataFrame:
    """``index_url, sitemap_url`` for every product sitemap listed in a valid index (repeats kept)."""
    idx = sitemap_docs.filter(F.col("body").isNotNull() & _root_is("sitemapindex"))
    parsed = idx.select(F.col("url").alias("index_url"), _parse("sitemap array<struct<loc:string>>").alias("x"))
    valid = parsed.filter(F.col("x._corrupt_record").isNull())
    locs = valid.select("index_url", F.explode("x.sitemap").alias("s")).select(
        "index_url", F.trim(F.col("s.loc")).alias("sitemap_url")
    )
    return locs.filter(F.col("sitemap_url").contains(PRODUCT_SITEMAP_MARK))


def sitemap_product_ids(sitemap_docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``sitemap_url, product_id`` for each product URL of the listed sitemaps (repeats kept).

    A document that is not a valid urlset, has a null body, or holds any empty
    ``loc`` gives no rows at all; URLs without the id pattern are skipped.
    """
    wanted = listed.select(F.col("sitemap_url").alias("url")).distinct()
    docs = sitemap_docs.join(wanted, on="url", how="left_semi").filter(
        F.col("body").isNotNull() & _root_is("urlset")
    )
    parsed = docs.select(F.col("url").alias("sitemap_url"), _parse("url array<struct<loc:string>>").alias("x"))
    empty_loc = F.exists("x.url", lambda u: u["loc"].isNull() | (F.trim(u["loc"]) == ""))
    valid = parsed.filter(F.col("x._corrupt_record").isNull() & F.col("x.url").isNotNull() & ~empty_loc)
    ids = valid.select("sitemap_url", F.explode("x.url").alias("u")).select(
        "sitemap_url", F.regexp_extract(F.trim(F.col("u.loc")), PRODUCT_URL_ID, 1).alias("product_id")
    )
    return ids.filter(F.col("product_id") != "")


def distinct_product_ids(ids: DataFrame) -> DataFrame:
    """The distinct product ids of all product sitemaps, compared as exact text."""
    return ids.select("product_id").distinct()
