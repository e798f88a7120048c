"""Loading a run from sitemap-listed product ids and single-product lookups.

Instead of paging the whole listing, this path takes the product ids listed
in the product sitemaps, keeps for each id the exact hit of its landed
lookup response, and loads those products as one run.  As in the shop
tracker's sitemap loader, the run row is committed first; products are then
numbered into batches of ``batch_size`` and loaded under that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import numbered
from ..operators import extract as ex
from ..sources import responses as rs
from ..sources import sitemaps as sm
from .load import load_catalog_run
from .warehouse import Warehouse, new_attempt


def sitemap_ids(sitemap_docs: DataFrame) -> DataFrame:
    """Distinct product ids of every product sitemap listed by an index."""
    listed = sm.list_product_sitemaps(sitemap_docs)
    return sm.distinct_product_ids(sm.sitemap_product_ids(sitemap_docs, listed))


def sitemap_snapshot(
    sitemap_docs: DataFrame, responses: DataFrame, base_url: str, batch_size: int = 100
) -> tuple[DataFrame, DataFrame]:
    """``(snapshot, rejected)`` of the products found by sitemap id.

    The snapshot carries a ``batch`` number per product (ids in text order,
    ``batch_size`` per batch).
    """
    ids = sitemap_ids(sitemap_docs)
    lookups = responses.filter(F.col("requested_id").isNotNull()).join(
        ids.select(F.col("product_id").alias("requested_id")), on="requested_id", how="left_semi"
    )
    matched = rs.match_requested_products(rs.read_search_responses(lookups))
    docs = matched.select(
        F.lit(None).cast("int").alias("page"), F.lit(0).alias("pos"), "product_id", "doc",
        F.lit(None).cast("timestamp").alias("fetched_at"),
    )
    snapshot, rejected = ex.snapshot_from_docs(docs, base_url)
    placed = numbered(snapshot, "product_id", "place")
    return placed.withColumn("batch", F.floor((F.col("place") - 1) / F.lit(batch_size)).cast("int")).drop("place"), rejected


def sitemap_catalog_load(
    wh: Warehouse, sitemap_docs: DataFrame, responses: DataFrame, run_ts, base_url: str, batch_size: int = 100
) -> tuple[int, str, DataFrame]:
    """Commit the run row, then load the sitemap products under it; returns the run's price rows."""
    run_id = wh.next_run_id(run_ts)
    opening = new_attempt()
    wh.commit_run(run_id, run_ts, opening, tables=[])
    snapshot, rejected = sitemap_snapshot(sitemap_docs, responses, base_url, batch_size)
    wh.write_staging("sitemap_batches", snapshot.select("product_id", "batch"), run_id, opening)
    return load_catalog_run(
        wh, snapshot.drop("batch"), run_ts, run_id=run_id, commit=True, rejected=rejected
    )
