"""Landed product search responses.

Each row of ``search_responses`` is one HTTP response of the shop's search:
a page of the paged listing (``page`` set) or a single-product lookup
(``requested_id`` set).  Only status-200 rows whose body is valid JSON with a
``products`` array carry products; failed pages, HTML error bodies,
truncated JSON and ``{}`` give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTS_ENVELOPE = "products array<string>"


def read_search_responses(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per product document: ``page, requested_id, pos, product_id, doc``.

    ``pos`` is the position in the response's array from 0 and ``doc`` the
    element as JSON text (``null`` for an element that is null).  ``fetched_at`` is carried along for tie-breaks
    between retries of the same page, as are the columns named in ``carry``.  Repeated responses repeat their rows.
    """
    # Set in brackets, a body counts as one element only if all of it is valid JSON.
    whole = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    ok = responses.filter((F.col("status") == 200) & whole)
    parsed = ok.select(
        "page", "requested_id", "fetched_at", *carry,
        F.from_json("body", PRODUCTS_ENVELOPE, {"mode": "PERMISSIVE"}).alias("env"),
    )
    docs = parsed.select(
        "page", "requested_id", "fetched_at", *carry, F.posexplode("env.products").alias("pos", "doc")
    ).withColumn("doc", F.coalesce("doc", F.lit("null")))
    return docs.select(
        "page",
        "requested_id",
        F.col("pos").cast("int").alias("pos"),
        F.get_json_object("doc", "$.productId").alias("product_id"),
        "doc",
        "fetched_at",
        *carry,
    )


def match_requested_products(docs: DataFrame) -> DataFrame:
    """For each single-product lookup id, the first hit whose ``productId`` equals it exactly.

    Hits are ordered by position in the response, then by fetch time; other
    hits (a search may return similar products first) are dropped, and ids
    with no exact hit give no row.
    """
    hits = docs.filter(F.col("requested_id").isNotNull() & (F.col("product_id") == F.col("requested_id")))
    first = hits.groupBy("requested_id").agg(
        F.min(F.struct("pos", "fetched_at", "doc")).alias("m")
    )
    return first.select("requested_id", F.col("requested_id").alias("product_id"), F.col("m.doc").alias("doc"))
