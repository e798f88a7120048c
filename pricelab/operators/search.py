"""Product search over name and brand terms.

``build_search_index`` turns products into postings ``(term, sku, ean, tf,
first_pos)``: for each key, the tokens of its name followed by its brand, with
stop words dropped.  A query matches a product when every distinct non-stop
token of the query is one of its terms.  Results are cut to the requested
size *before* latest prices are joined, so the price lookup touches at most
``limit`` keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import brl_label
from ..functions.text import portuguese_stop_words, tokens
from ..schemas import KEY
from .catalog import product_fields
from .prices import latest_rows

RESULT_COLUMNS = ["sku", "ean", "name", "brand", "url", "image", "price", "list_price", "available", "rank"]


def build_search_index(products: DataFrame) -> DataFrame:
    """Postings ``term, sku, ean, tf, first_pos`` of the name and brand tokens of each key."""
    fields = product_fields(products, ("name", "brand"))
    words = fields.select(*KEY, F.concat(tokens(F.col("name")), tokens(F.col("brand"))).alias("toks"))
    exploded = words.select(*KEY, F.posexplode("toks").alias("pos", "term"))
    kept = exploded.filter(~F.col("term").isin(list(portuguese_stop_words())))
    return kept.groupBy("term", *KEY).agg(
        F.count(F.lit(1)).alias("tf"), F.min("pos").cast("int").alias("first_pos")
    )


def query_terms(spark: SparkSession, q: str | None) -> list[str]:
    """Distinct non-stop tokens of a query; empty when the query has under 2 characters."""
    if q is None or len(q) < 2:
        return []
    row = spark.range(1).select(F.array_distinct(tokens(F.lit(q))).alias("t")).first()
    stop = set(portuguese_stop_words())
    return sorted(t for t in row["t"] if t not in stop)


def _matches(postings: DataFrame, terms: list[str]) -> DataFrame:
    """Keys holding every term, with the relevance rank."""
    n = len(terms)
    hits = postings.filter(F.col("term").isin(terms))
    score = F.col("tf") / (F.col("tf") + F.lit(1.0))
    grouped = hits.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("s"),
        F.max("first_pos").alias("hi"),
        F.min("first_pos").alias("lo"),
    ).filter(F.col("n") == n)
    gap = F.col("hi") - F.col("lo") - F.lit(n - 1)
    return grouped.select(*KEY, (F.col("s") / (F.lit(1.0) + gap)).alias("rank"))


def search_products(
    postings: DataFrame, products: DataFrame, prices: DataFrame, q: str | None,
    limit: int = 20, order: str = "key",
) -> DataFrame:
    """Matching products with their latest price and rank.

    ``order='key'`` returns the ``limit`` smallest keys; ``order='rank'`` the
    ``limit`` highest ranks, ties by key.
    """
    spark = postings.sparkSession
    terms = query_terms(spark, q)
    if not terms:
        return spark.createDataFrame([], _result_schema())
    matched = _matches(postings, terms)
    if order == "rank":
        top = matched.orderBy(F.col("rank").desc(), *KEY).limit(limit)
    elif order == "key":
        top = matched.orderBy(*KEY).limit(limit)
    else:
        raise ValueError("order must be 'key' or 'rank'")
    fields = product_fields(products.join(top.select(*KEY), on=KEY, how="left_semi"))
    latest = latest_rows(prices.join(top.select(*KEY), on=KEY, how="left_semi"), ["price", "list_price", "available"])
    out = top.join(fields, on=KEY).join(latest, on=KEY, how="left").select(*RESULT_COLUMNS)
    if order == "rank":
        return out.orderBy(F.col("rank").desc(), *KEY)
    return out.orderBy(*KEY)


def _result_schema():
    from pyspark.sql.types import StructType

    return StructType.fromDDL(
        "sku string, ean string, name string, brand string, url string, image string, "
        "price decimal(18,4), list_price decimal(18,4), available boolean, rank double"
    )


def search_suggestions(results: DataFrame) -> DataFrame:
    """Suggestion rows: product fields, price and its currency label."""
    return results.select(
        *KEY, "name", "brand", "url", "image", "price", brl_label(F.col("price")).alias("price_label")
    )


def browse_results(hits: DataFrame, sort: str = "relevance", page: int = 1, page_size: int = 40) -> DataFrame:
    """Sort and page search hits as the results page does.

    ``hits`` is a limited result (at most a few hundred rows) in incoming
    order; ``position`` is that order from 0.  Price sorts put null prices
    last both ways, ties by position.  ``total`` counts all hits and
    ``has_more`` tells whether later pages exist.  Windows over the whole
    frame are fine here because the input is already limited.
    """
    if sort not in ("relevance", "price_asc", "price_desc"):
        raise ValueError("sort must be relevance, price_asc or price_desc")
    if page < 1:
        raise ValueError("page starts at 1")
    whole = Window.partitionBy(F.lit(0))
    if "position" not in hits.columns:
        raise ValueError("hits need their incoming position; see with_positions")
    incoming = hits
    if sort == "relevance":
        keys = [F.col("position")]
    elif sort == "price_asc":
        keys = [F.col("price").asc_nulls_last(), F.col("position")]
    else:
        keys = [F.col("price").desc_nulls_last(), F.col("position")]
    ranked = incoming.withColumn("_slot", F.row_number().over(whole.orderBy(*keys)) - 1).withColumn(
        "total", F.count(F.lit(1)).over(whole)
    )
    first = (page - 1) * page_size
    shown = ranked.filter((F.col("_slot") >= first) & (F.col("_slot") < first + page_size))
    label = F.when(F.col("price").isNull(), F.lit("Indisponível")).otherwise(brl_label(F.col("price")))
    return shown.orderBy("_slot").select(
        "position", *KEY, "name", "price", label.alias("label"),
        F.col("total").cast("bigint").alias("total"),
        (F.col("total") > F.lit(first + page_size)).alias("has_more"),
    )


def with_positions(results: DataFrame, order_cols) -> DataFrame:
    """Number limited results from 0 in the given order."""
    whole = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
    return results.withColumn("position", (F.row_number().over(whole) - 1).cast("int"))
