"""Reading the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Columns are selected by the stored
schema so that a reader never depends on extra or reordered columns, and so
that Spark prunes every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

TABLE_SCHEMAS = {
    "runs": schemas.RUNS,
    "categories": schemas.CATEGORIES,
    "products": schemas.PRODUCTS,
    "prices": schemas.PRICES,
    "product_categories": schemas.PRODUCT_CATEGORIES,
    "price_changes": schemas.PRICE_CHANGES,
    "volatility_metrics": schemas.VOLATILITY_METRICS,
    "legacy_prices": schemas.LEGACY_PRICES,
    "search_responses": schemas.SEARCH_RESPONSES,
    "sitemap_docs": schemas.SITEMAP_DOCS,
    "archived_responses": schemas.ARCHIVED_RESPONSES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df`` to the columns of ``ddl``, in that order."""
    fields = schemas.struct_type(ddl).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns and types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    ddl = TABLE_SCHEMAS.get(name)
    return conform(df, ddl) if ddl else df
