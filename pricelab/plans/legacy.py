"""Bringing an old store's tables to the current layout.

The old store kept timestamps as text, had no run ids or first/last-seen
columns, no runs or categories tables, and a product-category bridge without
a key (so links could repeat).  ``upgrade_legacy_tables`` conforms whatever
tables it is given: missing columns are added as nulls, text timestamps are
parsed as UTC, missing tables come back empty, and the bridge is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from .. import schemas
from ..functions.timefmt import parse_legacy_timestamp
from ..sources.tables import TABLE_SCHEMAS

CURRENT_TABLES = ("runs", "categories", "products", "prices", "product_categories")


def to_layout(df: DataFrame, ddl: str) -> DataFrame:
    """``df`` in the columns and types of ``ddl``: absent columns are null, text instants parsed."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schemas.struct_type(ddl).fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, TimestampType) and isinstance(present[field.name], StringType):
            cols.append(parse_legacy_timestamp(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    out = df.select(*cols)
    if "ean" in out.columns:
        out = out.withColumn("ean", F.coalesce(F.col("ean"), F.lit("")))
    return out


def upgrade_legacy_tables(spark: SparkSession, old: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every current table from the old store's tables (absent ones empty)."""
    out = {}
    for name in CURRENT_TABLES:
        ddl = TABLE_SCHEMAS[name]
        if name not in old:
            out[name] = spark.createDataFrame([], schemas.struct_type(ddl))
            continue
        table = to_layout(old[name], ddl)
        if name == "product_categories":
            table = table.distinct()
        out[name] = table
    return out
