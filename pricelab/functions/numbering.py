"""Numbering rows in order without bringing them all into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_folder


def numbered(df: DataFrame, by: str, name: str) -> DataFrame:
    """Add ``name``: each row's place, from 1, in the order of the distinct values of ``by``.

    Rows are dealt out by ranges of ``by`` and numbered within each; a range
    starts after the rows of the ranges before it, which takes one count a range.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "numbered")
    df.repartitionByRange(by).withColumn("__range", F.spark_partition_id()).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    sizes = ranges.groupBy("__range").count().orderBy("__range")
    before = sizes.select("__range", (F.sum("count").over(Window.orderBy("__range")) - F.col("count")).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(by))
    return ranges.withColumn("__place", place).join(before, "__range").withColumn(name, F.col("__before") + F.col("__place")).drop("__range", "__place", "__before")
