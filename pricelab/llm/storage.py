"""Reading the tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Lets Spark drop a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back: cuts the lineage, survives lost executors.

    ``free_shuffles`` gives back the disk that the shuffles behind ``df`` took; for a ``df`` that is not used again.
    """
    conf, folder = df.sparkSession.conf, scratch_folder(df.sparkSession, purpose)
    before = conf.get(FREE_SHUFFLES, "false")
    try:
        conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
        df.write.parquet(folder)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
