"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Columns ``id, component``: the smallest id each id of the edges ``a, b`` is connected with.

    Every node takes the smallest label among its neighbours, then the label of
    that label's node, until nothing changes; jumping over labels this way takes
    a number of rounds that grows with the logarithm of the longest path.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct()
    both = stored(both, "edges")
    nearest = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
    labels = stored(nearest.select("id", F.least("id", "b").alias("component")), "labels")
    while True:
        reached = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(reached, labels.id == reached.a, "left").select("id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        after = stored(nearer.join(jump, "label", "left").select("id", F.least("label", "next").alias("component"), "old"), "labels")
        if after.filter("component <> old").isEmpty():
            return after.select("id", "component")
        labels = after.select("id", "component")
