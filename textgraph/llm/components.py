"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with, for every end of an edge.

    Each round ties the larger neighbours of a node, then the smaller ones, to the smallest
    node among them, until every component is a star. The rounds grow with the logarithm
    of the components' sizes, and each is checkpointed. A round never adds edges and moves
    them few times, as most graphs are small and each move costs a file for every partition.
    """
    ends = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current = cut_lineage(ends.distinct())
    while True:
        # In a star every node is tied to one other, and the centre to itself.
        pairs = F.array(*(F.struct(F.col(node).alias("node"), F.col("b").alias("component")) for node in ("a", "b")))
        tied = current.select(F.inline(pairs))
        tied = tied.groupBy("node").agg(F.min("component").alias("component"), F.max("component").alias("_largest"))
        if not tied.agg(F.max(F.col("component") < F.col("_largest"))).first()[0]:
            return tied.select("node", "component")
        # Most edges of a large component meet in its smallest node; Spark splits such a key in a join, not in a window.
        least = current.groupBy("a").agg(F.min("b").alias("_least")).withColumnRenamed("a", "_node")
        large = current.join(least, F.col("b") == F.col("_node"), "left").select("a", F.coalesce("_least", "b").alias("b"))
        small = large.withColumn("_least", F.min("b").over(Window.partitionBy("a")))
        current = cut_lineage(small.select(F.when(F.col("b") > F.col("_least"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("_least").alias("b")))
