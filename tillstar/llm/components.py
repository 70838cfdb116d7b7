"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import computed_once as kept


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, two longs); a component is named by its lowest node.

    Each round gives a node the lowest name among its neighbours', then that name's own name, so the rounds grow with
    the logarithm of the longest path. Every round is stored, and no node's neighbours are gathered.
    """
    both = kept(edges.where("a <> b").select("a", "b").unionByName(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    names = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = both.join(names, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_heard"))
        lower = names.join(heard, "node").select("node", F.col("component").alias("_was"), F.least("component", "_heard").alias("_now"))
        jump = names.select(F.col("node").alias("_name"), "component")
        moved = kept(lower.join(jump, F.col("_now") == F.col("_name"), "left").select("node", "_was", F.least("_now", "component").alias("component")))
        names = moved.select("node", "component")
        if not moved.where("component <> _was").limit(1).count():
            return names
