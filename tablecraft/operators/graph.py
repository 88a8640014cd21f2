"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.tables import kept


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    return both.where("other > node").join(lowest.hint("merge"), "node").select(F.col("other").alias("high"), F.col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest.hint("merge"), "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.union(lowest.toDF("high", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) for every node that is not itself the lowest of its component.

    ``edges`` has two columns of node ids, in any direction, repeats and loops
    allowed; a null is no node.  Each round replaces links by links to lower nodes
    until only stars are left, in about the logarithm of the longest path.  The
    links of a round are written to the shared work folder, so a lost executor
    costs at most the current round.  Joins are merge joins: tables sent to all
    tasks pass through the driver, and those of several rounds would fill it.
    """
    a, b = (F.col(c) for c in edges.toDF("a", "b").columns)
    links = kept(edges.toDF("a", "b").where("a != b")
                 .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component")
        before = state
        links = kept(_small_star(_large_star(links).distinct()).distinct(), "links")
