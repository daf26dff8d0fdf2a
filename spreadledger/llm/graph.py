"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, both long).

    The component is its smallest node. Each round links all neighbours of a node to the smallest
    of them, first those above the node, then those below; the graph turns into stars after a
    number of rounds that grows with the logarithm of its size. Nodes with many neighbours are
    pre-aggregated, and their edges are joined, not gathered. NULL ends and loops are left out.
    """
    stars = saved(edges.select("a", "b").filter("a <> b").distinct(), "components")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        above = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        below = above.filter("a <> b").distinct()
        least = below.groupBy("a").agg(F.min("b").alias("least"))
        linked = below.join(least, "a")
        stars = saved(
            linked.select("a", F.col("least").alias("b"))
            .unionByName(linked.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .filter("a <> b")
            .distinct(),
            "components",
        )
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (
        stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")))
        .distinct()
    )
