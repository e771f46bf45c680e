"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    return both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _to_smallest_parent(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(smallest, "a").filter("b > low").select("b", "low")
    return smallest.union(others).toDF("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node``, ``component`` for all nodes in ``links`` (two long columns).

    ``component`` is the smallest node reachable. The two rewriting steps alternate until every
    link leads straight to the smallest node of its component; each round shortens all paths,
    so their number grows with the logarithm of the longest path. Nodes with very many links
    need no room of their own: only minima are gathered per node.
    """
    a, b = links.columns
    current = cut_lineage(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    )
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.col("b") % 1000003))
        before, state = state, tuple(now.first())
        if state == before:
            break
        current = cut_lineage(_to_smallest_parent(_to_smallest_neighbour(current).distinct()).distinct())
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
