"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every node to the least node among itself and its neighbours.

    The minimum of a node is combined before the shuffle and joined back, so a
    node with very many neighbours is split like any skewed join key.
    """
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return links.join(least, links["a"] == least["node"]).select("a", "b", F.least("node", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component: ``node, component``.

    ``links`` has two columns of node ids, in either order; loops and repeated
    links do no harm, and no links give no rows. Links are turned in steps to
    point at smaller nodes (first those to larger neighbours, then those to
    smaller ones) until every component is a star around its least node. Each
    step is checkpointed in the shared folder, so lineage stays short and a
    lost executor costs one step.
    """
    a, b = (F.col(name) for name in links.columns)
    stars = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a > b").distinct().checkpoint())
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_least_neighbour(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct())
        small = _to_least_neighbour(large)
        stars = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b")))
                 .where("a > b").distinct().checkpoint())
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b"), F.col("b")).distinct())
