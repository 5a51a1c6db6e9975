"""Connected components of a link table, with labels that never leave Spark.

Links are contracted by alternating large-star and small-star steps: each
step points a node's neighbours at the smallest node among them. After a
number of steps that grows with the logarithm of the longest chain, every
node points at its component's smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.session import stage


def _least_neighbour(links: DataFrame) -> DataFrame:
    # Grouped before it is shuffled, so a node with very many links costs one row a task.
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the least of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_least_neighbour(both), "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each smaller neighbour of a node, and the node, to the least neighbour."""
    least = _least_neighbour(links)
    return (links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node that has a link to another.

    ``links`` holds pairs (a, b) of one sortable type, in any order, repeated
    or not; links of a node to itself and links with a null are left out.
    Each step is written to the shared work folder, so that a lost executor
    costs one step at most and the plan stays short.
    """
    pairs = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now, seen = stage(pairs, "component-links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now, seen = stage(_small_star(_large_star(now)), "component-links"), mark
