"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitbase.llm.work import written


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest node that the node knows."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _smallest_neighbours(both).withColumn("least", F.least("least", "node"))
    return (both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, is linked to the smallest of them."""
    moved = links.join(_smallest_neighbours(links), "node").select(
        F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return moved.where(F.col("node") != F.col("other")).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (columns node and other, both BIGINT) that isn't its component's smallest.

    Alternates large-star and small-star steps, which shrink every component to a star around its smallest node in
    about log2(size) rounds. A node with very many links is combined map-side, and its join can be split.
    Self-links, repeated links and an empty table are fine; links with a null end count for nothing.
    """
    links = written(links.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "components")
    before, now = None, _signature(links)
    while now != before:
        links = written(_small_star(_large_star(links)), "components")
        before, now = now, _signature(links)
    return links.select("node", F.col("other").alias("root"))
