"""Connected components of an edge table, by distributed union-find steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.session import shared_dir


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _point_to_least(edges: DataFrame, onward: str) -> DataFrame:
    """Link every neighbour ``b`` of each ``a`` that ``onward`` selects to the least of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a").filter(onward).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the least id of its component) for every linked id but the roots.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; order, repeats and
    loops don't matter. Each step points all larger neighbours of a node to the least
    one, then all smaller ones, which halves distances and never holds a node's
    neighbours together in memory. Steps end when the links stay as they were. Each
    step's links are checkpointed, so a lost executor costs one step at most.
    """
    shared_dir(edges.sparkSession)
    links, before = _ordered(edges).checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _ordered(_point_to_least(both, "b > a"))
        small = _point_to_least(large, "true").unionByName(large.groupBy("a").agg(F.min("b").alias("b")))
        links = _ordered(small).checkpoint()
