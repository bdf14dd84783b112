"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node
    of the links (``a``, ``b``).

    In turn, each node's larger neighbours and its smaller ones are linked to the
    smallest instead. This keeps components connected and halves their
    depth, until each is a star. A pass is a few joins and aggregates over the links,
    stored before the next, so neither the driver nor a task holds a component."""
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                  "components")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _linked_to_smallest(both, "b > a").distinct()
        smaller = _linked_to_smallest(larger, "true", own=True).distinct()
        after = stage(smaller, "components")
        if _summary(after) == _summary(links):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select("b", "b").toDF("node", "component").distinct())
        links = after


def _linked_to_smallest(links: DataFrame, which: str, own: bool = False) -> DataFrame:
    """Links the neighbours ``b`` of each node ``a`` to the smallest of them and ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.where(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if own:
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a != b")


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
