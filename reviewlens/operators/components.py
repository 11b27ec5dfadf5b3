"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import cut_lineage


def _to_smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of node and neighbours."""
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_smallest(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", "m")))


def connected_components(pairs: DataFrame, store: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """``node, component`` for every node of the pairs ``(a, b)``; the smallest node names the component.

    Alternates two linking steps until the pairs are stars around the smallest
    nodes, which takes a number of rounds that grows with the logarithm of the
    longest path.  ``store`` writes the pairs and every round to the shared folder:
    a round reads them many times, and would repeat the search for them as often.
    """
    pairs, before = store(pairs.toDF("a", "b").where("a != b")), None
    while True:
        pairs = store(_smaller_to_smallest(_to_smallest_neighbour(pairs)).where("a != b").distinct())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.toDF("node", "component").union(roots)
        before = now
