"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_dir


def _toward_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    Both ways, a node's larger neighbours are moved; otherwise its smaller ones and itself. The two
    steps in turn flatten every component to a star around its smallest node.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.union(turned) if both_ways else edges
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = near.join(lowest, "a")
    if both_ways:
        return moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    kept = moved.filter(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return kept.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) that isn't the smallest of its component: (a, b = that smallest).

    Edges may repeat and point either way; loops are ignored. Every pass is written to the shared
    checkpoint folder, so a lost executor repeats one pass at most. The number of passes grows with
    the logarithm of the longest path.
    """
    shared_dir(edges.sparkSession)
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = stars.agg(state).first()[0]
    while before[0]:
        stars = _toward_smallest(_toward_smallest(stars, both_ways=True), both_ways=False).checkpoint()
        now = stars.agg(state).first()[0]
        if now == before:
            break
        before = now
    return stars
