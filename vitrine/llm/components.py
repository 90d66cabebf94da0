"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``. Each round ties the neighbours of a node to the
    smallest among them, first the larger and then the smaller ones, until only stars are left;
    the number of rounds grows with the logarithm of the longest path. Neighbours are never
    gathered: minima are aggregated and joined back.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = materialize(edges.where("high > low").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = (both.join(least, "high").where("low > high")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        tied = larger.join(least, "high")
        edges = materialize(tied.select("high", F.col("least").alias("low"))
                            .unionByName(tied.select(F.col("low").alias("high"), F.col("least").alias("low")))
                            .where("high > low").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
