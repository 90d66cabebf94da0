"""Ranking rows within groups without putting a hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int | None = None,
                salt_col: str | None = None, salt_buckets: int = 16, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` per group by ``order``; keep ranks up to ``k`` when given.

    Use for groups of bounded size, or with ``k``: with a ``salt_col`` ranking runs in two
    rounds, first within (group, salt bucket) keeping k rows each, then within the group over
    at most k x buckets rows, so a group holding a large share of the rows is spread over
    many tasks. For a full ranking of groups of any size use ``rank_all``.
    """
    if k is not None and salt_col is not None:
        bucket = F.pmod(F.hash(F.col(salt_col)), F.lit(salt_buckets))
        df = (df.withColumn("_b", bucket)
              .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(*order)))
              .where(F.col("_r") <= k).drop("_r", "_b"))
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def rank_all(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank",
             rank_type: str = "int") -> DataFrame:
    """Full 1-based ranking per group, for groups of any size.

    A range-partitioned global sort by (group, order) spreads a large group over many tasks
    in rank order. Each row's position inside its task comes from
    ``monotonically_increasing_id`` (consecutive within a task), and a small per-(group,
    task) summary gives the number of the group's rows in earlier tasks. ``order`` must be a
    total order within each group.
    """
    from vitrine.sources.tables import materialize
    positioned = materialize(df.orderBy(*[F.col(g) for g in group], *order)
                             .withColumn("_task", F.spark_partition_id())
                             .withColumn("_pos", F.monotonically_increasing_id()))
    summary = positioned.groupBy(*group, "_task").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.min("_pos").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(*group).orderBy("_task")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Stored, its size is known, and Spark joins it without shuffling the rows once more if it is small.
    offsets = materialize(summary.select(*group, "_task", "_first", before.alias("_before")))
    return (positioned.join(offsets, [*group, "_task"])
            .withColumn(rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast(rank_type))
            .drop("_task", "_pos", "_first", "_before"))
