"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def number_within(df: DataFrame, key: str, order: list[str], rows: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``key``, over ``rows`` rows in all.

    Every group is dealt into blocks by a hash of the ``order`` columns. Rows are numbered
    inside their block and the blocks' counts are added up, so one group that holds most of
    the table is still numbered by many tasks. ``df`` is read twice and should be stored. Rows
    equal in every ``order`` column may swap numbers.
    """
    blocks = max(1, -(-rows // ROWS_PER_BLOCK))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_rows"))
               .select(key, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(key, "_block").orderBy(*order)
    return (dealt.join(offsets, [key, "_block"])
            .withColumn(name, F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_block", "_before"))
