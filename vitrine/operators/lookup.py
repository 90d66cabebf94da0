"""Joins to a lookup table that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in this many rows is joined by broadcast, so at most this many are.
FREQUENT = 2000
# Keys with no more rows than this don't burden a task.
FEW_ROWS = 1000


def left_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to ``table`` (one row per ``key``, which is never null).

    Frequent keys, of which there are at most ``FREQUENT``, are looked up by broadcast and never
    shuffled; the others are joined by Spark's own choice. ``rows`` is read several times, so pass
    a stored table when it is costly.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > FEW_ROWS)
    least = rows.count() / FREQUENT
    found = counts.where(F.col("_rows") > least).select(key).collect()
    if not found:
        return rows.join(table, key, "left")
    frequent = F.broadcast(rows.sparkSession.createDataFrame(found, rows.select(key).schema))
    hot = rows.join(F.broadcast(table.join(frequent, key, "right")), key)
    rest = rows.join(frequent, key, "left_anti").join(table, key, "left")
    return hot.unionByName(rest)
