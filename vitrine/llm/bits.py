"""Tables of one bit per cell, built by Spark and sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(cells: DataFrame, column: str, size: int) -> np.ndarray:
    """The set ``cells`` (0 to ``size - 1``) as packed bits; ``size`` bounds what is collected."""
    cell = F.col(column) + 1  # Spark's bitmap functions count from 1
    rows = (cells.groupBy(F.bitmap_bucket_number(cell).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")))
    table = np.zeros(-(-size // 32768) * 4096, np.uint8)
    for part, bits in rows.toLocalIterator():
        table[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return table


def is_set(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell's bit is set."""
    return (table[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
