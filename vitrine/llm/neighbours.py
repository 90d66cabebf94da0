"""Approximate nearest neighbours by counting collisions.

Every vector is projected on random lines, each line a sorted array. Around the query's own place
on each line a window is opened; a vector that lies in the windows of enough lines is verified with
its exact cosine. If too few of those found are as near as the windows reach, all windows are
widened (the same arrays serve every width) and only the new stretches are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
# Two vectors at the distance that a window is meant for collide on a line with chance 0.84;
# a vector is verified when it collides on 44 of 64, which such a vector misses in 1 of 400 cases.
WINDOW, COLLISIONS = 1.4, 44
FIRST_REACH, WIDENING = 0.1, 1.4
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 4096


class LineIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        places = vectors @ self.lines
        self.order = np.argsort(places, 0).T.copy()
        self.count = len(vectors)
        # All lines lie end to end in one sorted array, so one lookup finds a place on each of them.
        gap = 4 * np.sqrt((self.lines ** 2).sum(0).max()) + 16
        self.starts = np.arange(LINES) * gap
        self.sorted = (np.take_along_axis(places.T, self.order, 1) + self.starts[:, None]).ravel()
        self.order = self.order.ravel()

    def search(self, query: np.ndarray, k: int, distances) -> np.ndarray:
        """Rows to choose the ``k`` nearest from; ``distances`` gives exact distances of rows."""
        place = query @ self.lines + self.starts
        low = high = np.searchsorted(self.sorted, place)
        hits, known = np.zeros(self.count, np.int64), np.zeros(self.count, bool)
        rows, near, reach = np.empty(0, np.int64), np.empty(0), FIRST_REACH
        while True:
            half = WINDOW * reach
            wider_low = np.searchsorted(self.sorted, place - half)
            wider_high = np.searchsorted(self.sorted, place + half, "right")
            new = [self.order[a:b] for a, b in zip(wider_low, low)]
            new += [self.order[a:b] for a, b in zip(high, wider_high)]
            hits += np.bincount(np.concatenate(new), minlength=self.count)
            low, high = wider_low, wider_high
            found = np.flatnonzero((hits >= COLLISIONS) & ~known)
            known[found] = True
            rows, near = np.concatenate([rows, found]), np.concatenate([near, distances(found)])
            if (near <= reach).sum() >= k or reach > 2:
                # Rounding of distances must not decide between rows that are equally near.
                return rows if len(rows) <= k else rows[near <= np.partition(near, k - 1)[k - 1] + 1e-6]
            reach *= WIDENING


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of one block for each query of another."""
    names = ["query_id", "vec_id", "score"]
    if not rows.num_rows or not queries.num_rows:
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
    ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["embedding"])
    norms = np.sqrt((vectors * vectors).sum(1))
    index, out = LineIndex(vectors / norms[:, None]), []
    for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["embedding"])):
        norm = np.sqrt((query * query).sum())
        cosine = lambda at: (vectors[at] * query).sum(1) / (norms[at] * norm)
        apart = lambda at: np.where(ids[at] == query_id, np.inf, np.sqrt(np.maximum(0, 2 - 2 * cosine(at))))
        found = index.search(query / norm, k, apart)
        found = found[ids[found] != query_id]
        score = cosine(found)
        best = np.lexsort((ids[found], -score))[:k]
        out += [(query_id, i, s) for i, s in zip(ids[found][best], score[best])]
    columns = zip(*out) if out else ((), (), ())
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=names)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors with an id that have a direction: not null or zero, all components finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of largest cosine for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is left out. Equal scores are
    ranked by ``vec_id``. Unusable vectors take no part, and only vectors of a query's length are
    compared with it. Queries and rows meet in blocks of bounded size. Repeated rows of one id count
    as one if their score is the same.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    row_blocks = rows.count() // ROWS_PER_BLOCK + 1
    query_blocks = asked.count() // QUERIES_PER_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("embedding").alias("size")
    left = rows.select("vec_id", "embedding", size, block(row_blocks).alias("row_block"),
                       every(query_blocks).alias("query_block"))
    right = asked.select("vec_id", "embedding", size, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks))
                         .cast("int").alias("query_block"), every(row_blocks).alias("row_block"))
    keys = ["row_block", "query_block", "size"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _search_block(a, b, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
