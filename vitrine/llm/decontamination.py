"""Documents that hold passages of a benchmark, with words replaced or not.

Spaced seeds hash chosen words of a short run and skip the others, so a replaced word spoils only
the seeds that read it. Seeds of the documents are joined with those of the benchmark, and each
hit is checked word by word around the place where both agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.bits import bit_table, is_set
from vitrine.llm.words import mix64, pieces, split_words

# Words that a seed reads. Whichever 4 of 20 words are replaced, one of these seeds still fits; the
# same holds for a fifth of 17 to 19 words.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 8, 9), (0, 1, 2, 4, 5, 6))
MASKED = 17
SPAN = 20
TABLE_BITS = 1 << 26
_STEP = np.uint64(0x9E3779B97F4A7C15)


def masks_for(run: int, share: float) -> tuple[tuple[int, ...], ...]:
    """Masks of which one fits wherever ``run`` words agree in at least ``share`` of their places.

    Short runs are cut into two blocks more than words may be replaced, so two blocks stay intact,
    and every pair of blocks is a mask.
    """
    if run >= MASKED:
        return MASKS
    blocks = run - math.ceil(share * run) + 2
    cuts = [run * k // blocks for k in range(blocks + 1)]
    parts = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    pairs = {tuple(at - read[0] for at in read) for read in ((*a, *b) for a, b in combinations(parts, 2)) if read}
    # A mask that reads all words of another one finds nothing more.
    return tuple(sorted(m for m in pairs if not any(set(o) < set(m) for o in pairs)))


def spaced_seeds(hashes: np.ndarray, first: np.ndarray, masks: Iterable[tuple[int, ...]]
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the seeds and where they begin; ``first`` holds each row's first word."""
    ends = np.repeat(first[1:], np.diff(first))
    for mask in masks:
        count = max(0, len(hashes) - mask[-1])
        seed = np.zeros(count, np.uint64)
        for at in mask:
            seed *= _STEP
            seed += hashes[at:at + count]
        inside = np.flatnonzero(np.arange(count) + mask[-1] < ends[:count])
        yield mix64(seed[inside], sum(1 << at for at in mask)), inside


def _item_seeds(batches: Iterator[pa.RecordBatch], span: int, share: float) -> Iterator[pa.RecordBatch]:
    """Seeds of benchmark items with the item's words, the seed's place and the length compared."""
    for batch in batches:
        words = split_words(batch.column("text"), lower=True)
        ids = batch.column("item_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
        text, runs = words.hash.astype(np.uint32), np.minimum(np.diff(words.first), span)
        for run in np.unique(runs[runs > 0]).tolist():
            for seed, at in spaced_seeds(words.hash, words.first, masks_for(run, share)):
                own = runs[words.row[at]] == run
                seed, at = seed[own], at[own]
                row = words.row[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(ids[row]), pa.array(at - words.first[row], pa.int32()),
                     pa.array([text[a:b].tobytes() for a, b in zip(words.first[row], words.first[row + 1])], pa.binary()),
                     pa.array(np.full(len(at), run), pa.int32())],
                    names=["seed", "item_id", "item_at", "item_words", "run"])


def _around(words: pa.Array, centre: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words at ``offsets`` around a place of each row, which of them exist, and each row's length."""
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1] // 4
    data = np.frombuffer(words.buffers()[2], np.uint32)
    at, length = centre[:, None] + offsets, np.diff(bounds)
    exists = (at >= 0) & (at < length[:, None])
    return data[np.where(exists, bounds[:-1, None] + at, 0)], exists, length


def _aligned(batches: Iterator[pa.RecordBatch], span: int, share: float) -> Iterator[pa.RecordBatch]:
    """Keep hits around which a run of ``span`` words (or the whole item) agrees well enough."""
    offsets = np.arange(-span, span + MASKS[0][-1])
    for batch in batches:
        if not batch.num_rows:
            continue
        before, item_at, word = (batch.column(n).to_numpy() for n in ("before", "item_at", "word_at"))
        near, near_exists, _ = _around(batch.column("near"), before, offsets)
        item, item_exists, length = _around(batch.column("item_words"), item_at, offsets)
        total = np.zeros((len(near), len(offsets) + 1), np.int32)
        np.cumsum((near == item) & near_exists & item_exists, axis=1, out=total[:, 1:])
        run = np.minimum(span, length)[:, None]
        ends = np.minimum(np.arange(len(offsets)) + run, len(offsets))
        found = np.take_along_axis(total, ends, axis=1) - total[:, :-1]
        begin = item_at[:, None] + offsets  # only runs that lie in the item count
        found[(begin < 0) | (begin + run > length[:, None])] = -1
        best = found.argmax(axis=1)
        matched, run = found[np.arange(len(found)), best], run[:, 0]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(matched, pa.int32()),
             pa.array(run, pa.int32()), pa.array(np.maximum(0, word + offsets[best]), pa.int64())],
            names=["doc_id", "item_id", "matched", "compared", "word"]).filter(pa.array(matched >= share * run))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, share: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    A pair is returned if, somewhere, ``span`` words in a row (all words of a shorter item) agree
    in at least ``share`` of their places, regardless of A-Z case. Returns ``doc_id``,
    ``item_id``, ``matched`` words of ``compared`` ones and the first ``word`` of the best place.
    Items of fewer than 5 words must occur unchanged. Null and empty texts and rows without an id
    give no pair; repeated rows give one.
    """
    spark = docs.sparkSession
    items = (benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
             .mapInArrow(lambda batches: _item_seeds(batches, span, share),
                         "seed long, item_id long, item_at int, item_words binary, run int"))
    masks = sorted({m for r in items.select("run").distinct().collect() for m in masks_for(r.run, share)})
    # Most seeds of the documents are left out by a table of fixed size before the join.
    cells = items.select(F.shiftrightunsigned("seed", 64 - TABLE_BITS.bit_length() + 1).alias("cell"))
    sent = spark.sparkContext.broadcast(bit_table(cells, "cell", TABLE_BITS))
    shift = np.uint64(64 - TABLE_BITS.bit_length() + 1)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            for begin, end in pieces(batch.column("text")):
                words = split_words(batch.column("text").slice(begin, end - begin), lower=True)
                text, row = words.hash.astype(np.uint32), words.row
                for seed, at in spaced_seeds(words.hash, words.first, masks):
                    hit = is_set(sent.value, seed >> shift)
                    seed, at = seed[hit], at[hit]
                    low = np.maximum(words.first[row[at]], at - span)
                    high = np.minimum(words.first[row[at] + 1], at + span + MASKS[0][-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seed.view(np.int64)), pa.array(ids[row[at] + begin]),
                         pa.array(at - words.first[row[at]], pa.int64()), pa.array(at - low, pa.int32()),
                         pa.array([text[a:b].tobytes() for a, b in zip(low, high)], pa.binary())],
                        names=["seed", "doc_id", "word_at", "before", "near"])

    hits = (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
            .mapInArrow(seeds, "seed long, doc_id long, word_at long, before int, near binary"))
    pairs = hits.join(items.drop("run"), "seed").mapInArrow(
        lambda batches: _aligned(batches, span, share),
        "doc_id long, item_id long, matched int, compared int, word long")
    best = F.max(F.struct("matched", "compared", (-F.col("word")).alias("back"))).alias("best")
    return pairs.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.matched", "best.compared", (-F.col("best.back")).alias("word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark; rows without an id stay."""
    found = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"] == found["doc_id"], "left_anti")
