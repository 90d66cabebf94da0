"""Removal of passages that occur earlier in the corpus.

A count-min sketch first tells which 20-word windows may be repeated. To keep it small it counts
anchors: each window is represented by the smallest hash among its 8-word runs, which equal windows
share and neighbouring windows mostly share too. Sketches of the partitions are merged by cell
range. Only windows whose anchor is estimated to occur twice or more are grouped, exactly, in a
second pass; a sketch never estimates too low, so none is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.bits import bit_table, is_set
from vitrine.llm.words import Words, pieces, split_words, window_hashes
from vitrine.operators.lookup import FREQUENT
from vitrine.sources.tables import materialize

WINDOW = 20
RUN = 8
ROWS = 2                # rows of the sketch
WIDTH = 1 << 27         # cells per row; the tasks get one bit for each
RANGE = 1 << 16         # cells merged together
PIECE_BYTES = 2 << 20   # text that a task works on at a time


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``size`` consecutive values."""
    reach = 1
    while reach * 2 <= size:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:len(values) - size + reach], values[size - reach:]) if size > reach else values


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of the windows that lie in one row, their anchors, and each anchor once."""
    runs = window_hashes(words.hash, RUN)
    spread = window - RUN + 1
    if len(runs) < spread:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    anchors = _sliding(runs, spread, np.minimum)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:len(anchors)]
    inside = np.arange(len(anchors)) + window <= ends
    # A run is an anchor if some window that holds it has it as its smallest.
    padded = np.zeros(len(anchors) + 2 * (spread - 1), np.uint64)
    padded[spread - 1:-(spread - 1)] = np.where(inside, anchors, 0)
    chosen = (_sliding(padded, spread, np.maximum) == runs) & (runs > 0)
    at = np.flatnonzero(inside)
    return at, anchors[at], runs[chosen]


def sketch_cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The cell of each anchor in one row of the sketch, numbered through all rows."""
    bits = np.uint64(WIDTH.bit_length() - 1)
    return ((anchors >> np.uint64(row * 32)) & ((np.uint64(1) << bits) - np.uint64(1))) + np.uint64(row * WIDTH)


def _partition_sketch(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Counts of a partition's anchors by cell range: cells seen once, and those seen again twice."""
    for batch in batches:
        cells = [np.empty(0, np.uint64)]
        for begin, end in pieces(batch.column("text"), PIECE_BYTES):
            own = window_anchors(split_words(batch.column("text").slice(begin, end - begin)), window)[2]
            cells += [sketch_cells(own, row) for row in range(ROWS)]
        seen, times = np.unique(np.concatenate(cells), return_counts=True)
        seen = np.repeat(seen, np.minimum(times, 2))
        part = (seen // np.uint64(RANGE)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        inner = (seen % np.uint64(RANGE)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[cuts]), pa.array([x.tobytes() for x in np.split(inner, cuts[1:])] if len(cuts) else [],
                                            pa.binary())], names=["part", "cells"])


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partitions' counts range by range; gives the cells counted twice or more."""
    current, counts = None, np.zeros(RANGE, np.uint8)

    def repeated():
        cells = np.flatnonzero(counts > 1) + current * RANGE
        return pa.RecordBatch.from_arrays([pa.array(cells, pa.int64())], names=["cell"])

    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
            if part != current:
                if current is not None:
                    yield repeated()
                current, counts = part, np.zeros(RANGE, np.uint8)
            added = np.bincount(np.frombuffer(cells, np.uint16), minlength=RANGE)
            counts = np.minimum(counts + added, 2).astype(np.uint8)
    if current is not None:
        yield repeated()


def repeated_cells(docs: DataFrame, window: int = WINDOW) -> np.ndarray:
    """The merged sketch as one bit per cell: set where two or more anchors were counted."""
    parts = (docs.select("text").mapInArrow(lambda b: _partition_sketch(b, window), "part int, cells binary")
             .repartition("part").sortWithinPartitions("part"))
    return bit_table(parts.mapInArrow(_merge_sketches, "cell long"), "cell", ROWS * WIDTH)


def _crc(column: pa.Array, begin: int, end: int) -> np.ndarray:
    """A number that tells texts of repeated ids apart."""
    return np.array([zlib.crc32((x or "").encode()) for x in column.slice(begin, end - begin).to_pylist()], np.int64)


def _seen_before(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which values occur earlier in the same row."""
    order = np.lexsort((hashes, rows))  # stable: equal values keep their order
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    seen = np.zeros(len(hashes), bool)
    seen[order[1:][same]] = True
    return seen


def later_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(``doc_id``, ``text_crc``, ``starts``): the windows of each text whose words also start earlier."""
    sent = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            for begin, end in pieces(batch.column("text"), PIECE_BYTES):
                words = split_words(batch.column("text").slice(begin, end - begin))
                at, anchors, _ = window_anchors(words, window)
                for row in range(ROWS):
                    keep = is_set(sent.value, sketch_cells(anchors, row))
                    at, anchors = at[keep], anchors[keep]
                row, found = words.row[at], window_hashes(words.hash, window, 1)[at]
                place = _crc(batch.column("text"), begin, end)[row] << 32 | (at - words.first[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(ids[row + begin]), pa.array(place),
                     pa.array(_seen_before(found, row))], names=["words", "doc_id", "place", "again"])

    # Computed twice rather than stored: the windows are larger than the texts they come from.
    found = (docs.select("doc_id", "text").where("doc_id IS NOT NULL")
             .mapInArrow(windows, "words long, doc_id long, place long, again boolean"))
    first = materialize(found.groupBy("words").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("times"))
                        .where("times > 1"))
    # The most frequent windows are looked up by broadcast; their rows are dealt out by place instead.
    least = (first.agg(F.sum("times")).first()[0] or 0) / FREQUENT
    frequent = first.where(F.col("times") > least).select("words", F.col("first").alias("often"))
    own = F.when(F.col("often").isNull(), F.col("words")).otherwise(F.xxhash64("doc_id", "place"))
    later = (found.join(F.broadcast(frequent), "words", "left").withColumn("words", own)
             .join(first.select("words", "first"), "words", "left")
             .where("doc_id > coalesce(often, first) OR (again AND coalesce(often, first) IS NOT NULL)"))
    return (later.groupBy("doc_id", F.shiftrightunsigned("place", 32).alias("text_crc"))
            .agg(F.collect_list(F.col("place").bitwiseAND((1 << 32) - 1).cast("int")).alias("starts")))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rewrite ``text`` without the words of every window that starts earlier in the corpus.

    Earlier means in a document of smaller ``doc_id``, or before in the same document. Windows are
    judged on the given texts; the words that stay are joined by single spaces. Returns
    ``doc_id``, ``text``, ``n_words`` (before) and ``n_removed``. A null text counts as empty.
    Rows that repeat a ``doc_id`` aren't earlier than each other, and rows without one keep all
    words.
    """
    starts = later_windows(docs, window)
    rows = docs.select("doc_id", "text").withColumn("text_crc", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, own in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                before.append(len(words))
                if own.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = own.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                removed.append(before[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
                 pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    joined = rows.join(starts, ["doc_id", "text_crc"], "left").select(F.col("doc_id").cast("long"), "text", "starts")
    return joined.mapInArrow(rewrite, "doc_id long, text string, n_words long, n_removed long")
