"""Removal of lines that many documents share, which later changes can undo.

An exact table holds which document has which long line. From it come reference counts per line
and, for the lines in enough documents, sharded cuckoo filters. The filters answer for most
lines that nothing needs to be looked up; the counts decide about the others. Documents can be
added and removed: only the counts and filter entries of their own lines change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.lookup import FREQUENT
from vitrine.sources.tables import materialize

WHITE = b" \t\n\x0b\x0c\r"
SLOTS = 4
# References that meet one copy of a filter.
REFERENCES_PER_FILTER = 250_000


def line_key(line: bytes, characters: int) -> bytes | None:
    """A 128-bit key of a line without outer white space and A-Z case; None if it is short."""
    line = line.strip(WHITE).lower()
    if len(line) < characters or (len(line) < 4 * characters and len(line.decode()) < characters):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class CuckooFilter:
    """A set of keys that may report a few others as members; keys can be taken out again.

    Each key leaves a 16-bit mark in one of two buckets; a full bucket moves a mark to its other
    bucket. The table is doubled by its owner when ``add`` returns False.
    """

    def __init__(self, buckets: int | None = None, table: bytes | None = None):
        self.table = (np.zeros((buckets, SLOTS), np.uint16) if table is None
                      else np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy())

    @classmethod
    def for_keys(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter holding ``keys`` (128-bit, as rows of two numbers) at up to 80 % load."""
        buckets = 1 << max(2, int(len(keys) / (0.8 * SLOTS)).bit_length())
        while True:
            made = cls(buckets)
            if all(made.add(*p) for p in zip(*(x.tolist() for x in made.places(keys)))):
                return made
            buckets *= 2

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark, first and second bucket of each key."""
        mark = (keys[:, 0] >> np.uint64(48)) | np.uint64(1)
        mask = np.uint64(len(self.table) - 1)
        first = keys[:, 0] & mask
        return mark, first, (first ^ (mark * np.uint64(0x5BD1E995))) & mask

    def add(self, mark: int, first: int, second: int) -> bool:
        """Add one key by its places; False if no room was found."""
        at = first
        for at in (first, second):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        for turn in range(500):
            slot = (turn * 7 + mark) % SLOTS
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
            at = (at ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def remove(self, mark: int, first: int, second: int) -> None:
        """Take out one key that was added before."""
        for at in (first, second):
            found = np.flatnonzero(self.table[at] == mark)
            if len(found):
                self.table[at, found[0]] = 0
                return

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be members; never False for a member."""
        mark, first, second = self.places(keys)
        mark = mark.astype(np.uint16)[:, None]
        return (self.table[first] == mark).any(1) | (self.table[second] == mark).any(1)


def key_numbers(keys: pa.Array) -> np.ndarray:
    """Binary keys as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


@dataclass
class LineIndex:
    """``references`` (key, doc_id), ``counts`` (key, n_docs, largest_doc) and ``filters``
    (shard, n_shards, cells) of the lines held by at least ``min_docs`` documents."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    characters: int


def line_references(docs: DataFrame, characters: int) -> DataFrame:
    """(``key``, ``doc_id``) of every line of at least ``characters`` code points."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = {line_key(x, characters) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                found += own
                owner += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(owner, pa.int64())],
                                             names=["key", "doc_id"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return rows.mapInArrow(keys, "key binary, doc_id long")


def count_references(references: DataFrame) -> DataFrame:
    """Exact number of documents per key, and the largest of them."""
    return references.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"),
                                         F.max("doc_id").alias("largest_doc"))


def _shard(key: str, shards) -> F.Column:
    return F.pmod(F.xxhash64(key), shards).cast("int")


def build_filters(counts: DataFrame, min_docs: int, keys_per_shard: int = 100_000) -> DataFrame:
    """One cuckoo filter per shard of the keys that at least ``min_docs`` documents hold."""
    shared = counts.where(F.col("n_docs") >= min_docs).select("key")
    shards = shared.count() // keys_per_shard + 1

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.for_keys(key_numbers(pa.array(frame["key"], pa.binary())))
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "n_shards": shards, "cells": [made.table.tobytes()]})

    return (shared.withColumn("shard", _shard("key", F.lit(shards))).groupBy("shard")
            .applyInPandas(build, "shard int, n_shards int, cells binary"))


def index_lines(docs: DataFrame, min_docs: int = 5, characters: int = 40) -> LineIndex:
    """Index the long lines of whole documents."""
    references = materialize(line_references(docs, characters))
    counts = materialize(count_references(references))
    return LineIndex(references, counts, materialize(build_filters(counts, min_docs)), min_docs, characters)


def _changed(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index after the lines in ``touched`` gained or lost documents."""
    references = materialize(references)
    fresh = materialize(count_references(references.join(touched, "key", "left_semi")))
    counts = materialize(index.counts.join(touched, "key", "left_anti").unionByName(fresh))
    had = index.counts.join(touched, "key", "left_semi").where(F.col("n_docs") >= index.min_docs).select("key")
    has = fresh.where(F.col("n_docs") >= index.min_docs).select("key")
    changes = had.join(has, "key", "left_anti").withColumn("added", F.lit(False)).unionByName(
        has.join(had, "key", "left_anti").withColumn("added", F.lit(True)))
    shards = index.filters.agg(F.max("n_shards")).first()[0] or 1
    changes = changes.withColumn("shard", _shard("key", F.lit(shards)))

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else new)["shard"].iloc[:1]
        held = CuckooFilter(table=old["cells"].iloc[0]) if len(old) else CuckooFilter(1 << 10)
        fits = True
        for added in (False, True):
            keys = key_numbers(pa.array(new["key"][new["added"] == added], pa.binary()))
            for place in zip(*(x.tolist() for x in held.places(keys))):
                fits &= held.add(*place) if added else held.remove(*place) is None
        return pd.DataFrame({"shard": shard, "n_shards": shards, "cells": [held.table.tobytes() if fits else None]})

    filters = materialize(index.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                          .applyInPandas(update, "shard int, n_shards int, cells binary"))
    if filters.where("cells IS NULL").count():  # a filter is full: build all anew from the exact counts
        filters = materialize(build_filters(counts, index.min_docs))
    return LineIndex(references, counts, filters, index.min_docs, index.characters)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents; a document that is indexed already must be removed first."""
    new = materialize(line_references(docs, index.characters))
    return _changed(index, index.references.unionByName(new), new.select("key").distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` had never been added."""
    gone = materialize(index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"))
    return _changed(index, index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"),
                    gone.select("key").distinct())


def _probe_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the references that the filter in front of them may hold."""
    part, held = None, None
    for batch in batches:
        parts, cells = batch.column("part").to_numpy(), batch.column("cells")
        keep = np.zeros(batch.num_rows, bool)
        starts = np.flatnonzero(np.diff(parts, prepend=-1 if part is None else part)).tolist()
        for begin, end in zip([0, *starts], [*starts, batch.num_rows]):
            if begin == end:
                continue
            if parts[begin] != part:
                part, held = parts[begin], None
            if cells[begin].is_valid:
                held = CuckooFilter(table=cells[begin].as_py())
                begin += 1
            if held is not None and begin < end:
                keep[begin:end] = held.may_hold(key_numbers(batch.column("key")[begin:end]))
        yield batch.select(["key", "doc_id"]).filter(pa.array(keep))


def _probably_shared(index: LineIndex) -> DataFrame:
    """References whose line may be in enough documents, by the filters alone.

    References are dealt to the filter of their shard, of which a busy shard has several copies. Lines
    that very many documents hold, at most ``FREQUENT``, need no filter and don't move.
    """
    total = index.references.count()
    frequent = F.broadcast(index.counts.where((F.col("n_docs") > total / FREQUENT) & (F.col("n_docs") >= index.min_docs))
                           .select("key"))
    shards = index.filters.agg(F.max("n_shards")).first()[0] or 1
    copies = total // (shards * REFERENCES_PER_FILTER) + 1
    part = lambda copy: F.col("shard") * F.lit(copies) + copy
    filters = (index.filters.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
               .select(F.lit(None).cast("binary").alias("key"), F.lit(None).cast("long").alias("doc_id"),
                       part(F.col("copy")).cast("long").alias("part"), "cells"))
    asked = (index.references.join(frequent, "key", "left_anti").withColumn("shard", _shard("key", F.lit(shards)))
             .select("key", "doc_id", part(F.pmod(F.xxhash64("doc_id"), F.lit(copies))).cast("long").alias("part"),
                     F.lit(None).cast("binary").alias("cells")))
    dealt = filters.unionByName(asked).repartition("part").sortWithinPartitions("part", F.col("cells").isNull())
    return (dealt.mapInArrow(_probe_sorted, "key binary, doc_id long")
            .unionByName(index.references.join(frequent, "key", "left_semi").select("key", "doc_id")))


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Rewrite ``text`` without the lines that at least ``min_docs`` indexed documents hold.

    The document with the largest id keeps such a line, every time it occurs there. Adds
    ``n_lines`` (before) and ``n_dropped``; all other columns stay. A null text counts as one
    empty line. Rows that repeat a ``doc_id`` count as one document, and rows without one stay
    as they are. Lines are judged without outer white space and regardless of A-Z case.
    """
    shared = index.counts.where(F.col("n_docs") >= index.min_docs).select("key", "largest_doc")
    drops = (_probably_shared(index).join(shared, "key")
             .where(F.col("doc_id") != F.col("largest_doc"))
             .groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("key").alias("_drop")))
    kept = docs.drop("n_lines", "n_dropped", "_drop", "_doc_id")
    joined = kept.join(drops, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
    characters = index.characters

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("_drop")):
                text, drop = text.as_py() or "", drop.as_py()
                before = text.count("\n") + 1
                lines.append(before)
                if drop:
                    drop = set(drop)
                    stay = [x for x in text.split("\n") if line_key(x.encode(), characters) not in drop]
                    text = "\n".join(stay)
                    before -= len(stay)
                else:
                    before = 0
                texts.append(text)
                dropped.append(before)
            columns = {n: batch.column(n) for n in batch.schema.names if n != "_drop"}
            columns["text"] = pa.array(texts, pa.string())
            columns |= {"n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = kept.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(rewrite, schema)
