"""Groups of near-duplicate documents.

A document is the set of its word shingles, summarized by SetSketch registers: for each of many
hash functions the smallest value, truncated to an exponential scale. Sketches merge by maximum
and agree in about as many registers as the sets share. Documents that agree in a band of
registers are candidates; the likelihood of both sketches together estimates their similarity,
and what may reach the threshold is verified on the full sets.

Equal sets are handled as one. In a bucket of candidates, documents are first tied to a few
pivots. Only documents that this leaves in different groups are then compared with each other,
block by block, so a large group of copies costs no comparison of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.words import mix64, pieces, split_words, window_hashes
from vitrine.sources.tables import materialize

BANDS, BAND = 32, 5          # misses a pair of similarity 0.8 three times in a million
REGISTERS = BANDS * BAND
BASE, RATE = 1.001, 20.0     # the registers' exponential scale
PIVOTS = 4
BLOCK = 2048
_FACTORS = (mix64(np.arange(REGISTERS, dtype=np.uint64), 7) | np.uint64(1)).astype(np.uint32)
_OFFSETS = mix64(np.arange(REGISTERS, dtype=np.uint64), 8).astype(np.uint32)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every row; a shorter text is one shingle."""
    found = split_words(column, lower=True)
    runs, first = window_hashes(found.hash, words), found.first
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        sets.append(np.unique(runs[a:b - words + 1]) if b - a >= words
                    else window_hashes(found.hash[a:b], b - a, 99) if b > a else np.empty(0, np.uint64))
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((len(sets), REGISTERS), np.uint32)
    for k in range(REGISTERS):
        least[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts)
    # The smallest of n uniform values as that of n exponential ones, on a logarithmic scale.
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / math.log(BASE)), 0, 65535).astype(np.uint16)


def merge_sketches(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(one, other)


def estimate_similarity(higher: np.ndarray, lower: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets of sizes ``one`` and ``other``.

    ``higher`` and ``lower`` count the registers in which the first sketch is above or below the
    second. The likelihood is compared at 101 similarities.
    """
    share = (one / (one + other))[:, None]
    rest = 1 - share
    guess = np.linspace(0, 1, 101)[None, :] * np.minimum(share / rest, rest / share)
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / math.log(BASE)
    up, down = chance(share - rest * guess), chance(rest - share * guess)
    equal = np.maximum(1 - up - down, 1e-12)
    ties = REGISTERS - higher - lower
    fit = higher[:, None] * np.log(up) + lower[:, None] * np.log(down) + ties[:, None] * np.log(equal)
    return np.take_along_axis(guess, fit.argmax(1)[:, None], 1)[:, 0]


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64())
        for begin, end in pieces(batch.column("text"), 1 << 20):
            sets = shingle_sets(batch.column("text").slice(begin, end - begin), words)
            full = [s for s in sets if len(s)]
            made = iter(sketch(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(begin, end - begin), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(mix64(s, 3).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                 pa.array([int(mix64(s, 4).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                 pa.array([next(made).tobytes() if len(s) else None for s in sets], pa.binary()),
                 batch.column("text_crc").slice(begin, end - begin)],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "registers", "text_crc"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bucket of every document in each band."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)),
                 pa.array(band_keys(_registers(batch.column("registers"))).ravel().view(np.int64)),
                 pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS))], names=["band", "bucket", "doc_id"])


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per sketch and band."""
    grouped = registers.reshape(-1, BANDS, BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for k in range(BAND):
        keys = mix64(keys + grouped[:, :, k], k)
    return keys


def _by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows with equal ``keys`` from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1), batch.num_rows]
        if held and any(held[0].column(k)[0] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Documents of a block that may be similar to one of another group, by their sketches."""
    margin = threshold - 5 * math.sqrt(threshold * (1 - threshold) / REGISTERS)
    for group in _by_group(batches, ["bucket", "block"]):
        stray, part = group["stray"].to_numpy(), group["component"].to_numpy()
        size, regs = group["n_shingles"].to_numpy(), _registers(group["registers"].combine_chunks())
        keys, involved = band_keys(regs), np.zeros(len(part), bool)
        band = int(group["band"][0].as_py())
        for i in np.flatnonzero(stray):
            other = np.flatnonzero((part != part[i]) & (~stray | (np.arange(len(part)) > i))
                                   & (np.minimum(size, size[i]) >= threshold * np.maximum(size, size[i])))
            # Each pair is compared in the first bucket that both share.
            other = other[~(keys[other, :band] == keys[i, :band]).any(1)]
            equal = (regs[other] == regs[i]).sum(1)
            other = other[equal >= margin * REGISTERS]
            if len(other):
                higher, lower = (regs[i] > regs[other]).sum(1), (regs[i] < regs[other]).sum(1)
                other = other[estimate_similarity(higher, lower, np.full(len(other), size[i]), size[other]) >= margin]
                involved[other] = True
                involved[i] |= len(other) > 0
        if involved.any():
            yield from group.select(["bucket", "block", "doc_id", "component", "stray"]).filter(
                pa.array(involved)).combine_chunks().to_batches()


def _links_in_blocks(batches: Iterator[pa.RecordBatch], words: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links across groups inside each block, verified on the full sets."""
    for group in _by_group(batches, ["bucket", "block"]):
        sets = shingle_sets(group["text"].combine_chunks(), words)
        size, stray = np.array([len(s) for s in sets]), group["stray"].to_numpy()
        ids, part = group["doc_id"].to_numpy(), group["component"].to_numpy()
        shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
        order = np.argsort(shingle, kind="stable")
        shingle, owner = shingle[order], owner[order]
        pairs = [np.empty((0, 2), np.int64)]
        for i in np.flatnonzero(stray):
            low, high = np.searchsorted(shingle, sets[i]), np.searchsorted(shingle, sets[i], "right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=len(sets))
            linked = np.flatnonzero((part != part[i]) & (both >= threshold * (size + size[i] - both) - 1e-9))
            # One link to each other group is enough.
            linked = linked[np.unique(part[linked], return_index=True)[1]]
            pairs.append(np.stack([np.full(len(linked), ids[i]), ids[linked]], 1))
        found = np.concatenate(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def _verified(batches: Iterator[pa.RecordBatch], words: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        for begin, end in pieces(batch.column("text_a"), 4 << 20):
            part = batch.slice(begin, end - begin)
            one, other = (shingle_sets(part.column(c), words) for c in ("text_a", "text_b"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other)])
            union = np.array([len(x) + len(y) for x, y in zip(one, other)]) - both
            yield part.select(["a", "b"]).filter(pa.array(both >= threshold * union - 1e-9))


def _likely_pairs(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar enough by the likelihood of their sketches."""
    margin = threshold - 5 * math.sqrt(threshold * (1 - threshold) / REGISTERS)
    for batch in batches:
        if batch.num_rows:
            one, other = _registers(batch.column("registers_a")), _registers(batch.column("registers_b"))
            found = estimate_similarity((one > other).sum(1), (one < other).sum(1),
                                        batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(found >= margin))


def _tied_to_pivots(buckets: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Verified links between documents and a pivot of each bucket they are in."""
    turn = F.col("band") % PIVOTS
    pivots = (buckets.groupBy("band", "bucket").agg(
        F.min(F.struct(F.xxhash64("doc_id", turn).alias("order"), "doc_id")).doc_id.alias("a"),
        F.count(F.lit(1)).alias("members")).where("members > 1").drop("members"))
    pairs = (buckets.join(pivots, ["band", "bucket"]).where("a != doc_id")
             .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct())
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                           F.col("registers").alias(f"registers_{side}")), side)
    likely = materialize(pairs.mapInArrow(lambda b: _likely_pairs(b, threshold), "a long, b long"))
    for side in ("a", "b"):
        likely = likely.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return likely.mapInArrow(lambda b: _verified(b, words, threshold), "a long, b long")


def _links_across(buckets: DataFrame, groups: DataFrame, sketches: DataFrame, texts: DataFrame, words: int,
                  threshold: float) -> DataFrame:
    """Verified links between documents of a bucket that are still in different groups.

    The largest group of a bucket isn't compared with itself; all other members are compared
    with the whole bucket, in blocks of bounded size.
    """
    known = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    known = materialize(known)
    sizes = known.groupBy("band", "bucket", "component").agg(F.count(F.lit(1)).alias("members"))
    mixed = (sizes.groupBy("band", "bucket").agg(F.max(F.struct("members", "component")).component.alias("main"),
                                                 F.sum("members").alias("members"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1").drop("parts"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    rows = known.join(mixed, ["band", "bucket"]).withColumns({
        "stray": F.col("component") != F.col("main"), "blocks": blocks,
        "own": F.pmod(F.xxhash64("doc_id"), blocks).cast("int")})
    # A block pairs the strays of one part of the bucket with all members of another part.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    places = F.when(F.col("stray"), F.array_distinct(F.concat(
        F.transform(every, lambda k: F.col("own") * F.col("blocks") + k),
        F.transform(every, lambda k: k * F.col("blocks") + F.col("own"))))).otherwise(
        F.transform(every, lambda k: k * F.col("blocks") + F.col("own")))
    placed = rows.select("band", "bucket", "doc_id", "component", "stray", F.explode(places).alias("block"))
    likely = (placed.join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id")
              .repartition("bucket", "block").sortWithinPartitions("bucket", "block", "doc_id")
              .mapInArrow(lambda b: _likely(b, threshold),
                          "bucket long, block int, doc_id long, component long, stray boolean"))
    likely = materialize(likely)
    return (likely.join(texts, "doc_id").repartition("bucket", "block").sortWithinPartitions("bucket", "block", "doc_id")
            .mapInArrow(lambda b: _links_in_blocks(b, words, threshold), "a long, b long"))


def find_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents whose sets of ``words``-word shingles (A-Z read as a-z) have a Jaccard similarity of
    at least ``threshold`` are linked; a component is named after its smallest document, which is
    the one to keep. A text shorter than a shingle is one shingle; null texts and texts
    without words are linked with nothing. Rows that repeat a ``doc_id`` are one document: it is
    linked with the copies of all its texts and the near copies of one of them. Rows without an id
    have no component and are kept.
    """
    source = docs.select(F.col("doc_id").cast("long"), "text", F.crc32(F.col("text").cast("binary")).alias("text_crc"))
    rows = materialize(source.mapInArrow(
        lambda b: _sketches(b, words),
        "doc_id long, n_shingles long, sum_a long, sum_b long, registers binary, text_crc long"))
    usable = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "sum_a", "sum_b"]
    first = usable.groupBy(*same).agg(F.min("doc_id").alias("first"))
    member = materialize(usable.select("doc_id", *same).join(first, same).select("doc_id", "first").distinct())
    # One document for each distinct set; repeated ids would repeat it.
    sketches = materialize(usable.join(first, same).where("doc_id = first")
                           .select("doc_id", "n_shingles", "registers", "text_crc").dropDuplicates(["doc_id"]))
    buckets = sketches.mapInArrow(_bands, "band int, bucket long, doc_id long")
    crowded = buckets.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    buckets = materialize(buckets.join(crowded, ["band", "bucket"]))
    wanted = sketches.join(buckets.select("doc_id").distinct(), "doc_id").select("doc_id", "text_crc")
    texts = materialize(source.join(wanted, ["doc_id", "text_crc"]).select("doc_id", "text").dropDuplicates(["doc_id"]))
    links = materialize(_tied_to_pivots(buckets, sketches, texts, words, threshold))
    groups = materialize(connected_components(links))
    more = _links_across(buckets, groups, sketches, texts, words, threshold)
    copies = member.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    stars = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    whole = connected_components(more.unionByName(stars).unionByName(copies))
    return (rows.select("doc_id", "n_shingles").join(whole.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))
