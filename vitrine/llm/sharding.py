"""Shards of near-equal size that keep equal texts together.

Texts are grouped into a fixed number of ordered buckets by hash. The smallest shard capacity
for which the buckets fit, in order, into the wanted number of shards is found by binary
search; each guess is checked by filling shards greedily. The buckets are then cut under that
capacity, as evenly as it allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.numbering import number_within
from vitrine.sources.tables import materialize

BUCKETS = 1 << 14
ROW_OVERHEAD = 8


def _state(**values) -> Column:
    return F.struct(*((F.lit(v).cast("long") if isinstance(v, int) else v).alias(k) for k, v in values.items()))


def _shards_filled(groups: Column, capacity: Column) -> Column:
    """How many shards of ``capacity`` the ordered groups fill greedily."""
    return F.aggregate(
        groups, _state(shards=1, load=0),
        lambda s, g: F.when(s.load + g.size <= capacity, _state(shards=s.shards, load=s.load + g.size))
        .otherwise(_state(shards=s.shards + 1, load=g.size)),
        lambda s: s.shards)


def _smallest_capacity(groups: Column, low: int, high: int, shards: int) -> Column:
    """Binary search for the smallest capacity that needs at most ``shards`` shards."""
    def halve(r, _):
        middle = F.floor((r.low + r.high) / 2).cast("long")
        return (F.when(r.low >= r.high, r)
                .when(_shards_filled(groups, middle) <= shards, _state(low=r.low, high=middle))
                .otherwise(_state(low=middle + 1, high=r.high)))

    steps = F.sequence(F.lit(1), F.lit((high - low).bit_length() + 1))
    return F.aggregate(steps, _state(low=low, high=high), halve, lambda r: r.low)


def _held_from_the_end(groups: Column, capacity: int) -> Column:
    """Total sizes that the last 1, 2, ... shards can hold under ``capacity``."""
    return F.aggregate(
        F.reverse(groups), _state(load=0, sum=0, held=F.array().cast("array<long>")),
        lambda s, g: F.when(s.load + g.size <= capacity, _state(load=s.load + g.size, sum=s.sum + g.size, held=s.held))
        .otherwise(_state(load=g.size, sum=s.sum + g.size, held=F.array_append(s.held, s.sum))),
        lambda s: s.held)


def _first_buckets(groups: Column, total: int, capacity: int, held: list[int], shards: int) -> Column:
    """The bucket each shard but the first begins with.

    A shard is closed when the next bucket doesn't fit, or once it has its even share of what
    was left and the remaining shards can hold the rest.
    """
    held = F.array(*(F.lit(h).cast("long") for h in held)).cast("array<long>")

    def step(s, g):
        left = F.lit(shards - 1) - F.size(s.first)
        rest_fits = (left > 0) & (total - s.sum <= F.coalesce(F.get(held, left - 1), F.lit(total)))
        share = (total - s.sum + s.load) / (left + 1)
        close = (s.load + g.size > capacity) | (rest_fits & (s.load > 0) & (s.load + g.size / 2 > share))
        return (F.when(close, _state(load=g.size, sum=s.sum + g.size, first=F.array_append(s.first, g.bucket)))
                .otherwise(_state(load=s.load + g.size, sum=s.sum + g.size, first=s.first)))

    return F.aggregate(groups, _state(load=0, sum=0, first=F.array().cast("array<int>")), step, lambda s: s.first)


def cut_evenly(groups: DataFrame, shards: int) -> list[int]:
    """The buckets at which shards 1, 2, ... begin, for ``groups`` of (bucket int, size long).

    The number of groups is bounded by the number of buckets, so the search runs on one row.
    """
    total, largest = groups.agg(F.sum("size"), F.max("size")).first()
    if total is None:
        return []
    row = groups.agg(F.array_sort(F.collect_list(F.struct("bucket", "size"))).alias("groups"))
    ordered, share = F.col("groups"), -(-total // shards)
    capacity = row.select(_smallest_capacity(ordered, max(largest, share), share + largest, shards)).first()[0]
    held = row.select(_held_from_the_end(ordered, capacity)).first()[0]
    return row.select(_first_buckets(ordered, total, capacity, held, shards)).first()[0]


def shard_documents(docs: DataFrame, shards: int = 24, buckets: int = BUCKETS) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard`` and
    ``slot``, the gapless place in the shard. Equal texts share a shard, so a text whose copies
    exceed an even share sets the largest size. A null text counts as empty. Repeated rows and
    null ids are kept, each in a slot of its own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(buckets)).cast("int").alias("bucket")))
    groups = materialize(rows.groupBy("bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")))
    first = cut_evenly(groups, shards)
    begun = [(F.col("bucket") >= b).cast("int") for b in first]
    placed = rows.withColumn("shard", sum(begun, F.lit(0))).drop("bucket")
    count = groups.agg(F.sum("rows")).first()[0] or 0
    return number_within(placed, "shard", ["doc_id", "size", "text_crc32"], count, "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"))
