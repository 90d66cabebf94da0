"""A trie of the turns that conversations begin with.

Conversations are cut into shards by id. A shard indexes each (position, turn) by a bitset of the
conversations that have this turn there. From the root, which all share, the trie is walked depth
first: a node's bitset cut with the bitset of a next turn is a child, its popcount the number of
conversations, and the members without a next turn end there. The shards' nodes are then added up.

What a node's subtree holds is counted in a second walk. The smallest conversation of a node owns it,
and with it all deeper nodes on its own way; so every node and every leaf is counted once, in the
shard of its owner, without following the merged trie level by level.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.lookup import left_lookup
from vitrine.sources.tables import materialize

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 17
ROOT = b"\0" * 16
ROWS_OUT = 20_000

NODES = ("key binary, parent binary, depth long, conv_id long, n_convs long, words long, words_before long, "
         "ends string")
SUBTREES = "key binary, n_leaves long, saved_tokens long"


class Shard:
    """Some conversations with all their turns, indexed by (position, turn)."""

    def __init__(self):
        self.ids, self.turns, self.words, self.reach, self.leaf = [], [], [], [], 0
        self.n_turns = 0
        self.index = defaultdict(int)

    def add(self, conv: int, turn: bytes | None, words: int, reach: int | None, leaf: bool) -> None:
        """Take one turn of a conversation, or what is known of the conversation itself (no turn)."""
        if not self.ids or self.ids[-1] != conv:
            self.ids.append(conv)
            self.turns.append([])
            self.words.append([])
            self.reach.append(0)
        if turn is None:
            self.reach[-1] = max(self.reach[-1], reach or 0)
            self.leaf |= int(leaf) << (len(self.ids) - 1)
            return
        self.index[len(self.turns[-1]), turn] |= 1 << (len(self.ids) - 1)
        self.turns[-1].append(turn)
        self.words[-1].append(words)
        self.n_turns += 1

    def walk(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int, int]]:
        """Nodes depth first: key, parent's key, depth, members, ending members, words, words before."""
        stack = [(ROOT, None, 0, (1 << len(self.ids)) - 1, 0, 0)]
        while stack:
            key, parent, depth, members, words, before = stack.pop()
            left, ending = members, 0
            while left:
                first = (left & -left).bit_length() - 1
                if len(self.turns[first]) == depth:
                    ending |= 1 << first
                    left &= left - 1
                    continue
                turn = self.turns[first][depth]
                child = left & self.index[depth, turn]
                left &= ~child
                stack.append((hashlib.md5(key + turn, usedforsecurity=False).digest(), key, depth + 1, child,
                              self.words[first][depth], before + words))
            yield key, parent, depth, members, ending, words, before

    def nodes(self) -> Iterator[tuple]:
        """Every node with its smallest conversation, its size and the ids that end there."""
        for key, parent, depth, members, ending, words, before in self.walk():
            ends = []
            while ending:
                ends.append(str(self.ids[(ending & -ending).bit_length() - 1]))
                ending &= ending - 1
            yield (key, parent, depth, self.ids[(members & -members).bit_length() - 1], members.bit_count(), words,
                   before, ",".join(ends) or None)

    def subtrees(self) -> Iterator[tuple]:
        """Every node's leaves, and the words its members repeat from it on, as far as this shard counts them."""
        saved = defaultdict(int)
        for key, parent, depth, members, _, words, before in reversed(list(self.walk())):
            owned = self.reach[(members & -members).bit_length() - 1] <= before
            saved[key] += (members.bit_count() - owned) * words
            if parent is not None:
                saved[parent] += saved[key]
            yield key, (members & self.leaf).bit_count(), saved.pop(key)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Cut sorted rows into shards, between conversations."""
    shard = Shard()
    for batch in batches:
        for conv, turn, words, reach, leaf in zip(*(batch.column(n).to_pylist() for n in (
                "conv_id", "turn_key", "words", "reach", "leaf"))):
            full = len(shard.ids) >= SHARD_CONVERSATIONS or shard.n_turns >= SHARD_TURNS
            if full and conv != shard.ids[-1]:
                yield shard
                shard = Shard()
            shard.add(conv, turn, words, reach, leaf)
    if shard.ids:
        yield shard


def _walk_shards(rows: DataFrame, what: str, schema: str) -> DataFrame:
    """``Shard.nodes`` or ``Shard.subtrees`` of all shards."""
    fields = [f.split() for f in schema.split(", ")]
    arrow = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
                       for name, kind in fields])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for shard in _shards(batches):
            for row in getattr(shard, what)():
                out.append(row)
                if len(out) == ROWS_OUT:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    dealt = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn_key").isNotNull(), "at")
    return dealt.select("conv_id", "turn_key", "words", "reach", "leaf").mapInArrow(walk, schema)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids from their sorted pieces; holds a hash state, not the ids."""
    current, state = None, None
    for batch in batches:
        keys, digests = [], []
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key == current:
                state.update(b"," + ends.encode())
                continue
            if current is not None:
                keys.append(current)
                digests.append(state.hexdigest())
            current, state = key, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())],
                                         names=["key", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])],
                                         names=["key", "ends_sha256"])


def turn_keys(turns: DataFrame) -> DataFrame:
    """Each turn as (``conv_id``, ``at``, ``turn_key``, ``words``), without its text.

    A null role or text counts as empty, a null ``turn`` comes first, and turns of equal number are
    ordered by their keys.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").cast("long").alias("turn"), key.alias("key")).alias("at"),
        key.alias("turn_key"), words.cast("long").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns that some conversation begins with.

    ``turns`` holds ``conv_id``, ``turn`` (order), ``role`` and ``text``; ``conversations`` may name
    further ``conv_id``s, which have no turns. The root is the empty sequence. Returns, per node:
    ``conv_id`` (the smallest member) and ``depth``, which together identify it; ``parent_conv_id``;
    ``n_convs`` members; ``n_children``; ``n_leaves`` (childless nodes in the subtree, the node
    included); ``saved_tokens`` (words that need not be stored or processed again if each node of
    the subtree is kept once); ``ends_sha256`` over the ids that end here, ascending, joined by commas.
    Rows without a ``conv_id`` are left out; without conversations there is no node. A single
    conversation is held by one task, at about 200 bytes a turn; no node's members ever are.
    """
    known = F.lit(None).cast("long").alias("reach"), F.lit(False).alias("leaf")
    rows = turn_keys(turns).select("*", *known)
    blank = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("at", "turn_key", "words")]
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL")
                                .select(F.col("conv_id").cast("long").alias("conv_id"), *blank, *known))
    rows = materialize(rows)
    parts = materialize(_walk_shards(rows, "nodes", NODES))

    merged = parts.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.min("words_before").alias("words_before"))
    children = merged.where("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(merged.join(children.withColumnRenamed("parent", "key"), "key", "left")
                        .withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # From how many words on a conversation owns its nodes, and whether its last one is a leaf.
    owners = nodes.groupBy("conv_id").agg(F.min("words_before").alias("reach"),
                                          F.max(F.col("n_children") == 0).alias("leaf"))
    others = rows.select("conv_id").distinct().join(owners, "conv_id", "left_anti").select(
        "conv_id", F.lit((1 << 63) - 1).alias("reach"), F.lit(False).alias("leaf"))
    about = owners.unionByName(others).select("conv_id", *blank, "reach", "leaf")
    sums = (_walk_shards(rows.where("turn_key IS NOT NULL").unionByName(about), "subtrees", SUBTREES)
            .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    ends = (parts.where("ends IS NOT NULL").select("key", "conv_id", "ends").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(_digest_ends, "key binary, ends_sha256 string"))

    whole = materialize(nodes.join(sums, "key").join(ends, "key", "left"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = left_lookup(whole.where("parent IS NOT NULL"), parents, "parent")
    top = whole.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(top).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
