"""Best-fit packing of tokenized documents into training sequences.

Pieces are packed by length: all that matters about a piece is its length, and lengths are
bounded by a sequence. One histogram of lengths is planned with best fit, which gives runs of
equal places; pieces then take the places of their length by number, so any number of documents
is packed by many tasks as one whole.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.numbering import number_within
from vitrine.llm.tokens import byte_characters
from vitrine.llm.words import pieces as row_ranges
from vitrine.sources.tables import materialize

# How byte-level vocabularies split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[str, int]:
    """Token ids by their bytes (base64) from a byte-level tokenizer file in JSON.

    The ids must follow the order of the merges, since they serve as merge ranks.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"token ids of {path} don't follow its merges")
    return {base64.b64encode(bytes(byte[c] for c in piece)).decode(): i for piece, i in vocabulary.items()
            if all(c in byte for c in piece) and (len(piece) == 1 or i >= merged[0]) and i <= merged[-1]}


def read_added_tokens(path: str) -> dict[str, int]:
    """The control tokens that a tokenizer file adds to its vocabulary, found in texts before any merging."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file).get("added_tokens") or []}


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents and attention cost (squared lengths summed).

    None means no limit. ``weights`` weigh the three when the fullest bin is looked for.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)


# No sequence of 1024 tokens can exceed the other two limits, but with them all three choose its pieces.
SEQUENCE = Capacity(tokens=1024, documents=1024, attention=1024 ** 2)


def cut_documents(docs: DataFrame, ranks: dict[str, int], added: dict[str, int] | None = None, longest: int = 1024,
                  end: int = 2) -> DataFrame:
    """Tokenize whole texts and cut those longer than a sequence.

    ``added`` names control tokens that keep their own id where a text spells them out.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Each document ends with the id
    ``end``. Of a long document only the first piece may be shorter than ``longest``. A null text
    counts as empty and gives the end id alone; repeated rows and null ids are kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens=added or {}, mergeable_ranks={
            base64.b64decode(piece): i for piece, i in sent.value.items()})
        for batch in batches:
            ids, texts = batch.column("doc_id").cast(pa.int64()).to_pylist(), batch.column("text")
            for begin, stop in row_ranges(texts):
                rows = []
                for doc_id, text in zip(ids[begin:stop], texts[begin:stop].to_pylist()):
                    found = array("I", encoding.encode(text or "", allowed_special="all"))
                    found.append(end)
                    at, stop_at = 0, len(found) % longest or min(longest, len(found))
                    for piece in range(-(-len(found) // longest)):
                        rows.append((doc_id, piece, at, stop_at - at, found[at:stop_at].tobytes()))
                        at, stop_at = stop_at, stop_at + longest
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_places(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places for ``counts`` pieces of each length, longest first.

    Returns runs (length, first number, how many, first sequence, offset): piece ``first + i`` of
    that length goes to sequence ``first sequence + i``. Bins with the same room left are kept as
    one group. A piece goes where it fits under every limit and leaves the smallest weighted
    norm of free room; only where it fits nowhere is a new bin opened. Of a group only as many bins
    are taken as the remaining pieces of that length fill.
    """
    limits = (capacity.tokens, capacity.documents, capacity.attention)
    limited = [k for k in range(3) if limits[k] is not None]
    open_bins: dict[tuple, list[tuple[int, int]]] = {}
    runs, opened = [], 0

    def left_after(room, need):
        return tuple(r - need[k] if k in limited else 0 for k, r in enumerate(room))

    def fit_in(room, need):
        return min(room[k] // need[k] for k in limited)

    def norm(room):
        return sum((capacity.weights[k] * room[k] / limits[k]) ** 2 for k in limited)

    for length in sorted(counts, reverse=True):
        need, number, todo = (length, 1, length * length), 0, counts[length]
        while todo:
            fitting = [r for r in open_bins if all(r[k] >= need[k] for k in limited)]
            if fitting:
                room = min(fitting, key=lambda r: norm(left_after(r, need)))
                first, many = open_bins[room].pop()
                taken = min(many, max(1, todo // fit_in(room, need)))
                if taken < many:
                    open_bins[room].append((first + taken, many - taken))
            else:
                room = tuple(limits[k] if k in limited else 0 for k in range(3))
                each = fit_in(room, need)
                if each < 1:
                    raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
                first, taken = opened, max(1, todo // each)
                opened += taken
            runs.append((length, number, taken, first, capacity.tokens - room[0]))
            if not open_bins.get(room, True):
                del open_bins[room]
            open_bins.setdefault(left_after(room, need), []).append((first, taken))
            number, todo = number + taken, todo - taken
    return runs


def place_pieces(pieces: DataFrame, capacity: Capacity = SEQUENCE, order: tuple[str, ...] = ("doc_id", "piece")
                 ) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` no larger than a sequence.

    Every sequence is filled without gaps from offset 0. All rows and columns are kept.
    """
    pieces = materialize(pieces)
    counts = {n: c for n, c in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan_places(counts, capacity), "length long, _from long, _many long, _sequence long, offset long")
    numbered = number_within(pieces, "length", list(order), sum(counts.values()), "_number")
    # At most a few runs for each possible length, whatever the number of pieces.
    return (numbered.join(F.broadcast(runs), (numbered.length == runs.length) & (F.col("_number") >= F.col("_from"))
                          & (F.col("_number") < F.col("_from") + F.col("_many")))
            .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_from"))
            .select(*(numbered[c] for c in pieces.columns), "sequence_id", "offset"))
