"""Chat transcripts rebuilt from event logs and rendered for training.

A log row is one event: ``conv_id``, ``message`` (which message of the conversation), ``seq``
(order), ``kind``, ``role`` and ``text``. ``message`` opens a message, ``delta`` appends
streamed text, ``edit`` replaces the text and ``regenerate`` starts it afresh. Events are
folded per message, so a very long conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def events_from_turns(turns: DataFrame) -> DataFrame:
    """A log with one opening event per row of (``conv_id``, ``turn``, ``role``, ``text``).

    Rows of one turn keep the order of the table; rows without a turn come first.
    """
    return turns.select("conv_id", F.monotonically_increasing_id().alias("message"),
                        F.col("turn").cast("long").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``seq`` (of the opening), ``role``, ``text``.

    The text is that of the last event other than a delta, followed by the deltas from its ``seq`` on.
    Events that are equal in all columns count once, and of several such texts with one ``seq`` the
    greatest counts. Null texts count as empty, a null ``seq`` comes before all others, and a
    message whose events name no role has the role ''. A message without any event but deltas is kept.
    """
    order = F.coalesce(F.col("seq"), F.lit(-(1 << 63)))
    event = F.struct(order.alias("seq"), F.coalesce(F.col("kind") == "delta", F.lit(False)).alias("delta"), "role",
                     F.coalesce("text", F.lit("")).alias("text"))
    folded = log.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("events"))
    whole = F.array_max(F.transform(F.filter("events", lambda e: ~e.delta), lambda e: F.struct(e.seq.alias("seq"), e.text.alias("text"))))
    parts = F.filter("events", lambda e: e.delta & (e.seq >= F.coalesce(F.col("whole.seq"), e.seq)))
    roles = F.filter(F.transform("events", lambda e: e.role), lambda r: r.isNotNull())
    return folded.withColumn("whole", whole).select(
        "conv_id", "message", F.get("events", F.lit(0)).seq.alias("seq"),
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.concat(F.coalesce("whole.text", F.lit("")), F.array_join(F.transform(parts, lambda e: e.text), "")).alias("text"))


def render_messages(messages: DataFrame) -> DataFrame:
    """Add ``formatted`` and the loss mask ``loss_start`` to ``loss_end`` (code points in it).

    A message reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break;
    a conversation is its messages one after the other. Inside texts and roles a backslash goes
    into every ``<|`` (one more where backslashes stand there already), so control strings occur
    only where the template puts them and ``read_message`` gives the original back. The mask
    covers the text of assistant messages and is empty elsewhere.
    """
    guard = lambda c: F.regexp_replace(c, r"<(\\*)\|", r"<\\$1|")
    role = guard(F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    learned = F.col("role") == "assistant"
    return (messages.withColumn("_head", head).withColumn("_body", guard(F.col("text")))
            .withColumn("formatted", F.concat("_head", "_body", F.lit(CLOSE + "\n")))
            .withColumn("loss_start", F.when(learned, F.length("_head")).otherwise(0))
            .withColumn("loss_end", F.when(learned, F.length("_head") + F.length("_body")).otherwise(0))
            .drop("_head", "_body"))


def unguard(text: str) -> str:
    """Undo the escaping of control strings."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_message(formatted: str) -> tuple[str, str]:
    """The role and text of one rendered message."""
    head, _, body = formatted[len(OPEN):-len(CLOSE) - 1].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unguard(head))
    return role, unguard(body)


def format_log(log: DataFrame) -> DataFrame:
    """Rendered messages of a whole event log, one row per message."""
    return render_messages(fold_events(log))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its messages in order; holds hash states, not texts."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current, found = None, []
    for batch in batches:
        for conv, formatted, start, end in zip(*(batch.column(n).to_pylist() for n in
                                                 ("conv_id", "formatted", "loss_start", "loss_end"))):
            if current is None or current[0] != conv:
                if current:
                    found.append(current)
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_message(formatted)
            learned = unguard(formatted[start:end])
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            current[3] += len(learned)
            current[4].update(learned.encode())
            current[5] += len(formatted)
        if found:
            yield _rows(found, schema)
            found = []
    if current:
        yield _rows([current], schema)


def _rows(found: list[list], schema: pa.Schema) -> pa.RecordBatch:
    rows = [[c, n, t.hexdigest(), k, s.hexdigest(), f] for c, n, t, k, s, f in found]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Check sums of every conversation, read back from its rendered messages.

    ``turns_sha256`` covers role, line break, text, line break of each message; ``loss_sha256``
    all text under the loss mask. A conversation streams through one task in message order.
    """
    ordered = (messages.select("conv_id", "seq", "message", "formatted", "loss_start", "loss_end")
               .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message"))
    return ordered.mapInArrow(_digests, DIGESTS)
