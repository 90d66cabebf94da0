"""Keyed replicas of the captured tables, maintained from the change stream.

The state of all replicas holds the winning event per (target, pk), deletes included (with the row
they removed), so a late or replayed older event can never bring a key back. A micro-batch writes
only the keys it carries, as state version ``batch_id``, without reading the state: which event wins
is decided by the same ``max_by`` rule when the versions are read together, and it doesn't matter in
which order or how often events arrive. Every hundredth version holds the whole state, so a
reader never needs more than the last hundred. A retried batch rewrites the same version, and a
restarted query resumes from its checkpoint. Versions are partitioned by target, one folder (replica
table) per captured table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import changes as ch
from vitrine.sources.tables import empty_table, read_versions, write_version

STATE_DDL = ("target string, pk bigint, table_name string, op string, row string, source_file string, "
             "source_pos bigint, source_row int, partition int, offset bigint")
WHOLE_EVERY = 100


def primary_key(table: Column) -> Column:
    """The primary key of each event's row image, by captured table."""
    image = F.when(F.col("op") == "d", F.col("before_row")).otherwise(F.col("after_row"))
    pk = F.lit(None).cast("bigint")
    for name, column in ch.PRIMARY_KEYS.items():
        pk = F.when(table == name, F.get_json_object(image, f"$.{column}").try_cast("bigint")).otherwise(pk)
    return pk


def winners(events: DataFrame) -> DataFrame:
    """Highest-position event per (target, pk), deletes kept, in state layout."""
    order = F.struct("source_file", "source_pos", "source_row", "partition", "offset")
    best = F.max_by(F.struct("table_name", "op", "row", "source_file", "source_pos", "source_row",
                             "partition", "offset"), order)
    return (events.groupBy("target", "pk").agg(best.alias("w"))
            .select("target", "pk", "w.table_name", "w.op", "w.row", "w.source_file", "w.source_pos",
                    "w.source_row", "w.partition", "w.offset"))


def batch_events(raw: DataFrame, allow: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Good events of the allowed tables in state layout, and the dead letters of the batch."""
    checked = ch.quarantine(ch.filter_change_tables(raw, allow))
    dead = (checked.where(~F.col("good"))
            .select("topic", "partition", "offset", "key", "value", "ingested_at", "reason"))
    good = (checked.where(F.col("good"))
            .withColumn("pk", primary_key(ch.topic_table(F.col("topic"))))
            .where(F.col("pk").isNotNull())
            .select(ch.target_name(F.col("topic")).alias("target"), "pk",
                    ch.topic_table(F.col("topic")).alias("table_name"), "op",
                    F.when(F.col("op") == "d", F.col("before_row")).otherwise(F.col("after_row")).alias("row"),
                    "source_file", "source_pos", "source_row",
                    "partition", "offset"))
    return good, dead


def merge_state(previous: DataFrame | None, good: DataFrame) -> DataFrame:
    """The state after further events in state layout."""
    return winners(good if previous is None else previous.unionByName(good))


def read_state(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame:
    """The replica state, deletes included, as of all versions or those numbered below ``before``."""
    versions = read_versions(spark, state_path, STATE_DDL, before, WHOLE_EVERY)
    return winners(versions) if versions is not None else empty_table(spark, STATE_DDL)


def apply_batch(raw: DataFrame, batch_id: int, state_path: str, dead_path: str,
                allow: list[str] | None = None) -> None:
    """Write what one micro-batch changes in the replicas, and its dead letters."""
    good, dead = batch_events(raw, allow)
    write_version(dead, dead_path, version=batch_id)
    whole = batch_id > 0 and batch_id % WHOLE_EVERY == 0
    previous = read_state(raw.sparkSession, state_path, batch_id) if whole else None
    write_version(merge_state(previous, good), state_path, version=batch_id, partition_by=["target"])


def live_rows(state: DataFrame) -> DataFrame:
    """Live keys of every replica: the winning after image and its position."""
    return (state.where(F.col("op") != "d")
            .select("target", "pk", "row", "source_file", "source_pos", "source_row"))


def start_replication(stream: DataFrame, state_path: str, dead_path: str, checkpoint: str,
                      trigger: dict | None = None, allow: list[str] | None = None):
    """Start the replication query; ``trigger`` defaults to processing everything available."""
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, state_path, dead_path, allow)
    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
