"""Change-log jobs: routing, quarantine, replicas and change statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import catalog as cat
from vitrine.operators import changes as ch
from vitrine.session import scratch_name, warehouse_dir
from vitrine.sources.tables import read_table, write_version

# Default cut-off for "products touched since": the start of June 2025, UTC.
TOUCHED_SINCE = dt.datetime(2025, 6, 1)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_log")


def parse_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed change events with operation, row images and log position."""
    return ch.change_events(_log(spark, root)).select(*ch.EVENT_COLUMNS)


def filter_change_tables(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the captured catalog tables and the product view only."""
    return ch.filter_change_tables(_log(spark, root))


def route_change_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Target collection per topic and what each receives; rows are written per target."""
    raw = _log(spark, root)
    path = out or f"{warehouse_dir(spark)}/{scratch_name('routed_changes')}"
    ch.write_routes(raw, path)
    return ch.route_counts(raw)


def drop_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Messages without tombstones."""
    return ch.drop_tombstones(_log(spark, root))


def quarantine_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Good/bad verdict per message; bad ones are written to a dead-letter table version."""
    raw = _log(spark, root)
    write_version(ch.dead_letters(raw), out or f"{warehouse_dir(spark)}/dead_letters")
    return ch.quarantine_changes(raw)


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages counted per topic and reason, to watch capture health."""
    return ch.dead_letter_summary(_log(spark, root))


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current product entity rows replicated from their change events."""
    return ch.product_entity_replica(_log(spark, root))


def decimal_value_replica(spark: SparkSession, root: str) -> DataFrame:
    """Current decimal attribute values replicated from their change events."""
    return ch.decimal_value_replica(_log(spark, root))


def change_latency_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Commit-to-capture lag statistics per topic."""
    return ch.change_latency_by_topic(_log(spark, root))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Messages that arrived after a later event of the same key."""
    return ch.late_changes(_log(spark, root))


def touched_products(spark: SparkSession, root: str, since: dt.datetime = TOUCHED_SINCE) -> DataFrame:
    """Products a captured change touched since the cut-off (UTC)."""
    since_ms = int(since.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return ch.touched_products(_log(spark, root), since_ms)


def view_replica_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """The product view rebuilt from its own change topic."""
    return ch.view_replica(_log(spark, root))


def ratings_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rating means per product over the replicated vote table."""
    return cat.product_ratings(ch.vote_replica(_log(spark, root)))
