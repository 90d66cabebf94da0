"""Row-change (CDC) messages: parsing, routing, quarantine and keyed replicas.

Messages are JSON envelopes without embedded schema: ``before``/``after`` row images,
``op`` (r snapshot, c insert, u update, d delete), capture time ``ts_ms`` and ``source``
with commit time and log position (file, pos, row). Replicas order events by log position,
never by arrival, and keep the winning event per key with ``max_by``, an aggregate with a
map-side partial phase, so a key that carries a large share of the log is combined in
every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.vectors import let

# Source tables whose changes the catalog replicas are built from, plus the product view.
CAPTURED_TABLES = [
    "catalog_product_entity",
    "catalog_product_entity_varchar",
    "catalog_product_entity_text",
    "catalog_product_entity_int",
    "catalog_product_entity_decimal",
    "catalog_product_entity_datetime",
    "catalog_category_product",
    "rating_option_vote",
    "eav_attribute_option_value",
    "catalog_products_mview",
]

# The tables that hold select options and their labels.
OPTION_TABLE = "eav_attribute_option"
LABEL_TABLE = "eav_attribute_option_value"

# Primary-key column of each captured table's row image.
PRIMARY_KEYS = {
    "catalog_product_entity": "entity_id",
    "catalog_product_entity_varchar": "value_id",
    "catalog_product_entity_text": "value_id",
    "catalog_product_entity_int": "value_id",
    "catalog_product_entity_decimal": "value_id",
    "catalog_product_entity_datetime": "value_id",
    "catalog_category_product": "entity_id",
    "rating_option_vote": "vote_id",
    "eav_attribute_option": "option_id",
    "eav_attribute_option_value": "value_id",
    "catalog_products_mview": "product_id",
}

# Column of each table's row image that names the product it belongs to.
PRODUCT_COLUMNS = {
    "catalog_product_entity": "entity_id",
    "catalog_product_entity_varchar": "entity_id",
    "catalog_product_entity_text": "entity_id",
    "catalog_product_entity_int": "entity_id",
    "catalog_product_entity_decimal": "entity_id",
    "catalog_product_entity_datetime": "entity_id",
    "catalog_category_product": "product_id",
    "rating_option_vote": "entity_pk_value",
}

VALID_OPS = ["r", "c", "u", "d"]

# Declared envelope schema. Every field is read as text and converted on its own, so one field
# of an unexpected type doesn't spoil the message; row images stay JSON text.
ENVELOPE_DDL = "before string, after string, op string, ts_ms string, source string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SOURCE_DDL = "ts_ms string, `table` string, file string, pos string, `row` string"

EVENT_COLUMNS = ["topic", "partition", "offset", "op", "source_table", "source_file", "source_pos",
                 "source_row", "ts_ms", "source_ts_ms", "before_row", "after_row"]


def topic_table(topic: Column) -> Column:
    """The table a topic carries: the text after its last dot."""
    return F.substring_index(topic, ".", -1)


def target_name(topic: Column) -> Column:
    """Replica collection name of a topic: dots become underscores."""
    return F.translate(topic, ".", "_")


def filter_change_tables(raw: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """Messages of the allow-listed tables only (exact, case-sensitive match)."""
    return raw.where(topic_table(F.col("topic")).isin(allow or CAPTURED_TABLES))


def drop_tombstones(raw: DataFrame) -> DataFrame:
    """Remove null-valued messages: a tombstone never deletes anything."""
    return raw.where(F.col("value").isNotNull())


def route_counts(raw: DataFrame) -> DataFrame:
    """Per topic: its target collection and how many messages, tombstones and keys it receives."""
    return (raw.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.count_distinct("key").alias("distinct_keys"))
            .select("topic", target_name(F.col("topic")).alias("target"), "messages", "tombstones",
                    "distinct_keys"))


def write_routes(raw: DataFrame, path: str) -> None:
    """Write each message under its own target folder (``target=<name>``).

    Rows are not shuffled by target first: a topic carrying a large share of the log would
    then be written by one task. Each task writes its own rows into the target folders.
    """
    (raw.withColumn("target", target_name(F.col("topic")))
     .sortWithinPartitions("target").write.mode("overwrite").partitionBy("target").parquet(path))


def one_object(value: Column, fields: str, text_field: str) -> Column:
    """The struct of ``fields`` if the text is exactly one JSON object, else null.

    The text is read as the first of two array elements, the second holding a check sum of it in
    ``text_field``. Only if exactly these two come back has the text nothing after its object.
    """
    end = F.xxhash64(value).cast("string")
    elements = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{text_field}":"'), end, F.lit('"}]')),
                           f"array<struct<{fields}>>", STRICT_JSON)
    return let(elements, lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[text_field] == end),
                                              F.get(found, F.lit(0))))


def _message_event(value: Column) -> Column:
    """A message as one struct: its event columns, and ``reason`` if it is malformed."""
    def event(env: Column, src: Column) -> Column:
        pos = src.pos.try_cast("bigint")
        reason = (F.when(env.isNull(), F.lit("not json"))
                  .when(env.op.isNull() | ~env.op.isin(VALID_OPS), F.lit("no op"))
                  .when(src.file.isNull() | pos.isNull(), F.lit("no position"))
                  .when(F.when(env.op == "d", env.before).otherwise(env.after).isNull(), F.lit("no row image")))
        return F.struct(
            env.op.alias("op"), src.table.alias("source_table"), src.file.alias("source_file"),
            pos.alias("source_pos"), F.coalesce(src.row.try_cast("int"), F.lit(0)).alias("source_row"),
            env.ts_ms.try_cast("bigint").alias("ts_ms"), src.ts_ms.try_cast("bigint").alias("source_ts_ms"),
            env.before.alias("before_row"), env.after.alias("after_row"), reason.alias("reason"))

    return let(one_object(value, ENVELOPE_DDL, "op"),
               lambda env: let(F.from_json(env.source, SOURCE_DDL, STRICT_JSON), lambda src: event(env, src)))


def quarantine(raw: DataFrame) -> DataFrame:
    """Non-null messages with their parsed event columns, ``good`` and a ``reason`` when bad.

    Events come out of a generator, which later filters can't be pushed through, so every message is
    parsed once whatever is asked of it afterwards.
    """
    events = drop_tombstones(raw).select("topic", "partition", "offset", "key", "value", "ingested_at",
                                         F.inline(F.array(_message_event(F.col("value")))))
    return events.withColumn("good", F.col("reason").isNull())


def quarantine_changes(raw: DataFrame) -> DataFrame:
    """Verdict per non-null message: good or not, with the first failed rule."""
    return quarantine(raw).select("topic", "partition", "offset", "good", "reason")


def dead_letters(raw: DataFrame) -> DataFrame:
    """The bad messages with their reason, as written to the dead-letter table."""
    return (quarantine(raw).where(~F.col("good"))
            .select("topic", "partition", "offset", "key", "value", "ingested_at", "reason"))


def change_events(raw: DataFrame) -> DataFrame:
    """Typed change events: JSON objects with a string op and a source file and position."""
    # Only an op other than the known ones needs a look at its type.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("value"), "$.op", "variant"))
    text_op = F.when(F.col("op").isin(VALID_OPS), True).otherwise(F.coalesce(kind == "STRING", F.lit(False)))
    placed = F.col("source_file").isNotNull() & F.col("source_pos").isNotNull()
    return (quarantine(raw).where((F.coalesce("reason", F.lit("")) != "not json") & F.col("op").isNotNull() & placed)
            .where(text_op).select(*EVENT_COLUMNS))


def good_events(raw: DataFrame) -> DataFrame:
    """Events that pass every quarantine rule, with key and ingestion time kept."""
    return quarantine(raw).where(F.col("good")).drop("good", "reason", "value")


def log_position(prefix: str = "") -> Column:
    """Total order of events: (file, pos, row), then (partition, offset) for copies."""
    return F.struct(F.col(prefix + "source_file").alias("file"), F.col(prefix + "source_pos").alias("pos"),
                    F.col(prefix + "source_row").alias("row"), F.col(prefix + "partition").alias("partition"),
                    F.col(prefix + "offset").alias("offset"))


def row_image(events_pk: str) -> Column:
    """The primary key of an event: from the after image, or the before image for deletes."""
    image = F.when(F.col("op") == "d", F.col("before_row")).otherwise(F.col("after_row"))
    return F.get_json_object(image, f"$.{events_pk}").try_cast("bigint")


def latest_by_key(events: DataFrame, key: Column, group: list[str] | None = None) -> DataFrame:
    """Winning event per key (highest log position); keys whose winner is a delete are absent.

    Returns ``group + [pk, op, after_row, source_file, source_pos, source_row]`` for live keys.
    """
    group = group or []
    winner = F.max_by(F.struct("op", "after_row", "source_file", "source_pos", "source_row"),
                      log_position())
    return (events.withColumn("pk", key).where(F.col("pk").isNotNull())
            .groupBy(*group, "pk").agg(winner.alias("w"))
            .where(F.col("w.op") != "d")
            .select(*group, "pk", "w.op", "w.after_row", "w.source_file", "w.source_pos", "w.source_row"))


def table_events(raw: DataFrame, table: str) -> DataFrame:
    """Good events of one captured table's topic (a filter the Parquet scan can take)."""
    topic = F.col("topic")
    return good_events(raw.where((topic == table) | topic.endswith("." + table)))


def replica(raw: DataFrame, table: str, row_ddl: str) -> DataFrame:
    """Current rows of one table from its change events, typed by ``row_ddl``."""
    live = latest_by_key(table_events(raw, table), row_image(PRIMARY_KEYS[table]))
    return live.select(F.from_json("after_row", row_ddl).alias("r")).select("r.*")


def iso_utc(text: Column) -> Column:
    """ISO-8601 text in UTC (``...Z``) as a wall-clock timestamp; null if malformed."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def epoch_millis_utc(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def product_entity_replica(raw: DataFrame) -> DataFrame:
    """Current product entity rows, as the catalog table holds them."""
    rows = replica(raw, "catalog_product_entity",
                   "entity_id bigint, attribute_set_id int, type_id string, sku string, "
                   "created_at string, updated_at string")
    return rows.select("entity_id", "attribute_set_id", "type_id", "sku",
                       iso_utc(F.col("created_at")).alias("created_at"),
                       iso_utc(F.col("updated_at")).alias("updated_at"))


def decode_decimal(text: Column, scale: int = 6) -> Column:
    """Base64 of a big-endian two's-complement unscaled integer, as an exact decimal."""
    raw = F.unbase64(text)
    hexed = F.hex(raw)
    n = F.octet_length(raw)
    byte_values = F.transform(F.sequence(F.lit(0), n - 1),
                              lambda i: F.conv(F.substring(hexed, i * 2 + 1, 2), 16, 10).cast("int"))
    zero = F.lit(0).cast("decimal(38,0)")
    magnitude = F.aggregate(byte_values, zero, lambda acc, b: (acc * 256 + b).cast("decimal(38,0)"))
    complement = F.aggregate(byte_values, zero, lambda acc, b: (acc * 256 + (255 - b)).cast("decimal(38,0)"))
    negative = F.get(byte_values, 0) >= 128
    unscaled = F.when(n == 0, zero).when(negative, -complement - 1).otherwise(magnitude)
    return F.when(text.isNotNull(),
                  (unscaled / F.lit(10 ** scale).cast("decimal(38,0)")).cast(f"decimal(20,{scale})"))


def decimal_value_replica(raw: DataFrame) -> DataFrame:
    """Current decimal attribute values with their encoded values decoded exactly."""
    rows = replica(raw, "catalog_product_entity_decimal",
                   "value_id bigint, attribute_id int, store_id int, entity_id bigint, value string")
    return rows.select("value_id", "attribute_id", "store_id", "entity_id",
                       decode_decimal(F.col("value")).alias("value"))


def view_replica(raw: DataFrame) -> DataFrame:
    """Current product view rows from the view's own change topic."""
    rows = replica(raw, "catalog_products_mview",
                   "product_id bigint, product_sku string, product_name string, "
                   "product_properties string, product_created_at bigint, product_updated_at bigint, "
                   "product_deleted_at bigint")
    return rows.select("product_id", "product_sku", "product_name", "product_properties",
                       *[epoch_millis_utc(F.col(c)).alias(c) for c in
                         ("product_created_at", "product_updated_at", "product_deleted_at")])


def vote_replica(raw: DataFrame) -> DataFrame:
    """Current rating votes from the vote table's change topic."""
    return replica(raw, "rating_option_vote",
                   "vote_id bigint, option_id int, entity_pk_value bigint, rating_id int, "
                   "percent int, value int")


def distinct_positions(events: DataFrame) -> DataFrame:
    """One event per (topic, log position): redelivered and replayed copies count once."""
    return (events.groupBy("topic", "source_table", "op", "source_file", "source_pos", "source_row")
            .agg(F.min("ts_ms").alias("ts_ms"), F.min("source_ts_ms").alias("source_ts_ms")))


def change_latency_by_topic(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Commit-to-capture lag per topic: exact count and maximum, approximate p50 and p99."""
    events = change_events(raw).where(F.col("ts_ms").isNotNull() & F.col("source_ts_ms").isNotNull())
    lag = (F.col("ts_ms") - F.col("source_ts_ms")).alias("lag_ms")
    return (distinct_positions(events).select("topic", lag)
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx("lag_ms", 0.5, accuracy).cast("bigint").alias("p50_ms"),
                 F.percentile_approx("lag_ms", 0.99, accuracy).cast("bigint").alias("p99_ms"),
                 F.max("lag_ms").alias("max_lag_ms")))


def late_changes(raw: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Messages that arrived after a message of the same key with a higher log position.

    A running maximum of the position per (topic, partition, key) in offset order. To keep a
    hot key from landing in one task, offsets are cut into chunks: the maximum of all
    earlier chunks comes from a small per-chunk summary, and only rows of one chunk share a
    window partition.
    """
    events = (good_events(raw).where(F.col("key").isNotNull())
              .dropDuplicates(["topic", "partition", "offset"])
              .withColumn("pos3", F.struct("source_file", "source_pos", "source_row"))
              .withColumn("chunk", F.floor(F.col("offset") / chunk_offsets)))
    k = ["topic", "partition", "key"]
    chunk_max = events.groupBy(*k, "chunk").agg(F.max("pos3").alias("chunk_max"))
    before_chunk = chunk_max.withColumn(
        "prior_max", F.max("chunk_max").over(Window.partitionBy(*k).orderBy("chunk")
                                             .rowsBetween(Window.unboundedPreceding, -1))
    ).select(*k, "chunk", "prior_max")
    in_chunk = Window.partitionBy(*k, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (events.withColumn("chunk_prior", F.max("pos3").over(in_chunk))
            .join(before_chunk, k + ["chunk"])
            .where((F.col("chunk_prior") > F.col("pos3")) | (F.col("prior_max") > F.col("pos3")))
            .select("topic", "partition", "offset", "key", "op", "source_file", "source_pos"))


def dead_letter_summary(raw: DataFrame) -> DataFrame:
    """Quarantined messages per topic and reason, with when they first and last arrived."""
    return (quarantine(raw).where(~F.col("good"))
            .groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("distinct_keys"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at")))


def touched_options(raw: DataFrame) -> DataFrame:
    """Distinct ``option_id``s whose labels a change touched."""
    ids = [F.get_json_object(image, "$.option_id").try_cast("bigint") for image in ("after_row", "before_row")]
    return (table_events(raw, LABEL_TABLE).select(F.explode(F.array_compact(F.array(*ids))).alias("option_id"))
            .distinct())


def touched_products(raw: DataFrame, since_ms: int | None = None) -> DataFrame:
    """Products whose rows a change touched at or after ``since_ms`` (commit time).

    Without ``since_ms`` every change counts, also one that carries no commit time.
    """
    recent = F.lit(True) if since_ms is None else F.col("source_ts_ms") >= since_ms
    table = topic_table(F.col("topic"))
    pid_col = F.lit(None).cast("string")
    for name, column in PRODUCT_COLUMNS.items():
        pid_col = F.when(table == name, F.lit(column)).otherwise(pid_col)
    events = (good_events(raw).where(recent)
              .withColumn("pid_col", pid_col).where(F.col("pid_col").isNotNull()))
    def image_pid(image: str) -> Column:
        pid = F.lit(None).cast("bigint")
        for column in sorted(set(PRODUCT_COLUMNS.values())):
            pid = F.when(F.col("pid_col") == column,
                         F.get_json_object(F.col(image), f"$.{column}").try_cast("bigint")).otherwise(pid)
        return pid
    touched = events.select(F.explode(F.array_distinct(F.array_compact(
        F.array(image_pid("after_row"), image_pid("before_row"))))).alias("product_id"),
        F.struct("source_file", "source_pos", "source_row").alias("pos3"), "source_ts_ms")
    return (touched.groupBy("product_id")
            .agg(F.count_distinct("pos3").alias("changes"), F.max("source_ts_ms").alias("last_ms"))
            .select("product_id", "changes", epoch_millis_utc(F.col("last_ms")).alias("last_change")))
