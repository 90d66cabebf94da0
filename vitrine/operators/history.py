"""The past of captured tables: row versions with their validity, and changes of the row layout.

Both need a table's or a key's events in log order, and one table or key may hold a large share of
the log. Events are therefore numbered by a distributed sort, and windows run over chunks of these numbers;
what a chunk has to know of its neighbours comes from one small row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.ranking import rank_all
from vitrine.operators import changes as ch

POSITION = ["source_file", "source_pos", "source_row"]
CHUNK_EVENTS = 1 << 16

HISTORY_DDL = ("source_table string, pk bigint, version int, row string, valid_from timestamp_ntz, "
               "valid_to timestamp_ntz, is_current boolean")


def row_images(raw: DataFrame) -> DataFrame:
    """Good events as (``source_table`` by topic, position, ``op``, ``image``, ``source_ts_ms``, arrival)."""
    image = F.when(F.col("op") == "d", F.col("before_row")).otherwise(F.col("after_row"))
    return ch.good_events(raw).select(ch.topic_table(F.col("topic")).alias("source_table"), *POSITION, "op",
                                      image.alias("image"), "source_ts_ms", "partition", "offset")


def image_key(table: Column, image: Column) -> Column:
    """The primary key in a row image of a captured table."""
    pk = F.lit(None).cast("bigint")
    for column in sorted(set(ch.PRIMARY_KEYS.values())):
        of = [name for name, key in ch.PRIMARY_KEYS.items() if key == column]
        pk = F.when(table.isin(of), F.get_json_object(image, f"$.{column}").try_cast("bigint")).otherwise(pk)
    return pk


def one_per_position(events: DataFrame, group: list[str]) -> DataFrame:
    """Of the messages at one log position, the one that was stored last; copies and replays go."""
    last = F.max_by(F.struct("op", "image", "source_ts_ms"), F.struct("partition", "offset"))
    return events.groupBy(*group, *POSITION).agg(last.alias("e")).select(*group, *POSITION, "e.*")


def _in_chunks(events: DataFrame, group: list[str]) -> DataFrame:
    """Number each group's events in log order (``at``, from 0) and cut the numbers into chunks."""
    ranked = rank_all(events, group, [F.col(c) for c in POSITION], "at", "long")
    return ranked.withColumn("at", F.col("at") - 1).withColumn("chunk", F.floor(F.col("at") / CHUNK_EVENTS))


def row_history(raw: DataFrame) -> DataFrame:
    """Every version of every captured row, with the time from which and until which it was valid.

    A version lasts until the key's next event, whether that changes or deletes the row. Its
    number counts the key's events other than deletes. Arrival order and replays don't matter.
    """
    group = ["source_table", "pk"]
    events = row_images(ch.filter_change_tables(raw)).withColumn(
        "pk", image_key(F.col("source_table"), F.col("image"))).where(F.col("pk").isNotNull())
    events = _in_chunks(one_per_position(events, group), group)

    # The first event of a chunk also ends the chunk before it.
    ends = (events.where((F.col("chunk") > 0) & (F.col("at") % CHUNK_EVENTS == 0))
            .withColumn("chunk", F.col("chunk") - 1).withColumn("op", F.lit("next")).withColumn("image", F.lit(None)))
    deletes = (events.groupBy(*group, "chunk").agg(F.count_if(F.col("op") == "d").alias("deletes"))
               .withColumn("deletes_before", F.sum("deletes").over(
                   Window.partitionBy(*group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)))
               .where(F.col("chunk") > 0).drop("deletes"))
    within = Window.partitionBy(*group, "chunk").orderBy("at")
    following = F.lead(F.struct("source_ts_ms")).over(within)
    deleted = F.count_if(F.col("op") == "d").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = (events.unionByName(ends).withColumn("next", following).withColumn("deleted", deleted)
                .where(~F.col("op").isin("d", "next")).join(deletes, [*group, "chunk"], "left"))
    number = F.col("at") + 1 - F.col("deleted") - F.coalesce("deletes_before", F.lit(0))
    return versions.select(
        *group, number.cast("int").alias("version"), F.col("image").alias("row"),
        ch.epoch_millis_utc(F.col("source_ts_ms")).alias("valid_from"),
        ch.epoch_millis_utc(F.col("next.source_ts_ms")).alias("valid_to"), F.col("next").isNull().alias("is_current"))


def valid_at(moment: Column) -> Column:
    """Whether a version of the history was valid at ``moment``."""
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def rows_as_of(history: DataFrame, table: str, moment: Column, row_ddl: str) -> DataFrame:
    """The rows of one captured table as they stood at ``moment``, typed by ``row_ddl``."""
    rows = history.where((F.col("source_table") == table) & valid_at(moment))
    return rows.select(F.from_json("row", row_ddl).alias("r")).select("r.*")


def documents_as_of(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's product document as it stood when the request came.

    ``requests`` holds (``request_id``, ``requested_at``, ``arg``), where ``arg`` is a SKU. Among products that
    share the SKU the smallest id counts. Versions and requests meet by SKU and day, so that a
    product with a long history isn't compared with all requests for it.
    """
    day = lambda c: F.col(c).cast("date")
    views = (history.where(F.col("source_table") == "catalog_products_mview")
             .withColumn("arg", F.get_json_object("row", "$.product_sku")))
    asked = requests.where("arg IS NOT NULL AND requested_at IS NOT NULL")
    span = asked.groupBy("arg").agg(F.min(day("requested_at")).alias("from_day"), F.max(day("requested_at")).alias("to_day"))
    first, last = F.greatest(day("valid_from"), "from_day"), F.least(F.coalesce(day("valid_to"), "to_day"), "to_day")
    versions = (views.select("arg", "pk", "version", "valid_from", "valid_to").join(span, "arg")
                .where(F.col("valid_from").isNotNull() & (first <= last))
                .withColumn("day", F.explode(F.sequence(first, last))).drop("from_day", "to_day"))
    best = F.max(F.struct((-F.col("pk")).alias("pk"), "version", "valid_from")).alias("best")
    found = (asked.withColumn("day", day("requested_at")).join(versions, ["arg", "day"])
             .where(valid_at(F.col("requested_at"))).groupBy("request_id").agg(best)
             .select("request_id", (-F.col("best.pk")).alias("product_id"), "best.version", "best.valid_from"))
    documents = views.select(F.col("pk").alias("product_id"), "version",
                             F.get_json_object("row", "$.product_properties").alias("product_properties"))
    return (requests.join(found.join(documents, ["product_id", "version"]), "request_id", "left")
            .select("request_id", "requested_at", "arg", "product_id", "version", "valid_from", "product_properties"))


def _value_type(value: Column) -> Column:
    """The JSON type of a variant; null for null."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind == "VOID", F.lit(None)).when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
            .otherwise(F.lit("number")))


def row_layout_changes(raw: DataFrame) -> DataFrame:
    """Where the fields of captured row images appeared, vanished or changed type.

    Messages carry no schema, so each table's images are compared in log order. A field that is null
    has no type; its type is the last one seen since the field was added. One row per change, with
    the position of the first image that shows it.
    """
    images = _in_chunks(one_per_position(row_images(raw), ["source_table"]), ["source_table"])
    fields = images.select("source_table", *POSITION, "at", "chunk", F.explode(F.from_json("image", "map<string, variant>")))
    fields = fields.withColumn("type", _value_type(F.col("value"))).withColumnRenamed("key", "field").drop("value")

    # Within a chunk, keep where a field's presence begins and ends and where its type changes.
    field = ["source_table", "field"]
    before = lambda *keys: Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    upto = lambda *keys: Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunk = Window.partitionBy(*field, "chunk").orderBy("at")
    last_type = F.last("type", ignorenulls=True)
    kept = (fields.withColumn("starts", F.coalesce(F.lag("at").over(chunk) < F.col("at") - 1, F.lit(True)))
            .withColumn("ends", F.coalesce(F.lead("at").over(chunk) > F.col("at") + 1, F.lit(True)))
            .withColumn("run", F.count_if("starts").over(upto(*field, "chunk")))
            .withColumn("known", last_type.over(before(*field, "chunk", "run")))
            .where("starts OR ends OR (type IS NOT NULL AND NOT type <=> known)").drop("run", "known", "chunk"))

    # The same over what is left of all chunks: a start right after an end is none.
    whole = Window.partitionBy(*field).orderBy("at")
    runs = (kept.withColumn("added", F.col("starts") & F.coalesce(F.lag("at").over(whole) < F.col("at") - 1, F.lit(True)))
            .withColumn("gone", F.col("ends") & F.coalesce(F.lead("at").over(whole) > F.col("at") + 1, F.lit(True)))
            .withColumn("run", F.count_if("added").over(upto(*field)))
            .withColumn("old", last_type.over(before(*field, "run")))
            .withColumn("new", F.first("type", ignorenulls=True).over(
                Window.partitionBy(*field, "run").orderBy("at").rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    none = F.lit(None).cast("string")
    columns = [*field, "change", "old_type", "new_type", *POSITION]
    added = runs.where("added").select(*field, F.lit("added").alias("change"), none.alias("old_type"),
                                       F.col("new").alias("new_type"), *POSITION)
    retyped = runs.where("type != old").select(*field, F.lit("retyped").alias("change"), F.col("old").alias("old_type"),
                                               F.col("type").alias("new_type"), *POSITION)
    dropped = (runs.where("gone").select(*field, (F.col("at") + 1).alias("at"), F.coalesce("type", "old").alias("old_type"))
               .join(images.select("source_table", "at", *POSITION), ["source_table", "at"])
               .withColumn("change", F.lit("dropped")).withColumn("new_type", none))
    return added.unionByName(retyped).unionByName(dropped.select(*columns))
