"""First load of captured tables that keep changing meanwhile.

Tables are read in ranges of keys while their changes are already being captured. A reading tells the
log position after which it was taken, so for every key either its last change or the latest
reading of its range is newer and decides. Changes go into the replica state, which keeps deleted
keys with their positions; readings are stored beside it. Both are written by micro-batch id and may
arrive in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import changes as ch
from vitrine.sources.tables import empty_table, materialize, read_versions, write_version
from vitrine.streaming import replication as rp

READINGS_TOPIC = "shopdb.load.readings"
LOADED_TABLES = ["catalog_product_entity", "catalog_category_product"]
MESSAGE_DDL = "`table` string, first_pk bigint, last_pk bigint, low struct<file: string, pos: bigint>, rows array<string>"
READING_DDL = ("table_name string, first_pk bigint, last_pk bigint, low_file string, low_pos bigint, partition int, "
               "offset bigint, rows array<string>")
READING = ["low_file", "low_pos", "partition", "offset"]


def readings(raw: DataFrame) -> DataFrame:
    """The ranges read, one row per reading with the row images found; malformed messages don't count."""
    found = (raw.where((F.col("topic") == READINGS_TOPIC) & F.col("value").isNotNull())
             .select("partition", "offset", F.inline(F.array(ch.one_object(F.col("value"), MESSAGE_DDL, "table")))))
    return (found.where("first_pk IS NOT NULL AND last_pk IS NOT NULL AND low.file IS NOT NULL AND low.pos IS NOT NULL")
            .select(F.col("table").alias("table_name"), "first_pk", "last_pk", F.col("low.file").alias("low_file"),
                    F.col("low.pos").alias("low_pos"), "partition", "offset", "rows"))


def latest_readings(keys: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each (``table_name``, ``pk``), the latest reading whose range holds the key, if any.

    Keys and ranges meet in blocks as wide as an average range, so a key is only compared with
    the readings around it.
    """
    average = ranges.agg(F.avg(F.col("last_pk") - F.col("first_pk") + 1)).first()[0]
    width = max(1, int(average or 1))
    block = lambda c: F.floor(F.col(c) / width)
    spans = ranges.withColumn("block", F.explode(F.sequence(block("first_pk"), block("last_pk"))))
    return (keys.withColumn("block", block("pk")).join(spans, ["table_name", "block"])
            .where(F.col("pk").between(F.col("first_pk"), F.col("last_pk")))
            .groupBy("table_name", "pk").agg(F.max(F.struct(*READING)).alias("r")).select("table_name", "pk", "r.*"))


def loaded_rows(state: DataFrame, read: DataFrame) -> DataFrame:
    """The rows present after changes and readings: ``source_table``, ``entity_id``, ``row`` and what decided."""
    images = (read.select("table_name", "partition", "offset", F.explode("rows").alias("image"))
              .withColumn("pk", F.get_json_object("image", "$.entity_id").try_cast("bigint")).where("pk IS NOT NULL")
              .dropDuplicates(["table_name", "pk", "partition", "offset"]))
    changes = state.select("table_name", "pk", "op", "row", "source_file", "source_pos")
    keys = changes.select("table_name", "pk").unionByName(images.select("table_name", "pk")).distinct()
    ranges = read.where("first_pk <= last_pk").drop("rows").distinct()
    both = (keys.join(latest_readings(keys, ranges), ["table_name", "pk"], "left")
            .join(changes, ["table_name", "pk"], "left").join(images, ["table_name", "pk", "partition", "offset"], "left"))
    newer = F.col("low_file").isNull() | (F.struct("source_file", "source_pos") > F.struct("low_file", "low_pos"))
    by_change = F.col("op").isNotNull() & newer
    pick = lambda change, reading: F.when(by_change, change).otherwise(reading)
    return both.select(
        F.col("table_name").alias("source_table"), F.col("pk").alias("entity_id"),
        pick(F.when(F.col("op") != "d", F.col("row")), F.col("image")).alias("row"),
        pick(F.col("source_file"), F.col("low_file")).alias("source_file"),
        pick(F.col("source_pos"), F.col("low_pos")).alias("source_pos")).where("row IS NOT NULL")


def start_first_load(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start taking in changes and readings under ``out``; by default all that are available."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_version(readings(batch), f"{out}/readings", version=batch_id)
        rp.apply_batch(batch, batch_id, f"{out}/state", f"{out}/dead_letters", LOADED_TABLES)
    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def write_replicas(spark: SparkSession, out: str) -> DataFrame:
    """Write the loaded rows as a new version of ``out``/replicas, one folder per source table, and return them."""
    read = read_versions(spark, f"{out}/readings", READING_DDL)
    rows = materialize(loaded_rows(rp.read_state(spark, f"{out}/state"),
                                   materialize(read) if read is not None else empty_table(spark, READING_DDL)))
    write_version(rows, f"{out}/replicas", partition_by=["source_table"])
    return rows
