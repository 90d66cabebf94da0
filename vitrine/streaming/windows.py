"""Running counts of captured changes per table, operation and five-minute window.

Redelivered and replayed messages are removed by their log position before counting. The
deduplication keeps every position seen (no watermark), because the counts must not drop a
late event; with the RocksDB state store that state lives on local disk and in the
checkpoint rather than in executor memory. The counts themselves are one row per window
and are emitted in full each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import changes as ch
from vitrine.sources.tables import write_version

WINDOW_MS = 5 * 60 * 1000
COUNTS_DDL = "source_table string, op string, window_start timestamp_ntz, changes bigint"
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def window_counts(raw: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Distinct change events counted per (source_table, op, window_start) of commit time."""
    events = (ch.change_events(raw).where(F.col("source_ts_ms").isNotNull())
              .dropDuplicates(["source_file", "source_pos", "source_row"]))
    start_ms = F.floor(F.col("source_ts_ms") / window_ms) * window_ms
    return (events.groupBy("source_table", "op", ch.epoch_millis_utc(start_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("changes")))


def start_change_counts(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the running counts; each trigger writes the full counts as version ``batch_id``.

    The query takes its state store from the session's setting, which is put back afterwards.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STORE_SETTING, None)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table_path, version=batch_id)
    writer = (window_counts(stream).writeStream.outputMode("complete").foreachBatch(each)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    conf.set(STORE_SETTING, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(STORE_SETTING) if before is None else conf.set(STORE_SETTING, before)
