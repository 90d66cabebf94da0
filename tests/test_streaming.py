import json
import os

import pytest
from pyspark.sql import functions as F
from vitrine.plans import changes_sql as sql
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.tables import read_latest, read_table
from vitrine.streaming import replication as rp


def _split_log(spark, root, folder):
    """The change log as three arrival files, the last one replaying the first."""
    log = read_table(spark, root, "change_log")
    cut = log.agg(F.percentile("offset", 0.5)).first()[0]
    log.where(F.col("offset") <= cut).coalesce(1).write.parquet(f"{folder}/part1")
    log.where(F.col("offset") > cut).coalesce(1).write.parquet(f"{folder}/part2")


def _files(folder, part):
    return [f for f in os.listdir(f"{folder}/{part}") if f.endswith(".parquet")]


def _stage(folder, part, dest, name):
    src = f"{folder}/{part}/{_files(folder, part)[0]}"
    os.link(src, f"{dest}/{name}.parquet")


def test_a_trigger_writes_only_the_keys_it_changes(spark, scratch):
    for batch, keys in enumerate([range(50), [3, 60]]):
        rows = [_message("catalog_product_entity", "u", {"entity_id": k, "sku": f"{batch}"}, 100 * batch + k) for k in keys]
        rp.apply_batch(spark.createDataFrame(rows, SCHEMAS["change_log"]), batch, f"{scratch}/state", f"{scratch}/dead")
    written = read_latest(spark, f"{scratch}/state", rp.STATE_DDL)
    assert sorted(r.pk for r in written.collect()) == [3, 60]
    assert rp.read_state(spark, f"{scratch}/state").count() == 51


def test_incremental_triggers_equal_one_full_refresh(spark, sample_root, scratch):
    import datetime as dt
    from vitrine.streaming import continuous as ct
    from vitrine.sources.schemas import VIEW_SCHEMA
    _split_log(spark, sample_root, f"{scratch}/parts")
    now = dt.datetime(2025, 7, 1)
    part1 = spark.read.parquet(f"{scratch}/parts/part1")
    part2 = spark.read.parquet(f"{scratch}/parts/part2")
    ct.refresh_batch(part1, 0, sample_root, f"{scratch}/inc", now)
    ct.refresh_batch(part2, 1, sample_root, f"{scratch}/inc", now)
    ct.refresh_batch(part1.unionByName(part2), 0, sample_root, f"{scratch}/full", now)
    inc = read_latest(spark, f"{scratch}/inc/{ct.VIEW_TABLE}", VIEW_SCHEMA)
    full = read_latest(spark, f"{scratch}/full/{ct.VIEW_TABLE}", VIEW_SCHEMA)
    live = lambda df: sorted(map(tuple, df.where("product_deleted_at IS NULL").collect()))
    assert live(inc) == live(full)


def _message(table, op, row, pos, key="after"):
    """A change message without a commit time, made up for the test."""
    import json
    value = {"before": None, "after": None, "op": op, "source": {"file": "log.9", "pos": pos}}
    value[key] = row
    return (f"shop.{table}", 0, 10 ** 9 + pos, str(pos), json.dumps(value), None)


def test_changed_labels_reach_the_documents_and_no_intermediate_table_stays(spark, small_root, scratch):
    import datetime as dt
    from vitrine.sources.schemas import SCHEMAS, VIEW_SCHEMA
    from vitrine.sources.tables import read_catalog
    from vitrine.streaming import continuous as ct
    tables = f"{spark.conf.get('spark.checkpoint.dir')}/tables"
    before = set(os.listdir(tables)) if os.path.isdir(tables) else set()
    ct.refresh_batch(read_table(spark, small_root, "change_log"), 0, small_root, f"{scratch}/run", dt.datetime(2025, 7, 1))
    view = read_latest(spark, f"{scratch}/run/{ct.VIEW_TABLE}", VIEW_SCHEMA).collect()
    options = read_catalog(spark, small_root)["attribute_options"].where("store_id = 0 AND length(label) > 5").collect()
    used = next(o for o in options if any(f'"{o.label}"' in p.product_properties for p in view))
    change = _message("eav_attribute_option_value", "u", {"value_id": 10 ** 6, "option_id": used.option_id,
                                                          "store_id": 0, "value": "Renamed for the test"}, 1)
    ct.refresh_batch(spark.createDataFrame([change], SCHEMAS["change_log"]), 1, small_root, f"{scratch}/run",
                     dt.datetime(2025, 7, 2))
    after = read_latest(spark, f"{scratch}/run/{ct.VIEW_TABLE}", VIEW_SCHEMA).collect()
    assert any("Renamed for the test" in p.product_properties for p in after)
    assert len(after) == len(view)
    assert set(os.listdir(tables)) == before
