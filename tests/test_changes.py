import base64
import decimal
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare, duck
from vitrine.operators import changes as ch
from vitrine.plans import changes as jobs
from vitrine.plans import changes_sql as sql
from vitrine.sources.tables import read_table

QUERIES = ["parse_change_events", "filter_change_tables", "route_change_topics", "drop_tombstones",
           "quarantine_changes", "apply_changes", "decimal_value_replica", "view_replica_from_changes",
           "ratings_from_changes", "touched_products", "late_changes", "dead_letter_summary"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("root_name", ["sample_root", "odd_root"])
def test_matches_reference_sql(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    compare(getattr(jobs, name)(spark, root), getattr(sql, name.upper()), root,
            json_cols=("product_properties", "before_row", "after_row"))


def _encoded(value: int) -> str:
    length = max(1, (value.bit_length() + 8) // 8)
    return base64.b64encode(value.to_bytes(length, "big", signed=True)).decode()


@pytest.mark.parametrize("unscaled", [1, 0, -1, 127, 128, -129, 12_500_000, -98_765_432_109, 10 ** 19 - 1])
def test_decimal_decoding_is_exact(spark, unscaled):
    df = spark.createDataFrame([(_encoded(unscaled),)], "v string")
    got = df.select(ch.decode_decimal(F.col("v")).alias("d")).first()["d"]
    assert got == decimal.Decimal(unscaled).scaleb(-6)


def test_decimal_known_text_and_null(spark):
    df = spark.createDataFrame([("AAAAAQ==",), (None,)], "v string")
    got = [r["d"] for r in df.select(ch.decode_decimal(F.col("v")).alias("d")).collect()]
    assert got == [decimal.Decimal("0.000001"), None]


# A made-up change message, and what may be wrong around it.
GOOD = '{"op":"c","after":{"a":1.5,"b":[1,{"x":null}]},"source":{"file":"f","pos":1}}'


@pytest.mark.parametrize("value, reason", [
    (GOOD, None), (f" {GOOD}\n", None), (GOOD.replace("1.5", "1e999"), None), (GOOD.replace('"a"', '"a]}"'), None),
    (GOOD + "]", "not json"), (GOOD + "] junk", "not json"), (GOOD + " junk", "not json"), (GOOD + "," + GOOD, "not json"),
    (GOOD.replace("1.5", "NaN"), "not json"), (GOOD.replace("1.5", "Infinity"), "not json"),
    (GOOD.replace("1.5", "01"), "not json"), (GOOD.replace("1.5", "1.5,"), "not json"), (GOOD.replace('"', "'"), "not json"),
    (GOOD[:50], "not json"), ("", "not json"), ("null", "not json"), ("[]", "not json"), (f"[{GOOD}]", "not json"),
    (GOOD + ',{"op":"c"}]', "not json"), ("{}", "no op"), (GOOD.replace('"c"', '"x"'), "no op"), (GOOD.replace('"pos"', '"p"'), "no position"),
    (GOOD.replace('"c"', '"d"'), "no row image"), (GOOD.replace('"after"', '"before"'), "no row image")])
def test_verdict_of_odd_messages(spark, value, reason):
    raw = spark.createDataFrame([("t", 0, 1, None, value, None)], "topic string, partition int, offset bigint, key string, "
                                                                  "value string, ingested_at timestamp_ntz")
    assert [(r.good, r.reason) for r in ch.quarantine_changes(raw).collect()] == [(reason is None, reason)]


def test_messages_are_parsed_once(spark, sample_root):
    plan = jobs.apply_changes(spark, sample_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("from_json(ArrayType") == 1


def test_late_changes_chunking_does_not_change_the_answer(spark, odd_root):
    raw = jobs._log(spark, odd_root)
    whole = sorted(map(tuple, ch.late_changes(raw, chunk_offsets=1 << 40).collect()))
    tiny = sorted(map(tuple, ch.late_changes(raw, chunk_offsets=3).collect()))
    assert whole == tiny and whole


def test_latency_quantiles_within_one_percent_of_rank(spark, small_root):
    con = duck(small_root)
    exact = con.sql("WITH " + sql.PARSED + """
        , d AS (SELECT topic, source_file, source_pos, source_row, min(ts_ms) - min(source_ts_ms) AS lag
                FROM fields WHERE j IS NOT NULL AND op IS NOT NULL AND source_file IS NOT NULL
                  AND source_pos IS NOT NULL AND ts_ms IS NOT NULL AND source_ts_ms IS NOT NULL
                GROUP BY ALL)
        SELECT topic, list(lag ORDER BY lag) FROM d GROUP BY topic""").fetchall()
    lags = dict(exact)
    for row in jobs.change_latency_by_topic(spark, small_root).collect():
        values = lags[row.topic]
        n = len(values)
        assert row.events == n and row.max_lag_ms == values[-1]
        for q, got in ((0.5, row.p50_ms), (0.99, row.p99_ms)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_replays_and_tombstones_do_not_change_a_replica(spark):
    # Made-up change messages for the test.
    def msg(offset, op, pos, after, before=None):
        value = json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1,
                            "source": {"file": "binlog.000001", "pos": pos, "row": 0, "ts_ms": 1}})
        return ("shop.catalog.catalog_product_entity", 0, offset, json.dumps({"entity_id": 1}), value, None)
    row = {"entity_id": 1, "attribute_set_id": 4, "type_id": "simple", "sku": "A",
           "created_at": "2025-01-01T00:00:00Z", "updated_at": "2025-01-02T00:00:00Z"}
    newer = dict(row, sku="B")
    rows = [msg(1, "c", 10, row), msg(2, "u", 20, newer, row), msg(3, "c", 10, row),
            ("shop.catalog.catalog_product_entity", 0, 4, json.dumps({"entity_id": 1}), None, None),
            msg(5, "u", 20, newer, row)]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, "
                                      "ingested_at timestamp_ntz")
    assert [r.sku for r in ch.product_entity_replica(raw).collect()] == ["B"]
    deleted = raw.unionByName(spark.createDataFrame([msg(6, "d", 30, None, newer)], raw.schema))
    assert ch.product_entity_replica(deleted).count() == 0
    revived = deleted.unionByName(spark.createDataFrame([msg(7, "c", 10, row)], raw.schema))
    assert ch.product_entity_replica(revived).count() == 0


@pytest.mark.parametrize("name", ["apply_changes", "view_replica_from_changes", "touched_products"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sample_root, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        compare(getattr(jobs, name)(spark, sample_root), getattr(sql, name.upper()), sample_root,
                json_cols=("product_properties",))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_routes_and_dead_letters_are_written(spark, sample_root, scratch):
    counts = {r.target: r.messages for r in jobs.route_change_topics(spark, sample_root, out=f"{scratch}/routes").collect()}
    written = spark.read.parquet(f"{scratch}/routes").groupBy("target").count().collect()
    assert {r.target: r["count"] for r in written} == counts
    verdicts = jobs.quarantine_changes(spark, sample_root, out=f"{scratch}/dead")
    dead = spark.read.parquet(f"{scratch}/dead/v=0")
    assert dead.count() == verdicts.where("NOT good").count()
    assert dead.where("reason IS NULL").count() == 0


def test_changes_without_a_commit_time_touch_their_product(spark, sample_root):
    """One made-up message whose source names its place in the log but no time."""
    value = ('{"before":null,"after":{"entity_id":7,"sku":"made-up"},"op":"u","ts_ms":1,'
             '"source":{"file":"log.1","pos":5,"row":0}}')
    log = read_table(spark, sample_root, "change_log")
    raw = spark.createDataFrame([("shopdb.catalog.catalog_product_entity", 0, 1, '{"entity_id":7}', value, None)],
                                log.schema)
    assert [r.product_id for r in ch.touched_products(raw).collect()] == [7]
    assert ch.touched_products(raw, 0).isEmpty()
