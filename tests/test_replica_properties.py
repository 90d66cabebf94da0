import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.operators import changes as ch
from vitrine.streaming import replication as rp

EVENT_DDL = ("op string, before_row string, after_row string, source_file string, source_pos bigint, "
             "source_row int, partition int, offset bigint")

event = st.tuples(st.integers(1, 4), st.sampled_from(["c", "u", "d", "r"]), st.sampled_from(["f1", "f2"]),
                  st.integers(0, 5), st.integers(0, 1), st.integers(0, 30))


def _rows(events):
    # Made-up row images for the test.
    rows = []
    for key, op, file, pos, row, offset in events:
        image = json.dumps({"entity_id": key, "sku": f"{file}-{pos}-{row}-{offset}"})
        rows.append((op, image if op == "d" else None, None if op == "d" else image, file, pos, row, 0, offset))
    return rows


def _model(events):
    best = {}
    for key, op, file, pos, row, offset in events:
        order = (file, pos, row, 0, offset)
        if key not in best or order > best[key][0]:
            best[key] = (order, op, file, pos, row, offset)
    return {k: json.dumps({"entity_id": k, "sku": f"{f}-{p}-{r}-{o}"})
            for k, (_, op, f, p, r, o) in best.items() if op != "d"}


settings.register_profile("spark", max_examples=8, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(settings.get_profile("spark"))
@given(st.lists(event, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_replica_is_order_and_copy_independent(spark, events, rnd):
    # Offsets identify messages, so a copy keeps its offset; positions decide the winner.
    events = list({e[5]: e for e in events}.values())
    shuffled = events + rnd.sample(events, k=len(events) // 2)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(_rows(shuffled), EVENT_DDL)
    got = {r.pk: r.after_row for r in ch.latest_by_key(df, ch.row_image("entity_id")).collect()}
    assert got == _model(events)


@settings(settings.get_profile("spark"))
@given(st.lists(event, min_size=1, max_size=25), st.integers(1, 4), st.randoms(use_true_random=False))
def test_stream_state_is_batching_independent(spark, events, batches, rnd):
    events = list({e[5]: e for e in events}.values())
    rnd.shuffle(events)
    df = spark.createDataFrame(_rows(events), EVENT_DDL)
    staged = (df.withColumn("target", F.lit("t")).withColumn("pk", ch.row_image("entity_id"))
              .withColumn("table_name", F.lit("catalog_product_entity"))
              .select("target", "pk", "table_name", "op", F.col("after_row").alias("row"), "source_file",
                      "source_pos", "source_row", "partition", "offset"))
    parts = staged.randomSplit([1.0] * batches, seed=rnd.randint(0, 1000))
    state = None
    for part in parts:
        state = rp.merge_state(state, part)
    live = {r.pk: r.row for r in rp.live_rows(state).collect()}
    assert live == _model(events)
