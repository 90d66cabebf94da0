import base64
import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from vitrine.operators import history as hs
from vitrine.operators import reconcile as rc
from vitrine.plans import history as jobs
from vitrine.plans import history_sql as sql
from vitrine.sources.tables import read_catalog

LOG = "topic string, partition int, offset bigint, key string, value string, ingested_at timestamp_ntz"


@pytest.mark.parametrize("name", ["row_history", "requested_documents_as_of", "row_layout_changes"])
@pytest.mark.parametrize("root_name", ["sample_root", "odd_root"])
def test_matches_reference_sql(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    compare(getattr(jobs, name)(spark, root), getattr(sql, name.upper()), root, json_cols=("row", "product_properties"))


@pytest.mark.parametrize("name", ["row_history", "row_layout_changes"])
def test_small_chunks_change_nothing(spark, odd_root, monkeypatch, name):
    monkeypatch.setattr(hs, "CHUNK_EVENTS", 3)
    compare(getattr(jobs, name)(spark, odd_root), getattr(sql, name.upper()), odd_root, json_cols=("row",))


def test_the_catalog_can_be_read_as_of_a_past_time(spark):
    # Made-up messages: a product is added, renamed and removed, each message delivered twice.
    def message(offset, op, second, sku):
        image = {"entity_id": 7, "sku": sku}
        value = {"op": op, "before": image if op == "d" else None, "after": None if op == "d" else image,
                 "source": {"file": "log.1", "pos": second, "ts_ms": second * 1000}}
        return "shop.catalog_product_entity", 0, offset, None, json.dumps(value), None

    events = [("c", 10, "A"), ("u", 20, "B"), ("d", 30, "B")]
    rows = [message(i * 3 + copy, *event) for copy in range(2) for i, event in enumerate(reversed(events))]
    history = hs.row_history(spark.createDataFrame(rows, LOG)).cache()
    seen = {}
    for second in (5, 10, 19, 20, 29, 30):
        moment = F.lit(dt.datetime(1970, 1, 1, 0, 0, second)).cast("timestamp_ntz")
        found = hs.rows_as_of(history, "catalog_product_entity", moment, "entity_id bigint, sku string").collect()
        seen[second] = [r.sku for r in found]
    assert seen == {5: [], 10: ["A"], 19: ["A"], 20: ["B"], 29: ["B"], 30: []}


def _expected_differences(root):
    """Both sides as Python dictionaries, compared key by key."""
    con = duckdb.connect()
    last = {}
    for topic, part, offset, value in con.sql(
            f'SELECT topic, "partition", "offset", value FROM \'{root}/change_log.parquet\' WHERE value IS NOT NULL').fetchall():
        table = topic.rpartition(".")[2]
        try:
            event = json.loads(value)
            source, image = event["source"], event["before" if event["op"] == "d" else "after"]
            place = (source["file"], source["pos"], source.get("row") or 0, part, offset)
            key = image["vote_id" if table == "rating_option_vote" else "value_id" if "_entity_" in table else "entity_id"]
            good = table in rc.COMPARED and event["op"] in ("r", "c", "u", "d") and None not in (*place, key)
        except (ValueError, TypeError, KeyError):
            continue
        if good and ((table, key) not in last or last[table, key][0] < place):
            last[table, key] = place, event["op"], image
    epoch = dt.datetime(1970, 1, 1)

    def decode(table, column, value):
        if value is None:
            return None
        if table.endswith("_decimal") and column == "value":
            return Decimal(int.from_bytes(base64.b64decode(value), "big", signed=True)).scaleb(-6)
        if table.endswith("_datetime") and column == "value":
            return (epoch + dt.timedelta(milliseconds=value)).replace(microsecond=0)
        if column.endswith("_at"):
            return dt.datetime.fromisoformat(value.rstrip("Z")).replace(microsecond=0)
        return value

    replica = {at: {c: decode(at[0], c, image.get(c)) for c in rc.COMPARED[at[0]]}
               for at, (_, op, image) in last.items() if op != "d"}
    catalog = {}
    for source, table, key in (("product_entities", "catalog_product_entity", "entity_id"),
                               ("category_links", "catalog_category_product", "entity_id"),
                               ("rating_votes", "rating_option_vote", "vote_id"), ("product_values", None, "value_id")):
        rel = con.sql(f"SELECT * FROM '{root}/{source}.parquet'")
        for row in (dict(zip(rel.columns, r)) for r in rel.fetchall()):
            name = table or f"catalog_product_entity_{row['backend_type']}"
            if table is None:
                row["value"] = row[rc.VALUE_SOURCES[row["backend_type"]]]
            clean = lambda v: v.replace(microsecond=0) if isinstance(v, dt.datetime) else v
            catalog[name, row[key]] = {c: clean(row[c]) for c in rc.COMPARED[name]}
    out = set()
    for at in replica.keys() | catalog.keys():
        if at not in replica or at not in catalog:
            out.add((*at, "missing" if at in catalog else "extra", ()))
        elif differing := tuple(c for c in rc.COMPARED[at[0]] if replica[at][c] != catalog[at][c]):
            out.add((*at, "different", differing))
    return out


@pytest.mark.parametrize("root_name", ["sample_root", "odd_root"])
def test_reconciliation_matches_a_key_by_key_comparison(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    found = [(r.source_table, r.pk, r.status, tuple(r.differing)) for r in jobs.reconcile_replicas(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected_differences(root)


def test_equal_ranges_are_not_compared_row_by_row(spark, sample_root):
    cells = rc.catalog_cells(read_catalog(spark, sample_root)).cache()
    assert rc.unequal_ranges(cells, cells.repartition(3)).count() == 0
    one = F.when((F.col("source_table") == "rating_option_vote") & (F.col("pk") == 5), F.array(F.lit("x"))).otherwise(F.col("cells"))
    changed = cells.withColumn("cells", one)
    assert [tuple(r) for r in rc.unequal_ranges(cells, changed).collect()] == [("rating_option_vote", 0)]
