import decimal

import pytest

from tests.oracle import compare
from vitrine.operators import catalog as cat
from vitrine.plans import catalog as jobs
from vitrine.plans import catalog_sql as sql

QUERIES = ["resolve_entity_types", "product_attribute_sets", "attribute_metadata", "default_store_values",
           "expand_multiselect", "multiselect_option_labels", "decode_multiselect_values",
           "product_attribute_values", "attribute_map", "product_category_names", "product_ratings",
           "assemble_product_view"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("root_name", ["sample_root", "odd_root"])
def test_matches_reference_sql(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    compare(getattr(jobs, name)(spark, root), getattr(sql, name.upper()), root,
            json_cols=("product_properties",),
            map_json_cols=("attributes",) if name == "attribute_map" else ())


def _labels(spark):
    return spark.createDataFrame([(1, 10, "Red"), (2, 10, "Blue")], "option_id int, attribute_id int, label string")


@pytest.mark.parametrize("stored,expected", [
    ("1,2", ["Red", "Blue"]), ("1,2,", ["Red", "Blue"]), ("1", ["Red"]), ("1,,2", ["Red", None, "Blue"]),
    ("1,999", ["Red", None]), ("998,999", [None, None]), ("999", [None]), ("12x", [None]), ("", [""]),
])
def test_decode_multiselect_cases(spark, stored, expected):
    values = spark.createDataFrame([(1, 5, 10, "text", stored)],
                                   "value_id bigint, entity_id bigint, attribute_id int, backend_type string, value string")
    attrs = spark.createDataFrame([(10, "text", "multiselect")], "attribute_id int, backend_type string, frontend_input string")
    row = cat.decode_multiselect_values(values, attrs, _labels(spark)).first()
    assert row["labels"] == expected


def test_expand_keeps_inner_empty_tokens(spark):
    values = spark.createDataFrame([(1, 5, 10, "text", "1,,2,"), (2, 5, 10, "text", "abc")],
                                   "value_id bigint, entity_id bigint, attribute_id int, backend_type string, value string")
    attrs = spark.createDataFrame([(10, "text", "multiselect")], "attribute_id int, backend_type string, frontend_input string")
    rows = sorted((r.value_id, r.pos, r.token) for r in cat.expand_multiselect(values, attrs).collect())
    assert rows == [(1, 1, "1"), (1, 2, ""), (1, 3, "2"), (2, 1, "abc")]


def test_ratings_count_null_votes_in_divisor(spark):
    votes = spark.createDataFrame([(1, 7, 5, 100), (2, 7, None, None), (3, 7, 3, 60), (4, 8, None, None)],
                                  "vote_id bigint, entity_pk_value bigint, value int, percent int")
    rows = {r.product_id: r for r in cat.product_ratings(votes).collect()}
    assert rows[7].votes == 3
    assert rows[7].product_ratings == decimal.Decimal("2.6667")
    assert rows[7].product_ratings_pct == decimal.Decimal("53.3333")
    assert rows[8].product_ratings is None


def test_single_value_unwrapped_and_nulls_written(spark, sample_root):
    maps = jobs.attribute_map(spark, sample_root)
    import json
    for row in maps.limit(50).collect():
        for descriptor in row.attributes.values():
            parsed = json.loads(descriptor)
            assert set(parsed) == set(cat.DESCRIPTOR_KEYS)
            assert not (isinstance(parsed["value"], list) and len(parsed["value"]) < 2)


def test_view_keys_are_ordered_like_the_store(spark, sample_root):
    doc = jobs.assemble_product_view(spark, sample_root).select("product_properties").first()[0]
    keys = ["product_sku", "product_type", "product_ratings", "product_attributes", "product_categories",
            "product_ratings_pct", "product_attribute_set"]
    positions = [doc.index(f'"{k}"') for k in keys]
    assert positions == sorted(positions)


def test_token_with_trailing_newline_is_not_an_id(spark):
    values = spark.createDataFrame([(1, 5, 10, "text", "1\n,2")],
                                   "value_id bigint, entity_id bigint, attribute_id int, backend_type string, value string")
    attrs = spark.createDataFrame([(10, "text", "multiselect")], "attribute_id int, backend_type string, frontend_input string")
    assert cat.decode_multiselect_values(values, attrs, _labels(spark)).first()["labels"] == [None, "Blue"]


def test_combine_value_tables(spark):
    keys = "value_id bigint, entity_id bigint, attribute_id int, store_id int"
    tables = {"varchar": spark.createDataFrame([(1, 5, 60, 0, "Lamp")], keys + ", value string"),
              "int": spark.createDataFrame([(2, 5, 67, 0, 7)], keys + ", value int"),
              "decimal": spark.createDataFrame([(3, 5, 64, 0, decimal.Decimal("9.5"))], keys + ", value decimal(20,6)")}
    rows = {r.value_id: r for r in cat.combine_value_tables(tables).collect()}
    assert rows[1].backend_type == "varchar" and rows[1].value_text == "Lamp" and rows[1].value_int is None
    assert rows[2].value_int == 7 and rows[3].value_decimal == decimal.Decimal("9.500000")
