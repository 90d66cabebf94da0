import pytest
from vitrine.operators.documents import Rule, validate_documents
from vitrine.plans import documents_sql as sql


def test_rules_can_come_from_a_table(spark):
    ddl = "field string, check string, message string, argument string"
    table = spark.createDataFrame([
        ("id", "required", "no id", None), ("id", "type", "id is no number", "bigint"),
        ("seen", "type", "no time", "timestamp"), ("tags", "items", "bad tag", "int"), ("doc", "object", "no object", None),
        ("owner", "required", "no owner", None), ("owner", "type", "odd owner", "int")], ddl)
    rules = [Rule(**row.asDict()) for row in table.collect()]
    rows = [("7", "2025-01-01 10:00:00", ["1", "2"], '{"a": 1}'), ("x", "soon", ["1", "b"], "[1]"), (None, None, None, None),
            ("1.5", "2025-01-01", ["1", None], "{")]
    found = validate_documents(spark.createDataFrame(rows, "id string, seen string, tags array<string>, doc string"), rules)
    assert [(r.valid, r.violations) for r in found.collect()] == [
        (False, ["no owner"]), (False, ["id is no number", "no time", "bad tag", "no object", "no owner"]),
        (False, ["no id", "no owner"]), (False, ["id is no number", "bad tag", "no object", "no owner"])]
    assert [r.valid for r in validate_documents(found.drop("valid", "violations"), rules[:1]).collect()] == [
        True, True, False, True]
    with pytest.raises(ValueError):
        validate_documents(found, [Rule("id", "unheard of", "?")])
