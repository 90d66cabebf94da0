import datetime as dt

import numpy as np
import pyarrow as pa
from vitrine.operators.lookup import left_lookup


def _cosine(a, b):
    return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))


def _made_up_documents(spark):
    """Invented documents on two subjects, with one token that all of them hold."""
    subjects = [["red", "warm", "sun", "day"], ["blue", "cold", "moon", "night"]]
    rows = [(i, ["everywhere", *subjects[i % 2], f"name {i}"]) for i in range(40)]
    return spark.createDataFrame(rows, "product_id bigint, tokens array<string>")


def test_lookup_of_frequent_and_rare_keys(spark):
    rows = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 'all', if(id % 3 = 0, 'none', concat('k', id))) AS key")
    table = spark.range(6000).selectExpr("concat('k', id) AS key", "id AS found").where("found % 5 != 0") \
        .unionByName(spark.createDataFrame([("all", -1)], "key string, found bigint"))
    expected = rows.join(table, "key", "left")
    got = left_lookup(rows, table, "key")
    assert sorted(map(str, got.select("id", "found").collect())) == sorted(map(str, expected.select("id", "found").collect()))
