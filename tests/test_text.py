import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.oracle import compare
from vitrine.functions import text as tx
from vitrine.plans import text as jobs
from vitrine.plans import text_sql as sql


@pytest.mark.parametrize("name", ["clean_text", "clean_page_html"])
@pytest.mark.parametrize("root_name", ["sample_root", "odd_root"])
def test_cleaning_matches_reference_sql(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    compare(getattr(jobs, name)(spark, root), getattr(sql, name.upper()), root)


CLEANING = [('<p>Big   "bag"</p>', 'Big \\"bag\\"'), ("a <br> b", "a  b"), ("1 < 2 and 3 > 2", "1  2"),
            (" x&amp;y ", "x&amp;y"), ("　tab\there\x1c\x1dend ", "tab here end"), ("", "")]


@pytest.mark.parametrize("raw,cleaned", CLEANING)
def test_cleaning_cases_both_paths(spark, raw, cleaned):
    assert tx.clean_value(raw) == cleaned
    got = spark.createDataFrame([(raw,)], "t string").select(tx.clean_text(F.col("t"))).first()[0]
    assert got == cleaned


FLATTEN = [('{"a":1,"b":{"c":"x","d":"y"}}', 'b.d="y";;;;;b.c="x";;;;;a="1"'),
           ('{"k":["a",0,null,"","b"]}', 'k="a;;;;;b"'),
           ('{"z":0,"f":false,"n":null,"e":""}', 'f="False";;;;;z="0"'),
           ('{"r":4.5000,"p":90.0000}', 'p="90.0";;;;;r="4.5"'),
           ('{"s":"{\\"k\\":1}"}', 's="{\\"k\\":1}"'),
           ('{"l":[{"k":1},[2]],"t":true}', 't="True";;;;;l="{\'k\': 1};;;;;[2]"'),
           ("{}", ""), ("{bad", ""), ("[1, 2]", ""), (None, "")]


@pytest.mark.parametrize("doc,flat", FLATTEN)
def test_flatten_cases(spark, doc, flat):
    assert tx.flatten_document(doc) == flat
    got = spark.createDataFrame([(doc,)], "d string").select(tx.flatten_properties(F.col("d"))).first()[0]
    assert got == flat


def test_tokens_split_array_values(spark):
    df = spark.createDataFrame([('k="a;;;;;b"',), ("",)], "f string")
    assert [r[0] for r in df.select(tx.property_tokens(F.col("f"))).collect()] == [['k="a', 'b"'], [""]]


def test_property_tokens_count(spark, sample_root):
    for row in jobs.property_tokens(spark, sample_root).collect():
        assert row.n_tokens == len(row.tokens) >= 1


TERM = regex.compile(r"[\p{L}\p{N}_]+(?:[.'][\p{L}\p{N}_]+)*")


def _brute_force_bm25(docs, queries):
    terms = {d: TERM.findall(t.lower()) for d, t in docs.items()}
    n, avgdl = len(docs), sum(map(len, terms.values())) / len(docs)
    df = Counter(t for ts in terms.values() for t in set(ts))
    out = {}
    for rid, q in queries.items():
        qts = set(TERM.findall((q or "").lower()))
        for d, ts in terms.items():
            tf = Counter(ts)
            score = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf[t]
                        / (tf[t] + 1.2 * (0.25 + 0.75 * len(ts) / avgdl)) for t in qts if tf[t])
            if score > 0:
                out[(rid, d)] = score
    return out


@pytest.mark.parametrize("root_name", ["sample_root", "small_root", "odd_root"])
def test_both_flatten_paths_agree_on_assembled_documents(spark, request, root_name):
    from vitrine.operators import catalog as cat
    from vitrine.sources.tables import read_catalog
    root = request.getfixturevalue(root_name)
    view = cat.assemble_product_view(read_catalog(spark, root), with_flat=True)
    rows = view.select("product_id", "product_properties", "product_flat_props").collect()
    assert rows
    for r in rows:
        assert r.product_flat_props == tx.flatten_document(r.product_properties), r.product_id


def test_flattening_packs_a_slice_of_documents_at_a_time(monkeypatch):
    import pyarrow as pa

    from vitrine.functions import text as tx
    monkeypatch.setattr(tx, "DOCUMENTS_AT_ONCE", 2)
    flat = tx._flatten_batch(pa.array(['{"a":1}', None, '{"b":"x"}', "[", '{"c":2.50}']))
    assert flat.to_pylist() == ['a="1"', "", 'b="x"', "", 'c="2.5"'] and len(tx._flatten_batch(pa.array([], pa.string()))) == 0
