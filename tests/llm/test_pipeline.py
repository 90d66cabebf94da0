"""Stages of the corpus pipeline on small rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "en"])
def test_missing_labels_remove_no_document(spark, lang):
    texts = ["Plain words", "один два", "12 ü", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_repeated_ids_lose_only_copies(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, one), (2, two), (2, two), (3, one), (3, three), (4, None), (4, None), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (3, three), (4, None), (None, one)], key=str)


def test_stages_leave_columns_of_any_name_alone(spark, sample_root):
    names = ["score", "lang_pred", "_key", "n_lines", "n_dropped", "_first", "a.b", "lang"]
    shared = "a line that is long enough to count as one which documents share"
    rows = [(i, f"{shared}\nBut these words {i} stay, number {i * 7919}", *[f"{n}{i}" for n in names[:-1]], "en")
            for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sample_root)
        assert kept.columns == docs.columns
        found = {r[0]: tuple(r)[2:] for r in kept.collect()}
        assert found == {r[0]: r[2:] for r in rows}, name


def test_a_run_keeps_all_stages_effects_and_the_session_s_settings(spark, sample_root):
    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    placed = corpus_pipeline.run(spark, sample_root)
    ids = placed.select("doc_id").distinct().count()
    assert 0 < ids < spark.read.parquet(f"{sample_root}/documents.parquet").count()
    used = placed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in used) <= 1024
    assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == before
