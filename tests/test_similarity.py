import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from vitrine.plans import similarity as jobs
from vitrine.plans import similarity_sql as sql
from vitrine.sources.tables import read_table

QUERIES = ["normalize_vectors", "vectors_to_arrays", "quantize_vectors", "bulk_recommendations",
           "recommendations_live_only", "catalog_recommendations_exact", "shared_vector_top_k"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("root_name", ["sample_root", "odd_root"])
def test_matches_reference_sql(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    compare(getattr(jobs, name)(spark, root), getattr(sql, name.upper()), root, places=6)


@pytest.mark.parametrize("name", ["catalog_recommendations_exact", "shared_vector_top_k"])
def test_whole_tables_are_not_shipped_as_seeds_and_as_candidates(spark, sample_root, capsys, name):
    getattr(jobs, name)(spark, sample_root).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Union" not in plan


def test_quantized_codes_bounds(spark, sample_root):
    for row in jobs.quantize_vectors(spark, sample_root).collect():
        assert len(row.code) == 128 and max(abs(c) for c in row.code) == 127


def test_recommendation_sizes(spark, sample_root):
    recs = jobs.bulk_recommendations(spark, sample_root)
    per = recs.groupBy("request_id").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    for row in per.collect():
        assert row.n == row.hi and row.lo == 1 and row.n <= 20
    live = jobs.recommendations_live_only(spark, sample_root)
    seeds = jobs.request_seeds(spark, sample_root)
    assert live.join(seeds, "request_id").where(F.col("product_id") == F.col("seed")).count() == 0


def _exact_refit_neighbours(rows, column, k, keep_self):
    """Best k of each usable row by brute force, as {product_id: [neighbour, ...]}."""
    usable = [(r.product_id, np.array(r[column], dtype=float)) for r in rows
              if r[column] and len(r[column]) == 128 and None not in r[column]
              and np.isfinite(r[column]).all() and any(r[column])]
    ids = np.array([i for i, _ in usable])
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    scores = np.round((1 + unit @ unit.T) / 2, 12)
    return {int(i): [int(j) for j in ids[np.lexsort((ids, -row))] if keep_self or i != j][:k]
            for i, row in zip(ids, scores)}


@pytest.mark.parametrize("root_name", ["sample_root", "odd_root", "large_root"])
def test_saved_index_answers_from_part_of_the_catalog(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = read_table(spark, root, "refit_vectors").collect()
    exact = _exact_refit_neighbours(rows, "product_embeddings", 20, keep_self=True)
    by_sku = {}
    for r in sorted(rows, key=lambda r: -r.product_id):
        by_sku[r.product_sku] = r.product_id
    asked = {r.request_id: by_sku[r.arg] for r in jobs._requests(spark, root).collect()
             if by_sku.get(r.arg) in exact}
    found, compared = {}, {}
    for r in jobs.recommend_from_saved_index(spark, root).collect():
        found.setdefault(r.request_id, []).append((r["rank"], r.product_id))
        compared.setdefault(r.request_id, set()).add(r.compared)
    assert set(found) == set(asked)
    assert all(sorted(n for n, _ in hits) == list(range(1, len(hits) + 1)) for hits in found.values())
    recall = np.mean([len(set(exact[s]) & {p for _, p in found[r]}) / len(exact[s]) for r, s in asked.items()])
    assert recall >= 0.9
    assert all(len(c) == 1 for c in compared.values())
    if len(exact) >= 2000:
        assert np.mean([min(c) for c in compared.values()]) <= len(exact) / 2


@pytest.mark.parametrize("root_name", ["sample_root", "odd_root", "large_root"])
def test_updated_index_answers_as_the_changed_catalog(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = {r.product_id: r for r in read_table(spark, root, "refit_vectors").collect()}
    for r in sorted(read_table(spark, root, "vector_changes").collect(), key=lambda r: r.change_id):
        rows[r.product_id] = r
    exact = _exact_refit_neighbours(list(rows.values()), "product_embeddings", 20, keep_self=True)
    by_sku = {rows[i].product_sku: i for i in sorted(rows, reverse=True)}
    asked = {r.request_id: by_sku[r.arg] for r in jobs._requests(spark, root).collect()
             if r.arg is not None and by_sku.get(r.arg) in exact}
    found, compared = {}, {}
    for r in jobs.recommend_updated_index(spark, root).collect():
        found.setdefault(r.request_id, []).append((r["rank"], r.product_id))
        compared.setdefault(r.request_id, set()).add(r.compared)
    assert set(found) == set(asked)
    assert all(sorted(n for n, _ in hits) == list(range(1, len(hits) + 1)) for hits in found.values())
    assert {p for hits in found.values() for _, p in hits} <= exact.keys()
    assert np.mean([len(set(exact[s]) & {p for _, p in found[r]}) / len(exact[s]) for r, s in asked.items()]) >= 0.9
    assert all(len(c) == 1 for c in compared.values())
    if len(exact) >= 2000:
        assert np.mean([min(c) for c in compared.values()]) <= len(exact) / 2


@pytest.mark.parametrize("root_name", ["sample_root", "odd_root"])
def test_embedding_drift_is_close_to_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = read_table(spark, root, "refit_vectors").collect()
    before = _exact_refit_neighbours(rows, "previous_embeddings", 20, True)
    after = _exact_refit_neighbours(rows, "product_embeddings", 20, True)
    both = [r for r in rows if r.product_id in before and r.product_id in after]
    old = _exact_refit_neighbours(both, "previous_embeddings", 20, False)
    new = _exact_refit_neighbours(both, "product_embeddings", 20, False)
    drift = {r.product_id: r for r in jobs.embedding_drift(spark, root).collect()}
    assert len(drift) == len(rows)
    for i, r in drift.items():
        assert r.status == {(1, 1): "both", (0, 1): "new", (1, 0): "lost", (0, 0): "none"}[i in before, i in after]
        assert (r.kept is None) == (r.cosine is None) == (r.status != "both")
    assert np.mean([abs(drift[i].kept - len(set(old[i]) & set(new[i]))) for i in old]) <= 2


@pytest.mark.parametrize("job", ["approx_similar_products", "catalog_recommendations_approx"])
def test_approximate_jobs_find_most_exact_neighbours(spark, small_root, job):
    key, exact_job = {"approx_similar_products": ("request_id", "bulk_recommendations"),
                      "catalog_recommendations_approx": ("product_id", "catalog_recommendations_exact")}[job]
    other = "product_id" if key == "request_id" else "neighbor_id"
    exact = {(r[key], r[other]) for r in getattr(jobs, exact_job)(spark, small_root).select(key, other).collect()}
    found = {(r[key], r[other]) for r in getattr(jobs, job)(spark, small_root).collect()}
    assert len(exact & found) >= 0.9 * len(exact)
