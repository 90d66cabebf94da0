"""Vector jobs: vector hygiene, the approximate index and bulk recommendations.

Recommendation requests are reduced to distinct seed products before scoring, so a product
that is requested often is scored once; the stored payload is joined after the top-k.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import vectors as vx
from vitrine.operators import documents as docs
from vitrine.operators import similarity as sim
from vitrine.session import warehouse_dir
from vitrine.sources.tables import latest_version, materialize, read_table, write_version

TOP_K = 20
PAYLOAD = ["product_sku", "product_name", "product_properties", "product_created_at",
           "product_updated_at", "product_deleted_at", "product_embeddings", "embeddings_updated_at"]
VECTOR_INDEX_DDL = "cell int, product_id bigint, code array<tinyint>, scale float, vector array<float>"
VECTOR_CELLS_DDL = "cell int, centroid array<double>, entries bigint, probes int"


def _vectors(spark, root):
    return read_table(spark, root, "product_vectors")


def normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors scaled to unit length (zero vectors stay zero)."""
    v = _vectors(spark, root)
    return (v.where(F.col("product_embeddings").isNotNull()
                    & ~F.exists("product_embeddings", lambda x: x.isNull()))
            .select("product_id", vx.normalize(F.col("product_embeddings")).alias("normalized")))


def vectors_to_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Every product's vector, with index-dimension zeros where it is missing."""
    v = _vectors(spark, root)
    return v.select("product_id", F.coalesce("product_embeddings", vx.zeros()).alias("vector"))


def quantize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """8-bit codes and scale of every valid vector."""
    v = _vectors(spark, root).where(vx.is_valid_vector(F.col("product_embeddings")))
    return v.select("product_id", vx.quantize(F.col("product_embeddings")).alias("code"),
                    vx.max_abs(F.col("product_embeddings")).cast("float").alias("scale"))


def request_seeds(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, seed) for recommendation requests whose SKU names a stored product."""
    requests = docs.recommend_requests(read_table(spark, root, "search_requests"))
    return (docs.lookup_by_sku(requests, _vectors(spark, root))
            .where(F.col("product_id").isNotNull())
            .select("request_id", F.col("product_id").alias("seed")))


def _requests(spark, root):
    return docs.recommend_requests(read_table(spark, root, "search_requests"))


def bulk_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most similar stored products for every logged recommendation request."""
    vectors = _vectors(spark, root)
    recs = sim.recommend(vectors, _requests(spark, root), TOP_K)
    return (recs.join(vectors.select("product_id", *PAYLOAD), "product_id")
            .select("request_id", "rank", "product_id", *PAYLOAD, "similarity_score"))


def recommendations_live_only(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations without the seed itself and without soft-deleted products."""
    vectors = _vectors(spark, root)
    recs = sim.recommend(vectors, _requests(spark, root), TOP_K, exclude_self=True, exclude_deleted=True)
    return recs.select("request_id", "rank", "product_id", "similarity_score")


def catalog_recommendations_exact(spark: SparkSession, root: str) -> DataFrame:
    """For every valid product, its 20 most similar products over the whole catalog."""
    valid = materialize(sim.valid_candidates(_vectors(spark, root)))
    top = sim.exact_top_k(valid.withColumnRenamed("cid", "sid"), k=TOP_K)
    return top.select(F.col("sid").alias("product_id"), "rank", F.col("cid").alias("neighbor_id"),
                      F.col("score").alias("similarity_score"))


def shared_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Valid vectors of the shared embedding table: the most common length, no nulls, not zero."""
    e = read_table(spark, root, "embeddings")
    clean = e.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
                    & ~F.forall("embedding", lambda x: x == 0))
    mode = (clean.groupBy(F.size("embedding").alias("n")).count()
            .orderBy(F.col("count").desc(), F.col("n").desc()).first())
    dim = mode["n"] if mode else 0
    return clean.where(F.size("embedding") == dim).select(F.col("vec_id").alias("cid"),
                                                           F.col("embedding").alias("vec"))


def shared_vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine top-20 over the shared embedding table."""
    valid = materialize(shared_vectors(spark, root))
    top = sim.exact_top_k(valid.withColumnRenamed("cid", "sid"), k=TOP_K)
    return top.select(F.col("sid").alias("vec_id"), "rank", F.col("cid").alias("neighbor_id"), "score")


def vector_index(spark: SparkSession, root: str) -> tuple[sim.VectorIndex, DataFrame]:
    valid = materialize(sim.valid_candidates(_vectors(spark, root)))
    return sim.build_vector_index(valid), valid


def save_vector_index(index: sim.VectorIndex, table_path: str) -> int:
    """Write the index as a new version, which ``open_vector_index`` reads, and return its number.

    Entries are sorted by cell over all files, so a cell lies in few of them. The cells go to
    ``<table>_cells`` under the same number.
    """
    spark = index.entries.sparkSession
    path = write_version(index.entries.repartitionByRange("cell", "product_id"), table_path, sort_within=["cell"])
    version = int(path.rsplit("=", 1)[1])
    cells = [(cell, centroid.tolist(), int(size), index.probes)
             for cell, (centroid, size) in enumerate(zip(index.centroids, index.sizes))]
    write_version(spark.createDataFrame(cells, VECTOR_CELLS_DDL), f"{table_path}_cells", version=version)
    return version


def open_vector_index(spark: SparkSession, table_path: str, version: int | None = None) -> sim.VectorIndex:
    """A saved index (the newest version by default), ready to search."""
    if version is None:
        version = latest_version(spark, f"{table_path}_cells")
    cells = (spark.read.schema(VECTOR_CELLS_DDL).parquet(f"{table_path}_cells/v={version}")
             .orderBy("cell").collect())
    entries = spark.read.schema(VECTOR_INDEX_DDL).parquet(f"{table_path}/v={version}")
    return sim.VectorIndex(entries, np.array([c["centroid"] for c in cells]),
                           np.array([c["entries"] for c in cells]), cells[0]["probes"])


def build_vector_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid vectors clustered into cosine cells, codes stored by cell as a new table version."""
    index, _ = vector_index(spark, root)
    table_path = out or f"{warehouse_dir(spark)}/vector_index"
    return open_vector_index(spark, table_path, save_vector_index(index, table_path)).entries


def refit_vectors(spark: SparkSession, root: str, column: str = "product_embeddings") -> DataFrame:
    """(cid, vec) of the usable vectors in one column of the table of refitted vectors."""
    vec = F.col(column)
    return (read_table(spark, root, "refit_vectors").where(vx.is_valid_vector(vec) & vx.is_finite_vector(vec))
            .select(F.col("product_id").alias("cid"), vec.alias("vec")))


def save_refit_index(spark: SparkSession, root: str, table_path: str) -> int:
    """Index the refitted vectors, save the index and return its version."""
    return save_vector_index(sim.build_vector_index(refit_vectors(spark, root)), table_path)


def _answer_requests(spark: SparkSession, root: str, index: sim.VectorIndex, products: DataFrame) -> DataFrame:
    """The 20 best entries of an index for each request, whose SKU is looked up in ``products``."""
    vec = F.col("product_embeddings")
    usable = (products.where(vx.is_valid_vector(vec) & vx.is_finite_vector(vec))
              .select(F.col("product_id").alias("cid"), vec.alias("vec")))
    seeds = (docs.lookup_by_sku(_requests(spark, root), products)
             .where(F.col("product_id").isNotNull()).select("request_id", F.col("product_id").alias("sid")))
    asked = sim.seed_vectors(seeds.withColumnRenamed("sid", "seed"), usable)
    top = sim.approx_top_k(asked, index, TOP_K, count_compared=True)
    return seeds.join(top, "sid").select("request_id", "rank", F.col("cid").alias("product_id"),
                                         F.col("score").alias("similarity_score"), "compared")


def recommend_from_saved_index(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The 20 most similar products per recommendation request, from an index saved before.

    ``table_path`` names the saved index; without it, one is saved first. ``compared`` is the
    number of indexed vectors that the request was compared with.
    """
    version = None
    if table_path is None:
        table_path = f"{warehouse_dir(spark)}/refit_vector_index"
        version = save_refit_index(spark, root, table_path)
    return _answer_requests(spark, root, open_vector_index(spark, table_path, version),
                            read_table(spark, root, "refit_vectors"))


def recommend_updated_index(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The same after products changed: only their vectors are placed, in a new version of the saved index."""
    version = None
    if table_path is None:
        table_path = f"{warehouse_dir(spark)}/refit_vector_index"
        version = save_refit_index(spark, root, table_path)
    index = open_vector_index(spark, table_path, version)
    last = F.max_by(F.struct("product_sku", "product_embeddings"), "change_id").alias("last")
    changes = materialize(read_table(spark, root, "vector_changes").groupBy("product_id").agg(last)
                          .select("product_id", "last.*"))
    vec = F.col("product_embeddings")
    valid = vx.is_valid_vector(vec) & vx.is_finite_vector(vec)
    changed = changes.select(F.col("product_id").alias("cid"), F.when(valid, vec).alias("vec"))
    updated = save_vector_index(sim.update_vector_index(index, changed), table_path)
    products = (read_table(spark, root, "refit_vectors").select("product_id", "product_sku", "product_embeddings")
                .join(changes, "product_id", "left_anti").unionByName(changes.where("product_sku IS NOT NULL")))
    return _answer_requests(spark, root, open_vector_index(spark, table_path, updated), products)


def embedding_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far a refit moved each product's vector, and how many of its 20 neighbours stayed.

    Products are compared with those that have a usable vector before and after the refit.
    Neighbours come from an index of each column, so ``kept`` is close to the exact number.
    """
    def usable(column):
        return F.coalesce(vx.is_valid_vector(F.col(column)) & vx.is_finite_vector(F.col(column)), F.lit(False))

    rows = read_table(spark, root, "refit_vectors")
    before, after = usable("previous_embeddings"), usable("product_embeddings")
    status = (F.when(before & after, "both").when(after, "new").when(before, "lost").otherwise("none"))
    judged = rows.withColumn("status", status)
    both = materialize(judged.where("status = 'both'"))

    def neighbours(column):
        cands = both.select(F.col("product_id").alias("cid"), F.col(column).alias("vec"))
        top = sim.approx_top_k(cands.withColumnRenamed("cid", "sid"),
                               sim.build_vector_index(cands, k=TOP_K + 1, target_recall=0.98), TOP_K + 1)
        return sim.without_seed(top, TOP_K).select("sid", "cid")

    kept = (neighbours("previous_embeddings").join(neighbours("product_embeddings"), ["sid", "cid"])
            .groupBy(F.col("sid").alias("product_id")).agg(F.count(F.lit(1)).cast("int").alias("kept")))
    a, b = F.col("previous_embeddings"), F.col("product_embeddings")
    moved = F.when(F.col("status") == "both", vx.dot(a, b) / (vx.l2_norm(a) * vx.l2_norm(b)))
    return (judged.join(kept, "product_id", "left")
            .select("product_id", "status", moved.alias("cosine"),
                    F.when(F.col("status") == "both", F.coalesce("kept", F.lit(0))).alias("kept")))


def approx_similar_products(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 most similar products per recommendation request, from a bounded pool."""
    vectors = _vectors(spark, root)
    index = sim.build_vector_index(sim.valid_candidates(vectors))
    recs = sim.recommend(vectors, _requests(spark, root), TOP_K, index=index)
    return recs.select("request_id", "product_id", "similarity_score", "rank")


def catalog_recommendations_approx(spark: SparkSession, root: str) -> DataFrame:
    """About 20 similar products for every valid product, without comparing all pairs."""
    index, valid = vector_index(spark, root)
    top = sim.approx_top_k(valid.withColumnRenamed("cid", "sid"), index, TOP_K)
    return top.select(F.col("sid").alias("product_id"), F.col("cid").alias("neighbor_id"),
                      F.col("score").alias("similarity_score"), "rank")


def ann_recall_at_20(spark: SparkSession, root: str) -> DataFrame:
    """Recall at 20 of the approximate search against the exact one, per request and overall.

    One row per answered request (request_id, exact, found, recall) plus an overall row with a
    null request_id whose recall is the mean over requests.
    """
    index, valid = vector_index(spark, root)
    seeds = request_seeds(spark, root)
    sv = materialize(sim.seed_vectors(seeds, valid))
    exact = sim.exact_top_k(sv, valid, TOP_K).select("sid", "cid")
    approx = sim.approx_top_k(sv, index, TOP_K).select("sid", "cid", F.lit(1).alias("hit"))
    per_seed = (exact.join(approx, ["sid", "cid"], "left").groupBy("sid")
                .agg(F.count(F.lit(1)).alias("exact"), F.count("hit").alias("found")))
    per_request = (seeds.join(per_seed.withColumnRenamed("sid", "seed"), "seed")
                   .select("request_id", "exact", "found",
                           (F.col("found") / F.col("exact")).alias("recall")))
    overall = per_request.agg(F.lit(None).cast("bigint").alias("request_id"),
                              F.sum("exact").alias("exact"), F.sum("found").alias("found"),
                              F.avg("recall").alias("recall"))
    return per_request.unionByName(overall)


def search_then_recommend(spark: SparkSession, root: str) -> DataFrame:
    """For each search, the products most similar to its best hit."""
    from vitrine.plans.search import text_search_top_10
    best = materialize(text_search_top_10(spark, root).where(F.col("rank") == 1)
                       .select("request_id", F.col("product_id").alias("seed")))
    valid = materialize(sim.valid_candidates(_vectors(spark, root)))
    top = sim.exact_top_k(sim.seed_vectors(best, valid), valid, TOP_K)
    return (sim.attach(best, top)
            .select("request_id", F.col("seed").alias("seed_product_id"), "rank", "product_id",
                    "similarity_score"))
