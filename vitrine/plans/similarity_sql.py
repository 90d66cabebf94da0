"""Reference SQL (DuckDB dialect) for the exact vector jobs, written independently of the operators."""

VALID = """
valid AS (
  SELECT product_id, product_deleted_at, CAST(product_embeddings AS DOUBLE[]) AS e,
         sqrt(list_sum(list_transform(CAST(product_embeddings AS DOUBLE[]), lambda x: x * x))) AS n
  FROM product_vectors
  WHERE product_embeddings IS NOT NULL AND len(product_embeddings) = 128
    AND list_count(product_embeddings) = 128
    AND NOT list_bool_and(list_transform(product_embeddings, lambda x: x = 0)))"""

SEEDS = """
req AS (SELECT request_id, any_value(arg) AS arg FROM search_requests
        WHERE route = 'recommend' GROUP BY request_id),
seed AS (SELECT r.request_id, min(v.product_id) AS seed_id
         FROM req r JOIN product_vectors v ON v.product_sku = r.arg GROUP BY r.request_id)"""

SCORE = "round((1 + list_dot_product(s.e, c.e) / (s.n * c.n)) / 2, 12)"

NORMALIZE_VECTORS = """
SELECT product_id, list_transform(CAST(product_embeddings AS DOUBLE[]),
         lambda x: CAST(CASE WHEN n = 0 THEN 0 ELSE x / n END AS FLOAT)) AS normalized
FROM (SELECT *, sqrt(list_sum(list_transform(CAST(product_embeddings AS DOUBLE[]), lambda x: x * x))) AS n
      FROM product_vectors
      WHERE product_embeddings IS NOT NULL AND list_count(product_embeddings) = len(product_embeddings))"""

VECTORS_TO_ARRAYS = """
SELECT product_id, coalesce(product_embeddings, CAST(list_transform(range(128), lambda i: 0.0) AS FLOAT[]))
  AS vector FROM product_vectors"""

QUANTIZE_VECTORS = "WITH " + VALID + """
SELECT product_id,
       list_transform(e, lambda x: CAST(round(127.0 * x / m) AS TINYINT)) AS code,
       CAST(m AS FLOAT) AS scale
FROM (SELECT *, list_max(list_transform(e, lambda x: abs(x))) AS m FROM valid)"""

BULK_RECOMMENDATIONS = "WITH " + VALID + "," + SEEDS + f""",
pairs AS (
  SELECT q.request_id, c.product_id, {SCORE} AS similarity_score
  FROM seed q JOIN valid s ON s.product_id = q.seed_id CROSS JOIN valid c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity_score DESC, product_id) AS rank
  FROM pairs QUALIFY rank <= 20)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, p.product_id, p.product_sku, p.product_name,
       p.product_properties, p.product_created_at, p.product_updated_at, p.product_deleted_at,
       p.product_embeddings, p.embeddings_updated_at, r.similarity_score
FROM ranked r JOIN product_vectors p USING (product_id)"""

RECOMMENDATIONS_LIVE_ONLY = "WITH " + VALID + "," + SEEDS + f""",
pairs AS (
  SELECT q.request_id, c.product_id, {SCORE} AS similarity_score
  FROM seed q JOIN valid s ON s.product_id = q.seed_id CROSS JOIN valid c
  WHERE c.product_id <> q.seed_id AND c.product_deleted_at IS NULL)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, similarity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity_score DESC, product_id) AS rank
  FROM pairs) WHERE rank <= 20"""

CATALOG_RECOMMENDATIONS_EXACT = "WITH " + VALID + f"""
SELECT product_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity_score FROM (
  SELECT s.product_id, c.product_id AS neighbor_id, {SCORE} AS similarity_score,
         row_number() OVER (PARTITION BY s.product_id ORDER BY {SCORE} DESC, c.product_id) AS rank
  FROM valid s CROSS JOIN valid c) WHERE rank <= 20"""

SHARED_VECTOR_TOP_K = f"""
WITH clean AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e,
         sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS n
  FROM embeddings
  WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)
    AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))),
mode AS (SELECT len(e) AS l FROM clean GROUP BY len(e) ORDER BY count(*) DESC, len(e) DESC LIMIT 1),
valid AS (SELECT * FROM clean WHERE len(e) = (SELECT l FROM mode))
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score FROM (
  SELECT s.vec_id, c.vec_id AS neighbor_id, {SCORE} AS score,
         row_number() OVER (PARTITION BY s.vec_id ORDER BY {SCORE} DESC, c.vec_id) AS rank
  FROM valid s CROSS JOIN valid c) WHERE rank <= 20"""
