"""Reference SQL (DuckDB dialect) for the collection checks, written independently of the operators."""

DOCS = """
docs AS (
  SELECT *, CASE WHEN json_type(CAST(CASE WHEN json_valid(product_properties)
                                          THEN product_properties END AS JSON)) = 'OBJECT'
                 THEN CAST(product_properties AS JSON) END AS j
  FROM product_vectors)"""

PARSE_PRODUCT_DOCUMENTS = "WITH " + DOCS + """
SELECT product_id, j->>'product_sku' AS doc_sku, j->>'product_type' AS product_type,
       j->>'product_attribute_set' AS attribute_set,
       CASE WHEN json_type(j->'product_categories') = 'ARRAY'
            THEN from_json(j->'product_categories', '["VARCHAR"]') END AS categories,
       TRY_CAST(j->>'product_ratings' AS DOUBLE) AS ratings,
       TRY_CAST(j->>'product_ratings_pct' AS DOUBLE) AS ratings_pct,
       CASE WHEN json_type(j->'product_attributes') = 'OBJECT'
            THEN list_sort(json_keys(j->'product_attributes')) END AS attribute_codes,
       CASE WHEN json_type(j->'product_attributes'->'name'->'value') = 'VARCHAR'
            THEN j->'product_attributes'->'name'->>'value' END AS doc_name
FROM docs"""

SKU_DOCUMENT_MISMATCH = "WITH " + DOCS + """
SELECT product_id, product_sku, j->>'product_sku' AS doc_sku FROM docs
WHERE j IS NOT NULL AND list_contains(json_keys(j), 'product_sku')
  AND (j->>'product_sku') IS DISTINCT FROM product_sku"""

VECTOR_VALIDITY_COUNTS = """
SELECT status, count(*) AS rows, count(product_deleted_at) AS deleted FROM (
  SELECT product_deleted_at, CASE
    WHEN product_embeddings IS NULL THEN 'missing'
    WHEN list_count(product_embeddings) < len(product_embeddings) THEN 'null element'
    WHEN len(product_embeddings) <> 128 THEN 'wrong length'
    WHEN list_bool_and(list_transform(product_embeddings, lambda x: x = 0)) THEN 'zero'
    ELSE 'valid' END AS status
  FROM product_vectors) GROUP BY status"""

VALIDATE_VECTOR_DOCUMENTS = "WITH " + DOCS + """
SELECT product_id, len(v) = 0 AS valid, v AS violations FROM (
  SELECT product_id, list_filter([
      CASE WHEN product_id IS NULL THEN 'missing product_id' END,
      CASE WHEN product_sku IS NULL THEN 'missing product_sku' END,
      CASE WHEN product_name IS NULL THEN 'missing product_name' END,
      CASE WHEN product_properties IS NULL THEN 'missing product_properties' END,
      CASE WHEN product_created_at IS NULL THEN 'missing product_created_at' END,
      CASE WHEN j IS NULL THEN 'properties not an object' END,
      CASE WHEN product_embeddings IS NOT NULL
                AND list_count(product_embeddings) < len(product_embeddings)
           THEN 'bad embedding element' END], lambda x: x IS NOT NULL) AS v
  FROM docs)"""

VIEW_KEY_VIOLATIONS = """
SELECT 'product_entities' AS table_name, entity_id AS key, count(*) AS occurrences
FROM product_entities GROUP BY entity_id HAVING entity_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_vectors', product_id, count(*) FROM product_vectors
GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1"""

COLLECTION_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {t}"
    for t in ["product_entities", "product_values", "category_links", "rating_votes",
              "product_vectors", "change_log", "search_requests"])

SKU_CONFLICTS = """
WITH k AS (
  SELECT entity_id, sku,
         lower(regexp_replace(sku,
           '^[\\t\\n\\x0b\\x0c\\r \\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\x0c\\r \\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$',
           '', 'g')) AS norm_sku
  FROM product_entities WHERE sku IS NOT NULL),
exact AS (SELECT norm_sku, max(n) AS max_exact FROM (
            SELECT norm_sku, sku, count(DISTINCT entity_id) AS n FROM k GROUP BY norm_sku, sku)
          GROUP BY norm_sku)
SELECT norm_sku, list_sort(list(DISTINCT entity_id)) AS product_ids, any_value(max_exact) > 1 AS exact_duplicate
FROM k JOIN exact USING (norm_sku) GROUP BY norm_sku HAVING count(DISTINCT entity_id) > 1"""

LOOKUP_PRODUCTS_BY_SKU = """
WITH req AS (SELECT request_id, any_value(arg) AS arg FROM search_requests
             WHERE route = 'recommend' GROUP BY request_id),
by_sku AS (SELECT product_sku, min(product_id) AS product_id, count(*) AS matches
           FROM product_vectors GROUP BY product_sku)
SELECT r.request_id, r.arg, b.product_id, coalesce(b.matches, 0) AS matches
FROM req r LEFT JOIN by_sku b ON b.product_sku = r.arg"""
