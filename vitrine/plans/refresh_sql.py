"""Reference SQL (DuckDB dialect) for the view refresh jobs, written independently of the operators."""

from vitrine.plans.catalog_sql import ASSEMBLE_PRODUCT_VIEW
from vitrine.plans.changes_sql import TOUCHED_PRODUCTS

SNAPSHOT = "snapshot AS (" + ASSEMBLE_PRODUCT_VIEW.replace("WITH ", "SELECT * FROM (WITH ", 1) + "))"

_COLS = ["product_sku", "product_name", "product_properties", "product_created_at", "product_updated_at"]
_CHANGED = ("list_filter([" + ", ".join(
    f"CASE WHEN n.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _COLS) + "], lambda x: x IS NOT NULL)")

UPSERT_VIEW = "WITH " + SNAPSHOT + f"""
SELECT n.product_id, n.product_sku, n.product_name, n.product_properties, n.product_created_at,
       n.product_updated_at, c.product_deleted_at,
       CASE WHEN c.product_id IS NULL THEN {['product_sku', 'product_name', 'product_properties',
                                            'product_created_at', 'product_updated_at']}
            ELSE {_CHANGED} END AS changed
FROM snapshot n LEFT JOIN product_vectors c USING (product_id)"""

SOFT_DELETE_MISSING = """
WITH product_type AS (SELECT min(entity_type_id) AS id FROM attribute_sets
                      WHERE entity_type_code = 'catalog_product'),
keys AS (SELECT entity_id FROM product_entities WHERE attribute_set_id IN (
           SELECT attribute_set_id FROM attribute_sets WHERE entity_type_id = (SELECT id FROM product_type)))
SELECT product_id, coalesce(product_deleted_at, TIMESTAMP '2025-07-01 00:00:00') AS product_deleted_at,
       product_deleted_at IS NOT NULL AS was_deleted
FROM product_vectors WHERE product_id NOT IN (SELECT entity_id FROM keys)"""

VIEW_CHANGE_SET = "WITH " + SNAPSHOT + f"""
SELECT coalesce(n.product_id, c.product_id) AS product_id,
       CASE WHEN c.product_id IS NULL THEN 'insert'
            WHEN n.product_id IS NULL AND c.product_deleted_at IS NULL THEN 'delete'
            WHEN n.product_id IS NULL THEN 'none'
            WHEN len({_CHANGED}) > 0 THEN 'update' ELSE 'none' END AS action
FROM snapshot n FULL OUTER JOIN product_vectors c ON n.product_id = c.product_id"""

REFRESH_PRODUCT_VIEW = "WITH " + SNAPSHOT + """
SELECT coalesce(n.product_id, c.product_id) AS product_id,
       CASE WHEN n.product_id IS NOT NULL THEN n.product_sku ELSE c.product_sku END AS product_sku,
       CASE WHEN n.product_id IS NOT NULL THEN n.product_name ELSE c.product_name END AS product_name,
       CASE WHEN n.product_id IS NOT NULL THEN n.product_properties ELSE c.product_properties END
         AS product_properties,
       CASE WHEN n.product_id IS NOT NULL THEN n.product_created_at ELSE c.product_created_at END
         AS product_created_at,
       CASE WHEN n.product_id IS NOT NULL THEN n.product_updated_at ELSE c.product_updated_at END
         AS product_updated_at,
       CASE WHEN n.product_id IS NOT NULL THEN c.product_deleted_at
            ELSE coalesce(c.product_deleted_at, TIMESTAMP '2025-07-01 00:00:00') END AS product_deleted_at
FROM snapshot n FULL OUTER JOIN product_vectors c ON n.product_id = c.product_id"""

STALE_PRODUCTS = "WITH " + SNAPSHOT + """
SELECT n.product_id, n.product_sku, n.product_updated_at FROM snapshot n
LEFT JOIN product_vectors p USING (product_id)
WHERE n.product_updated_at IS NOT NULL
  AND n.product_updated_at > greatest(coalesce(p.product_updated_at, TIMESTAMP '1900-01-01'),
                                      coalesce(p.embeddings_updated_at, TIMESTAMP '1900-01-01'))"""

MERGE_EMBEDDINGS = "WITH " + SNAPSHOT + """,
stale AS (
  SELECT n.product_id FROM snapshot n LEFT JOIN product_vectors p USING (product_id)
  WHERE n.product_updated_at IS NOT NULL
    AND n.product_updated_at > greatest(coalesce(p.product_updated_at, TIMESTAMP '1900-01-01'),
                                        coalesce(p.embeddings_updated_at, TIMESTAMP '1900-01-01')))
SELECT n.product_id,
       CASE WHEN s.product_id IS NOT NULL
            THEN CAST(list_transform(range(128), lambda i: CAST(1.0 / sqrt(128) AS FLOAT)) AS FLOAT[])
            ELSE p.product_embeddings END AS product_embeddings,
       CASE WHEN s.product_id IS NOT NULL THEN TIMESTAMP '2025-07-01 00:00:00'
            ELSE p.embeddings_updated_at END AS embeddings_updated_at
FROM snapshot n LEFT JOIN stale s USING (product_id) LEFT JOIN product_vectors p USING (product_id)"""

REFRESH_TOUCHED_PRODUCTS = ("SELECT * FROM (" + UPSERT_VIEW + ") u WHERE u.product_id IN (SELECT t.product_id FROM ("
                            + TOUCHED_PRODUCTS + ") t)")
