"""Reference SQL (DuckDB dialect) for the history jobs, written independently of the operators."""

from vitrine.plans.changes_sql import PARSED

_IMAGES = """,
images AS (
  SELECT regexp_extract(topic, '[^.]*$') AS tab, source_file AS file, source_pos AS pos, source_row AS r, op,
         CASE WHEN op = 'd' THEN before_row ELSE after_row END AS img, source_ts_ms AS ts, "partition" AS p, "offset" AS o
  FROM good)"""

_KEYED = """,
keyed AS (
  SELECT *, TRY_CAST(json_extract_string(img, CASE tab
      WHEN 'catalog_products_mview' THEN '$.product_id' WHEN 'rating_option_vote' THEN '$.vote_id'
      WHEN 'catalog_product_entity' THEN '$.entity_id' WHEN 'catalog_category_product' THEN '$.entity_id'
      ELSE '$.value_id' END) AS BIGINT) AS pk
  FROM images WHERE tab IN (
      'catalog_product_entity', 'catalog_product_entity_varchar', 'catalog_product_entity_text',
      'catalog_product_entity_int', 'catalog_product_entity_decimal', 'catalog_product_entity_datetime',
      'catalog_category_product', 'rating_option_vote', 'eav_attribute_option_value', 'catalog_products_mview'))"""

_HISTORY = _IMAGES + _KEYED + """,
once AS (
  SELECT * FROM keyed WHERE pk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tab, pk, file, pos, r ORDER BY p DESC, o DESC) = 1),
followed AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(1) OVER w IS NULL AS is_last FROM once
  WINDOW w AS (PARTITION BY tab, pk ORDER BY file, pos, r)),
history AS (
  SELECT tab AS source_table, pk,
         CAST(row_number() OVER (PARTITION BY tab, pk ORDER BY file, pos, r) AS INTEGER) AS version, img AS "row",
         make_timestamp(ts * 1000) AS valid_from, make_timestamp(next_ts * 1000) AS valid_to, is_last AS is_current
  FROM followed WHERE op <> 'd')"""

ROW_HISTORY = "WITH " + PARSED + _HISTORY + " SELECT * FROM history"

REQUESTED_DOCUMENTS_AS_OF = "WITH " + PARSED + _HISTORY + """,
requests AS (SELECT DISTINCT request_id, requested_at, arg FROM search_requests WHERE route = 'recommend'),
fits AS (
  SELECT q.request_id, h.*, json_extract_string("row", '$.product_properties') AS props
  FROM requests q JOIN history h ON h.source_table = 'catalog_products_mview'
    AND json_extract_string("row", '$.product_sku') = q.arg
    AND valid_from <= requested_at AND (valid_to IS NULL OR valid_to > requested_at)
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY pk, version DESC) = 1)
SELECT request_id, requested_at, arg, pk AS product_id, version, valid_from, props AS product_properties
FROM requests LEFT JOIN fits USING (request_id)"""

# Every image is compared with the one before it, field by field; a type lasts from one adding to the next.
ROW_LAYOUT_CHANGES = "WITH " + PARSED.replace("FROM change_log", "FROM load_changes") + _IMAGES + """,
once AS (
  SELECT *, row_number() OVER (PARTITION BY tab ORDER BY file, pos, r) AS n FROM (
    SELECT * FROM images QUALIFY row_number() OVER (PARTITION BY tab, file, pos, r ORDER BY p DESC, o DESC) = 1)),
names AS (SELECT DISTINCT tab, unnest(json_keys(img)) AS field FROM once),
cells AS (
  SELECT tab, field, n, file, pos, r, list_contains(json_keys(img), field) AS has,
         CASE json_type(json_extract(img, '$."' || field || '"'))
           WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE
           CASE WHEN list_contains(json_keys(img), field) THEN 'number' END END AS type
  FROM once JOIN names USING (tab)),
edges AS (SELECT *, coalesce(lag(has) OVER (PARTITION BY tab, field ORDER BY n), false) AS had FROM cells),
runs AS (SELECT *, sum(CAST(has AND NOT had AS INT)) OVER (PARTITION BY tab, field ORDER BY n) AS run FROM edges),
typed AS (
  SELECT *, last_value(type IGNORE NULLS) OVER (PARTITION BY tab, field, run ORDER BY n
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old,
            first_value(type IGNORE NULLS) OVER (PARTITION BY tab, field, run ORDER BY n
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS new
  FROM runs)
SELECT tab AS source_table, field,
       CASE WHEN has AND NOT had THEN 'added' WHEN had AND NOT has THEN 'dropped' ELSE 'retyped' END AS change,
       CASE WHEN has AND NOT had THEN NULL ELSE old END AS old_type,
       CASE WHEN has AND NOT had THEN new WHEN has THEN type END AS new_type,
       file AS source_file, pos AS source_pos, r AS source_row
FROM typed WHERE has <> had OR (has AND type <> old)"""

# The last change of a key stands against the latest reading of a range that holds it.
FIRST_LOAD_REPLICAS = "WITH " + PARSED.replace("FROM change_log", "FROM load_changes") + _IMAGES + """,
changes AS (
  SELECT tab, TRY_CAST(json_extract_string(img, '$.entity_id') AS BIGINT) AS pk, op, img, file, pos
  FROM images WHERE TRY_CAST(json_extract_string(img, '$.entity_id') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tab, pk ORDER BY file DESC, pos DESC, r DESC, p DESC, o DESC) = 1),
readings AS (
  SELECT DISTINCT j->>'table' AS tab, CAST(j->>'first_pk' AS BIGINT) AS a, CAST(j->>'last_pk' AS BIGINT) AS b,
         j->'low'->>'file' AS low_file, CAST(j->'low'->>'pos' AS BIGINT) AS low_pos, "partition" AS p, "offset" AS o,
         CAST(j->'rows' AS VARCHAR) AS found
  FROM fields WHERE topic = 'shopdb.load.readings' AND j IS NOT NULL),
rows_read AS (
  SELECT tab, p, o, CAST(x AS VARCHAR) AS img, CAST(x->>'entity_id' AS BIGINT) AS pk
  FROM (SELECT tab, p, o, unnest(CAST(found AS JSON[])) AS x FROM readings)),
keys AS (SELECT tab, pk FROM changes UNION SELECT tab, pk FROM rows_read),
latest AS (
  SELECT k.tab, k.pk, low_file, low_pos, p, o FROM keys k JOIN readings r ON r.tab = k.tab AND k.pk BETWEEN a AND b
  QUALIFY row_number() OVER (PARTITION BY k.tab, k.pk ORDER BY low_file DESC, low_pos DESC, p DESC, o DESC) = 1),
decided AS (
  SELECT tab, pk, op IS NOT NULL AND (low_file IS NULL OR (file, pos) > (low_file, low_pos)) AS by_change, op,
         c.img AS changed, r.img AS found, file, pos, low_file, low_pos
  FROM keys LEFT JOIN latest USING (tab, pk) LEFT JOIN changes c USING (tab, pk) LEFT JOIN rows_read r USING (tab, pk, p, o))
SELECT tab AS source_table, pk AS entity_id, CASE WHEN by_change THEN changed ELSE found END AS "row",
       CASE WHEN by_change THEN file ELSE low_file END AS source_file,
       CASE WHEN by_change THEN pos ELSE low_pos END AS source_pos
FROM decided WHERE CASE WHEN by_change THEN op <> 'd' ELSE found IS NOT NULL END"""
