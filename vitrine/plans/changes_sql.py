"""Reference SQL (DuckDB dialect) for the change-log jobs, written independently of the operators."""

PARSED = """
raw AS (SELECT topic, "partition", "offset", key, value, ingested_at,
               CASE WHEN json_valid(value) THEN value END AS valid
        FROM change_log WHERE value IS NOT NULL),
parsed AS (
  SELECT *, CASE WHEN json_type(CAST(valid AS JSON)) = 'OBJECT' THEN CAST(valid AS JSON) END AS j
  FROM raw),
fields AS (
  SELECT topic, "partition", "offset", key, value, ingested_at, j,
         CASE WHEN json_type(j->'op') = 'VARCHAR' THEN j->>'op' END AS op,
         j->'source'->>'table' AS source_table,
         j->'source'->>'file' AS source_file,
         TRY_CAST(j->'source'->>'pos' AS BIGINT) AS source_pos,
         coalesce(TRY_CAST(j->'source'->>'row' AS INTEGER), 0) AS source_row,
         TRY_CAST(j->>'ts_ms' AS BIGINT) AS ts_ms,
         TRY_CAST(j->'source'->>'ts_ms' AS BIGINT) AS source_ts_ms,
         CASE WHEN coalesce(json_type(j->'before'), 'NULL') <> 'NULL'
              THEN CAST(j->'before' AS VARCHAR) END AS before_row,
         CASE WHEN coalesce(json_type(j->'after'), 'NULL') <> 'NULL'
              THEN CAST(j->'after' AS VARCHAR) END AS after_row
  FROM parsed),
verdict AS (
  SELECT *, CASE
      WHEN j IS NULL THEN 'not json'
      WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'no op'
      WHEN source_file IS NULL OR source_pos IS NULL THEN 'no position'
      WHEN op = 'd' AND before_row IS NULL THEN 'no row image'
      WHEN op <> 'd' AND after_row IS NULL THEN 'no row image' END AS reason
  FROM fields),
good AS (SELECT * FROM verdict WHERE reason IS NULL)"""


def _latest(table: str, pk: str) -> str:
    return f"""
ev_{table} AS (
  SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN json_extract_string(before_row, '$.{pk}')
                          ELSE json_extract_string(after_row, '$.{pk}') END AS BIGINT) AS pk
  FROM good WHERE topic LIKE '%.{table}'),
win_{table} AS (
  SELECT * FROM ev_{table} WHERE pk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pk ORDER BY source_file DESC, source_pos DESC,
                                           source_row DESC, "partition" DESC, "offset" DESC) = 1),
live_{table} AS (SELECT * FROM win_{table} WHERE op <> 'd')"""


PARSE_CHANGE_EVENTS = "WITH " + PARSED + """
SELECT topic, "partition", "offset", op, source_table, source_file, source_pos, source_row,
       ts_ms, source_ts_ms, before_row, after_row
FROM fields WHERE j IS NOT NULL AND op IS NOT NULL AND source_file IS NOT NULL
  AND source_pos IS NOT NULL"""

FILTER_CHANGE_TABLES = """
SELECT * FROM change_log
WHERE regexp_extract(topic, '[^.]*$') IN (
  'catalog_product_entity', 'catalog_product_entity_varchar', 'catalog_product_entity_text',
  'catalog_product_entity_int', 'catalog_product_entity_decimal', 'catalog_product_entity_datetime',
  'catalog_category_product', 'rating_option_vote', 'eav_attribute_option_value',
  'catalog_products_mview')"""

ROUTE_CHANGE_TOPICS = """
SELECT topic, replace(topic, '.', '_') AS target, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, count(DISTINCT key) AS distinct_keys
FROM change_log GROUP BY topic"""

DROP_TOMBSTONES = "SELECT * FROM change_log WHERE value IS NOT NULL"

QUARANTINE_CHANGES = ("WITH " + PARSED +
                      '\nSELECT topic, "partition", "offset", reason IS NULL AS good, reason FROM verdict')

APPLY_CHANGES = "WITH " + PARSED + "," + _latest("catalog_product_entity", "entity_id") + """
SELECT pk AS entity_id,
       TRY_CAST(json_extract_string(after_row, '$.attribute_set_id') AS INTEGER) AS attribute_set_id,
       json_extract_string(after_row, '$.type_id') AS type_id,
       json_extract_string(after_row, '$.sku') AS sku,
       CAST(rtrim(json_extract_string(after_row, '$.created_at'), 'Z') AS TIMESTAMP) AS created_at,
       CAST(rtrim(json_extract_string(after_row, '$.updated_at'), 'Z') AS TIMESTAMP) AS updated_at
FROM live_catalog_product_entity"""

DECIMAL_VALUE_REPLICA = "WITH " + PARSED + "," + _latest("catalog_product_entity_decimal", "value_id") + """,
enc AS (
  SELECT pk, after_row, hex(from_base64(json_extract_string(after_row, '$.value'))) AS h,
         json_extract_string(after_row, '$.value') AS b64
  FROM live_catalog_product_entity_decimal),
bytes AS (
  SELECT *, [CAST(('0x' || substr(h, 2 * i + 1, 2)) AS INTEGER) FOR i IN range(length(h) // 2)] AS bs
  FROM enc),
unscaled AS (
  SELECT *, CASE WHEN b64 IS NULL THEN NULL
                 WHEN len(bs) = 0 THEN CAST(0 AS HUGEINT)
                 WHEN bs[1] >= 128
                   THEN -list_reduce(bs, lambda acc, b: acc * 256 + (255 - b), CAST(0 AS HUGEINT)) - 1
                 ELSE list_reduce(bs, lambda acc, b: acc * 256 + b, CAST(0 AS HUGEINT)) END AS u
  FROM bytes)
SELECT pk AS value_id,
       TRY_CAST(json_extract_string(after_row, '$.attribute_id') AS INTEGER) AS attribute_id,
       TRY_CAST(json_extract_string(after_row, '$.store_id') AS INTEGER) AS store_id,
       TRY_CAST(json_extract_string(after_row, '$.entity_id') AS BIGINT) AS entity_id,
       CAST(CAST(u AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) AS value
FROM unscaled"""

VIEW_REPLICA_FROM_CHANGES = "WITH " + PARSED + "," + _latest("catalog_products_mview", "product_id") + """
SELECT pk AS product_id,
       json_extract_string(after_row, '$.product_sku') AS product_sku,
       json_extract_string(after_row, '$.product_name') AS product_name,
       json_extract_string(after_row, '$.product_properties') AS product_properties,
       epoch_ms(TRY_CAST(json_extract_string(after_row, '$.product_created_at') AS BIGINT))
         AS product_created_at,
       epoch_ms(TRY_CAST(json_extract_string(after_row, '$.product_updated_at') AS BIGINT))
         AS product_updated_at,
       epoch_ms(TRY_CAST(json_extract_string(after_row, '$.product_deleted_at') AS BIGINT))
         AS product_deleted_at
FROM live_catalog_products_mview"""

RATINGS_FROM_CHANGES = "WITH " + PARSED + "," + _latest("rating_option_vote", "vote_id") + """,
votes AS (
  SELECT TRY_CAST(json_extract_string(after_row, '$.entity_pk_value') AS BIGINT) AS product_id,
         TRY_CAST(json_extract_string(after_row, '$.value') AS INTEGER) AS value,
         TRY_CAST(json_extract_string(after_row, '$.percent') AS INTEGER) AS percent
  FROM live_rating_option_vote),
sums AS (SELECT product_id, count(*) AS votes, CAST(sum(value) AS BIGINT) AS sv,
                CAST(sum(percent) AS BIGINT) AS sp FROM votes GROUP BY product_id)
SELECT product_id, votes,
  CAST(CAST((2 * 10000 * sv + votes) // (2 * votes) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4))
    AS product_ratings,
  CAST(CAST((2 * 10000 * sp + votes) // (2 * votes) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4))
    AS product_ratings_pct
FROM sums"""

TOUCHED_PRODUCTS = "WITH " + PARSED + """,
cols AS (SELECT * FROM (VALUES
  ('catalog_product_entity', 'entity_id'), ('catalog_product_entity_varchar', 'entity_id'),
  ('catalog_product_entity_text', 'entity_id'), ('catalog_product_entity_int', 'entity_id'),
  ('catalog_product_entity_decimal', 'entity_id'), ('catalog_product_entity_datetime', 'entity_id'),
  ('catalog_category_product', 'product_id'), ('rating_option_vote', 'entity_pk_value')) t(tbl, col)),
ev AS (SELECT g.*, c.col FROM good g JOIN cols c ON regexp_extract(g.topic, '[^.]*$') = c.tbl
       WHERE g.source_ts_ms >= 1748736000000),
ids AS (
  SELECT TRY_CAST(json_extract_string(after_row, '$.' || col) AS BIGINT) AS product_id,
         source_file, source_pos, source_row, source_ts_ms FROM ev
  UNION ALL
  SELECT TRY_CAST(json_extract_string(before_row, '$.' || col) AS BIGINT) AS product_id,
         source_file, source_pos, source_row, source_ts_ms FROM ev)
SELECT product_id,
       count(DISTINCT source_file || '|' || source_pos || '|' || source_row) AS changes,
       epoch_ms(max(source_ts_ms)) AS last_change
FROM ids WHERE product_id IS NOT NULL GROUP BY product_id"""

LATE_CHANGES = "WITH " + PARSED + """,
msgs AS (SELECT DISTINCT topic, "partition", "offset", key, op, source_file, source_pos, source_row
         FROM good WHERE key IS NOT NULL),
runs AS (
  SELECT *, max({'f': source_file, 'p': source_pos, 'r': source_row}) OVER (
              PARTITION BY topic, "partition", key ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM msgs)
SELECT topic, "partition", "offset", key, op, source_file, source_pos FROM runs
WHERE prior > {'f': source_file, 'p': source_pos, 'r': source_row}"""

CHANGE_COUNTS_BY_WINDOW = "WITH " + PARSED + """,
events AS (
  SELECT source_file, source_pos, source_row, any_value(source_table) AS source_table,
         any_value(op) AS op, any_value(source_ts_ms) AS source_ts_ms
  FROM fields
  WHERE j IS NOT NULL AND op IS NOT NULL AND source_file IS NOT NULL AND source_pos IS NOT NULL
    AND source_ts_ms IS NOT NULL
  GROUP BY source_file, source_pos, source_row)
SELECT source_table, op, epoch_ms(CAST(floor(source_ts_ms / 300000) * 300000 AS BIGINT)) AS window_start,
       count(*) AS changes
FROM events GROUP BY ALL"""

REPLICATE_CHANGE_LOG = "WITH " + PARSED + """,
keys AS (SELECT * FROM (VALUES
  ('catalog_product_entity', 'entity_id'), ('catalog_product_entity_varchar', 'value_id'),
  ('catalog_product_entity_text', 'value_id'), ('catalog_product_entity_int', 'value_id'),
  ('catalog_product_entity_decimal', 'value_id'), ('catalog_product_entity_datetime', 'value_id'),
  ('catalog_category_product', 'entity_id'), ('rating_option_vote', 'vote_id'),
  ('eav_attribute_option_value', 'value_id'), ('catalog_products_mview', 'product_id')) t(tbl, col)),
ev AS (
  SELECT replace(g.topic, '.', '_') AS target, g.*,
         TRY_CAST(json_extract_string(CASE WHEN g.op = 'd' THEN g.before_row ELSE g.after_row END,
                                      '$.' || k.col) AS BIGINT) AS pk
  FROM good g JOIN keys k ON regexp_extract(g.topic, '[^.]*$') = k.tbl),
win AS (
  SELECT * FROM ev WHERE pk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target, pk ORDER BY source_file DESC, source_pos DESC,
                                           source_row DESC, "partition" DESC, "offset" DESC) = 1)
SELECT target, pk, after_row AS row, source_file, source_pos, source_row FROM win WHERE op <> 'd'"""

DEAD_LETTER_SUMMARY = "WITH " + PARSED + """
SELECT topic, reason, count(*) AS messages, count(DISTINCT key) AS distinct_keys,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM verdict WHERE reason IS NOT NULL GROUP BY topic, reason"""
