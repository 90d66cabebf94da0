"""Reference SQL (DuckDB dialect) for the catalog jobs, written independently of the operators.

Each constant states what its job returns over the raw tables registered as views under
their own names; the tests run both and compare.
"""

PRODUCT_TYPE = """
product_type AS (SELECT min(entity_type_id) AS id FROM attribute_sets
                 WHERE entity_type_code = 'catalog_product'),
product_sets AS (SELECT DISTINCT attribute_set_id, attribute_set_name FROM attribute_sets
                 WHERE entity_type_id = (SELECT id FROM product_type))"""

METADATA = PRODUCT_TYPE + """,
metadata AS (
  SELECT attribute_id, attribute_code, backend_type, frontend_input AS attribute_input,
         frontend_label AS attribute_label, is_visible, is_searchable, is_filterable, apply_to,
         additional_data, note AS attribute_note, default_value
  FROM attributes
  WHERE is_visible IS NOT NULL
    AND attribute_id IN (SELECT attribute_id FROM set_attributes
                         WHERE attribute_set_id IN (SELECT attribute_set_id FROM product_sets)))"""

DSV = """
dsv AS (
  SELECT * FROM (
    SELECT v.value_id, v.entity_id, v.attribute_id, v.backend_type,
           CASE v.backend_type
             WHEN 'varchar' THEN v.value_text WHEN 'text' THEN v.value_text
             WHEN 'int' THEN CAST(v.value_int AS VARCHAR)
             WHEN 'decimal' THEN CAST(v.value_decimal AS VARCHAR)
             WHEN 'datetime' THEN strftime(v.value_datetime, '%Y-%m-%d %H:%M:%S.%f') END AS value
    FROM product_values v JOIN attributes a
      ON a.attribute_id = v.attribute_id AND a.backend_type = v.backend_type
    WHERE v.store_id = 0) x
  WHERE value IS NOT NULL)"""

MULTISELECT = DSV + """,
ms AS (SELECT d.* FROM dsv d JOIN attributes a USING (attribute_id)
       WHERE d.backend_type = 'text' AND a.backend_type = 'text'
         AND a.frontend_input = 'multiselect'),
ms_tokens AS (
  SELECT value_id, entity_id, attribute_id,
         unnest(generate_series(1, len(l))) AS pos, unnest(l) AS token
  FROM (SELECT *, string_split(CASE WHEN suffix(value, ',') THEN left(value, length(value) - 1)
                                    ELSE value END, ',') AS l
        FROM ms WHERE value <> ''))"""

LABELS = """
labels AS (
  SELECT option_id, attribute_id, min(label) AS label FROM attribute_options
  WHERE store_id = 0 AND attribute_id IN (SELECT attribute_id FROM metadata
                                          WHERE backend_type = 'text'
                                            AND attribute_input = 'multiselect')
  GROUP BY option_id, attribute_id)"""

DECODED = METADATA + "," + MULTISELECT + "," + LABELS + """,
decoded AS (
  SELECT ms.value_id, ms.entity_id, ms.attribute_id,
         CASE WHEN ms.value = '' THEN [''] ELSE
           (SELECT list(lb.label ORDER BY t.pos) FROM ms_tokens t
            LEFT JOIN labels lb ON lb.attribute_id = t.attribute_id
                 AND regexp_full_match(t.token, '[0-9]+')
                 AND lb.option_id = TRY_CAST(t.token AS BIGINT)
            WHERE t.value_id = ms.value_id) END AS labels
  FROM ms)"""

PAV = DECODED + """,
pav_all AS (
  SELECT d.entity_id, d.attribute_id, m.attribute_code, d.value_id,
         CASE WHEN m.backend_type = 'text' AND m.attribute_input = 'multiselect'
              THEN dec.labels ELSE [d.value] END AS value
  FROM dsv d JOIN metadata m USING (attribute_id)
  LEFT JOIN decoded dec USING (value_id)),
pav AS (
  SELECT entity_id, attribute_id, arg_max(attribute_code, value_id) AS attribute_code,
         arg_max(value, value_id) AS value
  FROM pav_all WHERE NOT (len(value) = 1 AND value[1] IS NULL)
  GROUP BY entity_id, attribute_id)"""

DESCRIBED = PAV + """,
described AS (
  SELECT p.entity_id, p.attribute_code,
         json_object('value', CASE WHEN len(p.value) > 1 THEN to_json(p.value)
                                   ELSE to_json(p.value[1]) END,
                     'apply_to', m.apply_to, 'is_visible', m.is_visible,
                     'backend_type', m.backend_type, 'default_value', m.default_value,
                     'is_filterable', m.is_filterable, 'is_searchable', m.is_searchable,
                     'attribute_note', m.attribute_note, 'additional_data', m.additional_data,
                     'attribute_input', m.attribute_input, 'attribute_label', m.attribute_label)
           AS descriptor
  FROM pav p JOIN metadata m USING (attribute_id))"""

CATEGORIES = """
category_type AS (SELECT min(entity_type_id) AS id FROM attribute_sets
                  WHERE entity_type_code = 'catalog_category'),
category_names_by_product AS (
  SELECT l.product_id, list(n.value ORDER BY l.category_id, l.entity_id, n.value_id) AS categories
  FROM category_links l JOIN category_names n ON n.entity_id = l.category_id
  WHERE n.store_id = 0 AND n.attribute_id IN (
    SELECT attribute_id FROM attributes
    WHERE attribute_code = 'name' AND entity_type_id = (SELECT id FROM category_type))
  GROUP BY l.product_id)"""

RATINGS = """
ratings AS (
  SELECT entity_pk_value AS product_id, count(*) AS votes,
         CAST(sum(value) AS BIGINT) AS sv, CAST(sum(percent) AS BIGINT) AS sp
  FROM rating_votes GROUP BY entity_pk_value),
rounded AS (
  SELECT product_id, votes,
    CAST(CAST((2 * 10000 * sv + votes) // (2 * votes) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4))
      AS product_ratings,
    CAST(CAST((2 * 10000 * sp + votes) // (2 * votes) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(14,4))
      AS product_ratings_pct
  FROM ratings)"""

RESOLVE_ENTITY_TYPES = """
SELECT entity_type_code, min(entity_type_id) AS entity_type_id
FROM attribute_sets WHERE entity_type_code IS NOT NULL GROUP BY entity_type_code"""

PRODUCT_ATTRIBUTE_SETS = "WITH " + PRODUCT_TYPE + "\nSELECT * FROM product_sets"

ATTRIBUTE_METADATA = "WITH " + METADATA + "\nSELECT * FROM metadata"

DEFAULT_STORE_VALUES = "WITH " + DSV + "\nSELECT * FROM dsv"

EXPAND_MULTISELECT = ("WITH " + MULTISELECT +
                      "\nSELECT value_id, entity_id, attribute_id, CAST(pos AS INTEGER) AS pos, token"
                      " FROM ms_tokens")

MULTISELECT_OPTION_LABELS = "WITH " + METADATA + "," + LABELS + "\nSELECT * FROM labels"

DECODE_MULTISELECT_VALUES = "WITH " + DECODED + "\nSELECT * FROM decoded"

PRODUCT_ATTRIBUTE_VALUES = "WITH " + PAV + "\nSELECT * FROM pav"

ATTRIBUTE_MAP = ("WITH " + DESCRIBED + """
SELECT entity_id, map_from_entries(list(struct_pack(k := attribute_code, v := CAST(descriptor AS VARCHAR))))
         AS attributes
FROM described GROUP BY entity_id""")

PRODUCT_CATEGORY_NAMES = "WITH " + CATEGORIES + "\nSELECT * FROM category_names_by_product"

PRODUCT_RATINGS = "WITH " + RATINGS + "\nSELECT * FROM rounded"

ASSEMBLE_PRODUCT_VIEW = ("WITH " + DESCRIBED + "," + CATEGORIES + "," + RATINGS + """,
attr_objects AS (
  SELECT entity_id, json_group_object(attribute_code, descriptor) AS attrs FROM described
  GROUP BY entity_id),
names AS (SELECT entity_id, value[1] AS name FROM pav WHERE attribute_code = 'name')
SELECT e.entity_id AS product_id, e.sku AS product_sku, substring(n.name, 1, 64) AS product_name,
       CAST(json_object(
         'product_sku', e.sku, 'product_type', e.type_id,
         'product_ratings', coalesce(r.product_ratings, CAST(0 AS DECIMAL(14,4))),
         'product_attributes', a.attrs,
         'product_categories', to_json(c.categories),
         'product_ratings_pct', coalesce(r.product_ratings_pct, CAST(0 AS DECIMAL(14,4))),
         'product_attribute_set', s.attribute_set_name) AS VARCHAR) AS product_properties,
       e.created_at AS product_created_at, e.updated_at AS product_updated_at,
       CAST(NULL AS TIMESTAMP) AS product_deleted_at
FROM product_entities e
JOIN product_sets s USING (attribute_set_id)
LEFT JOIN names n USING (entity_id)
LEFT JOIN attr_objects a USING (entity_id)
LEFT JOIN category_names_by_product c ON c.product_id = e.entity_id
LEFT JOIN rounded r ON r.product_id = e.entity_id""")
