"""Declared schemas (DDL text) of every input table, so no scan infers types."""

_DDL = {
    # Catalog metadata (small, fixed size).
    "attribute_sets": "attribute_set_id int, entity_type_id int, entity_type_code string, "
                      "attribute_set_name string",
    "set_attributes": "attribute_set_id int, attribute_id int",
    "attributes": "attribute_id int, entity_type_id int, attribute_code string, backend_type string, "
                  "default_value string, frontend_input string, frontend_label string, note string, "
                  "is_global int, is_visible int, is_searchable int, is_filterable int, "
                  "apply_to string, additional_data string",
    "attribute_options": "option_id int, attribute_id int, store_id int, label string",
    "category_names": "value_id bigint, entity_id bigint, attribute_id int, store_id int, value string",
    # Catalog facts (grow with the shop).
    "product_entities": "entity_id bigint, attribute_set_id int, type_id string, sku string, "
                        "created_at timestamp_ntz, updated_at timestamp_ntz",
    "product_values": "value_id bigint, entity_id bigint, attribute_id int, store_id int, "
                      "backend_type string, value_text string, value_int int, "
                      "value_decimal decimal(20,6), value_datetime timestamp_ntz",
    "category_links": "entity_id bigint, category_id bigint, product_id bigint, position int",
    "rating_votes": "vote_id bigint, option_id int, entity_pk_value bigint, rating_id int, "
                    "percent int, value int, created_at timestamp_ntz",
    # Raw row-change messages.
    "change_log": "topic string, partition int, offset bigint, key string, value string, "
                  "ingested_at timestamp_ntz",
    "option_changes": "topic string, partition int, offset bigint, key string, value string, "
                      "ingested_at timestamp_ntz",
    "load_changes": "topic string, partition int, offset bigint, key string, value string, "
                    "ingested_at timestamp_ntz",
    # Stored collection and request log.
    "product_vectors": "product_id bigint, product_sku string, product_name string, "
                       "product_properties string, product_created_at timestamp_ntz, "
                       "product_updated_at timestamp_ntz, product_deleted_at timestamp_ntz, "
                       "product_embeddings array<float>, embeddings_updated_at timestamp_ntz",
    "refit_vectors": "product_id bigint, product_sku string, previous_embeddings array<float>, "
                     "product_embeddings array<float>",
    "vector_changes": "change_id bigint, changed_at timestamp_ntz, product_id bigint, product_sku string, "
                      "product_embeddings array<float>",
    "search_requests": "request_id bigint, requested_at timestamp_ntz, route string, arg string",
    # Generic text and vector tables.
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

SCHEMAS: dict[str, str] = dict(_DDL)

# The seven columns of the materialized product view.
VIEW_DDL = ("product_id bigint, product_sku string, product_name string, product_properties string, "
            "product_created_at timestamp_ntz, product_updated_at timestamp_ntz, "
            "product_deleted_at timestamp_ntz")
VIEW_SCHEMA = VIEW_DDL
VIEW_COLUMNS = [part.split()[0] for part in VIEW_DDL.split(", ")]

# The embedded collection: the view plus flat text and vector.
COLLECTION_SCHEMA = (VIEW_DDL + ", product_flat_props string, product_embeddings array<float>, "
                                "embeddings_updated_at timestamp_ntz")
COLLECTION_COLUMNS = [part.split()[0] for part in COLLECTION_SCHEMA.split(", ")]

# Catalog tables the view is assembled from.
CATALOG_TABLES = ["attribute_sets", "set_attributes", "attributes", "attribute_options",
                  "category_names", "product_entities", "product_values", "category_links",
                  "rating_votes"]
