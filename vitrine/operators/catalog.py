"""Assembling the entity-attribute-value catalog into product documents.

Everything here is a join or a grouping keyed by product: attributes and attribute sets are few,
so they are broadcast (option labels and category names grow with the shop, so Spark decides by
their size), and the growing tables (values, links,
votes) are aggregated to one row per product before the final star join, which keeps the
view free of fan-out. Product documents are typed structs until the last step, where
``to_json`` writes them with keys in the catalog database's order: by length, then bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import SEPARATOR, clean_text

PRODUCT_TYPE_CODE = "catalog_product"
CATEGORY_TYPE_CODE = "catalog_category"
DEFAULT_STORE = 0

# Descriptor keys of one attribute in a product document, in stored (length, then byte) order.
DESCRIPTOR_KEYS = ["value", "apply_to", "is_visible", "backend_type", "default_value",
                   "is_filterable", "is_searchable", "attribute_note", "additional_data",
                   "attribute_input", "attribute_label"]


def _text_forms() -> dict[str, Column]:
    """Text form of each typed value column, by backend type.

    Times are printed from their plain text, since formatting would shift them into the session's
    zone.
    """
    parts = F.split(F.col("value_datetime").cast("string"), r"\.")
    return {
        "varchar": F.col("value_text"),
        "text": F.col("value_text"),
        "int": F.col("value_int").cast("string"),
        "decimal": F.col("value_decimal").cast("string"),
        "datetime": F.concat(F.get(parts, F.lit(0)), F.lit("."),
                             F.rpad(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), 6, "0")),
    }


def entity_types(attribute_sets: DataFrame) -> DataFrame:
    """One id per entity type code: the lowest id seen with that code."""
    return (attribute_sets.where(F.col("entity_type_code").isNotNull())
            .groupBy("entity_type_code")
            .agg(F.min("entity_type_id").alias("entity_type_id")))


def entity_type(attribute_sets: DataFrame, code: str) -> DataFrame:
    """The one-row (entity_type_id) lookup for a type code, for use in broadcast joins."""
    return entity_types(attribute_sets).where(F.col("entity_type_code") == code).select("entity_type_id")


def product_attribute_sets(attribute_sets: DataFrame) -> DataFrame:
    """Attribute sets of the product entity type, names as stored."""
    return (attribute_sets.join(F.broadcast(entity_type(attribute_sets, PRODUCT_TYPE_CODE)),
                                "entity_type_id", "left_semi")
            .select("attribute_set_id", "attribute_set_name").distinct())


def attribute_metadata(attribute_sets: DataFrame, set_attributes: DataFrame,
                       attributes: DataFrame) -> DataFrame:
    """Product attributes that are in a product set and have catalog settings, as descriptors."""
    in_product_set = (set_attributes
                      .join(F.broadcast(product_attribute_sets(attribute_sets)), "attribute_set_id",
                            "left_semi")
                      .select("attribute_id").distinct())
    return (attributes.where(F.col("is_visible").isNotNull())
            .join(F.broadcast(in_product_set), "attribute_id", "left_semi")
            .select("attribute_id", "attribute_code", "backend_type",
                    F.col("frontend_input").alias("attribute_input"),
                    F.col("frontend_label").alias("attribute_label"),
                    "is_visible", "is_searchable", "is_filterable", "apply_to", "additional_data",
                    F.col("note").alias("attribute_note"), "default_value"))


# Typed value column of each backend in the combined value table.
VALUE_COLUMNS = {"varchar": ("value_text", "string"), "text": ("value_text", "string"),
                 "int": ("value_int", "int"), "decimal": ("value_decimal", "decimal(20,6)"),
                 "datetime": ("value_datetime", "timestamp_ntz")}


def combine_value_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union separate typed value tables into one combined value table.

    ``tables`` maps a backend type (varchar, text, int, decimal, datetime) to a DataFrame with
    value_id, entity_id, attribute_id, store_id and a typed ``value``; the result has the
    backend in ``backend_type`` and the value in that backend's column, the others null.
    """
    parts = []
    for backend, df in tables.items():
        target, _ = VALUE_COLUMNS[backend]
        typed = [F.col("value").cast(kind).alias(column) if column == target
                 else F.lit(None).cast(kind).alias(column)
                 for column, kind in dict(VALUE_COLUMNS.values()).items()]
        parts.append(df.select("value_id", "entity_id", "attribute_id", "store_id",
                               F.lit(backend).alias("backend_type"), *typed))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined


def default_store_values(product_values: DataFrame, attributes: DataFrame,
                         store_id: int = DEFAULT_STORE) -> DataFrame:
    """The typed value rows of one store as one long table of text values.

    A row is kept when its backend matches its attribute's backend and the value column of
    that backend is set; numbers and times get a fixed text form.
    """
    backends = F.broadcast(attributes.select("attribute_id",
                                             F.col("backend_type").alias("attr_backend")))
    text = F.lit(None).cast("string")
    for backend, form in _text_forms().items():
        text = F.when(F.col("backend_type") == backend, form).otherwise(text)
    return (product_values.where(F.col("store_id") == store_id)
            .join(backends, "attribute_id")
            .where(F.col("backend_type") == F.col("attr_backend"))
            .select("value_id", "entity_id", "attribute_id", "backend_type", text.alias("value"))
            .where(F.col("value").isNotNull()))


def _multiselect_attributes(attributes: DataFrame) -> DataFrame:
    return F.broadcast(attributes.where((F.col("backend_type") == "text")
                                        & (F.col("frontend_input") == "multiselect"))
                       .select("attribute_id"))


def option_tokens(value: Column) -> Column:
    """A comma list as tokens: one trailing comma is dropped, empty tokens are kept."""
    trimmed = F.when(value.endswith(","),
                     F.substring(value, F.lit(1), F.char_length(value) - 1)).otherwise(value)
    return F.split(trimmed, ",", -1)


def expand_multiselect(values: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per option token of each non-empty multiselect list, with its 1-based position."""
    return (values.where((F.col("backend_type") == "text") & (F.col("value") != ""))
            .join(_multiselect_attributes(attributes), "attribute_id", "left_semi")
            .select("value_id", "entity_id", "attribute_id",
                    F.posexplode(option_tokens(F.col("value"))).alias("pos", "token"))
            .select("value_id", "entity_id", "attribute_id",
                    (F.col("pos") + 1).cast("int").alias("pos"), "token"))


def multiselect_option_labels(attribute_options: DataFrame, metadata: DataFrame,
                              store_id: int = DEFAULT_STORE) -> DataFrame:
    """Store label of each option of a product multiselect attribute (lowest label on ties)."""
    multiselect = metadata.where((F.col("backend_type") == "text")
                                 & (F.col("attribute_input") == "multiselect")).select("attribute_id")
    return (attribute_options.where(F.col("store_id") == store_id)
            .join(F.broadcast(multiselect), "attribute_id", "left_semi")
            .groupBy("option_id", "attribute_id").agg(F.min("label").alias("label")))


def option_label_maps(labels: DataFrame) -> DataFrame:
    """One row per attribute with a map from option id to label."""
    return (labels.groupBy("attribute_id")
            .agg(F.map_from_entries(F.collect_list(
                F.struct(F.col("option_id").cast("bigint"), F.col("label")))).alias("option_map")))


def decoded_labels(value: Column, option_map: Column) -> Column:
    """Option ids of a comma list replaced by labels; non-numeric or unknown ids give null."""
    def decode(token: Column) -> Column:
        return F.when(token.rlike(r"^[0-9]+\z"),
                      F.try_element_at(option_map, token.try_cast("bigint")))
    return F.when(value == "", F.array(F.lit(""))).otherwise(
        F.transform(option_tokens(value), decode))


def decode_multiselect_values(values: DataFrame, attributes: DataFrame,
                              labels: DataFrame) -> DataFrame:
    """Each multiselect value as an ordered array of option labels.

    The label maps are joined per attribute and the list is decoded in place, so the value
    rows are never exploded and regrouped (no shuffle of the value table).
    """
    return (values.where(F.col("backend_type") == "text")
            .join(_multiselect_attributes(attributes), "attribute_id", "left_semi")
            .join(option_label_maps(labels), "attribute_id", "left")
            .select("value_id", "entity_id", "attribute_id",
                    decoded_labels(F.col("value"), F.col("option_map")).alias("labels")))


def product_attribute_values(values: DataFrame, metadata: DataFrame, labels: DataFrame) -> DataFrame:
    """Each product's final value array per described attribute; the highest value_id wins."""
    meta = F.broadcast(metadata.select("attribute_id", "attribute_code",
                                       (F.col("backend_type").eqNullSafe("text")
                                        & F.col("attribute_input").eqNullSafe("multiselect"))
                                       .alias("is_multiselect")))
    arr = F.when(F.col("is_multiselect"),
                 decoded_labels(F.col("value"), F.col("option_map"))).otherwise(F.array("value"))
    keep = ~((F.size("arr") == 1) & F.get("arr", 0).isNull())
    return (values.join(meta, "attribute_id")
            .join(option_label_maps(labels), "attribute_id", "left")
            .withColumn("arr", arr).where(keep)
            .groupBy("entity_id", "attribute_id")
            .agg(F.max_by(F.struct(F.col("attribute_code"), F.col("arr")), F.col("value_id"))
                 .alias("w"))
            .select("entity_id", "attribute_id", F.col("w.attribute_code").alias("attribute_code"),
                    F.col("w.arr").alias("value")))


def _value_variant(value: Column) -> Column:
    """The document form of a value array: the array when longer than one, else its element."""
    single = F.to_json(F.array(F.get(value, 0)))
    single = F.substring(single, F.lit(2), F.length(single) - 2)
    return F.try_parse_json(F.when(F.size(value) > 1, F.to_json(value)).otherwise(single))


def _sort_by_length_then_bytes(entries: Column) -> Column:
    def cmp(left: Column, right: Column) -> Column:
        ll, rl = F.length(left["key"]), F.length(right["key"])
        return (F.when(ll < rl, -1).when(ll > rl, 1)
                .when(left["key"] < right["key"], -1).when(left["key"] > right["key"], 1)
                .otherwise(0))
    return F.array_sort(entries, cmp)


def attribute_descriptors(attribute_values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per product, a map from attribute code to its eleven-key descriptor struct, and its name.

    Of several attributes with one code, the one with the smallest id is described; a product
    without any described attribute has a null map. ``name_value`` is the first element of the
    ``name`` value with the smallest attribute id.
    """
    chosen = metadata.groupBy("attribute_code").agg(F.min("attribute_id").alias("attribute_id"))
    meta = metadata.join(chosen.select("attribute_id"), "attribute_id").drop("attribute_code")
    meta = F.broadcast(meta.withColumn("described", F.lit(True)))
    fields = [_value_variant(F.col("value")).alias("value")] + [F.col(k) for k in DESCRIPTOR_KEYS[1:]]
    entry = F.struct(F.col("attribute_code").alias("key"), F.struct(*fields).alias("value"))
    entries = F.collect_list(F.when(F.col("described"), entry))
    is_name = F.col("attribute_code") == "name"
    return (attribute_values.join(meta, "attribute_id", "left")
            .groupBy("entity_id")
            .agg(entries.alias("entries"),
                 F.min_by(F.get("value", F.lit(0)), F.when(is_name, F.col("attribute_id"))).alias("name_value"))
            .select("entity_id", "name_value",
                    F.when(F.size("entries") > 0, F.map_from_entries(_sort_by_length_then_bytes(F.col("entries"))))
                    .alias("attributes")))


def attribute_map(attribute_values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per product, attribute code -> descriptor as JSON text (nulls written as JSON null)."""
    return (attribute_descriptors(attribute_values, metadata).where(F.col("attributes").isNotNull())
            .select("entity_id", F.transform_values(
                "attributes", lambda k, v: F.to_json(v, {"ignoreNullFields": "false"}))
                .alias("attributes")))


def category_name_attribute(attributes: DataFrame, attribute_sets: DataFrame) -> DataFrame:
    """The one-row (attribute_id) of the category ``name`` attribute."""
    return (attributes.where(F.col("attribute_code") == "name")
            .join(F.broadcast(entity_type(attribute_sets, CATEGORY_TYPE_CODE)), "entity_type_id",
                  "left_semi")
            .select("attribute_id"))


def product_category_names(category_links: DataFrame, category_names: DataFrame,
                           attributes: DataFrame, attribute_sets: DataFrame,
                           store_id: int = DEFAULT_STORE) -> DataFrame:
    """Each product's category names, ordered by category id then link id; duplicates kept."""
    names = (category_names.where(F.col("store_id") == store_id)
             .join(F.broadcast(category_name_attribute(attributes, attribute_sets)), "attribute_id",
                   "left_semi")
             .select(F.col("entity_id").alias("category_id"), "value_id", F.col("value").alias("name")))
    entry = F.struct(F.col("category_id"), F.col("entity_id"), F.col("value_id"), F.col("name"))
    return (category_links.join(names, "category_id")
            .groupBy("product_id")
            .agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["name"])
                 .alias("categories")))


def _mean_4(total: Column, n: Column) -> Column:
    return F.round(total.cast("decimal(20,0)") / n.cast("decimal(20,0)"), 4).cast("decimal(14,4)")


def product_ratings(rating_votes: DataFrame) -> DataFrame:
    """Per product: vote count and rating means over all votes, null votes in the divisor."""
    return (rating_votes.groupBy(F.col("entity_pk_value").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("votes"), F.sum("value").alias("sv"),
                 F.sum("percent").alias("sp"))
            .select("product_id", "votes",
                    _mean_4(F.col("sv"), F.col("votes")).alias("product_ratings"),
                    _mean_4(F.col("sp"), F.col("votes")).alias("product_ratings_pct")))


def restrict_to_products(catalog: dict[str, DataFrame], products: DataFrame) -> dict[str, DataFrame]:
    """The catalog with its growing tables cut down to the given ``product_id``s."""
    ids = products.select(F.col("product_id").alias("_pid")).distinct()
    keyed = {"product_entities": "entity_id", "product_values": "entity_id",
             "category_links": "product_id", "rating_votes": "entity_pk_value"}
    out = dict(catalog)
    for name, column in keyed.items():
        out[name] = catalog[name].join(ids, F.col(column) == F.col("_pid"), "left_semi")
    return out


def _decimal_text(value: Column) -> Column:
    """A four-place decimal as Python prints the float: trailing zeros cut, one digit kept."""
    trimmed = F.regexp_replace(value.cast("string"), "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def _pair(path: Column, text: Column) -> Column:
    cleaned = clean_text(text)
    return F.when(text.isNotNull() & (cleaned != ""), F.concat(path, F.lit('="'), cleaned, F.lit('"')))


def _joined_strings(items: Column) -> Column:
    return F.array_join(F.filter(items, lambda x: x.isNotNull() & (x != "")), SEPARATOR)


def document_flat_text(document: Column) -> Column:
    """Flattened ``path="value"`` text of an assembled document struct, built in the JVM.

    Walks the document as its JSON text would be walked (keys in reverse order, depth
    first), with the same cleaning and value printing as the flattener for stored
    documents, so both give identical text for assembled documents.
    """
    def descriptor_pairs(entry: Column) -> Column:
        base = F.concat(F.lit("product_attributes."), entry["key"], F.lit("."))
        d = entry["value"]
        as_array = F.try_variant_get(d["value"], "$", "array<string>")
        value_text = F.when(as_array.isNotNull(), _joined_strings(as_array)).otherwise(
            F.try_variant_get(d["value"], "$", "string"))
        fields = [(k, d[k].cast("string")) for k in reversed(DESCRIPTOR_KEYS[1:])]
        pairs = [_pair(F.concat(base, F.lit(k)), text) for k, text in fields]
        return F.array(*pairs, _pair(F.concat(base, F.lit("value")), value_text))
    attributes = F.flatten(F.transform(F.reverse(F.map_entries(document["product_attributes"])),
                                       descriptor_pairs))
    head = F.array(
        _pair(F.lit("product_attribute_set"), document["product_attribute_set"]),
        _pair(F.lit("product_ratings_pct"), _decimal_text(document["product_ratings_pct"])),
        _pair(F.lit("product_categories"),
              F.when(document["product_categories"].isNotNull(),
                     _joined_strings(document["product_categories"]))))
    tail = F.array(
        _pair(F.lit("product_ratings"), _decimal_text(document["product_ratings"])),
        _pair(F.lit("product_type"), document["product_type"]),
        _pair(F.lit("product_sku"), document["product_sku"]))
    everything = F.concat(head, F.coalesce(attributes, F.array().cast("array<string>")), tail)
    return F.array_join(F.array_compact(everything), SEPARATOR)


def metadata_lookups(catalog: dict[str, DataFrame], store_id: int = DEFAULT_STORE) -> dict[str, DataFrame]:
    """Lookups derived from the fixed-size metadata tables: product sets, descriptors, labels.

    Derived once per assembly and shared by every branch of its plan, so identical
    subplans (and their exchanges) appear once and Spark reuses them.
    """
    lookups = {
        "product_sets": product_attribute_sets(catalog["attribute_sets"]),
        "metadata": attribute_metadata(catalog["attribute_sets"], catalog["set_attributes"],
                                       catalog["attributes"]),
    }
    lookups["labels"] = multiselect_option_labels(catalog["attribute_options"], lookups["metadata"], store_id)
    return lookups


def assemble_product_view(catalog: dict[str, DataFrame], store_id: int = DEFAULT_STORE,
                          products: DataFrame | None = None, with_flat: bool = False,
                          lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """One product document per product whose attribute set belongs to the product type.

    Star join on product_id: the entity row, inner-joined to its (broadcast) set, then
    left-joined to three aggregates that are already at product grain. The metadata lookups
    are derived once (``metadata_lookups``) and shared by every branch. With ``products``
    only those products are assembled, and the growing tables are cut down first.
    With ``with_flat`` the flattened document text (``product_flat_props``) is added,
    computed from the typed document.
    """
    if products is not None:
        catalog = restrict_to_products(catalog, products)
    sets, attrs = catalog["attribute_sets"], catalog["attributes"]
    lookups = lookups or metadata_lookups(catalog, store_id)
    product_sets, metadata, labels = lookups["product_sets"], lookups["metadata"], lookups["labels"]
    values = default_store_values(catalog["product_values"], attrs, store_id)
    # One shuffle by product serves both groupings of the values and the join to the products.
    pav = product_attribute_values(values.repartition("entity_id"), metadata, labels)
    described = attribute_descriptors(pav, metadata)
    categories = product_category_names(catalog["category_links"], catalog["category_names"],
                                        attrs, sets, store_id).withColumnRenamed("product_id", "entity_id")
    ratings = (product_ratings(catalog["rating_votes"]).drop("votes")
               .withColumnRenamed("product_id", "entity_id"))
    zero = F.lit(0).cast("decimal(14,4)")
    document = F.struct(
        F.col("sku").alias("product_sku"),
        F.col("type_id").alias("product_type"),
        F.coalesce("product_ratings", zero).alias("product_ratings"),
        F.col("attributes").alias("product_attributes"),
        F.col("categories").alias("product_categories"),
        F.coalesce("product_ratings_pct", zero).alias("product_ratings_pct"),
        F.col("attribute_set_name").alias("product_attribute_set"),
    )
    view = (catalog["product_entities"]
            .join(F.broadcast(product_sets), "attribute_set_id")
            .join(described, "entity_id", "left")
            .join(categories, "entity_id", "left")
            .join(ratings, "entity_id", "left")
            .withColumn("_doc", document))
    columns = [F.col("entity_id").alias("product_id"),
               F.col("sku").alias("product_sku"),
               F.substring("name_value", 1, 64).alias("product_name"),
               F.to_json(F.col("_doc"), {"ignoreNullFields": "false"}).alias("product_properties"),
               F.col("created_at").alias("product_created_at"),
               F.col("updated_at").alias("product_updated_at"),
               F.lit(None).cast("timestamp_ntz").alias("product_deleted_at")]
    if with_flat:
        columns.append(document_flat_text(F.col("_doc")).alias("product_flat_props"))
    return view.select(*columns)
