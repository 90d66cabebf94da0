"""Catalog jobs: metadata lookups, the EAV value stages and the assembled product view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import catalog as cat
from vitrine.sources.tables import materialize, read_catalog, read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def resolve_entity_types(spark: SparkSession, root: str) -> DataFrame:
    """The one type id used for each entity type code."""
    (sets,) = _t(spark, root, "attribute_sets")
    return cat.entity_types(sets)


def product_attribute_sets(spark: SparkSession, root: str) -> DataFrame:
    """Attribute sets of the product entity type."""
    (sets,) = _t(spark, root, "attribute_sets")
    return cat.product_attribute_sets(sets)


def attribute_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Descriptors of the attributes that product documents can carry."""
    return cat.attribute_metadata(*_t(spark, root, "attribute_sets", "set_attributes", "attributes"))


def default_store_values(spark: SparkSession, root: str) -> DataFrame:
    """Default-store attribute values as text, one row per stored value."""
    values, attrs = _t(spark, root, "product_values", "attributes")
    return cat.default_store_values(values, attrs)


def expand_multiselect(spark: SparkSession, root: str) -> DataFrame:
    """Multiselect lists split into option tokens with positions."""
    values, attrs = _t(spark, root, "product_values", "attributes")
    return cat.expand_multiselect(cat.default_store_values(values, attrs), attrs)


def _metadata(spark, root):
    return cat.attribute_metadata(*_t(spark, root, "attribute_sets", "set_attributes", "attributes"))


def multiselect_option_labels(spark: SparkSession, root: str) -> DataFrame:
    """Default-store labels of product multiselect options."""
    (options,) = _t(spark, root, "attribute_options")
    return cat.multiselect_option_labels(options, _metadata(spark, root))


def decode_multiselect_values(spark: SparkSession, root: str) -> DataFrame:
    """Multiselect values with option ids replaced by labels."""
    values, attrs, options = _t(spark, root, "product_values", "attributes", "attribute_options")
    labels = cat.multiselect_option_labels(options, _metadata(spark, root))
    return cat.decode_multiselect_values(cat.default_store_values(values, attrs), attrs, labels)


def _attribute_values(spark, root):
    values, attrs, options = _t(spark, root, "product_values", "attributes", "attribute_options")
    metadata = _metadata(spark, root)
    labels = cat.multiselect_option_labels(options, metadata)
    return cat.product_attribute_values(cat.default_store_values(values, attrs), metadata, labels), metadata


def product_attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """Final value array per product and attribute."""
    return _attribute_values(spark, root)[0]


def attribute_map(spark: SparkSession, root: str) -> DataFrame:
    """Per product, attribute code to JSON descriptor."""
    pav, metadata = _attribute_values(spark, root)
    return cat.attribute_map(pav, metadata)


def product_category_names(spark: SparkSession, root: str) -> DataFrame:
    """Per product, its category names in category order."""
    return cat.product_category_names(*_t(spark, root, "category_links", "category_names",
                                          "attributes", "attribute_sets"))


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per product, vote count and rating means."""
    (votes,) = _t(spark, root, "rating_votes")
    return cat.product_ratings(votes)


def product_view(spark: SparkSession, root: str, with_flat: bool = False) -> DataFrame:
    """The assembled view, computed once per run into the checkpoint folder.

    With ``with_flat`` it also carries each document's flattened text.
    """
    return materialize(cat.assemble_product_view(read_catalog(spark, root), with_flat=with_flat))


def assemble_product_view(spark: SparkSession, root: str) -> DataFrame:
    """One JSON product document per catalog product, as the materialized view holds it."""
    return product_view(spark, root)
