"""Which products a change of option labels reaches, and how their documents change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators import catalog as cat


def products_with_options(catalog: dict[str, DataFrame], options: DataFrame) -> DataFrame:
    """Distinct ``product_id``s with a multiselect value that lists one of the ``option_id``s."""
    values = cat.default_store_values(catalog["product_values"], catalog["attributes"])
    listed = cat.expand_multiselect(values, catalog["attributes"]).select(
        F.col("entity_id").alias("product_id"), F.col("token").try_cast("bigint").alias("option_id"))
    wanted = options.select(F.col("option_id").cast("bigint").alias("option_id")).distinct()
    return listed.join(wanted, "option_id", "left_semi").select("product_id").distinct()


def changed_labels(catalog: dict[str, DataFrame], new_options: DataFrame) -> DataFrame:
    """``option_id``s whose label in product documents differs under the new options."""
    metadata = cat.metadata_lookups(catalog)["metadata"]
    key = ["option_id", "attribute_id"]
    old = cat.multiselect_option_labels(catalog["attribute_options"], metadata)
    new = cat.multiselect_option_labels(new_options, metadata).withColumnRenamed("label", "new_label")
    return old.join(new, key, "full").where(~F.col("label").eqNullSafe(F.col("new_label"))).select("option_id").distinct()


def _entries(document: str) -> Column:
    return F.coalesce(F.from_json(document, "product_attributes map<string,string>")["product_attributes"],
                      F.create_map().cast("map<string,string>"))


def relabelled_products(catalog: dict[str, DataFrame], new_options: DataFrame) -> DataFrame:
    """(product_id, product_properties, changed) of the products whose document the new options change.

    Only products that list an option with another label are assembled. ``changed`` names the
    attributes whose entry differs, appeared or vanished.
    """
    reached = products_with_options(catalog, changed_labels(catalog, new_options))
    old = (cat.assemble_product_view(catalog, products=reached)
           .select("product_id", F.col("product_properties").alias("old_properties")))
    new = (cat.assemble_product_view({**catalog, "attribute_options": new_options}, products=reached)
           .select("product_id", "product_properties"))
    before, after = F.col("before"), F.col("after")
    codes = F.array_sort(F.array_distinct(F.concat(F.map_keys(before), F.map_keys(after))))
    differs = lambda code: ~F.try_element_at(before, code).eqNullSafe(F.try_element_at(after, code))
    return (old.join(new, "product_id").where(F.col("old_properties") != F.col("product_properties"))
            .withColumn("before", _entries("old_properties")).withColumn("after", _entries("product_properties"))
            .select("product_id", "product_properties", F.filter(codes, differs).alias("changed")))
