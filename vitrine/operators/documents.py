"""Stored product documents and collection checks: typed reads, write rules, key checks.

Documents are JSON text; they are parsed once into a variant and fields are read by path
with ``try_variant_get``, so a malformed or oddly typed document yields nulls, not errors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.vectors import INDEX_DIM, vector_status


class Rule(NamedTuple):
    """A write rule of a collection: what a field must satisfy, and the message if it doesn't.

    ``check`` is ``required`` (not null), ``type`` (a value of the Spark type ``argument``),
    ``items`` (an array whose elements are all of that type) or ``object`` (text of a JSON object).
    All but ``required`` accept null. Rules are plain rows, so they can be kept in a file or table.
    """

    field: str
    check: str
    message: str
    argument: str | None = None


# The rules of the product collection, in checking order.
COLLECTION_RULES = [
    Rule("product_id", "required", "missing product_id"),
    Rule("product_sku", "required", "missing product_sku"),
    Rule("product_name", "required", "missing product_name"),
    Rule("product_properties", "required", "missing product_properties"),
    Rule("product_created_at", "required", "missing product_created_at"),
    Rule("product_properties", "object", "properties not an object"),
    Rule("product_embeddings", "items", "bad embedding element", "double"),
]


def document_variant(text: Column) -> Column:
    return F.try_parse_json(text)


def top_level(doc: Column) -> Column:
    """The document's top-level object as a map; null when it is not a JSON object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def parse_product_documents(vectors: DataFrame) -> DataFrame:
    """Typed fields of each stored document (all null when it is not a JSON object)."""
    doc = document_variant(F.col("product_properties"))
    name_value = F.try_variant_get(doc, "$.product_attributes.name.value", "variant")
    return (vectors.select("product_id", doc.alias("doc"))
            .select("product_id",
                    F.try_variant_get("doc", "$.product_sku", "string").alias("doc_sku"),
                    F.try_variant_get("doc", "$.product_type", "string").alias("product_type"),
                    F.try_variant_get("doc", "$.product_attribute_set", "string").alias("attribute_set"),
                    F.try_variant_get("doc", "$.product_categories", "array<string>").alias("categories"),
                    F.try_variant_get("doc", "$.product_ratings", "double").alias("ratings"),
                    F.try_variant_get("doc", "$.product_ratings_pct", "double").alias("ratings_pct"),
                    F.array_sort(F.map_keys(F.try_variant_get("doc", "$.product_attributes",
                                                              "map<string,variant>"))).alias("attribute_codes"),
                    F.when(F.schema_of_variant(F.try_variant_get(
                        F.col("doc"), "$.product_attributes.name.value", "variant")) == "STRING",
                        F.try_variant_get("doc", "$.product_attributes.name.value", "string"))
                    .alias("doc_name")))


def sku_document_mismatch(vectors: DataFrame) -> DataFrame:
    """Products whose document names another SKU than the row (byte-exact, null-safe)."""
    doc = document_variant(F.col("product_properties"))
    return (vectors.select("product_id", "product_sku", top_level(doc).alias("top"), doc.alias("doc"))
            .where(F.map_contains_key("top", "product_sku"))
            .select("product_id", "product_sku",
                    F.try_variant_get("doc", "$.product_sku", "string").alias("doc_sku"))
            .where(~F.col("doc_sku").eqNullSafe(F.col("product_sku"))))


def vector_validity_counts(vectors: DataFrame, dim: int = INDEX_DIM) -> DataFrame:
    """Rows and deleted rows per vector status."""
    return (vectors.groupBy(vector_status(F.col("product_embeddings"), dim).alias("status"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("product_deleted_at").alias("deleted")))


def breaks_rule(value: Column, rule: Rule) -> Column:
    """Whether a field's value breaks a rule (false or null if it doesn't)."""
    if rule.check == "required":
        return value.isNull()
    if rule.check == "type":
        return value.isNotNull() & value.cast("string").try_cast(rule.argument).isNull()
    if rule.check == "items":
        return F.exists(value, lambda x: x.try_cast(rule.argument).isNull())
    if rule.check == "object":
        return value.isNotNull() & top_level(document_variant(value)).isNull()
    raise ValueError(f"unknown check {rule.check!r} of field {rule.field!r}")


def validate_documents(documents: DataFrame, rules: list[Rule] = COLLECTION_RULES) -> DataFrame:
    """Every row with the messages of the rules it breaks, in their order (empty when valid).

    A field that the table lacks counts as null in every row.
    """
    broken = []
    for rule in rules:
        if rule.field in documents.columns:
            broken.append(F.when(breaks_rule(F.col(f"`{rule.field}`"), rule), F.lit(rule.message)))
        elif rule.check == "required":
            broken.append(F.lit(rule.message))
    violations = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return documents.withColumn("violations", violations).withColumn("valid", F.size("violations") == 0)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or repeated, with how many rows hold them."""
    return (df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("key").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(table_name).alias("table_name"), F.col("key").cast("bigint").alias("key"),
                    "occurrences"))


def normalized_sku(sku: Column) -> Column:
    """SKU with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(sku, r"^(?U)\s+|(?U)\s+$", ""))


def sku_conflicts(entities: DataFrame) -> DataFrame:
    """SKUs shared by several products, exactly or after trimming and case folding.

    Counts are pre-aggregated per (normalized SKU, SKU) so only conflicting SKUs build
    id lists.
    """
    keyed = (entities.where(F.col("sku").isNotNull())
             .select("entity_id", "sku", normalized_sku(F.col("sku")).alias("norm_sku")))
    exact = (keyed.groupBy("norm_sku", "sku").agg(F.count_distinct("entity_id").alias("n"))
             .groupBy("norm_sku").agg(F.max("n").alias("max_exact"), F.sum("n").alias("total")))
    candidates = exact.where(F.col("total") > 1)
    return (keyed.join(candidates, "norm_sku", "left_semi")
            .groupBy("norm_sku")
            .agg(F.array_sort(F.collect_set("entity_id")).alias("product_ids"))
            .where(F.size("product_ids") > 1)
            .join(exact.select("norm_sku", (F.col("max_exact") > 1).alias("exact_duplicate")), "norm_sku"))


def lookup_by_sku(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per distinct request: the lowest product id with exactly that SKU, and how many match.

    Only products that a request asks for are grouped; with few requests the table isn't shuffled.
    """
    asked = requests.select(F.col("arg").alias("product_sku")).distinct()
    by_sku = (vectors.select("product_sku", "product_id").join(asked, "product_sku", "left_semi").groupBy("product_sku")
              .agg(F.min("product_id").alias("product_id"), F.count(F.lit(1)).alias("matches")))
    return (requests.join(by_sku, requests["arg"] == by_sku["product_sku"], "left")
            .select("request_id", "arg", "product_id",
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def recommend_requests(search_requests: DataFrame) -> DataFrame:
    """Distinct logged recommendation requests (copies of a request id count once)."""
    return (search_requests.where(F.col("route") == "recommend")
            .dropDuplicates(["request_id"]).select("request_id", "arg"))


def search_requests_distinct(search_requests: DataFrame) -> DataFrame:
    """Distinct logged search requests."""
    return (search_requests.where(F.col("route") == "search")
            .dropDuplicates(["request_id"]).select("request_id", "arg"))
