"""Text jobs: cleaning stored values and pages, flattening documents, embedding tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import text as tx
from vitrine.sources.tables import read_table


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Stored text values cleaned the way embedding text is cleaned."""
    values = read_table(spark, root, "product_values")
    return (values.where(F.col("backend_type").isin("text", "varchar") & F.col("value_text").isNotNull())
            .select("value_id", tx.clean_text(F.col("value_text")).alias("cleaned")))


def clean_page_html(spark: SparkSession, root: str) -> DataFrame:
    """Raw web pages through the same cleaning."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", tx.clean_text(F.col("html")).alias("cleaned"))


def flatten_properties(spark: SparkSession, root: str) -> DataFrame:
    """Each stored document as path="value" pairs."""
    vectors = read_table(spark, root, "product_vectors")
    return vectors.select("product_id", tx.flatten_properties(F.col("product_properties")).alias("flat"))


def property_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each stored document's embedding tokens."""
    flat = flatten_properties(spark, root)
    return (flat.select("product_id", tx.property_tokens(F.col("flat")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("int")))
