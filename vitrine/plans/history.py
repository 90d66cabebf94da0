"""Jobs on the past of the captured tables and on how well the replicas match the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import history as hs
from vitrine.operators import reconcile as rc
from vitrine.sources.tables import materialize, read_catalog, read_table


def row_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every captured catalog row with its time of validity."""
    return hs.row_history(read_table(spark, root, "change_log"))


def requested_documents_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The product document behind each recommendation request, as it stood at that moment."""
    requests = (read_table(spark, root, "search_requests").where(F.col("route") == "recommend")
                .select("request_id", "requested_at", "arg").distinct())
    views = read_table(spark, root, "change_log").where(F.col("topic").endswith(".catalog_products_mview"))
    return hs.documents_as_of(materialize(hs.row_history(views)), requests)


def row_layout_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields that appeared, vanished or changed type while two tables were first loaded."""
    return hs.row_layout_changes(read_table(spark, root, "load_changes"))


def reconcile_replicas(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that the change stream's replicas lack, have too many or have differently."""
    return rc.reconcile(rc.replica_cells(read_table(spark, root, "change_log")), rc.catalog_cells(read_catalog(spark, root)))
