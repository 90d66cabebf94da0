"""Comparison of the replicas built from the change stream with the catalog tables.

Both sides are brought to one layout. Ranges of keys are compared by check sums first, so that only
rows of ranges that differ are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators import changes as ch
from vitrine.operators.history import image_key, row_images
from vitrine.sources.tables import materialize

# Compared columns per captured table, in byte order, by their names there.
VALUE_COLUMNS = ["attribute_id", "entity_id", "store_id", "value"]
COMPARED = {
    "catalog_product_entity": ["attribute_set_id", "created_at", "sku", "type_id", "updated_at"],
    "catalog_category_product": ["category_id", "position", "product_id"],
    "rating_option_vote": ["entity_pk_value", "option_id", "percent", "rating_id", "value"],
    "catalog_product_entity_varchar": VALUE_COLUMNS,
    "catalog_product_entity_text": VALUE_COLUMNS,
    "catalog_product_entity_int": VALUE_COLUMNS,
    "catalog_product_entity_decimal": VALUE_COLUMNS,
    "catalog_product_entity_datetime": VALUE_COLUMNS,
}
TEXT_COLUMNS = {"sku", "type_id"}
# The column of the value table that holds each backend's values.
VALUE_SOURCES = {"varchar": "value_text", "text": "value_text", "int": "value_int", "decimal": "value_decimal",
                 "datetime": "value_datetime"}
RANGE_KEYS = 1024


def _seconds(time: Column) -> Column:
    return F.date_format(time, "yyyy-MM-dd HH:mm:ss")


def _replica_cell(table: str, column: str) -> Column:
    """A column of a row image in the form in which both sides are compared."""
    text = F.col("fields")[column]
    if column == "value" and table.endswith("_decimal"):
        return ch.decode_decimal(text).cast("string")
    if column == "value" and table.endswith("_datetime"):
        return _seconds(ch.epoch_millis_utc(text.try_cast("bigint")))
    if column in ("created_at", "updated_at"):
        return _seconds(ch.iso_utc(text))
    if column in TEXT_COLUMNS or column == "value" and table.endswith(("_varchar", "_text")):
        return text
    return text.try_cast("bigint").cast("string")


def replica_cells(raw: DataFrame) -> DataFrame:
    """Live rows of all compared replicas: (``source_table``, ``pk``, ``cells``)."""
    table = F.col("source_table")
    events = row_images(ch.filter_change_tables(raw, list(COMPARED))).withColumn("pk", image_key(table, F.col("image")))
    winner = F.max_by(F.struct("op", "image"), F.struct("source_file", "source_pos", "source_row", "partition", "offset"))
    live = (events.where("pk IS NOT NULL").groupBy("source_table", "pk").agg(winner.alias("w")).where("w.op != 'd'")
            .select("source_table", "pk", F.from_json("w.image", "map<string, string>").alias("fields")))
    cells = F.lit(None).cast("array<string>")
    for name, columns in COMPARED.items():
        cells = F.when(table == name, F.array(*[_replica_cell(name, c) for c in columns])).otherwise(cells)
    return live.select("source_table", "pk", cells.alias("cells"))


def catalog_cells(catalog: dict[str, DataFrame]) -> DataFrame:
    """The rows of the catalog tables in the same layout."""
    def rows(df: DataFrame, table: str, key: str, renamed: dict[str, str] | None = None) -> DataFrame:
        def cell(column: str) -> Column:
            source = (renamed or {}).get(column, column)
            kind = df.schema[source].dataType.typeName()
            return _seconds(F.col(source)) if kind.startswith("timestamp") else F.col(source).cast("string")
        return df.select(F.lit(table).alias("source_table"), F.col(key).cast("bigint").alias("pk"),
                         F.array(*[cell(c) for c in COMPARED[table]]).alias("cells"))

    out = (rows(catalog["product_entities"], "catalog_product_entity", "entity_id")
           .unionByName(rows(catalog["category_links"], "catalog_category_product", "entity_id"))
           .unionByName(rows(catalog["rating_votes"], "rating_option_vote", "vote_id")))
    for backend, source in VALUE_SOURCES.items():
        values = catalog["product_values"].where(F.col("backend_type") == backend)
        out = out.unionByName(rows(values, f"catalog_product_entity_{backend}", "value_id", {"value": source}))
    return out


def _range_sums(cells: DataFrame) -> DataFrame:
    """Rows and check sums of every range of keys; equal rows give equal sums in any order."""
    checks = [F.sum(F.xxhash64("pk", "cells", F.lit(seed)).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (0, 1)]
    return cells.groupBy("source_table", F.floor(F.col("pk") / RANGE_KEYS).alias("range")).agg(
        F.count(F.lit(1)).alias("rows"), *checks)


def unequal_ranges(replicas: DataFrame, catalog: DataFrame) -> DataFrame:
    """(``source_table``, ``range``) of the key ranges in which the two sides differ at all."""
    sums = ["rows", "sum0", "sum1"]
    both = _range_sums(replicas).join(_range_sums(catalog).withColumnsRenamed({c: f"_{c}" for c in sums}),
                                      ["source_table", "range"], "full_outer")
    equal = F.lit(True)
    for c in sums:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return both.where(~equal).select("source_table", "range")


def reconcile(replicas: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows that are ``missing`` from the replicas, ``extra`` in them, or ``different``.

    ``differing`` lists the columns in which a row differs, nulls being equal to each other.
    """
    replicas = materialize(replicas)
    ranges = materialize(unequal_ranges(replicas, catalog))

    def suspects(side: DataFrame) -> DataFrame:
        keyed = side.withColumn("range", F.floor(F.col("pk") / RANGE_KEYS))
        return keyed.join(ranges, ["source_table", "range"], "left_semi").drop("range")

    pairs = (suspects(replicas).withColumnRenamed("cells", "replica")
             .join(suspects(catalog), ["source_table", "pk"], "full_outer"))
    names = F.create_map(*[x for table, columns in COMPARED.items()
                           for x in (F.lit(table), F.array(*map(F.lit, columns)))])
    unequal = F.transform(F.arrays_zip(names[F.col("source_table")].alias("name"), F.col("replica"), F.col("cells")),
                          lambda x: F.when(~x.replica.eqNullSafe(x.cells), x["name"]))
    status = (F.when(F.col("replica").isNull(), "missing").when(F.col("cells").isNull(), "extra").otherwise("different"))
    differing = F.when(status == "different", F.array_compact(unequal)).otherwise(F.array().cast("array<string>"))
    return (pairs.select("source_table", "pk", status.alias("status"), differing.alias("differing"))
            .where((F.col("status") != "different") | (F.size("differing") > 0)))
