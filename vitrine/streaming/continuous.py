"""One streaming job that keeps replicas, the product view and the vectors current.

Every trigger (five minutes by default) merges the new change events into the replica
state, rebuilds the catalog tables the view needs from the live replicas (product rows,
the five value tables, category links and votes; the metadata tables come from the catalog
folder, with captured option labels in place of its own), re-assembles the products that the
trigger's changes touched or whose option labels changed, refreshes
those keys of the stored view and gives stale products new vectors. The token model is fitted
on the first trigger; later triggers add the tokens it lacks and leave its vectors as they are.
All outputs are versioned by batch id, so a retried trigger rewrites its own versions.
Intermediate tables are removed when the trigger ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import catalog as cat
from vitrine.operators import changes as ch
from vitrine.operators import embeddings as em
from vitrine.operators import refresh as rf
from vitrine.operators.relabel import products_with_options
from vitrine.sources.schemas import COLLECTION_COLUMNS, COLLECTION_SCHEMA, VIEW_COLUMNS, VIEW_SCHEMA
from vitrine.sources.tables import (empty_table, materialize, read_table, read_version_before, read_versions,
                                    temporary_tables, write_version)
from vitrine.streaming import replication as rp

VIEW_TABLE = "product_view"
COLLECTION_TABLE = "product_collection"
MODELS = "models/tokens"
VALUE_TABLES = {"catalog_product_entity_varchar": "varchar", "catalog_product_entity_text": "text",
                "catalog_product_entity_int": "int", "catalog_product_entity_decimal": "decimal",
                "catalog_product_entity_datetime": "datetime"}


def _rows(live: DataFrame, table: str, ddl: str) -> DataFrame:
    return live.where(F.col("table_name") == table).select(F.from_json("row", ddl).alias("r")).select("r.*")


def captured_options(state: DataFrame, options: DataFrame) -> DataFrame:
    """The catalog's option labels, with those captured from the stream in their place.

    Captured rows lack the attribute of their option, which comes from ``options``. A label
    whose captured row was deleted is gone.
    """
    rows = (state.where(F.col("table_name") == ch.LABEL_TABLE)
            .select("op", F.from_json("row", "option_id int, store_id int, value string").alias("r"))
            .select("op", "r.*"))
    attribute = options.select("option_id", "attribute_id").distinct()
    live = (rows.where(F.col("op") != "d").join(attribute, "option_id")
            .select("option_id", "attribute_id", "store_id", F.col("value").alias("label")))
    return options.join(rows, ["option_id", "store_id"], "left_anti").select(*live.columns).unionByName(live)


def catalog_from_replicas(state: DataFrame, metadata_root: str) -> dict[str, DataFrame]:
    """Catalog tables rebuilt from the live replica rows plus the metadata tables."""
    spark = state.sparkSession
    live = state.where(F.col("op") != "d")
    entities = _rows(live, "catalog_product_entity",
                     "entity_id bigint, attribute_set_id int, type_id string, sku string, "
                     "created_at string, updated_at string").select(
        "entity_id", "attribute_set_id", "type_id", "sku",
        ch.iso_utc(F.col("created_at")).alias("created_at"), ch.iso_utc(F.col("updated_at")).alias("updated_at"))
    value_ddl = "value_id bigint, attribute_id int, store_id int, entity_id bigint, value string"
    decoders = {"varchar": lambda c: c, "text": lambda c: c, "int": lambda c: c.try_cast("int"),
                "decimal": ch.decode_decimal,
                "datetime": lambda c: ch.epoch_millis_utc(c.try_cast("bigint"))}
    values = cat.combine_value_tables({
        backend: _rows(live, table, value_ddl).withColumn("value", decoders[backend](F.col("value")))
        for table, backend in VALUE_TABLES.items()})
    links = _rows(live, "catalog_category_product",
                  "entity_id bigint, category_id bigint, product_id bigint, position int")
    votes = _rows(live, "rating_option_vote",
                  "vote_id bigint, option_id int, entity_pk_value bigint, rating_id int, percent int, value int")
    catalog = {name: read_table(spark, metadata_root, name)
               for name in ["attribute_sets", "set_attributes", "attributes", "attribute_options",
                            "category_names"]}
    catalog["attribute_options"] = captured_options(state, catalog["attribute_options"])
    catalog.update(product_entities=entities, product_values=values, category_links=links,
                   rating_votes=votes)
    return catalog


def refresh_batch(raw: DataFrame, batch_id: int, metadata_root: str, out: str,
                  now: dt.datetime | None = None) -> None:
    """One trigger: replicate, re-assemble what changed, refresh the view and stale vectors.

    The first trigger assembles every product. Later triggers re-assemble only the products
    this batch's changes touched (entity, value, link and vote rows are all keyed by product)
    and those that list an option whose label changed, update or soft-delete just those keys,
    and carry every other row of the view and the collection forward unchanged.
    """
    with temporary_tables(raw.sparkSession):
        _refresh(raw, batch_id, metadata_root, out, now)


def _refresh(raw: DataFrame, batch_id: int, metadata_root: str, out: str, now: dt.datetime | None) -> None:
    from vitrine.plans.embeddings import save_model
    from vitrine.plans.refresh import check_keys
    spark = raw.sparkSession
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    state_path = f"{out}/state"
    rp.apply_batch(raw, batch_id, state_path, f"{out}/dead_letters")
    state = materialize(rp.read_state(spark, state_path, batch_id + 1))
    catalog = catalog_from_replicas(state, metadata_root)
    view_path, collection_path = f"{out}/{VIEW_TABLE}", f"{out}/{COLLECTION_TABLE}"
    current = read_version_before(spark, view_path, batch_id, VIEW_SCHEMA)
    if current is None:
        touched = None
        current = empty_table(spark, VIEW_SCHEMA)
    else:
        touched = ch.touched_products(raw).select("product_id")
        options = materialize(ch.touched_options(raw))
        if not options.isEmpty():
            touched = touched.union(products_with_options(catalog, options)).distinct()
        touched = materialize(touched)
    snapshot = materialize(cat.assemble_product_view(catalog, products=touched))
    check_keys(snapshot)
    if touched is None:
        view = rf.refresh_view(current, snapshot, now)
    else:
        keep = current.join(touched, "product_id", "left_anti")
        view = keep.unionByName(rf.refresh_view(current.join(touched, "product_id", "left_semi"),
                                                snapshot, now))
    write_version(view, view_path, version=batch_id, sort_within=["product_id"])
    view = read_version_before(spark, view_path, batch_id + 1, VIEW_SCHEMA)

    previous = read_version_before(spark, collection_path, batch_id, COLLECTION_SCHEMA)
    previous = previous if previous is not None else empty_table(spark, COLLECTION_SCHEMA)
    changed = view if touched is None else view.join(touched, "product_id", "left_semi")
    products = materialize(em.with_tokens(changed.select(*VIEW_COLUMNS)))
    stale = materialize(rf.stale_products(products, previous))
    model = None
    if not stale.isEmpty():
        models = f"{out}/{MODELS}"
        known = read_versions(spark, models, em.MODEL_DDL, batch_id)
        learned = em.fit_embeddings(products) if known is None else em.learn_new_tokens(products, known)
        learned = save_model(learned, models, version=batch_id)
        model = learned if known is None else known.unionByName(learned)
    refreshed = (em.refresh_embeddings(products, previous, stale, model, now) if model is not None else
                 products.drop("tokens").join(
                     previous.select("product_id", "product_embeddings", "embeddings_updated_at"),
                     "product_id", "left"))
    collection = refreshed.select(*COLLECTION_COLUMNS)
    if touched is not None:
        collection = previous.join(touched, "product_id", "left_anti").select(*COLLECTION_COLUMNS) \
            .unionByName(collection)
    write_version(collection, collection_path, version=batch_id, sort_within=["product_id"])


def start_continuous_refresh(stream: DataFrame, metadata_root: str, out: str, checkpoint: str,
                             trigger: dict | None = None, now: dt.datetime | None = None):
    """Start the job; the default trigger runs every five minutes."""
    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, batch_id, metadata_root, out, now)
    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"})).start())
