"""Reading tables with declared schemas and writing immutable table versions.

A table is a folder of versions ``<root>/<name>/v=<n>``; a version is readable once its
``_SUCCESS`` marker exists. Writers never overwrite the version they read, so a failed
write leaves the previous version intact, and readers always pick the newest complete one.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir
from vitrine.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: str | None = None, options: dict | None = None) -> DataFrame:
    """Scan ``<root>/<name>.<fmt>`` with its declared schema (no inference)."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{name}.{fmt}")


def read_table_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel range scans of its integer ``key``.

    Needs the database's JDBC driver on the classpath (none is bundled here).
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def read_catalog(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All catalog tables the product view is assembled from, keyed by name."""
    from vitrine.sources.schemas import CATALOG_TABLES
    return {name: read_table(spark, root, name) for name in CATALOG_TABLES}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """An empty DataFrame of the given schema, so a first run has a typed target."""
    return spark.createDataFrame([], schema)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    fs, jpath = _fs(spark, table_path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS"))
            out.append((int(name[2:]), done))
    return sorted(out)


def latest_version(spark: SparkSession, table_path: str) -> int | None:
    """Newest complete version number of a table folder, or None."""
    done = [v for v, ok in _versions(spark, table_path) if ok]
    return done[-1] if done else None


def read_version_before(spark: SparkSession, table_path: str, version: int,
                        schema: str | None = None, fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version numbered below ``version`` (the state a retried batch starts from)."""
    done = [v for v, ok in _versions(spark, table_path) if ok and v < version]
    if not done:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table_path.rstrip('/')}/v={done[-1]}")


def read_latest(spark: SparkSession, table_path: str, schema: str | None = None,
                fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version, or None when the table has none (first run)."""
    version = latest_version(spark, table_path)
    if version is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table_path.rstrip('/')}/v={version}")


def read_versions(spark: SparkSession, table_path: str, schema: str, before: int | None = None,
                  whole_every: int | None = None) -> DataFrame | None:
    """The rows of all complete versions together (numbered below ``before``), for tables that grow by version.

    With ``whole_every``, versions numbered by a multiple of it repeat all earlier rows that still
    count, and reading begins at the last of them.
    """
    done = [v for v, ok in _versions(spark, table_path) if ok and (before is None or v < before)]
    first = max((v for v in done if whole_every and v % whole_every == 0), default=0)
    paths = [f"{table_path.rstrip('/')}/v={v}" for v in done if v >= first]
    if not paths:
        return None
    return spark.read.schema(schema).option("basePath", table_path).parquet(*paths).drop("v")


def _claim_version(spark: SparkSession, table_path: str) -> int:
    """Take the next free version number by creating a marker file, which only one writer can do."""
    existing = _versions(spark, table_path)
    version = existing[-1][0] + 1 if existing else 0
    while True:
        fs, marker = _fs(spark, f"{table_path.rstrip('/')}/v={version}/_claimed")
        if fs.createNewFile(marker):
            return version
        version += 1


def write_version(df: DataFrame, table_path: str, version: int | None = None,
                  fmt: str = "parquet", partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder and return its path.

    With ``version`` given (e.g. a streaming batch id) a retry rewrites the same folder,
    which makes the write idempotent; otherwise the next free number is taken, and two
    writers never take the same one.
    """
    spark = df.sparkSession
    mode = "overwrite"
    if version is None:
        version, mode = _claim_version(spark, table_path), "append"
    path = f"{table_path.rstrip('/')}/v={version}"
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


# Tables that ``materialize`` made since the innermost ``temporary_tables`` block began.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove the tables that ``materialize`` makes inside the block when it ends.

    For jobs that run again and again and write their results as table versions.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            fs, jpath = _fs(spark, path)
            fs.delete(jpath, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` and survives the loss of executors, and later
    reads get Parquet's column pruning and filter pushdown, which a row checkpoint lacks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row: the table name, its row count and whether it is empty."""
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count",
                    (F.col("row_count") == 0).alias("is_empty")))
