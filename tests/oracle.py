"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int, as_json: bool):
    if as_json and isinstance(value, str):
        try:
            return _norm(json.loads(value), places, False)
        except ValueError:
            return value
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v, places, as_json)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places, as_json) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places, as_json) for v in value)
    return value


def normalize_rows(rows, columns, json_cols=(), places=9):
    out = []
    for row in rows:
        out.append(tuple(_norm(v, places, c in json_cols) for c, v in zip(columns, row)))
    return sorted(out, key=repr)


def compare(df, sql: str, root: str, json_cols=(), places: int = 9, map_json_cols=()):
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    columns = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(root)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], (rel.columns, columns)
    duck_rows = rel.fetchall()
    for c in map_json_cols:
        i = columns.index(c)
        spark_rows = [r[:i] + ({k: json.loads(v) for k, v in (r[i] or {}).items()},) + r[i + 1:]
                      for r in spark_rows]
        duck_rows = [r[:i] + ({k: json.loads(v) for k, v in (r[i] or {}).items()},) + r[i + 1:]
                     for r in duck_rows]
    a = normalize_rows(spark_rows, columns, json_cols, places)
    b = normalize_rows(duck_rows, columns, json_cols, places)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows;\n spark only: {only_a}\n"
                             f" sql only: {only_b}")
    return len(a)
