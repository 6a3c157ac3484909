"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["particle_readings", "sputter_rows", "afm_rows", "coating_rows", "epitaxy_rows", "facet_rows",
          "scribe_rows", "sheet_cells", "source_files", "lot_master", "material_rules", "job_marks",
          "pages", "documents", "conversations"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, name: str = "") -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{name}: {sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows; "
        f"e.g. unexpected {list(extra)[:2]} missing {list(missing)[:2]}")
