"""Comparison of a Spark result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["weather_train", "weather_test", "traits_train", "traits_test", "yield_train", "genotype_cluster",
              "stations"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def normalise_rows(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def compare(df, con, sql: str, places: int = 6):
    """Returns (ok, detail) comparing a Spark DataFrame with DuckDB SQL row for row."""
    got = normalise_rows(spark_rows(df), places)
    want = normalise_rows(duck_rows(con, sql, df.columns), places)
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    return False, (f"spark {len(got)} rows, duckdb {len(want)} rows; only spark: {sorted(gs - ws, key=str)[:3]}; "
                   f"only duckdb: {sorted(ws - gs, key=str)[:3]}")
