"""Comparing a Spark result with the same question asked of DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, as_json: bool):
    if value is None:
        return None
    if as_json and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, False)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, as_json) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(columns, rows, json_cols=()):
    idx_json = [c in json_cols for c in columns]
    out = [tuple(_norm(v, j) for v, j in zip(row, idx_json)) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df, json_cols=()):
    return rows_of(df.columns, [tuple(r) for r in df.collect()], json_cols)


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.columns, rel.fetchall(), json_cols)


def assert_matches(df, con, sql, json_cols=(), rel_tol=None):
    cols, expected = duck_rows(con, sql, json_cols)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df, json_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if rel_tol is None:
        for g, e in zip(got, expected):
            assert g == e, (g, e)
    else:
        for g, e in zip(got, expected):
            for a, b in zip(g, e):
                if isinstance(a, float) and isinstance(b, float):
                    assert abs(a - b) <= rel_tol * max(abs(b), 1e-9), (g, e)
                else:
                    assert a == b, (g, e)
