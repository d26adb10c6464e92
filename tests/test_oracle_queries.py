"""Every job against the same question asked of DuckDB over the same tables."""

import os

import pytest

from seriesfeed.plans import  fact_jobs
from tests.conftest import data_root
from tests.oracle import assert_matches, duck_connection

JSON_COLS = ("record", "body", "first_record", "last_record", "head")


def _check(spark, folder, fn, sql):
    con = duck_connection(folder)
    tol = 0.05 if fn.__name__.startswith("approx") or fn.__name__.startswith("lag_quantiles") else None
    assert_matches(fn(spark, folder), con, sql, JSON_COLS, rel_tol=tol)


def _odd_folder():
    for folder in (os.path.join(data_root(), "odd"), os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")):
        if os.path.isdir(folder):
            return folder
    pytest.skip("no odd tables next to the scale folders")


def test_merge_keeps_one_latest_row_per_serve_on_odd_tables(spark):
    folder = _odd_folder()
    merged = fact_jobs.merge_serve_changes(spark, folder)
    con = duck_connection(folder)
    cols = ", ".join(fact_jobs.MERGE_COLUMNS)
    candidates = {tuple(r) for r in con.sql(f"""
        SELECT {cols} FROM offer_serves WHERE serve_id IS NOT NULL AND updated_ts < TIMESTAMP '2024-03-08 00:00:00'
        QUALIFY updated_ts = max(updated_ts) OVER (PARTITION BY serve_id)""").fetchall()}
    ids = con.sql("SELECT count(DISTINCT serve_id) FROM offer_serves WHERE serve_id IS NOT NULL "
                  "AND updated_ts < TIMESTAMP '2024-03-08 00:00:00'").fetchall()[0][0]
    rows = [tuple(r) for r in merged.select(*fact_jobs.MERGE_COLUMNS).collect()]
    assert len(rows) == ids == len({r[0] for r in rows})
    assert all(r in candidates for r in rows)
