"""Run-store parsing, window choice and the ledger rules, with made-up run records."""

import datetime as dt

from seriesfeed.operators import runlog
from seriesfeed.plans.state_jobs import run_log_ledger

LOG_SCHEMA = ("run_key string, from_text string, to_text string, rows_text string, counts_text string, "
              "simulation string, runtime_text string, delta_text string")


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_parse_flags_bad_records(spark):
    log = _log(spark, [
        ("run-0000001", "2024-01-01 10:59:00", "2024-01-02 10:59:30", "10", "4", "False", "12.5", "86430.0"),
        ("run-0000002", "2024-01-02 10:59:30", "2024-01-03 10:59:30.250000", "x", "4", "False", "1", None),
        ("run-x", "2024-01-02 10:59:30", "2024-01-03", "1", "1", "Maybe", "1e3", None),
    ])
    rows = {r["run_key"]: r for r in runlog.parse_run_log(log).collect()}
    assert rows["run-0000001"]["parse_ok"] and rows["run-0000001"]["window_seconds"] == 86430.0
    assert rows["run-0000002"]["n_points"] is None and not rows["run-0000002"]["parse_ok"]
    assert rows["run-0000002"]["window_seconds"] == 86400.25
    assert rows["run-x"]["run_id"] is None and rows["run-x"]["runtime_seconds"] == 1000.0


def test_next_window_resumes_and_ignores_dry_runs(spark):
    log = _log(spark, [
        ("run-0000001", "2024-01-09 10:59:07", "2024-01-10 10:59:07", "1", "1", "False", "1", None),
        ("run-0000002", "2024-01-10 10:59:07", "2024-01-08 09:59:07", "0", "0", "True", "1", None),
    ])
    now = dt.datetime(2024, 1, 15, 11, 5, 7)
    row = runlog.next_window(run_log_ledger(log), now).collect()[0]
    assert (row["run_id"], row["from_ts"], row["to_ts"]) == (3, dt.datetime(2024, 1, 10, 11), dt.datetime(2024, 1, 11, 11))


def test_empty_ledger_looks_back(spark):
    empty = run_log_ledger(_log(spark, []))
    row = runlog.next_window(empty, dt.datetime(2024, 1, 19, 11, 5, 7)).collect()[0]
    assert (row["run_id"], row["from_ts"], row["to_ts"]) == (1, dt.datetime(2024, 1, 10, 11), dt.datetime(2024, 1, 15, 11))


def test_another_lag_changes_neither_start_nor_number(spark):
    log = _log(spark, [("run-0000001", "2024-01-09 11:00:00", "2024-01-15 11:00:00", "1", "1", "False", "1", None)])
    now = dt.datetime(2024, 1, 19, 11, 5, 7)
    assert runlog.next_window(run_log_ledger(log), now, lag_hours=145).count() == 0
    row = runlog.next_window(run_log_ledger(log), now, lag_hours=48).collect()[0]
    assert (row["run_id"], row["from_ts"], row["to_ts"]) == (2, dt.datetime(2024, 1, 15, 11), dt.datetime(2024, 1, 17, 11))


def test_inverted_window_gives_no_row(spark):
    log = _log(spark, [("run-0000001", "2024-01-14 11:00:00", "2024-01-15 10:30:00", "1", "1", "False", "1", None)])
    assert runlog.next_window(run_log_ledger(log), dt.datetime(2024, 1, 19, 11, 5, 7)).count() == 0
