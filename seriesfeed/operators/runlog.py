"""The run store's text records as a typed ledger, and the audits and window choice built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesfeed.functions.times import (
    ceil_hour, hour_bucket, ntz, parse_run_time, seconds_between,
)

INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
RUN_KEY_PATTERN = r"^run-([0-9]+)$"


def _int_text(c: str) -> F.Column:
    return F.when(F.col(c).rlike(INTEGER_PATTERN), F.col(c).cast("decimal(38,0)")).cast("long")


def _number_text(c: str) -> F.Column:
    return F.when(F.col(c).rlike(NUMBER_PATTERN), F.col(c).cast("double"))


def run_number(key: str = "run_key") -> F.Column:
    """The integer after ``run-`` in a run key; NULL for any other text."""
    return F.when(F.col(key).rlike(RUN_KEY_PATTERN),
                  F.regexp_extract(key, RUN_KEY_PATTERN, 1).cast("decimal(38,0)")).cast("long")


def parse_run_log(log: DataFrame) -> DataFrame:
    """Typed ledger rows from text run records, with ``parse_ok`` (all fields parsed)."""
    typed = log.select(
        run_number().alias("run_id"), "run_key",
        parse_run_time("from_text").alias("from_ts"), parse_run_time("to_text").alias("to_ts"),
        _int_text("rows_text").alias("n_points"), _int_text("counts_text").alias("total_value"),
        (F.col("simulation") == "True").alias("dry_run"),
        _number_text("runtime_text").alias("runtime_seconds"),
        F.col("simulation").isin("True", "False").alias("_sim_ok"),
    )
    typed = typed.withColumn("window_seconds", seconds_between("from_ts", "to_ts"))
    parsed = [F.col(c).isNotNull() for c in ("run_id", "from_ts", "to_ts", "n_points", "total_value",
                                             "runtime_seconds")]
    ok = F.col("_sim_ok")
    for p in parsed:
        ok = ok & p
    return typed.withColumn("parse_ok", F.coalesce(ok, F.lit(False))).select(
        "run_id", "run_key", "from_ts", "to_ts", "n_points", "total_value", "dry_run",
        "runtime_seconds", "window_seconds", "parse_ok")


def audit_run_log(log: DataFrame) -> DataFrame:
    """Counter gaps, backward windows and breaks in the chain of windows, in run order.

    The window runs over one row per recorded run (a small ledger), in one partition.
    """
    rows = log.select(run_number().alias("run_id"), "from_text", "to_text", "simulation",
                      parse_run_time("from_text").alias("f"), parse_run_time("to_text").alias("t"))
    w = Window.orderBy("run_id")
    prev_id = F.lag("run_id").over(w)
    prev_to = F.lag("to_text").over(w)
    first = F.row_number().over(w) == 1
    return rows.select(
        "run_id",
        F.when(first, F.col("run_id") - 1).otherwise(F.col("run_id") - prev_id - 1).alias("missing_before"),
        (F.col("t") < F.col("f")).alias("backwards"),
        F.when(first, F.lit(None).cast("boolean")).otherwise(F.col("from_text") == prev_to).alias("continues"),
        (F.col("simulation") == "True").alias("dry_run"),
    )


def real_windows(ledger: DataFrame) -> DataFrame:
    """Windows of real (not dry) runs with both bounds known and ``from < to``."""
    return ledger.where(~F.col("dry_run") & F.col("from_ts").isNotNull() & F.col("to_ts").isNotNull()
                        & (F.col("from_ts") < F.col("to_ts")))


def window_hours(windows: DataFrame, span_start: dt.datetime | None = None,
                 span_end: dt.datetime | None = None) -> DataFrame:
    """One row per (run, hour) the run's window overlaps, limited to the span, if one is given."""
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("to_ts"))
    lo, hi = hour_bucket("from_ts"), hour_bucket(last)
    if span_start is not None:
        lo = F.greatest(lo, ntz(span_start))
    if span_end is not None:
        hi = F.least(hi, ntz(span_end - dt.timedelta(hours=1)))
    return (windows.where(lo <= hi)
            .select("*", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("bucket")))


def coverage_hours(spark: SparkSession, ledger: DataFrame, span_start: dt.datetime,
                   span_end: dt.datetime) -> DataFrame:
    """Per hour of the span: the number of real runs whose window overlaps it."""
    from seriesfeed.operators.series import calendar_spine

    per_hour = window_hours(real_windows(ledger), span_start, span_end).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_runs"))
    spine = calendar_spine(spark, span_start, span_end)
    return (spine.join(per_hour, "bucket", "left")
            .select("bucket", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs")))


def next_window(ledger: DataFrame, now: dt.datetime, lag_hours: int = 96, lookback_days: int = 5) -> DataFrame:
    """The next run's window: resume at the last real run's end (rounded up to an hour) and stop
    at the start of the hour of ``now - lag``; without a pointer, start ``lookback_days`` earlier.

    ``ledger`` holds the runs known so far. Dry runs use up a number but never move the pointer, and
    another lag changes neither the number nor the start, so no hour is sent twice. One row, or none
    when the window would be empty or inverted.
    """
    cutoff = (now - dt.timedelta(hours=lag_hours)).replace(minute=0, second=0, microsecond=0)
    e = ntz(cutoff)
    agg = ledger.agg(
        F.max(F.when(~F.col("dry_run"), F.col("to_ts"))).alias("_last"),
        F.max("run_id").alias("_max_id"))
    start = F.coalesce(ceil_hour("_last"), ntz(cutoff - dt.timedelta(days=lookback_days)))
    out = agg.select((F.coalesce("_max_id", F.lit(0)) + 1).cast("long").alias("run_id"),
                     start.alias("from_ts"), e.alias("to_ts"))
    return out.where(F.col("from_ts") < F.col("to_ts"))
