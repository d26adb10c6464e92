"""Jobs that audit, roll up and size the serve facts.

They read only the columns they need from ``offer_serves``; every window predicate is a range on
a raw column, so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.encode import placement_flag
from seriesfeed.functions.times import cutoff_hour, hour_bucket, ntz
from seriesfeed.operators import approx, audit, rollup
from seriesfeed.operators import series as ops
from seriesfeed.operators.filters import after_year, time_window, window_rule_diff as rule_diff
from seriesfeed.plans.grid_jobs import DIM_LIST, REPORT_DATES, REPORT_WINDOW
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.tables import FACT_COLUMNS, read_table
from seriesfeed.spec import DIMS

SPAN = (dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1))
WIDE_KEY_LIST = ("bucket, institution_id, src_channel_id, channel_id, src_location_id, location_id, "
                 "src_display_id, display_id, txn_flag, src_txn_flag, method_id, src_method_id")


def _facts(spark, data_dir, cols):
    return read_table(spark, data_dir, "offer_serves", list(cols))


# --- placement_flags --------------------------------------------------------------------------
PLACEMENT_FLAGS_SQL = """
SELECT serve_id, txn_id, src_txn_id,
       CAST(CASE WHEN txn_id > 1 THEN 1 ELSE 0 END AS INTEGER) AS txn_flag,
       CAST(CASE WHEN src_txn_id > 1 THEN 1 ELSE 0 END AS INTEGER) AS src_txn_flag
FROM offer_serves"""


def placement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per serve row, 0/1 flags for a real transaction and a real source transaction."""
    df = _facts(spark, data_dir, ["serve_id", "txn_id", "src_txn_id"])
    return df.select("serve_id", "txn_id", "src_txn_id", placement_flag("txn_id").alias("txn_flag"),
                     placement_flag("src_txn_id").alias("src_txn_flag"))


# --- window_rule_diff -------------------------------------------------------------------------
WINDOW_RULE_DIFF_SQL = """
SELECT serve_id, served_ts, served_date, CASE WHEN d THEN 'date_only' ELSE 'time_only' END AS side
FROM (SELECT *, coalesce(served_date BETWEEN DATE '2024-02-05' AND DATE '2024-02-10', false) AS d,
             coalesce(served_ts >= TIMESTAMP '2024-02-05 11:00:00' AND served_ts < TIMESTAMP '2024-02-10 11:00:00',
                      false) AS t
      FROM offer_serves)
WHERE d <> t"""


def window_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows picked by exactly one of the inclusive date rule and the half-open time rule."""
    df = _facts(spark, data_dir, ["serve_id", "served_ts", "served_date"])
    return rule_diff(df, "served_date", "served_ts", *REPORT_DATES, *REPORT_WINDOW).select(
        "serve_id", "served_ts", "served_date", "side")


# --- late_rows --------------------------------------------------------------------------------
LATE_ROWS_SQL = """
SELECT serve_id, served_ts, updated_ts, date_trunc('hour', served_ts) AS bucket,
       (epoch_us(updated_ts) - epoch_us(served_ts)) / 3600000000.0 AS delay_hours
FROM offer_serves
WHERE served_ts IS NOT NULL AND updated_ts >= date_trunc('hour', served_ts) + INTERVAL 97 HOUR"""


def late_rows(spark: SparkSession, data_dir: str, lag_hours: int = 96) -> DataFrame:
    """Serve rows that arrived after their hour closed under the lag."""
    df = _facts(spark, data_dir, ["serve_id", "served_ts", "updated_ts"])
    return audit.late_rows(df, lag_hours=lag_hours).select(
        "serve_id", "served_ts", "updated_ts", "bucket", "delay_hours")


# --- closed_hours -----------------------------------------------------------------------------
CLOSED_HOURS_NOW = dt.datetime(2024, 2, 14, 11, 5, 7)
CLOSED_HOURS_SQL = """
SELECT date_trunc('hour', served_ts) AS bucket,
       date_trunc('hour', served_ts) + INTERVAL 1 HOUR <= TIMESTAMP '2024-02-10 11:00:00' AS closed,
       count(*) FILTER (WHERE updated_ts <= TIMESTAMP '2024-02-14 11:05:07') AS arrived,
       count(*) FILTER (WHERE updated_ts > TIMESTAMP '2024-02-14 11:05:07') AS pending
FROM offer_serves WHERE served_ts IS NOT NULL GROUP BY 1"""


def closed_hours(spark: SparkSession, data_dir: str, now: dt.datetime = CLOSED_HOURS_NOW,
                 lag_hours: int = 96) -> DataFrame:
    """For a run time: which hours are closed and how many of their rows had arrived."""
    df = _facts(spark, data_dir, ["served_ts", "updated_ts"])
    return audit.closed_hours(df, now, cutoff_hour(now, lag_hours))


# --- extract_changes --------------------------------------------------------------------------
CHANGES_WINDOW = (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8))
EXTRACT_CHANGES_SQL = """
SELECT * FROM offer_serves
WHERE updated_ts >= TIMESTAMP '2024-03-01 00:00:00' AND updated_ts < TIMESTAMP '2024-03-08 00:00:00'"""


def extract_changes(spark: SparkSession, data_dir: str, start=CHANGES_WINDOW[0],
                    end=CHANGES_WINDOW[1]) -> DataFrame:
    """Every row loaded or updated in the range, written to a folder and read back."""
    df = read_table(spark, data_dir, "offer_serves")
    out = new_work_dir(spark, "extract_changes")
    return snapshot_table(df.where(time_window("updated_ts", start, end)), out).select(*FACT_COLUMNS)


# --- served_date_mismatch ---------------------------------------------------------------------
SERVED_DATE_MISMATCH_SQL = """
SELECT serve_id, served_ts, served_date,
       CASE WHEN served_date IS NOT NULL AND served_ts IS NOT NULL THEN 'differs'
            WHEN served_date IS NULL THEN 'date_null' ELSE 'time_null' END AS kind
FROM offer_serves
WHERE (served_date IS NOT NULL AND served_ts IS NOT NULL AND served_date <> CAST(served_ts AS DATE))
   OR (served_date IS NULL AND served_ts IS NOT NULL) OR (served_date IS NOT NULL AND served_ts IS NULL)"""


def served_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored serve date disagrees with the date of their serve time."""
    df = _facts(spark, data_dir, ["serve_id", "served_ts", "served_date"])
    return audit.served_date_mismatch(df).select("serve_id", "served_ts", "served_date", "kind")


# --- duplicate_serves -------------------------------------------------------------------------
DUPLICATE_SERVES_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM offer_serves WHERE serve_id IS NOT NULL GROUP BY ALL)
SELECT serve_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       count(DISTINCT updated_ts) AS n_versions, min(updated_ts) AS first_updated, max(updated_ts) AS last_updated
FROM d GROUP BY serve_id HAVING sum(copies) > 1"""


def duplicate_serves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve ids that occur more than once: reloads and later versions."""
    df = read_table(spark, data_dir, "offer_serves")
    return audit.duplicate_ids(df, "serve_id", "updated_ts", FACT_COLUMNS)


# --- dedup_hourly_counts ----------------------------------------------------------------------
def _latest_ties(columns) -> str:
    """SQL order that breaks ties between versions as ``latest_versions`` does: the other columns
    in order, greatest first, NULL lowest."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


DEDUP_HOURLY_COUNTS_SQL = f"""
WITH latest AS (SELECT * FROM offer_serves WHERE serve_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY serve_id ORDER BY updated_ts DESC,
                  {_latest_ties(["served_ts", "updated_ts", *DIMS])}) = 1)
SELECT date_trunc('hour', served_ts) AS bucket, {DIM_LIST}, count(*) AS n FROM latest
WHERE served_ts >= TIMESTAMP '2024-02-05 11:00:00' AND served_ts < TIMESTAMP '2024-02-10 11:00:00'
GROUP BY ALL"""


def dedup_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per series after keeping only each serve's latest version.

    Only serves with some version in the window can count, so only their versions are compared."""
    cols = ["serve_id", "served_ts", "updated_ts", *DIMS]
    facts = _facts(spark, data_dir, cols)
    seen = facts.where(time_window("served_ts", *REPORT_WINDOW)).select("serve_id").distinct()
    latest = audit.latest_versions(facts.join(seen, "serve_id", "left_semi"), "serve_id", "updated_ts", cols)
    window = latest.where(time_window("served_ts", *REPORT_WINDOW))
    return ops.hourly_counts(window, DIMS)


# --- merge_serve_changes ----------------------------------------------------------------------
MERGE_COLUMNS = ["serve_id", "served_ts", "served_date", "updated_ts", *DIMS, "offer_id"]
MERGE_SERVE_CHANGES_SQL = """
SELECT serve_id, served_ts, served_date, updated_ts, institution_id, channel_id, location_id, display_id,
       method_id, offer_id
FROM offer_serves WHERE serve_id IS NOT NULL AND updated_ts < TIMESTAMP '2024-03-08 00:00:00'
QUALIFY row_number() OVER (PARTITION BY serve_id ORDER BY updated_ts DESC, """ + _latest_ties(MERGE_COLUMNS[1:]) + ") = 1"


def merge_changes_into(current_path: str, changes: DataFrame, out_path: str) -> DataFrame:
    """Merges ``changes`` into the table at ``current_path``, writing the new version to ``out_path``."""
    spark = changes.sparkSession
    current = spark.read.parquet(current_path)
    merged = audit.merge_latest(current, changes, "serve_id", "updated_ts", MERGE_COLUMNS)
    return snapshot_table(merged, out_path)


def merge_serve_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the current table (latest version per serve before March), then upserts one week
    of changes into it; merging the same week again leaves the table unchanged."""
    facts = _facts(spark, data_dir, MERGE_COLUMNS)
    work = new_work_dir(spark, "merge_serve_changes")
    base = facts.where(F.col("updated_ts") < ntz(CHANGES_WINDOW[0]))
    snapshot_table(audit.latest_versions(base, "serve_id", "updated_ts", MERGE_COLUMNS), f"{work}/v0")
    changes = facts.where(time_window("updated_ts", *CHANGES_WINDOW))
    return merge_changes_into(f"{work}/v0", changes, f"{work}/v1")


# --- institution_hourly_totals ----------------------------------------------------------------
INSTITUTION_HOURLY_TOTALS_SQL = """
SELECT date_trunc('hour', served_ts) AS bucket, institution_id, count(*) AS n_rows, count(serve_id) AS n_ids
FROM offer_serves WHERE served_ts IS NOT NULL GROUP BY ALL"""


def institution_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly serve totals per institution over all years (a heavily skewed rollup)."""
    return rollup.institution_hourly_totals(_facts(spark, data_dir, ["serve_id", "served_ts", "institution_id"]))


# --- top_series_by_serves ---------------------------------------------------------------------
TOP_SERIES_BY_SERVES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, institution_id NULLS LAST, channel_id NULLS LAST,
       location_id NULLS LAST, display_id NULLS LAST, method_id NULLS LAST) AS INTEGER) AS rank, *
FROM (SELECT {DIM_LIST}, count(serve_id) AS n FROM offer_serves WHERE served_date >= DATE '2015-01-01'
      GROUP BY ALL)
ORDER BY rank LIMIT 100"""


def top_series_by_serves(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The hundred busiest series by counted serves, in a fixed order."""
    df = _facts(spark, data_dir, ["serve_id", "served_date", *DIMS]).where(after_year("served_date"))
    per_series = df.groupBy(*DIMS).agg(F.count("serve_id").alias("n"))
    return rollup.top_k(per_series, k, "n", DIMS).select("rank", *DIMS, "n")


# --- daily_channel_totals ---------------------------------------------------------------------
DAILY_CHANNEL_TOTALS_SQL = """
SELECT served_date, channel_id, count(*) AS n_rows, count(serve_id) AS n_ids,
       count(*) FILTER (WHERE txn_id > 1) AS n_txn, count(*) FILTER (WHERE txn_id > 1) / count(*) AS txn_share
FROM offer_serves WHERE served_date IS NOT NULL GROUP BY ALL"""


def daily_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily serves per channel and the share with a real transaction."""
    return rollup.daily_channel_totals(_facts(spark, data_dir, ["serve_id", "served_date", "channel_id", "txn_id"]))


# --- series_activity --------------------------------------------------------------------------
SERIES_ACTIVITY_SQL = f"""
SELECT {DIM_LIST}, min(served_ts) AS first_served, max(served_ts) AS last_served, count(*) AS n_rows,
       count(serve_id) AS n_ids, count(DISTINCT date_trunc('hour', served_ts)) AS n_hours
FROM offer_serves WHERE served_date >= DATE '2015-01-01' GROUP BY ALL"""


def series_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life of every known series: first and last serve, volume and active hours."""
    df = _facts(spark, data_dir, ["serve_id", "served_ts", "served_date", *DIMS]).where(after_year("served_date"))
    return rollup.series_activity(df, DIMS)


# --- retired_series ---------------------------------------------------------------------------
RETIRED_BEFORE = dt.datetime(2024, 3, 18)
RETIRED_SERIES_SQL = f"""
SELECT {DIM_LIST}, max(served_ts) AS last_served, count(*) AS n_rows
FROM offer_serves WHERE served_date >= DATE '2015-01-01' GROUP BY ALL
HAVING max(served_ts) IS NULL OR max(served_ts) < TIMESTAMP '2024-03-18 00:00:00'"""


def retired_series(spark: SparkSession, data_dir: str, before: dt.datetime = RETIRED_BEFORE) -> DataFrame:
    """Catalog series whose last serve is before a date (or that never had a serve time)."""
    df = _facts(spark, data_dir, ["served_ts", "served_date", *DIMS]).where(after_year("served_date"))
    per = df.groupBy(*DIMS).agg(F.max("served_ts").alias("last_served"), F.count(F.lit(1)).alias("n_rows"))
    return per.where(F.col("last_served").isNull() | (F.col("last_served") < ntz(before)))


# --- hour_completeness ------------------------------------------------------------------------
HOUR_COMPLETENESS_SQL = """
SELECT date_trunc('hour', served_ts) AS bucket, count(*) AS total,
       count(*) FILTER (WHERE updated_ts < date_trunc('hour', served_ts) + INTERVAL 25 HOUR) AS by_24h,
       count(*) FILTER (WHERE updated_ts < date_trunc('hour', served_ts) + INTERVAL 49 HOUR) AS by_48h,
       count(*) FILTER (WHERE updated_ts < date_trunc('hour', served_ts) + INTERVAL 97 HOUR) AS by_96h,
       count(*) FILTER (WHERE updated_ts < date_trunc('hour', served_ts) + INTERVAL 169 HOUR) AS by_168h
FROM offer_serves
WHERE served_ts >= TIMESTAMP '2024-01-01 00:00:00' AND served_ts < TIMESTAMP '2024-04-01 00:00:00'
  AND serve_id IS NOT NULL
GROUP BY 1"""


def hour_completeness(spark: SparkSession, data_dir: str, lags=(24, 48, 96, 168)) -> DataFrame:
    """For each hour, how much of its final count had arrived some hours after the hour ended."""
    df = _facts(spark, data_dir, ["serve_id", "served_ts", "updated_ts"])
    rows = df.where(time_window("served_ts", *SPAN) & F.col("serve_id").isNotNull()).withColumn(
        "bucket", hour_bucket("served_ts"))
    aggs = [F.count(F.lit(1)).alias("total")]
    for lag in lags:
        aggs.append(F.count_if(F.col("updated_ts") < F.timestamp_add("HOUR", F.lit(lag + 1), F.col("bucket")))
                    .alias(f"by_{lag}h"))
    return rows.groupBy("bucket").agg(*aggs)


# --- hour_of_week_baseline --------------------------------------------------------------------
HOUR_OF_WEEK_BASELINE_SQL = f"""
SELECT {DIM_LIST}, CAST(((isodow(served_ts) - 1) * 24 + hour(served_ts)) AS INTEGER) AS how,
       count(serve_id) AS total, count(serve_id) / 13.0 AS mean
FROM offer_serves
WHERE served_ts >= TIMESTAMP '2024-01-01 00:00:00' AND served_ts < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY ALL HAVING count(serve_id) > 0"""


def hour_of_week_baseline(spark: SparkSession, data_dir: str, weeks: int = 13) -> DataFrame:
    """Typical volume per series and hour of the week over thirteen whole weeks."""
    df = _facts(spark, data_dir, ["serve_id", "served_ts", *DIMS]).where(time_window("served_ts", *SPAN))
    per = df.groupBy(*DIMS, rollup.hour_of_week("served_ts").alias("how")).agg(F.count("serve_id").alias("total"))
    return per.where(F.col("total") > 0).withColumn("mean", F.col("total") / F.lit(float(weeks)))


# --- wide_rollup ------------------------------------------------------------------------------
WIDE_ROLLUP_SQL = f"""
SELECT {WIDE_KEY_LIST}, count(*) AS n
FROM (SELECT date_trunc('hour', served_ts) AS bucket, *,
             CAST(CASE WHEN txn_id > 1 THEN 1 ELSE 0 END AS INTEGER) AS txn_flag,
             CAST(CASE WHEN src_txn_id > 1 THEN 1 ELSE 0 END AS INTEGER) AS src_txn_flag
      FROM offer_serves
      WHERE served_ts >= TIMESTAMP '2024-02-05 11:00:00' AND served_ts < TIMESTAMP '2024-02-10 11:00:00')
GROUP BY ALL"""
WIDE_COLUMNS = ["served_ts", "institution_id", "src_channel_id", "channel_id", "src_location_id", "location_id",
                "src_display_id", "display_id", "txn_id", "src_txn_id", "method_id", "src_method_id"]


def wide_rollup(spark: SparkSession, data_dir: str, start=REPORT_WINDOW[0], end=REPORT_WINDOW[1]) -> DataFrame:
    """Row counts per hour over twelve keys in a time window, without zero fill."""
    df = _facts(spark, data_dir, WIDE_COLUMNS).where(time_window("served_ts", start, end))
    return rollup.wide_rollup(df)


WIDE_ROLLUP_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {', '.join(k + ' NULLS LAST' for k in WIDE_KEY_LIST.split(', '))})
            AS INTEGER) AS rank, *
FROM ({WIDE_ROLLUP_SQL}) ORDER BY rank LIMIT 100"""


def wide_rollup_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The hundred largest wide-rollup groups in a fixed total order."""
    return rollup.top_k(wide_rollup(spark, data_dir), k, "n", list(rollup.WIDE_KEYS)).select(
        "rank", *rollup.WIDE_KEYS, "n")


# --- approximate sizing -----------------------------------------------------------------------
APPROX_DISTINCT_SERVES_HOURLY_SQL = """
SELECT date_trunc('hour', served_ts) AS bucket, count(*) AS n_rows, CAST(count(DISTINCT serve_id) AS DOUBLE) AS est
FROM offer_serves WHERE served_ts IS NOT NULL AND serve_id IS NOT NULL GROUP BY 1"""


def approx_distinct_serves_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct serve ids per hour over the whole history."""
    return approx.approx_distinct_hourly(_facts(spark, data_dir, ["serve_id", "served_ts"]))


APPROX_SERIES_COUNT_DAILY_SQL = f"""
SELECT served_date, CAST(count(DISTINCT ({DIM_LIST})) AS DOUBLE) AS est
FROM offer_serves WHERE served_date >= DATE '2015-01-01' GROUP BY 1"""


def approx_series_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of active series per serve day."""
    df = _facts(spark, data_dir, ["served_date", *DIMS]).where(after_year("served_date"))
    return approx.approx_series_daily(df, DIMS)


LAG_QUANTILES_APPROX_SQL = """
WITH d AS (SELECT CAST(served_ts AS DATE) AS day,
                  (epoch_us(updated_ts) - epoch_us(served_ts)) / 3600000000.0 AS delay
           FROM offer_serves
           WHERE served_ts >= TIMESTAMP '2024-01-01 00:00:00' AND served_ts < TIMESTAMP '2024-04-01 00:00:00'),
r AS (SELECT day, delay, count(*) OVER (PARTITION BY day ORDER BY delay
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
             count(*) OVER (PARTITION BY day) AS n FROM d)
SELECT day, max(n) AS n, min(delay) FILTER (WHERE le >= 0.5 * n) AS p50,
       min(delay) FILTER (WHERE le >= 0.9 * n) AS p90, min(delay) FILTER (WHERE le >= 0.99 * n) AS p99
FROM r GROUP BY day"""


def lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of load delay per serve day."""
    df = _facts(spark, data_dir, ["served_ts", "updated_ts"]).where(time_window("served_ts", *SPAN))
    return approx.lag_quantiles(df)
