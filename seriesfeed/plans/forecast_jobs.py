"""Jobs that learn from the serve history: anomaly scores of the points and volume forecasts.

* ``series_baseline_anomalies`` scores every dense hourly point of a week (zeros included, every
  hour of the calendar, so an hour without any serve is scored too) against the same hour of the
  week over the preceding weeks, and flags spikes and drops before the points are delivered.
* ``hourly_volume_forecast`` forecasts each institution's hourly serves for the next days from the
  same hour of the week over the last weeks, with a band, to plan runs and grid sizes.
* ``forecast_backtest`` holds out the last days of the history, forecasts them from the weeks
  before, and reports the error next to that of a flat per-institution mean.

Scores and forecasts are plain aggregations and map look-ups (see
:mod:`seriesfeed.operators.seasonal`); nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.times import ntz
from seriesfeed.operators import seasonal
from seriesfeed.operators.series import calendar_spine, dense_grid, series_catalog, window_hours
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.tables import read_table
from seriesfeed.spec import DIMS

SCORE_WEEK = (dt.datetime(2024, 3, 25), dt.datetime(2024, 4, 1))
TRAIN_WEEKS = 12
HISTORY_END = dt.datetime(2024, 4, 1)
FORECAST_WEEKS = 4
HORIZON_DAYS = 7
BACKTEST_END = dt.datetime(2024, 3, 25)


def _facts(spark, data_dir, cols):
    return read_table(spark, data_dir, "offer_serves", list(cols))


def baseline_anomalies(facts: DataFrame, start: dt.datetime, end: dt.datetime, train_weeks: int,
                       work_dir: str, threshold: float = 4.0, dims=DIMS) -> DataFrame:
    """Scored dense points of ``[start, end)`` for every catalog series (see ``score_points``)."""
    dims = list(dims)
    train_start = start - dt.timedelta(weeks=train_weeks)
    # One scan of the facts for training and scoring hours; the stored counts cut the lineage.
    counts = snapshot_table(seasonal.sparse_hourly(facts, dims, train_start, end), f"{work_dir}/hourly_counts")
    profiles = seasonal.hour_of_week_profile(counts.where(F.col("bucket") < ntz(start)), dims, train_weeks)
    series = seasonal.attach_profile(series_catalog(facts, dims, "served_date"), profiles, dims)
    spine = calendar_spine(facts.sparkSession, start, end)
    grid = dense_grid(spine, series, counts.where(F.col("bucket") >= ntz(start)), dims, null_safe=True,
                      spine_bound=window_hours(start, end), carry=["profile"])
    return seasonal.score_points(grid, threshold)


def series_baseline_anomalies(spark: SparkSession, data_dir: str, start: dt.datetime = SCORE_WEEK[0],
                              end: dt.datetime = SCORE_WEEK[1], train_weeks: int = TRAIN_WEEKS,
                              threshold: float = 4.0) -> DataFrame:
    """Every point of the last week scored against the twelve weeks before it."""
    facts = _facts(spark, data_dir, ["serve_id", "served_ts", "served_date", *DIMS])
    work = new_work_dir(spark, "series_baseline_anomalies")
    return baseline_anomalies(facts, start, end, train_weeks, work, threshold)


def institution_forecast(facts: DataFrame, history_end: dt.datetime, weeks: int, horizon_days: int,
                         band: float = 2.0) -> DataFrame:
    keys = ["institution_id"]
    counts = seasonal.sparse_hourly(facts, keys, history_end - dt.timedelta(weeks=weeks), history_end)
    profiles = seasonal.hour_of_week_profile(counts, keys, weeks)
    return seasonal.seasonal_forecast(profiles, keys, history_end,
                                      history_end + dt.timedelta(days=horizon_days), band)


def hourly_volume_forecast(spark: SparkSession, data_dir: str, history_end: dt.datetime = HISTORY_END,
                           weeks: int = FORECAST_WEEKS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each institution's serves per hour of the week after the history, from its last four weeks."""
    facts = _facts(spark, data_dir, ["serve_id", "served_ts", "institution_id"])
    return institution_forecast(facts, history_end, weeks, horizon_days)


def forecast_backtest(spark: SparkSession, data_dir: str, history_end: dt.datetime = BACKTEST_END,
                      weeks: int = FORECAST_WEEKS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Held-out accuracy per institution: the seasonal forecast of ``horizon_days`` after
    ``history_end`` against the actual serves, next to a flat forecast (the institution's mean
    hourly count over the same training weeks). Errors are weighted absolute percentage errors;
    institutions without a serve in the training weeks have no forecast and no row."""
    facts = _facts(spark, data_dir, ["serve_id", "served_ts", "institution_id"])
    horizon_end = history_end + dt.timedelta(days=horizon_days)
    fc = institution_forecast(facts, history_end, weeks, horizon_days)
    flat = fc.groupBy("institution_id").agg(F.avg("forecast").alias("flat"))
    actual = seasonal.sparse_hourly(facts, ["institution_id"], history_end, horizon_end).withColumnRenamed("n", "actual")
    joined = (fc.join(actual, ["institution_id", "bucket"], "left").join(flat, "institution_id")
              .withColumn("actual", F.coalesce("actual", F.lit(0)).cast("double")))
    total = F.sum("actual")
    return joined.groupBy("institution_id").agg(
        total.cast("long").alias("actual_total"), F.sum("forecast").alias("forecast_total"),
        (F.sum(F.abs(F.col("actual") - F.col("forecast"))) / F.when(total != 0, total)).alias("wape"),
        (F.sum(F.abs(F.col("actual") - F.col("flat"))) / F.when(total != 0, total)).alias("flat_wape"),
        F.avg(((F.col("actual") >= F.col("low")) & (F.col("actual") <= F.col("high"))).cast("double"))
        .alias("band_coverage"))
