"""Size and lateness of any range of days, answered from stored daily summaries instead of the facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.operators.day_summaries import estimate_ranges, summarize_days
from seriesfeed.operators.filters import time_window
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.tables import read_table
from seriesfeed.spec import DIMS

FIRST_DAY, DAYS = dt.date(2024, 1, 1), 91


def all_ranges(spark: SparkSession, first: dt.date, days: int) -> DataFrame:
    """Every range of whole days within `days` days from `first`."""
    last = F.lit(first + dt.timedelta(days=days - 1))
    starts = spark.range(1).select(F.explode(F.sequence(F.lit(first), last)).alias("from_day"))
    return starts.select("from_day", F.explode(F.sequence("from_day", last)).alias("to_day"))


def date_range_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every range of days of a quarter: rows, serves, series and how late the data came."""
    facts = read_table(spark, data_dir, "offer_serves", ["serve_id", "served_ts", "updated_ts", *DIMS])
    quarter = facts.where(time_window("served_ts", FIRST_DAY, FIRST_DAY + dt.timedelta(days=DAYS)))
    stored = snapshot_table(summarize_days(quarter), f"{new_work_dir(spark, 'day_summaries')}/days")
    return estimate_ranges(stored, all_ranges(spark, FIRST_DAY, DAYS))
