"""Row selections: date ranges, half-open time windows, changed-data ranges and flags.

Every predicate is a plain comparison on a column, so Catalyst pushes it into the Parquet scan
(and prunes date partitions when the table is partitioned by date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.functions.encode import placement_flag
from seriesfeed.functions.times import ntz


def _date(value) -> F.Column:
    return F.lit(value.isoformat() if isinstance(value, dt.date) else str(value)).cast("date")


def date_range(date_col: str, start, end) -> F.Column:
    """Whole days from ``start`` to ``end``, both inclusive."""
    return F.col(date_col).between(_date(start), _date(end))


def time_window(ts_col: str, start, end) -> F.Column:
    """Event times in ``[start, end)``."""
    return (F.col(ts_col) >= ntz(start)) & (F.col(ts_col) < ntz(end))


def filter_date_range(df: DataFrame, date_col: str, start, end) -> DataFrame:
    return df.where(date_range(date_col, start, end))


def filter_time_window(df: DataFrame, ts_col: str, start, end) -> DataFrame:
    return df.where(time_window(ts_col, start, end))


def extract_changes(df: DataFrame, updated_col: str, start, end) -> DataFrame:
    """All columns of the rows loaded or updated in ``[start, end)``, whatever their event time."""
    return df.where(time_window(updated_col, start, end))


def after_year(date_col: str, year: int = 2014) -> F.Column:
    """Dates whose year is later than ``year``, as a range so that it is pushed to the scan."""
    return F.col(date_col) >= _date(dt.date(year + 1, 1, 1))


def filter_after_year(df: DataFrame, date_col: str, year: int = 2014) -> DataFrame:
    return df.where(after_year(date_col, year))


def placement_flags(df: DataFrame, flags: dict[str, str], threshold: int = 1) -> DataFrame:
    """Adds a 0/1 flag per id column: ``{flag_name: id_column}``."""
    for flag, source in flags.items():
        df = df.withColumn(flag, placement_flag(source, threshold))
    return df


def window_rule_diff(df: DataFrame, date_col: str, ts_col: str, start_date, end_date,
                     start_ts, end_ts) -> DataFrame:
    """Rows picked by exactly one of the inclusive date rule and the half-open time rule."""
    by_date = F.coalesce(date_range(date_col, start_date, end_date), F.lit(False))
    by_time = F.coalesce(time_window(ts_col, start_ts, end_ts), F.lit(False))
    return (df.where(by_date != by_time)
            .withColumn("side", F.when(by_date, F.lit("date_only")).otherwise(F.lit("time_only"))))


def closed_rows(df: DataFrame, ts_col: str, now: dt.datetime, lag_hours: int = 96) -> DataFrame:
    """Rows of hours that are closed at ``now``: event time before the start of the hour of
    ``now - lag``, so no partial hour is ever sent."""
    from seriesfeed.functions.times import cutoff_hour

    return df.where(F.col(ts_col) < ntz(cutoff_hour(now, lag_hours)))
