"""The dense hourly metric points of a window, in the two window profiles.

* Reference profile: whole days of ``served_date`` (both ends inclusive) and plain-equality
  matching, so a series with a NULL dimension always gets 0. This is how the daily feed has
  always computed its points.
* Pipeline profile: a half-open, hour-aligned window on the event time and NULL-safe matching,
  so consecutive windows neither lose nor repeat counts. Incremental runs use it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.encode import encode_points
from seriesfeed.operators.filters import date_range, time_window
from seriesfeed.operators.ordering import assign_batches, number_hours, number_series
from seriesfeed.operators.series import (
    calendar_spine, dense_grid, hourly_counts, series_catalog, window_hours,
)
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.tables import read_table
from seriesfeed.spec import DEFAULT_SPEC, MetricSpec


def load_spec(spark: SparkSession, data_dir: str, spec_id: int = 1) -> MetricSpec:
    """Reads one metric definition (a tiny configuration table) into a :class:`MetricSpec`."""
    rows = read_table(spark, data_dir, "metric_specs").where(F.col("spec_id") == spec_id).take(1)
    if not rows:
        raise ValueError(f"no metric definition with spec_id {spec_id}")
    return MetricSpec.from_row(rows[0])


def fact_columns(spec: MetricSpec) -> list[str]:
    cols = [spec.count_col, spec.ts_col, spec.date_col, *spec.columns]
    return list(dict.fromkeys(cols))


def stored_counts(window: DataFrame, spec: MetricSpec) -> DataFrame:
    """Hourly counts of a window's facts, written once: hour axis and values both come from them."""
    counts = hourly_counts(window, spec.dims, spec.ts_col, spec.count_col)
    return snapshot_table(counts, new_work_dir(window.sparkSession, "hourly_counts"))


def stored_series(facts: DataFrame, spec: MetricSpec) -> tuple[DataFrame, int]:
    """The catalog of a definition's series, written once, and its size."""
    series = snapshot_table(series_catalog(facts, spec.dims, spec.date_col), new_work_dir(facts.sparkSession, "series"))
    return series, series.count()


def reference_grid(facts: DataFrame, spec: MetricSpec, start_date, end_date,
                   catalog: DataFrame | None = None) -> DataFrame:
    """Reference-profile grid: observed hours of the date range x catalog, plain matching."""
    dims = spec.dims
    counts = stored_counts(facts.where(date_range(spec.date_col, start_date, end_date)), spec)
    spine = counts.select("bucket").distinct()
    series, n_series = (catalog, 0) if catalog is not None else stored_series(facts, spec)
    return dense_grid(spine, series, counts, dims, null_safe=False, n_series=n_series)


def pipeline_grid(facts: DataFrame, spec: MetricSpec, start: dt.datetime, end: dt.datetime,
                  catalog: DataFrame | None = None, calendar: bool = False,
                  spark: SparkSession | None = None) -> DataFrame:
    """Pipeline-profile grid: hours of ``[start, end)`` x catalog, NULL-safe matching.

    With ``calendar=True`` every hour of the window is on the axis, also hours without rows.
    """
    dims = spec.dims
    window = facts.where(time_window(spec.ts_col, start, end))
    if calendar:
        counts = hourly_counts(window, dims, spec.ts_col, spec.count_col)
        spine = calendar_spine(spark or facts.sparkSession, start, end)
    else:
        counts = stored_counts(window, spec)
        spine = counts.select("bucket").distinct()
    series, n_series = (catalog, 0) if catalog is not None else stored_series(facts, spec)
    return dense_grid(spine, series, counts, dims, null_safe=True, spine_bound=window_hours(start, end),
                      n_series=n_series)


def numbered_grid(facts: DataFrame, spec: MetricSpec, start: dt.datetime, end: dt.datetime,
                  catalog: DataFrame | None = None, lanes: int = 1) -> DataFrame:
    """The points of :func:`pipeline_grid` with their ``lane``, ``position`` in it and ``batch_id``.

    Points are ordered by hour, then series. Those before a point are all series of the earlier
    hours and the lower-ranked series of its own, so only the catalog is sorted, never the grid.
    """
    dims = spec.dims
    counts = stored_counts(facts.where(time_window(spec.ts_col, start, end)), spec)
    hours = number_hours(counts.select("bucket").distinct())
    series, n_series = (catalog, 0) if catalog is not None else stored_series(facts, spec)
    grid = dense_grid(hours, number_series(series, dims, lanes), counts, dims, spine_bound=window_hours(start, end),
                      carry=["lane", "series_rank", "lane_series"], hour_carry=["hour_rank"], n_series=n_series)
    position = F.col("hour_rank") * F.col("lane_series") + F.col("series_rank")
    return assign_batches(grid.select("bucket", *dims, "value", "lane", position.alias("position")), spec.batch_size)


def hourly_metric_points(facts: DataFrame, spec: MetricSpec = DEFAULT_SPEC, start_date=None,
                         end_date=None, catalog: DataFrame | None = None) -> DataFrame:
    """Flagship: the reference-profile grid of a date range, encoded as named JSON records."""
    grid = reference_grid(facts, spec, start_date, end_date, catalog)
    return encode_points(grid, spec)
