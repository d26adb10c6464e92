"""Hour axis, series catalog, hourly counts and the dense (zero-filled) grid.

The dense grid has one point per hour of the axis and per known series. It is built without
shuffling the grid itself:

1. hourly counts are aggregated per (hour, series) with map-side partial aggregation;
2. each series' counts are folded into one map ``hour -> count`` (at most one entry per hour of
   the axis, so every group is bounded by the window length, whatever the skew of the facts);
3. the catalog is joined to those maps on the series columns (one row per series on both sides);
4. the hour axis, whose size is bounded and checked, is broadcast and crossed with the series
   rows; each output row looks its value up in the map, zero when absent.

The series side is spread over the cluster's full parallelism before the product: the catalog is
small, so adaptive execution would otherwise coalesce it into a few partitions, while the grid it
produces is hours times larger. Where the number of series is known, a partition gets a bounded share
of them: tasks stay short, and a written file has so few metric names that Parquet stores each once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.times import hour_bucket, ntz
from seriesfeed.operators.filters import after_year

# Largest hour axis that is broadcast: 2**20 hours (about 120 years), 8 bytes per hour.
MAX_BROADCAST_HOURS = 1 << 20

# Series in one partition of a grid. Parquet gives up a column's dictionary beyond 1 MB, about 5,000
# metric names, and then writes the name out again for every hour.
SERIES_PER_PARTITION = 4000


def hour_spine(rows: DataFrame, ts_col: str = "served_ts") -> DataFrame:
    """Distinct hour starts of the rows that have an event time (the observed hour axis)."""
    return (rows.where(F.col(ts_col).isNotNull())
            .select(hour_bucket(ts_col).alias("bucket")).distinct())


def calendar_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every hour start in ``[start, end)``; both bounds are hour starts."""
    n_hours = int((end - start).total_seconds() // 3600)
    return spark.range(max(n_hours, 0)).select(
        F.timestamp_add("HOUR", F.col("id"), ntz(start)).alias("bucket"))


def window_hours(start: dt.datetime, end: dt.datetime) -> int:
    """Upper bound of distinct hours of event times in ``[start, end)``."""
    if end <= start:
        return 0
    first = start.replace(minute=0, second=0, microsecond=0)
    return int((end - first).total_seconds() // 3600) + 1


def grid_partitions(spark: SparkSession, n_series: int = 0) -> int:
    """Partitions of a grid's series side: at least one per core of the cluster, more for many series."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, configured, -(-n_series // SERIES_PER_PARTITION), 1)


def broadcast_hours(spine: DataFrame, bound: int | None = None) -> DataFrame:
    """Broadcasts the hour axis when its size is proven small.

    ``bound`` is a known upper bound (for example the hours of a time window). Without one the
    axis is counted first, a small job over a single column of distinct hours. Beyond
    :data:`MAX_BROADCAST_HOURS` the axis is left to Spark's shuffle-based product.
    """
    if bound is None:
        bound = spine.count()
    return F.broadcast(spine) if bound <= MAX_BROADCAST_HOURS else spine


def series_catalog(facts: DataFrame, dims: Sequence[str], date_col: str = "served_date",
                   year: int = 2014) -> DataFrame:
    """Distinct series over all history after ``year``; NULL is a value of its own."""
    return facts.where(after_year(date_col, year)).select(*dims).distinct()


def hourly_counts(rows: DataFrame, dims: Sequence[str], ts_col: str = "served_ts",
                  count_col: str = "serve_id", name: str = "n") -> DataFrame:
    """Non-NULL ids per hour and series; repeated rows count each time. No zero fill."""
    return (rows.where(F.col(ts_col).isNotNull())
            .groupBy(hour_bucket(ts_col).alias("bucket"), *dims)
            .agg(F.count(count_col).alias(name)))


def _keys_match(left: DataFrame, right: DataFrame, dims: Sequence[str], null_safe: bool):
    conds = [left[d].eqNullSafe(right[d]) if null_safe else left[d] == right[d] for d in dims]
    return reduce(lambda a, b: a & b, conds)


def dense_grid(spine: DataFrame, series: DataFrame, counts: DataFrame, dims: Sequence[str],
               null_safe: bool = True, spine_bound: int | None = None,
               count_name: str = "n", value_name: str = "value", carry: Sequence[str] = (),
               hour_carry: Sequence[str] = (), n_series: int = 0) -> DataFrame:
    """One row per hour of ``spine`` and series of ``series``, valued by ``counts`` or 0.

    ``null_safe=False`` reproduces plain-equality matching: a series with a NULL dimension never
    matches a count and always gets 0. Counts for series outside the catalog are dropped.
    ``carry`` names further columns of ``series`` that every point of the series keeps, and
    ``hour_carry`` those of ``spine`` that every point of the hour keeps. ``n_series``, if known, is
    about the number of series; the grid gets partitions in proportion.
    """
    dims, carry = list(dims), list(carry)
    if not null_safe:
        counts = counts.where(reduce(lambda a, b: a & b, [F.col(d).isNotNull() for d in dims]))
    per_series = (counts.groupBy(*dims)
                  .agg(F.map_from_entries(F.collect_list(F.struct("bucket", count_name))).alias("_hours")))
    s = series.alias("s")
    c = per_series.alias("c")
    joined = s.join(c, _keys_match(s, c, dims, null_safe=True), "left").select(
        *[F.col(f"s.{d}").alias(d) for d in dims], *[F.col(f"s.{k}").alias(k) for k in carry], F.col("c._hours"))
    axis = broadcast_hours(spine, spine_bound)
    spread = joined.repartition(grid_partitions(series.sparkSession, n_series), *dims)
    return spread.crossJoin(axis).select(
        "bucket", *dims,
        F.coalesce(F.try_element_at("_hours", F.col("bucket")), F.lit(0)).cast("long").alias(value_name),
        *carry, *hour_carry)
