"""Hour-of-week profiles of hourly counts, point scoring against them, and seasonal forecasts.

A profile is learned from sparse hourly counts only (hours with at least one serve). For a key
and an hour of the week over ``weeks`` whole weeks, the mean and the spread count the weeks
without a serve as zeros through the fixed number of weeks:

    mean = sum(n) / weeks,   spread = sqrt(max(sum(n * n) / weeks - mean * mean, 0))

so no dense training grid is ever built. Each key's profile is folded into one map
``how -> (mean, spread, weeks_active)`` of at most 168 entries, however skewed the facts are;
the map then travels with the key's row, and every scored or forecast hour looks its entry up
without a join on the hour.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.functions.times import hour_bucket, ntz
from seriesfeed.operators.rollup import hour_of_week
from seriesfeed.operators.series import broadcast_hours, calendar_spine, grid_partitions, window_hours


def sparse_hourly(rows: DataFrame, keys: Sequence[str], start: dt.datetime, end: dt.datetime,
                  ts_col: str = "served_ts", count_col: str = "serve_id") -> DataFrame:
    """Non-NULL ids per hour and key in ``[start, end)``; hours without a row are absent."""
    window = rows.where((F.col(ts_col) >= ntz(start)) & (F.col(ts_col) < ntz(end)))
    return window.groupBy(hour_bucket(ts_col).alias("bucket"), *keys).agg(F.count(count_col).alias("n"))


def hour_of_week_profile(counts: DataFrame, keys: Sequence[str], weeks: int) -> DataFrame:
    """One row per key: ``profile`` maps each hour of the week with a serve to its statistics.

    ``counts`` are sparse hourly counts (``bucket``, keys, ``n``) of ``weeks`` whole weeks.
    """
    n = F.col("n").cast("double")
    per_how = (counts.where(F.col("n") > 0)
               .groupBy(*keys, hour_of_week("bucket").alias("how"))
               .agg(F.sum(n).alias("s"), F.sum(n * n).alias("s2"), F.count(F.lit(1)).alias("active")))
    mean = F.col("s") / F.lit(float(weeks))
    spread = F.sqrt(F.greatest(F.col("s2") / F.lit(float(weeks)) - mean * mean, F.lit(0.0)))
    stats = F.struct(mean.alias("mean"), spread.alias("spread"), F.col("active").cast("int").alias("weeks_active"))
    return (per_how.groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct("how", stats))).alias("profile")))


def attach_profile(series: DataFrame, profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds each series' ``profile`` map (NULL when it had no serve in the training weeks).

    Both sides hold one row per series; keys match NULL-safely (NULL is a value of its own).
    """
    s, p = series.alias("s"), profiles.alias("p")
    cond = None
    for k in keys:
        c = s[k].eqNullSafe(p[k])
        cond = c if cond is None else cond & c
    return s.join(p, cond, "left").select(*[F.col(f"s.{c}") for c in series.columns], F.col("p.profile"))


def _expected(how: F.Column):
    entry = F.try_element_at(F.col("profile"), how)
    return (F.coalesce(entry["mean"], F.lit(0.0)), F.coalesce(entry["spread"], F.lit(0.0)),
            F.coalesce(entry["weeks_active"], F.lit(0)))


def score_points(grid: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Scores each point (``bucket``, ``value``, ``profile``) against its hour of the week.

    ``expected`` is the profile mean (0 for an hour never served in training), ``scale`` the
    larger of the spread, the Poisson noise ``sqrt(expected)`` and 1, so quiet series do not flag
    every small change. ``score = (value - expected) / scale``; ``flag`` is ``spike`` at
    ``score >= threshold``, ``drop`` at ``score <= -threshold``, NULL otherwise.
    """
    mean, spread, active = _expected(hour_of_week("bucket"))
    scored = (grid.withColumn("expected", mean).withColumn("spread", spread)
              .withColumn("weeks_active", active)
              .withColumn("_scale", F.greatest(F.col("spread"), F.sqrt("expected"), F.lit(1.0)))
              .withColumn("score", (F.col("value") - F.col("expected")) / F.col("_scale")))
    flag = (F.when(F.col("score") >= threshold, F.lit("spike"))
            .when(F.col("score") <= -threshold, F.lit("drop")))
    return scored.withColumn("flag", flag).drop("_scale", "profile")


def seasonal_forecast(profiles: DataFrame, keys: Sequence[str], start: dt.datetime, end: dt.datetime,
                      band: float = 2.0) -> DataFrame:
    """Forecast of every hour in ``[start, end)`` for every key of ``profiles``.

    The forecast of an hour is the key's mean count in the same hour of the week (0 when it never
    served then); ``low`` and ``high`` are ``band`` spreads around it, ``low`` clipped at 0. The
    horizon is broadcast only behind its size bound (the hours of the window).
    """
    horizon = broadcast_hours(calendar_spine(profiles.sparkSession, start, end), window_hours(start, end))
    mean, spread, active = _expected(hour_of_week("bucket"))
    spread_keys = profiles.repartition(grid_partitions(profiles.sparkSession), *keys)
    out = spread_keys.crossJoin(horizon).select(
        *keys, "bucket", hour_of_week("bucket").alias("how"), mean.alias("forecast"),
        spread.alias("spread"), active.alias("weeks_active"))
    return (out.withColumn("low", F.greatest(F.col("forecast") - band * F.col("spread"), F.lit(0.0)))
            .withColumn("high", F.col("forecast") + band * F.col("spread")).drop("spread"))

