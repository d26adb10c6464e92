"""Approximate aggregates for whole-history sizing: distinct ids, distinct series, quantiles.

They use Spark's mergeable sketches, which aggregate partially on every task and merge small
bounded states in the shuffle: DataSketches HLL for distinct counts (it keeps an exact coupon
list while a group is small, so small hours are not hit by register collisions, and switches to
a fixed 2**14-register array beyond that) and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.functions.times import hour_bucket, hours_between

# log2 of the HLL register count: 2**14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Accuracy parameter of the quantile summaries (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 100000


def distinct_estimate(value: F.Column) -> F.Column:
    """Estimated number of distinct non-NULL values (ints, longs, strings or binary)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).cast("double")


def approx_distinct_hourly(rows: DataFrame, id_col: str = "serve_id", ts_col: str = "served_ts") -> DataFrame:
    return (rows.where(F.col(id_col).isNotNull() & F.col(ts_col).isNotNull())
            .groupBy(hour_bucket(ts_col).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 distinct_estimate(F.col(id_col)).alias("est")))


def series_hash(dims: Sequence[str]) -> F.Column:
    """One number per combination of dimensions, in which NULL is a value of its own."""
    # The hash skips NULLs, so each column's NULL flag tells (1, NULL) from (NULL, 1).
    return F.xxhash64(*[x for d in dims for x in (F.col(d), F.col(d).isNull())])


def approx_series_daily(rows: DataFrame, dims: Sequence[str], date_col: str = "served_date") -> DataFrame:
    """Approximate distinct series per day; a NULL dimension is a value of its own."""
    return rows.groupBy(date_col).agg(distinct_estimate(series_hash(dims)).alias("est"))


def lag_quantiles(rows: DataFrame, ts_col: str = "served_ts", arrival_col: str = "updated_ts",
                  quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per day of the event time: rows and approximate quantiles of the load delay in hours."""
    delay = hours_between(ts_col, arrival_col)
    q = F.percentile_approx(delay, list(quantiles), QUANTILE_ACCURACY)
    out = (rows.where(F.col(ts_col).isNotNull())
           .groupBy(F.col(ts_col).cast("date").alias("day"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("day", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
