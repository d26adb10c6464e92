"""Group-by rollups of the facts: wide keys, per-institution and per-channel totals, top-k.

All rollups are plain group-bys: Spark aggregates partially on the map side, so a hot key (one
institution may hold a large share of all rows) is reduced within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesfeed.functions.encode import placement_flag
from seriesfeed.functions.times import hour_bucket

# Keys of the wide rollup, in output order (hour, nine ids and two transaction flags).
WIDE_KEYS = ("bucket", "institution_id", "src_channel_id", "channel_id", "src_location_id",
             "location_id", "src_display_id", "display_id", "txn_flag", "src_txn_flag",
             "method_id", "src_method_id")


def wide_rollup(rows: DataFrame, ts_col: str = "served_ts") -> DataFrame:
    """``count(*)`` per hour and the eleven other wide keys; no zero fill."""
    keyed = (rows.withColumn("bucket", hour_bucket(ts_col))
             .withColumn("txn_flag", placement_flag("txn_id"))
             .withColumn("src_txn_flag", placement_flag("src_txn_id")))
    return keyed.groupBy(*WIDE_KEYS).agg(F.count(F.lit(1)).alias("n"))


def top_k(df: DataFrame, k: int, measure: str, keys: Sequence[str], rank_name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``keys`` ascending with NULLs
    last, ranked from 1. Planned as a per-partition top-k merge (``TakeOrderedAndProject``)."""
    order = [F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in keys]]
    top = df.orderBy(*order).limit(k)
    # At most k rows remain; numbering them in one partition is bounded by k.
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def institution_hourly_totals(rows: DataFrame, ts_col: str = "served_ts") -> DataFrame:
    return (rows.where(F.col(ts_col).isNotNull())
            .groupBy(hour_bucket(ts_col).alias("bucket"), "institution_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("serve_id").alias("n_ids")))


def daily_channel_totals(rows: DataFrame) -> DataFrame:
    n_txn = F.count_if(F.col("txn_id") > 1)
    return (rows.where(F.col("served_date").isNotNull())
            .groupBy("served_date", "channel_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("serve_id").alias("n_ids"), n_txn.alias("n_txn"))
            .withColumn("txn_share", F.col("n_txn") / F.col("n_rows")))


def series_activity(rows: DataFrame, dims: Sequence[str], ts_col: str = "served_ts") -> DataFrame:
    """Per series: first and last event, rows, counted ids and distinct active hours."""
    per_hour = (rows.groupBy(*dims, hour_bucket(ts_col).alias("_bucket"))
                .agg(F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"),
                     F.count(F.lit(1)).alias("_rows"), F.count("serve_id").alias("_ids")))
    return (per_hour.groupBy(*dims)
            .agg(F.min("_first").alias("first_served"), F.max("_last").alias("last_served"),
                 F.sum("_rows").cast("long").alias("n_rows"), F.sum("_ids").cast("long").alias("n_ids"),
                 F.count("_bucket").alias("n_hours")))


def hour_of_week(ts) -> F.Column:
    """Hours since Monday 00:00 of the week, 0 to 167."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.pmod(F.dayofweek(ts) + 5, F.lit(7)) * 24 + F.hour(ts)).cast("int")
