"""Global order, positions, request batches and run totals of metric points.

``with_positions`` numbers rows 0, 1, 2, ... in a total order without moving them into one
partition: the rows are range-partitioned on the order keys (Spark samples the keys, so the
ranges stay balanced however skewed the leading key is) and sorted within each range; each
row's index inside its range comes from ``monotonically_increasing_id`` (partition index in the
upper bits, row index in the lower 33 bits), and a tiny table with one row per range supplies
the running offset. Only that table, whose size is the number of ranges, is windowed globally
and broadcast. The order keys must be unique per row so that the order, and thus every
position, is reproducible under task retries and any input partitioning.

The points of a dense grid need no such sort: every hour has a point for every series, so a point's
position follows from the rank of its hour and the rank of its series (``number_hours``,
``number_series``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesfeed.functions.encode import batch_body
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table

_LOCAL_BITS = 33


def order_exprs(keys: Sequence[str], descending: bool = False) -> list[Column]:
    """Ascending (or descending) order with NULLs last on every key."""
    if descending:
        return [F.col(k).desc_nulls_last() for k in keys]
    return [F.col(k).asc_nulls_last() for k in keys]


def order_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sorts by the keys, oldest first, NULLs last."""
    return points.orderBy(*order_exprs(keys))


def range_count(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def with_positions(points: DataFrame, keys: Sequence[str], name: str = "position",
                   ranges: int | None = None, ranged: bool = False) -> DataFrame:
    """Adds the 0-based position of every row in the order of ``keys`` (NULLs last).

    ``ranged`` says that the partitions already are ranges of the first keys, in order."""
    n_ranges = ranges or range_count(points)
    exprs = order_exprs(keys)
    tagged = ((points if ranged else points.repartitionByRange(n_ranges, *exprs))
              .sortWithinPartitions(*exprs)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = snapshot_table(tagged, new_work_dir(points.sparkSession, "positions"))
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per range: the broadcast side is bounded by ``n_ranges``.
    return (tagged.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_mid", "_range", "_local", "_offset"))


def number_series(series: DataFrame, dims: Sequence[str], lanes: int = 1) -> DataFrame:
    """Fixes every series to one of ``lanes`` lanes by a hash of its dimensions and ranks it there.

    Adds ``lane``, ``series_rank`` (from 0, in the order of ``dims``, NULLs last) and
    ``lane_series``, the number of series in the lane.
    """
    laned = series.withColumn("lane", F.pmod(F.xxhash64(F.struct(*dims)), F.lit(lanes)).cast("int"))
    ranked = with_positions(laned, ["lane", *dims], name="_global")
    each = ranked.groupBy("lane").agg(F.min("_global").alias("_first"), F.count(F.lit(1)).alias("lane_series"))
    # One row per lane: bounded by ``lanes``.
    return (ranked.join(F.broadcast(each), "lane")
            .withColumn("series_rank", F.col("_global") - F.col("_first"))
            .drop("_global", "_first"))


def number_hours(spine: DataFrame) -> DataFrame:
    """Adds ``hour_rank``, from 0, to an hour axis; its size is that of the window, not of the data."""
    return spine.withColumn("hour_rank", F.row_number().over(Window.orderBy("bucket")) - 1)


def assign_batches(positioned: DataFrame, size: int = 1000) -> DataFrame:
    """Adds ``batch_id = position div size``: consecutive, oldest first, never empty."""
    return positioned.withColumn("batch_id", F.floor(F.col("position") / size).cast("long"))


def chunk_newest_first(positioned: DataFrame, size: int = 1000) -> DataFrame:
    """Chunks taken from the newest end: chunk 0 holds the newest ``size`` points; no empty chunk."""
    total = positioned.agg(F.count(F.lit(1)).alias("_total"))
    back = F.col("_total") - 1 - F.col("position")
    return (positioned.crossJoin(F.broadcast(total))
            .withColumn("chunk_id", F.floor(back / size).cast("long"))
            .drop("_total"))


def sample_every_nth(positioned: DataFrame, n: int = 1000, position: str = "position") -> DataFrame:
    """Rows at positions 0, n, 2n, ... (an inspection sample; the sampling is the feature)."""
    return positioned.where(F.pmod(F.col(position), F.lit(n)) == 0)


def _sort_key(keys: Sequence[str]) -> Column:
    """A struct that orders like ``keys`` ascending with NULLs last."""
    fields = []
    for k in keys:
        fields.append(F.col(k).isNull().alias(f"_{k}_null"))
        fields.append(F.col(k).alias(f"_{k}"))
    return F.struct(*fields)


def first_last_point(points: DataFrame, keys: Sequence[str], record: str = "record") -> DataFrame:
    """Earliest and latest record in key order, in one aggregate (no sort); empty input gives
    ``n_points`` 0 and NULL records."""
    sk = _sort_key(keys)
    return points.agg(F.count(F.lit(1)).alias("n_points"),
                      F.min_by(F.col(record), sk).alias("first_record"),
                      F.max_by(F.col(record), sk).alias("last_record"))


def run_totals(points: DataFrame, value: str = "value") -> DataFrame:
    """Number of points and sum of their values; both 0 for an empty run."""
    return points.agg(F.count(F.lit(1)).alias("n_points"),
                      F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total_value"))


def batch_bodies(batched: DataFrame, group_keys: Sequence[str] = ("batch_id",),
                 position: str = "position", record: str = "record") -> DataFrame:
    """One request body per batch: the batch's records as a JSON array in position order.

    Each group holds one batch, so it is bounded by the batch size.
    """
    recs = F.array_sort(F.collect_list(F.struct(F.col(position).alias("p"), F.col(record).alias("r"))))
    return (batched.groupBy(*group_keys)
            .agg(F.count(F.lit(1)).alias("n_points"), recs.alias("_recs"))
            .withColumn("body", batch_body(F.transform("_recs", lambda x: x["r"])))
            .drop("_recs"))


def limit_rows(df: DataFrame, n: int | None, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a total order (``None`` keeps every row). An order is required so
    that the cap is reproducible; Spark plans it as a per-partition top-n merge."""
    if not order_by:
        raise ValueError("a row cap needs an order")
    ordered = df.orderBy(*order_exprs(order_by))
    return ordered if n is None else ordered.limit(n)
