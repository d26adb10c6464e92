"""Summaries of each day of serves, small enough to keep for ever, that answer any range of days.

A day keeps its number of rows, two distinct-count sketches (serves and series) and a histogram of load delays
whose bins grow by a fixed factor, so that a quantile is right to within 1 % of its own value however the
delays are spread. A range needs no more than two lookups of each kind, whatever its length:

* Sketches may be united twice without harm, so the two longest stored blocks that start and end with
  the range cover it, overlapping in the middle. Blocks are kept for every day and power of two.
* Histograms add up, so a range is the running total at its end less the one before its start.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesfeed.functions.times import epoch_micros
from seriesfeed.operators.approx import HLL_LG_K, series_hash
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.tables import spread_thin_scan
from seriesfeed.spec import DIMS

#: Each histogram bin ends this much further out than the one before.
GROWTH = 1.02
#: Most bytes of stored blocks that are sent to every task; larger ones are joined by shuffling.
BROADCAST_BYTES = 64 << 20


def delay_bin(micros: F.Column) -> F.Column:
    """Number of the bin of a delay in microseconds: 0 for none, negative for rows stamped before their event."""
    size = F.ceil(F.ln(F.abs(micros)) / math.log(GROWTH)).cast("int") + 1
    return F.when(micros == 0, 0).otherwise(F.signum(micros).cast("int") * size)


def bin_hours(number: F.Column) -> F.Column:
    """The delay in hours that lies within 1 % of every delay of a bin."""
    middle = 2 * F.pow(F.lit(GROWTH), F.abs(number) - 1) / (1 + GROWTH)
    return F.when(number == 0, 0.0).otherwise(F.signum(number) * middle / 3.6e9)


def summarize_days(rows: DataFrame, dims: Sequence[str] = DIMS, id_col: str = "serve_id",
                   ts_col: str = "served_ts", arrival_col: str = "updated_ts") -> DataFrame:
    """One row per day of the event time; rows without an event time belong to no day."""
    rows = rows.where(F.col(ts_col).isNotNull()).withColumn("day", F.col(ts_col).cast("date"))
    sketches = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(id_col, HLL_LG_K).alias("serves"),
        F.hll_sketch_agg(series_hash(dims), HLL_LG_K).alias("series"))
    number = delay_bin(epoch_micros(arrival_col) - epoch_micros(ts_col)).alias("bin")
    delays = (rows.where(F.col(arrival_col).isNotNull()).groupBy("day", number).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("day").agg(F.collect_list(F.struct("bin", "n")).alias("delays")))
    return sketches.join(delays, "day", "left")


def _calendar(ranges: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return ranges.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def _blocks(summaries: DataFrame, days: DataFrame, longest: int, folder: str) -> DataFrame:
    """Sketches of every block of 1, 2, 4, ... days, by first day and `level`, the power of two."""
    spark = summaries.sparkSession
    level = snapshot_table(days.join(summaries.select("day", "serves", "series"), "day", "left"), f"{folder}/level=0")
    for power in range(1, longest.bit_length()):
        later = level.select(F.date_sub("day", 1 << (power - 1)).alias("day"), F.col("serves").alias("more"), F.col("series").alias("others"))
        united = level.join(later, "day", "left").select(
            "day", F.coalesce(F.hll_union("serves", "more"), "serves", "more").alias("serves"),
            F.coalesce(F.hll_union("series", "others"), "series", "others").alias("series"))
        level = snapshot_table(united, f"{folder}/level={power}")
    return spark.read.parquet(folder)


def _running_totals(summaries: DataFrame, days: DataFrame) -> tuple[DataFrame, F.Column]:
    """Per day, rows and delays (`up_to`, one number per bin: all up to that bin) since the first day; and the bins in order."""
    bins = summaries.select("day", F.inline("delays"))
    # The bins of all 64-bit numbers of microseconds are fewer than 4,500.
    used = F.lit(sorted(x.bin for x in bins.select("bin").distinct().collect()) or [0])
    grid = days.select("day", F.explode(used).alias("bin")).join(bins, ["day", "bin"], "left")
    by_day = grid.select("day", "bin", F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("bin").orderBy("day")).alias("n"))
    by_bin = by_day.select("day", "bin", F.sum("n").over(Window.partitionBy("day").orderBy("bin")).alias("n"))
    delays = by_bin.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("bin", "n"))).getField("n").alias("up_to"))
    # One row per day: a single task is enough for the running number of rows.
    counts = days.join(summaries.select("day", "n_rows"), "day", "left").select(
        "day", F.sum(F.coalesce("n_rows", F.lit(0))).over(Window.orderBy("day")).alias("rows_up_to"))
    return counts.join(delays, "day").withColumn("delays_up_to", F.element_at("up_to", -1)), used


def estimate_ranges(summaries: DataFrame, ranges: DataFrame, percents: Sequence[int] = (50, 90)) -> DataFrame:
    """Rows, distinct serves and series, and delay quantiles in hours of each range `from_day` to `to_day`, both included.

    Reads the stored `summaries` only. Distinct counts have a standard error of 0.8 %. A range without rows
    gets zeros and NULL delays."""
    spark, folder = ranges.sparkSession, new_work_dir(ranges.sparkSession, "range_estimates")
    length = F.date_diff("to_day", "from_day") + 1
    first, last, longest = ranges.agg(F.min("from_day"), F.max("to_day"), F.max(length)).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    summaries = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))

    blocks = _blocks(summaries, _calendar(ranges, first, last), longest or 1, f"{folder}/blocks")
    size = blocks.agg(F.sum(F.octet_length("serves") + F.octet_length("series"))).first()[0] or 0
    sent = F.broadcast if size <= BROADCAST_BYTES else (lambda table: table)
    level = F.length(F.bin(length)) - 1  # exact, unlike a logarithm
    head = sent(blocks.select(F.col("level"), F.col("day").alias("from_day"), F.col("serves").alias("s1"), F.col("series").alias("d1")))
    tail = sent(blocks.select(F.col("level"), F.col("day").alias("tail_day"), F.col("serves").alias("s2"), F.col("series").alias("d2")))
    placed = spread_thin_scan(ranges).withColumn("level", level).withColumn("tail_day", F.expr("date_sub(to_day, cast(shiftleft(1, level) - 1 AS int))"))

    def distinct(one: str, other: str) -> F.Column:
        return F.coalesce(F.hll_sketch_estimate(F.coalesce(F.hll_union(one, other), one, other)), F.lit(0)).cast("double")

    counted = placed.join(head, ["level", "from_day"]).join(tail, ["level", "tail_day"]).select(
        "from_day", "to_day", distinct("s1", "s2").alias("n_serves"), distinct("d1", "d2").alias("n_series"))

    totals, bins = _running_totals(summaries, _calendar(ranges, first - dt.timedelta(days=1), last))
    totals = snapshot_table(totals, f"{folder}/totals")
    end = totals.select(F.col("day").alias("to_day"), F.col("rows_up_to").alias("r1"), F.col("delays_up_to").alias("n1"), F.col("up_to").alias("u1"))
    start = totals.select(F.date_add("day", 1).alias("from_day"), F.col("rows_up_to").alias("r0"), F.col("delays_up_to").alias("n0"), F.col("up_to").alias("u0"))
    within = counted.join(end, "to_day").join(start, "from_day").withColumn("up_to", F.zip_with("u1", "u0", lambda a, b: a - b))
    delays = F.col("n1") - F.col("n0")

    def quantile(percent: int) -> F.Column:
        # The totals never fall from bin to bin, so the bins that hold too few delays come first.
        below = F.size(F.filter("up_to", lambda n: n * 100 < delays * percent))
        return F.when(delays > 0, bin_hours(F.get(bins, below)))

    return within.select("from_day", "to_day", (F.col("r1") - F.col("r0")).alias("n_rows"), "n_serves", "n_series",
                         *[quantile(p).alias(f"delay_p{p}") for p in percents])
