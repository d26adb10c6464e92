"""The run ledger: one append-only row per finished run, which is also the next run's pointer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.times import ntz, seconds_between
from seriesfeed.sources.outbox import outbox_exists

LEDGER_SCHEMA = ("run_id bigint, run_key string, from_ts timestamp_ntz, to_ts timestamp_ntz, "
                 "n_points bigint, total_value bigint, dry_run boolean, runtime_seconds double, "
                 "window_seconds double")
LEDGER_COLUMNS = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]


def run_key(run_id) -> F.Column:
    """``run-`` and the run number in seven digits."""
    return F.format_string("run-%07d", run_id)


def ledger_row(totals: DataFrame, run_id: int, from_ts, to_ts, dry_run: bool,
               runtime_seconds: float) -> DataFrame:
    """The ledger row of a run, from its one-row totals (``n_points``, ``total_value``)."""
    return totals.select(
        F.lit(run_id).cast("long").alias("run_id"),
        run_key(F.lit(run_id)).alias("run_key"),
        ntz(from_ts).alias("from_ts"),
        ntz(to_ts).alias("to_ts"),
        F.col("n_points").cast("long"),
        F.col("total_value").cast("long"),
        F.lit(dry_run).alias("dry_run"),
        F.lit(float(runtime_seconds)).alias("runtime_seconds"),
        seconds_between(ntz(from_ts), ntz(to_ts)).cast("double").alias("window_seconds"),
    )


def append_ledger(row: DataFrame, path: str) -> None:
    """Appends the run's row in one write. One writer per ledger: runs of a state folder are serial."""
    row.select(*LEDGER_COLUMNS).coalesce(1).write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not outbox_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)
