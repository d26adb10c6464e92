"""Jobs that order, number, batch, sample, export and stage the points of a window.

All of them work on the hour-aligned, NULL-safe points of the sample window
``[2024-02-05 11:00, 2024-02-10 11:00)`` in the total order bucket, then the five dimensions
ascending with NULLs last. ``position`` counts from 0 in that order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.encode import encode_points
from seriesfeed.functions.times import epoch_seconds, ntz
from seriesfeed.operators import ordering as order
from seriesfeed.plans.grid_jobs import (
    DIM_LIST, EXACT_GRID_CTE, ORDER_SQL, REPORT_WINDOW, STANDARD_NAME_SQL, STANDARD_RECORD_SQL,
    exact_window_points,
)
from seriesfeed.plans.points import numbered_grid
from seriesfeed.session import new_work_dir
from seriesfeed.sources import files, ledger, outbox
from seriesfeed.sources.tables import read_table
from seriesfeed.spec import DEFAULT_SPEC, DIMS

ORDER_KEYS = ["bucket", *DIMS]

POSITIONS_CTE = f"""{EXACT_GRID_CTE},
pos AS (SELECT row_number() OVER (ORDER BY {ORDER_SQL}) - 1 AS position, * FROM grid),
enc AS (SELECT *, CAST(epoch(bucket) AS BIGINT) AS epoch, {STANDARD_NAME_SQL} AS name FROM pos),
rec AS (SELECT *, position // 1000 AS batch_id, {STANDARD_RECORD_SQL} AS record FROM enc)"""


def numbered_points(spark: SparkSession, data_dir: str, start=REPORT_WINDOW[0], end=REPORT_WINDOW[1],
                    spec=DEFAULT_SPEC, lanes: int = 1) -> DataFrame:
    """Points of the window with their lanes, positions and batch ids."""
    return numbered_grid(read_table(spark, data_dir, "offer_serves"), spec, start, end, lanes=lanes)


def window_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded points of the window with their positions and batch ids."""
    return encode_points(numbered_points(spark, data_dir), DEFAULT_SPEC)


# --- point_batches ----------------------------------------------------------------------------
POINT_BATCHES_SQL = f"""WITH {POSITIONS_CTE}
SELECT position, batch_id, bucket, {DIM_LIST}, value FROM rec"""


def point_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's global position and its request batch of 1,000, oldest first."""
    return numbered_points(spark, data_dir).select("position", "batch_id", "bucket", *DIMS, "value")


# --- batch_bodies -----------------------------------------------------------------------------
BATCH_BODIES_SQL = f"""WITH {POSITIONS_CTE}
SELECT batch_id, count(*) AS n_points,
       '[' || string_agg(record, ',' || chr(10) ORDER BY position) || chr(10) || ']' AS body
FROM rec GROUP BY batch_id"""


def batch_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request body: the batch's records as a JSON array in position order."""
    return order.batch_bodies(window_records(spark, data_dir)).select("batch_id", "n_points", "body")


# --- newest_first_chunks ----------------------------------------------------------------------
NEWEST_FIRST_CHUNKS_SQL = f"""WITH {POSITIONS_CTE},
c AS (SELECT position, (count(*) OVER () - 1 - position) // 1000 AS chunk_id FROM pos)
SELECT chunk_id, count(*) AS n_points, max(position) AS newest_position, min(position) AS oldest_position
FROM c GROUP BY chunk_id"""


def newest_first_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of 1,000 cut from the newest end; chunk 0 holds the newest points."""
    chunks = order.chunk_newest_first(numbered_points(spark, data_dir))
    return chunks.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max("position").alias("newest_position"),
        F.min("position").alias("oldest_position"))


# --- sample_every_nth -------------------------------------------------------------------------
SAMPLE_EVERY_NTH_SQL = f"""WITH {POSITIONS_CTE}
SELECT position, bucket, {DIM_LIST}, value, record FROM rec WHERE position % 1000 = 0"""


def sample_every_nth(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Every n-th point of the ordered window, starting with the first."""
    recs = window_records(spark, data_dir)
    return order.sample_every_nth(recs, n).select("position", "bucket", *DIMS, "value", "record")


# --- first_last_point -------------------------------------------------------------------------
FIRST_LAST_POINT_SQL = f"""WITH {POSITIONS_CTE}
SELECT count(*) AS n_points, arg_min(record, position) AS first_record,
       arg_max(record, position) AS last_record FROM rec"""


def first_last_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest and latest record of the ordered window; an empty window gives NULLs."""
    points = encode_points(exact_window_points(spark, data_dir), DEFAULT_SPEC)
    return order.first_last_point(points, ORDER_KEYS)


# --- run_totals -------------------------------------------------------------------------------
RUN_TOTALS_SQL = f"""WITH {EXACT_GRID_CTE}
SELECT count(*) AS n_points, CAST(coalesce(sum(value), 0) AS BIGINT) AS total_value FROM grid"""


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and summed values of the window's run; both 0 when empty."""
    return order.run_totals(exact_window_points(spark, data_dir))


# --- export_points_csv ------------------------------------------------------------------------
EXPORT_POINTS_CSV_SQL = f"""WITH {EXACT_GRID_CTE}
SELECT bucket, {DIM_LIST}, value, CAST(epoch(bucket) AS BIGINT) AS epoch FROM grid"""
CSV_POINT_SCHEMA = ("bucket timestamp_ntz, institution_id bigint, channel_id bigint, location_id bigint, "
                    "display_id bigint, method_id bigint, value bigint, epoch bigint")


def export_points(points: DataFrame, path: str) -> DataFrame:
    """Writes the points as CSV with a header (in point order) and returns the file read back."""
    ordered = order.order_points(points, ORDER_KEYS)
    files.export_csv(ordered.select("bucket", *DIMS, "value", epoch_seconds("bucket").alias("epoch")), path)
    return files.read_csv(points.sparkSession, path, CSV_POINT_SCHEMA)


def export_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window's points as a CSV folder with a header line, read back."""
    return export_points(exact_window_points(spark, data_dir), new_work_dir(spark, "export_points_csv"))


# --- stage_outbox -----------------------------------------------------------------------------
STAGE_OUTBOX_SQL = f"""WITH {POSITIONS_CTE}
SELECT CAST(1 AS BIGINT) AS run_id, TIMESTAMP '2024-02-05 11:00:00' AS from_ts,
       TIMESTAMP '2024-02-10 11:00:00' AS to_ts, CAST(0 AS INTEGER) AS lane, position, batch_id, record
FROM rec"""


def outbox_records(records: DataFrame, run_id: int, start, end, lane: int = 0) -> DataFrame:
    return records.select(F.lit(run_id).cast("long").alias("run_id"), ntz(start).alias("from_ts"),
                          ntz(end).alias("to_ts"), F.lit(lane).cast("int").alias("lane"),
                          "position", "batch_id", "record")


def stage_outbox(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """Stages run 1's records of the window in an outbox partitioned by run; returns them read back."""
    path = new_work_dir(spark, "stage_outbox")
    recs = window_records(spark, data_dir)
    outbox.stage_outbox(outbox_records(recs, run_id, *REPORT_WINDOW), path)
    return outbox.read_outbox(spark, path, run_id).drop("batch_range")


# --- record_run -------------------------------------------------------------------------------
def record_run(spark: SparkSession, data_dir: str, run_id: int = 1) -> DataFrame:
    """Computes run 1 of the window and appends its ledger row; returns the ledger read back."""
    started = time.monotonic()
    totals = order.run_totals(exact_window_points(spark, data_dir)).collect()[0]
    runtime = time.monotonic() - started
    path = new_work_dir(spark, "record_run") + "/ledger"
    one = spark.createDataFrame([(int(totals["n_points"]), int(totals["total_value"]))],
                                "n_points bigint, total_value bigint")
    ledger.append_ledger(ledger.ledger_row(one, run_id, *REPORT_WINDOW, dry_run=False,
                                           runtime_seconds=runtime), path)
    return ledger.read_ledger(spark, path)


# --- lane_batches -----------------------------------------------------------------------------
def lane_batches(spark: SparkSession, data_dir: str, lanes: int = 4) -> DataFrame:
    """Points spread over parallel lanes: a series always uses the same lane, time order holds
    within a lane, and each lane is cut into its own batches of 1,000."""
    laned = encode_points(numbered_points(spark, data_dir, lanes=lanes), DEFAULT_SPEC)
    return order.batch_bodies(laned, ["lane", "batch_id"]).select("lane", "batch_id", "n_points", "body")
