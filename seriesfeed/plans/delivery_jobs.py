"""Jobs of the daily feed itself: a resumable run, a dry run, a back-fill, replays and posting.

Each job keeps its state (outbox, receipts, ledger, spool) in a fresh folder below the session's
shared checkpoint folder and delivers through a spool transport (one file per request body), so a
forwarder or a test can inspect exactly what would reach the metrics service. Pass an
``HttpTransport`` to :func:`seriesfeed.plans.incremental.incremental_run` to post for real.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.encode import encode_points
from seriesfeed.functions.times import ntz
from seriesfeed.operators import ordering as order
from seriesfeed.operators import queue as q
from seriesfeed.plans import incremental as inc
from seriesfeed.plans.batch_jobs import numbered_points
from seriesfeed.plans.grid_jobs import (
    ACTIVE_SPECS, CATALOG_CTE, DIM_LIST, ORDER_SQL, STANDARD_NAME_SQL, STANDARD_RECORD_SQL, exact_grid_sql,
    spec_points_sql,
)
from seriesfeed.plans.points import load_spec
from seriesfeed.plans.state_jobs import PARSED_RUN_LOG_SQL, known_runs, run_log_ledger
from seriesfeed.session import new_work_dir
from seriesfeed.sources import delivery
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.ledger import LEDGER_COLUMNS
from seriesfeed.sources.outbox import by_range
from seriesfeed.sources.tables import read_table
from seriesfeed.sources.transport import SpoolTransport
from seriesfeed.spec import DEFAULT_SPEC, MetricSpec

SHIP_NOW = dt.datetime(2024, 2, 14, 9, 5, 7)
BACKFILL_START = dt.datetime(2024, 2, 1)
BACKFILL_RUNS = 29


def _history(spark, data_dir) -> DataFrame:
    """The run store's records as typed ledger rows (the feed's history before this state folder)."""
    return known_runs(run_log_ledger(read_table(spark, data_dir, "run_log"))).select(*LEDGER_COLUMNS)


# --- incremental_ship -------------------------------------------------------------------------
_SHIP_WINDOW_CTE = f"""p AS ({PARSED_RUN_LOG_SQL}),
k AS (SELECT * FROM p WHERE to_ts <= TIMESTAMP '2024-02-10 09:00:00'),
a AS (SELECT CAST(coalesce(max(run_id), 0) + 1 AS BIGINT) AS run_id,
             max(to_ts) FILTER (WHERE simulation = 'False') AS last_to FROM k),
w AS (SELECT run_id, coalesce(CASE WHEN date_trunc('hour', last_to) = last_to THEN last_to
                                   ELSE date_trunc('hour', last_to) + INTERVAL 1 HOUR END,
                              TIMESTAMP '2024-02-05 09:00:00') AS s,
             TIMESTAMP '2024-02-10 09:00:00' AS e FROM a),
f AS (SELECT * FROM offer_serves WHERE updated_ts <= TIMESTAMP '2024-02-14 09:05:07'),
{CATALOG_CTE.replace('FROM offer_serves', 'FROM f')},
{exact_grid_sql('f', '(SELECT s FROM w)', '(SELECT e FROM w)')},
pos AS (SELECT row_number() OVER (ORDER BY {ORDER_SQL}) - 1 AS position, * FROM grid),
enc AS (SELECT *, CAST(epoch(bucket) AS BIGINT) AS epoch, {STANDARD_NAME_SQL} AS name FROM pos),
rec AS (SELECT *, position // 1000 AS batch_id, {STANDARD_RECORD_SQL} AS record FROM enc),
bodies AS (SELECT batch_id, count(*) AS n_points,
                  '[' || string_agg(record, ',' || chr(10) ORDER BY position) || chr(10) || ']' AS body
           FROM rec GROUP BY batch_id)"""
INCREMENTAL_SHIP_SQL = f"""WITH {_SHIP_WINDOW_CTE}
SELECT (SELECT run_id FROM w) AS run_id, batch_id, n_points, body FROM bodies
WHERE (SELECT s FROM w) < (SELECT e FROM w)"""


def incremental_ship(spark: SparkSession, data_dir: str, now: dt.datetime = SHIP_NOW,
                     spec_id: int = 1) -> DataFrame:
    """One resumable daily run at ``now``: window after the last run, dense points, outbox, ordered
    posts of 1,000 points, ledger row. Returns the run's bodies."""
    spec = load_spec(spark, data_dir, spec_id)
    work = new_work_dir(spark, "incremental_ship")
    facts = read_table(spark, data_dir, "offer_serves")
    return inc.incremental_run(spark, facts, spec, f"{work}/state", now, SpoolTransport(f"{work}/spool", packed=True),
                               history=_history(spark, data_dir))


# --- all_metrics_daily_run --------------------------------------------------------------------
DAILY_NOW = dt.datetime(2024, 2, 14, 11, 5, 7)
_ARRIVED = "(SELECT * FROM offer_serves WHERE updated_ts <= TIMESTAMP '2024-02-14 11:05:07')"
# End of each active definition's day: its own lag before the run, on the hour.
_DAY_ENDS = {1: dt.datetime(2024, 2, 10, 11), 2: dt.datetime(2024, 2, 10, 11), 3: dt.datetime(2024, 2, 11, 11)}
# Lanes and batches are left out, since any spread of the series over lanes is right.
ALL_METRICS_POINTS_SQL = "\nUNION ALL\n".join(
    "SELECT spec_id, bucket, name, epoch, value FROM ("
    + spec_points_sql(*s, facts=_ARRIVED, start=str(_DAY_ENDS[s[0]] - dt.timedelta(days=1)), end=str(_DAY_ENDS[s[0]])) + ")"
    for s in ACTIVE_SPECS)


def all_metrics_daily_run(spark: SparkSession, data_dir: str, now: dt.datetime = DAILY_NOW, lanes: int = 4) -> DataFrame:
    """The daily run of every active metric definition; returns the points as they were delivered."""
    rows = read_table(spark, data_dir, "metric_specs").where("active").orderBy("spec_id").collect()
    specs = [replace(MetricSpec.from_row(row), lookback_days=1) for row in rows]
    work = new_work_dir(spark, "all_metrics_daily_run")
    sent = inc.run_all_metrics(spark, read_table(spark, data_dir, "offer_serves"), specs, f"{work}/state", now,
                               SpoolTransport(f"{work}/spool", packed=True), lanes)
    point = F.from_json("record", "name string, timestamp bigint, value bigint")
    return sent.withColumn("point", point).select(
        "spec_id", "lane", "batch_id",
        F.timestamp_add("SECOND", F.col("point.timestamp"), ntz(dt.datetime(1970, 1, 1))).alias("bucket"),
        "point.name", F.col("point.timestamp").alias("epoch"), "point.value")


# --- dry_run_manifest -------------------------------------------------------------------------
DRY_RUN_MANIFEST_SQL = f"""WITH {_SHIP_WINDOW_CTE}
SELECT batch_id, n_points, CAST(octet_length(encode(body)) AS BIGINT) AS body_bytes, substr(body, 1, 300) AS head
FROM bodies WHERE (SELECT s FROM w) < (SELECT e FROM w)"""


def dry_run_manifest(spark: SparkSession, data_dir: str, now: dt.datetime = SHIP_NOW,
                     spec_id: int = 1) -> DataFrame:
    """Simulated run: every batch of the next run, nothing posted or staged, a dry-run ledger row."""
    spec = load_spec(spark, data_dir, spec_id)
    work = new_work_dir(spark, "dry_run_manifest")
    facts = read_table(spark, data_dir, "offer_serves")
    return inc.dry_run(spark, facts, spec, f"{work}/state", now, history=_history(spark, data_dir))


# --- backfill_windows -------------------------------------------------------------------------
BACKFILL_WINDOWS_SQL = f"""WITH {CATALOG_CTE},
{exact_grid_sql('offer_serves', "TIMESTAMP '2024-02-01 00:00:00'", "TIMESTAMP '2024-03-01 00:00:00'")}
SELECT CAST(date_diff('day', DATE '2024-02-01', CAST(bucket AS DATE)) + 1 AS INTEGER) AS run_no,
       bucket, {DIM_LIST}, value FROM grid"""


def backfill_windows(spark: SparkSession, data_dir: str, first_start: dt.datetime = BACKFILL_START,
                     runs: int = BACKFILL_RUNS) -> DataFrame:
    """Catches up a month with chained daily runs, each starting at the previous run's end."""
    spec = load_spec(spark, data_dir, 1)
    work = new_work_dir(spark, "backfill_windows")
    facts = read_table(spark, data_dir, "offer_serves")
    return inc.backfill(spark, facts, spec, f"{work}/state", first_start, runs)


# --- replay_outbox ----------------------------------------------------------------------------
REPLAY_OUTBOX_SQL = """
WITH b AS (SELECT queue_name, seq // 1000 AS batch_no, seq, record FROM metric_queue),
lr AS (SELECT queue_name, batch_no, arg_max_null(status, posted_ts) AS status FROM post_receipts GROUP BY ALL),
owed AS (SELECT b.* FROM b LEFT JOIN lr USING (queue_name, batch_no)
         WHERE lr.batch_no IS NULL OR NOT coalesce(lr.status BETWEEN 200 AND 299, false))
SELECT queue_name, batch_no, count(*) AS n_points,
       '[' || string_agg(record, ',' || chr(10) ORDER BY seq) || chr(10) || ']' AS body
FROM owed GROUP BY ALL"""


def owed_batches(queue: DataFrame, receipts: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Records of batches with no receipt, or whose latest receipt is not a success."""
    batched = q.queue_batches(queue, batch_size)
    latest = q.latest_receipts(receipts)
    done = latest.where(q.delivered(F.col("status"))).select("queue_name", "batch_no")
    return batched.join(done, ["queue_name", "batch_no"], "left_anti")


def replay_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the batches staged queues still owe, posts them per queue in batch order and
    records a receipt per attempt; delivered batches are never resent."""
    work = new_work_dir(spark, "replay_outbox")
    owed = owed_batches(read_table(spark, data_dir, "metric_queue"), read_table(spark, data_dir, "post_receipts"))
    bodies = order.batch_bodies(owed, ["queue_name", "batch_no"], position="seq")
    result = snapshot_table(bodies.select("queue_name", "batch_no", "n_points", "body"), f"{work}/owed")
    records = owed.select(F.col("queue_name").alias("lane"), F.col("batch_no").alias("batch_id"),
                          F.col("seq").alias("position"), "record")
    delivery.ship_records(records, SpoolTransport(f"{work}/spool", packed=True), f"{work}/receipts",
                          lanes=max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), key_prefix="replay")
    return result


# --- post_batches -----------------------------------------------------------------------------
def post_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts every batch of the sample window in order (timeout and bounded retry per batch) and
    returns one receipt per attempt."""
    work = new_work_dir(spark, "post_batches")
    points = by_range(numbered_points(spark, data_dir).withColumn("lane", F.lit(0)))
    recs = encode_points(points, DEFAULT_SPEC).select("lane", "batch_id", "position", "record")
    return delivery.ship_records(recs, SpoolTransport(f"{work}/spool", packed=True), f"{work}/receipts", key_prefix="post", together=True)
