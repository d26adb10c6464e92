"""Ordered delivery, retries, receipts, the ledger and restarts, with made-up transports."""

import datetime as dt
import os

from pyspark.sql import functions as F
from seriesfeed.plans.batch_jobs import batch_bodies, record_run
from seriesfeed.plans.grid_jobs import HOURLY_POINTS_EXACT_WINDOW_SQL
from seriesfeed.sources import ledger
from tests.fixtures import serve_row
from tests.oracle import duck_connection


class FlakyTransport:
    """Made-up service: answers 503 for the listed batch keys, 200 otherwise; remembers posts in files."""

    def __init__(self, folder, failing=()):
        self.folder = folder
        self.failing = set(failing)

    def post(self, body, key):
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"{key}-{len(os.listdir(self.folder))}.json"), "w") as out:
            out.write(body)
        batch = int(key.rsplit("-", 1)[1])
        return (503, None) if batch in self.failing else (200, None)


def _records(spark, n, lanes=1):
    rows = [(i % lanes, i // 4, i, f'{{"i":{i}}}') for i in range(n)]
    return spark.createDataFrame(rows, "lane int, batch_id long, position long, record string")


def _facts(spark):
    rows = []
    for day in range(8):
        for hour in (1, 5, 9):
            served = f"2024-01-{10 + day:02d} {hour:02d}:15:00"
            rows.append(serve_row(100 * day + hour, served, institution=1 + hour % 2, display=1,
                                  updated=f"2024-01-{10 + day:02d} {hour:02d}:45:00"))
    from seriesfeed.sources.tables import FACT_SCHEMA
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_record_run_appends_one_row_with_the_window_totals(spark, sf_tiny):
    rows = record_run(spark, sf_tiny).collect()
    n, total = duck_connection(sf_tiny).execute(
        f"SELECT count(*), coalesce(sum(value), 0) FROM ({HOURLY_POINTS_EXACT_WINDOW_SQL})").fetchone()
    assert len(rows) == 1
    row = rows[0]
    assert (row["run_id"], row["run_key"], row["dry_run"]) == (1, "run-0000001", False)
    assert (row["from_ts"], row["to_ts"]) == (dt.datetime(2024, 2, 5, 11), dt.datetime(2024, 2, 10, 11))
    assert (row["n_points"], row["total_value"], row["window_seconds"]) == (n, total, 432000.0)
    assert row["runtime_seconds"] >= 0


def test_receipt_of_an_unknown_queue_expects_nothing(spark, scratch):
    from seriesfeed.plans.state_jobs import receipt_consistency

    spark.createDataFrame([("queue:1", 0, "{}")], "queue_name string, seq long, record string").write.parquet(f"{scratch}/metric_queue.parquet")
    (spark.createDataFrame([("queue:9", 0, 5, 200, 1)], "queue_name string, batch_no long, n_points long, status int, elapsed_ms long")
     .withColumn("posted_ts", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/post_receipts.parquet"))
    row = receipt_consistency(spark, scratch).first()
    assert (row["problem"], row["expected"]) == ("no_queue", None)
