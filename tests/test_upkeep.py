"""State that outlives a run: all metrics over lanes, the stored catalog, and counts kept by load (made-up rows)."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from seriesfeed.plans.delivery_jobs import ALL_METRICS_POINTS_SQL, all_metrics_daily_run
from tests.oracle import assert_matches, duck_connection


def test_all_metrics_deliver_every_point_in_full_batches(spark, sf_tiny):
    sent = all_metrics_daily_run(spark, sf_tiny).cache()
    assert_matches(sent.select("spec_id", "bucket", "name", "epoch", "value"), duck_connection(sf_tiny), ALL_METRICS_POINTS_SQL)
    assert sent.selectExpr("spec_id", "name", "lane").distinct().count() == sent.select("spec_id", "name").distinct().count()
    batches = sent.groupBy("spec_id", "lane", "batch_id").agg(
        F.count("*").alias("rows"), F.min("bucket").alias("first"), F.max("bucket").alias("last")).withColumnsRenamed(
        {"spec_id": "spec", "batch_id": "batch"}).collect()
    for row in batches:
        later = [x for x in batches if (x.spec, x.lane, x.batch) == (row.spec, row.lane, row.batch + 1)]
        assert row.rows <= (500 if row.spec == 3 else 1000)
        assert not later or (row.rows == (500 if row.spec == 3 else 1000) and row["last"] <= later[0]["first"])
