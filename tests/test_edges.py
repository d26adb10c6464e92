"""Hand-computed cases: window profiles, NULL handling, boundaries, golden record, time zones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from seriesfeed.functions.encode import metric_name, metric_record
from seriesfeed.functions.times import cutoff_hour, epoch_seconds, hour_bucket, parse_run_time
from seriesfeed.plans import state_jobs
from seriesfeed.plans.points import numbered_grid, pipeline_grid, reference_grid
from seriesfeed.sources.ledger import read_ledger
from seriesfeed.spec import DEFAULT_SPEC, MetricSpec
from tests.fixtures import edge_facts

START, END = dt.datetime(2024, 1, 10, 11), dt.datetime(2024, 1, 11, 11)


def _nonzero(grid):
    rows = grid.where("value > 0").select("bucket", "institution_id", "display_id", "value").collect()
    return sorted((r[0].strftime("%m-%d %H"), r[1], r[2], r[3]) for r in rows)


def test_reference_profile(spark):
    grid = reference_grid(edge_facts(spark), DEFAULT_SPEC, START.date(), END.date())
    assert grid.count() == 16
    assert grid.agg(F.sum("value")).collect()[0][0] == 4
    assert _nonzero(grid) == [("01-10 09", 1, 1, 1), ("01-10 11", 1, 1, 2), ("01-11 11", 2, 1, 1)]


def test_pipeline_profile_is_null_safe_and_half_open(spark):
    grid = pipeline_grid(edge_facts(spark), DEFAULT_SPEC, START, END)
    assert grid.count() == 8
    assert _nonzero(grid) == [("01-10 11", 1, 1, 2), ("01-10 13", 1, None, 1)]


def test_calendar_axis_covers_every_hour(spark):
    grid = pipeline_grid(edge_facts(spark), DEFAULT_SPEC, START, END, calendar=True)
    assert grid.count() == 96
    assert grid.agg(F.sum("value")).collect()[0][0] == 3


@pytest.mark.parametrize("lanes", [1, 3])
def test_positions_follow_the_order_of_hours_and_series(spark, lanes):
    facts, dims = edge_facts(spark), DEFAULT_SPEC.dims
    found = numbered_grid(facts, DEFAULT_SPEC, START, END, lanes=lanes)
    points = pipeline_grid(facts, DEFAULT_SPEC, START, END)
    assert sorted(found.select(points.columns).collect(), key=repr) == sorted(points.collect(), key=repr)
    rows = found.collect()
    assert len({tuple(x[d] for d in dims) for x in rows}) == len({(x.lane, *(x[d] for d in dims)) for x in rows})
    for lane in {x.lane for x in rows}:
        own = sorted((x for x in rows if x.lane == lane), key=lambda x: (x.bucket, *((x[d] is None, x[d] or 0) for d in dims)))
        assert [x.position for x in own] == list(range(len(own)))
        assert all(x.batch_id == x.position // DEFAULT_SPEC.batch_size for x in own)


def test_golden_record(spark):
    labels = ("InstitutionID", "OfferID", "SourceChannelID", "LocationID", "SourceDisplayID", "DisplayID",
              "MarkServedMethodID", "SourceMarkServedMethodID")
    values = (5555, 110171, 5, 7, 7, 2, 0, 13)
    df = spark.createDataFrame([(dt.datetime(2016, 8, 19, 14), 13, *values)],
                               "bucket timestamp_ntz, value long, " + ", ".join(f"c{i} long" for i in range(8)))
    name = metric_name(labels, [F.col(f"c{i}") for i in range(8)], "1", "offerserved_counts_per_hour")
    rec = df.select(metric_record(name, epoch_seconds("bucket"), "value", '{"target_type":"counter"}')).collect()[0][0]
    expected = ('{"name":"ver=1.InstitutionID=5555.OfferID=110171.SourceChannelID=5.LocationID=7.'
                'SourceDisplayID=7.DisplayID=2.MarkServedMethodID=0.SourceMarkServedMethodID=13.'
                'what=offerserved_counts_per_hour","timestamp": 1471615200,"value": 13,"tags": {"target_type":"counter"} }')
    assert json.loads(rec) == json.loads(expected)


def test_cutoff_never_closes_an_hour_early():
    cases = {
        dt.datetime(2024, 1, 19, 11, 5, 7): dt.datetime(2024, 1, 15, 11),
        dt.datetime(2024, 1, 19, 11, 58, 59): dt.datetime(2024, 1, 15, 11),
        dt.datetime(2024, 1, 19, 11, 59, 30): dt.datetime(2024, 1, 15, 11),
        dt.datetime(2024, 1, 19, 0, 0, 0): dt.datetime(2024, 1, 15, 0),
    }
    for now, bound in cases.items():
        assert cutoff_hour(now, 96) == bound


def test_hour_bucket_and_epoch_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2016, 8, 19, 14))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(hour_bucket("a"), epoch_seconds("b")).collect()[0]
        assert row[0] == dt.datetime(2024, 3, 10, 2)
        assert row[1] == 1471615200
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_run_time_text_layouts(spark):
    df = spark.createDataFrame([("2024-02-20 10:59:07",), ("2024-02-20 10:59:07.123456",), ("2024-02-30 10:00:00",),
                                ("2024-02-20 10:59",), ("2024-02-20 10:59:07.12",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_run_time("t")).collect()]
    assert got == [dt.datetime(2024, 2, 20, 10, 59, 7), dt.datetime(2024, 2, 20, 10, 59, 7, 123456),
                   None, None, None, None, None]


def test_spec_rejects_unparseable_labels():
    with pytest.raises(ValueError):
        MetricSpec(labels=("A.B",), columns=("institution_id",))
    with pytest.raises(ValueError):
        MetricSpec(tags="[1]")


def made_up_record(timestamp):
    """An invented staged record of the standard metric with this text as its timestamp."""
    name = "ver=1.InstitutionID=1.ChannelID=1.LocationID=1.DisplayID=1.MarkServedMethodID=0.what=offerserved_counts_per_hour"
    return f'{{"name":"{name}","timestamp": {timestamp},"value": 2,"tags": {{}} }}'


def test_timestamps_in_milliseconds_and_with_small_fractions(spark, scratch):
    texts = ["1704877200", "1704877200.0", "1704877200.0000001", "1708822800000", "1708822800000000000", "1.5e3", "1704877200.5"]
    queue = [("queue:1", i, made_up_record(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(queue, "queue_name string, seq bigint, record string").write.parquet(f"{scratch}/metric_queue.parquet")
    edge_facts(spark).write.parquet(f"{scratch}/offer_serves.parquet")
    parsed = {x.seq: x.epoch for x in state_jobs.queue_record_parse(spark, scratch).where("parse_ok").collect()}
    assert parsed == {0: 1704877200, 1: 1704877200, 3: 1708822800000, 4: 1708822800000000000, 5: 1500}
    assert {x.seq: x.current for x in state_jobs.shipped_vs_current_counts(spark, scratch).collect()} == {0: 1, 1: 1, 3: 0, 4: 0, 5: 0}
    assert state_jobs.queue_series_catalog(spark, scratch).first().n_records == 5
    assert state_jobs.shipped_hourly_totals(spark, scratch).count() == 4


def test_reconciliation_of_a_run_from_the_year_zero(spark, scratch):
    run = [("run-0000001", "0000-01-01 00:00:00", "2024-01-11 00:00:00", "3", "5", "False", "1.0", None)]
    names = "run_key, from_text, to_text, rows_text, counts_text, simulation, runtime_text, delta_text".replace(",", " string,") + " string"
    spark.createDataFrame(run, names).write.parquet(f"{scratch}/run_log.parquet")
    edge_facts(spark).write.parquet(f"{scratch}/offer_serves.parquet")
    assert state_jobs.run_reconciliation(spark, scratch).first().recomputed == 5
