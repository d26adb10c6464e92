"""Positions and batches: exact sizes, and independence from how the input is split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesfeed.operators import ordering as order


def _points(spark, n):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(hours=i % 7), i // 7, None if i % 11 == 0 else i % 5, i) for i in range(n)]
    return spark.createDataFrame(rows, "bucket timestamp_ntz, a long, b long, value long")


@pytest.mark.parametrize("n,sizes", [(0, []), (1, [1]), (1000, [1000]), (1001, [1000, 1]),
                                     (2500, [1000, 1000, 500])])
def test_batch_sizes(spark, n, sizes):
    batched = order.assign_batches(order.with_positions(_points(spark, n), ["bucket", "a", "b"]))
    got = [r[1] for r in batched.groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert got == sizes


def test_positions_do_not_depend_on_partitioning(spark):
    pts = _points(spark, 3000)
    expected = sorted(pts.collect(), key=lambda r: (r["bucket"], r["a"], r["b"] is None, r["b"] or 0))
    for parts in (1, 3, 17):
        shuffled = pts.repartition(parts, F.rand(seed=parts))
        got = order.with_positions(shuffled, ["bucket", "a", "b"], ranges=parts + 2).orderBy("position").collect()
        assert [r["position"] for r in got] == list(range(3000))
        assert [r["value"] for r in got] == [r["value"] for r in expected]


def test_newest_first_chunks_have_no_empty_chunk(spark):
    chunks = order.chunk_newest_first(order.with_positions(_points(spark, 2000), ["bucket", "a", "b"]))
    sizes = dict(chunks.groupBy("chunk_id").count().collect())
    assert sizes == {0: 1000, 1: 1000}
    newest = chunks.where("chunk_id = 0").agg(F.min("position")).collect()[0][0]
    assert newest == 1000


def test_first_last_point_tolerates_empty(spark):
    empty = _points(spark, 0).withColumn("record", F.lit("x"))
    row = order.first_last_point(empty, ["bucket", "a", "b"]).collect()[0]
    assert (row["n_points"], row["first_record"], row["last_record"]) == (0, None, None)


def test_first_last_point_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "late"), (1, 2, "mid"), (0, 9, "first")], "a long, b long, record string")
    row = order.first_last_point(df, ["a", "b"]).collect()[0]
    assert (row["first_record"], row["last_record"]) == ("first", "late")


def test_batch_bodies_keep_position_order(spark):
    recs = spark.createDataFrame([(i, i // 2, f'{{"v":{i}}}') for i in (5, 3, 1, 0, 2, 4)],
                                 "position long, batch_id long, record string")
    bodies = {r["batch_id"]: r["body"] for r in order.batch_bodies(recs).collect()}
    assert bodies[0] == '[{"v":0},\n{"v":1}\n]'
    assert bodies[2] == '[{"v":4},\n{"v":5}\n]'


def test_every_series_has_one_lane_and_a_rank_there(spark):
    series = _points(spark, 500).select("a", "b").distinct()
    ranked = order.number_series(series, ["a", "b"], lanes=3).collect()
    assert len(ranked) == len({(x.a, x.b) for x in ranked}) == series.count()
    for lane in range(3):
        own = sorted((x for x in ranked if x.lane == lane), key=lambda x: (x.a, x.b is None, x.b or 0))
        assert own and [x.series_rank for x in own] == list(range(len(own)))
        assert {x.lane_series for x in own} == {len(own)}
