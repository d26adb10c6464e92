"""Small column functions and helpers."""

import datetime as dt

from seriesfeed.functions.encode import composite_key, placement_flag
from seriesfeed.functions.times import parse_timestamps
from seriesfeed.operators.filters import closed_rows
from seriesfeed.operators.ordering import limit_rows
from seriesfeed.sources.jdbc import JdbcSource


def test_composite_key_is_null_when_any_part_is(spark):
    df = spark.createDataFrame([(1, 2), (1, None)], "a long, b long")
    assert [r[0] for r in df.select(composite_key(["a", "b"])).collect()] == ["1+2", None]


def test_flags(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2,)], "t long")
    assert [r[0] for r in df.select(placement_flag("t")).collect()] == [0, 0, 0, 1]


def test_parse_timestamps_flags_bad_text(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("junk",), (None,)], "t string")
        rows = parse_timestamps(df, "t", out="ts").collect()
        assert [(r["ts"], r["parse_ok"]) for r in rows] == [
            (dt.datetime(2024, 3, 10, 2, 30), True), (None, False), (None, True)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_closed_rows_hold_back_the_open_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 10, 59, 59),), (dt.datetime(2024, 1, 15, 11, 0),)],
                               "ts timestamp_ntz")
    assert closed_rows(df, "ts", dt.datetime(2024, 1, 19, 11, 5, 7)).count() == 1


def test_limit_rows_needs_an_order_and_keeps_all_without_cap(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "a long")
    assert [r[0] for r in limit_rows(df, 2, ["a"]).collect()] == [1, 2]
    assert limit_rows(df, None, ["a"]).count() == 3


def test_jdbc_source_keeps_password_out_of_text():
    src = JdbcSource("jdbc:postgresql://db.invalid/warehouse", "serves", user="u", password="made-up-password")
    assert "made-up-password" not in repr(src)
    assert src.options()["password"] == "made-up-password"
    assert src.options()["preferTimestampNTZ"] == "true"


def test_times_do_not_depend_on_the_session_zone(spark):
    from seriesfeed.functions import times

    moments = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:00:00' AS a, TIMESTAMP_NTZ '2024-03-10 03:00:00.25' AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = moments.select(times.epoch_seconds("a"), times.epoch_seconds("b"), times.seconds_between("a", "b"),
                             times.format_time("a"), times.format_time("b", fractions=True)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (1710036000, 1710039600, 3600.25, "2024-03-10 02:00:00", "2024-03-10 03:00:00.250000")


def test_series_sketch_tells_null_columns_apart(spark):
    from seriesfeed.operators.approx import approx_series_daily

    rows = spark.createDataFrame([("d", 1, 3, None), ("d", 1, None, 3)], "served_date string, x long, y long, z long")
    assert round(approx_series_daily(rows, ["x", "y", "z"]).first()["est"]) == 2
