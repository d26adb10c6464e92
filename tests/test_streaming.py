"""Streams over made-up serve files: closed hours equal the batch rule, also after a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from seriesfeed.session import ROCKSDB_STATE_STORE, STATE_STORE_KEY, build_session
from seriesfeed.sources.tables import FACT_SCHEMA
from seriesfeed.streaming import hourly as st
from tests.fixtures import serve_row


def _rows():
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(120):
        served = base + dt.timedelta(hours=i)
        arrive = served + dt.timedelta(hours=(i * 37) % 130)
        rows.append(serve_row(i, served.isoformat(sep=" "), institution=1 + i % 3, display=None if i % 10 == 0 else 1,
                              updated=arrive.isoformat(sep=" ")))
        rows.append(serve_row(None if i % 4 == 0 else 1000 + i, served.isoformat(sep=" "), institution=1, display=1,
                              updated=(arrive + dt.timedelta(minutes=5)).isoformat(sep=" ")))
    return rows


def _write_files(spark, rows, folder, start, stop, parts=4):
    """Writes files ``start`` to ``stop - 1`` of ``parts`` arrival-ordered files of ``rows``."""
    ordered = sorted(rows, key=lambda r: r[3])
    chunk = max(len(ordered) // parts, 1)
    for i in range(start, stop):
        piece = ordered[i * chunk:(i + 1) * chunk] if i < parts - 1 else ordered[i * chunk:]
        staging = os.path.join(folder + "_staging", f"{i:03d}")
        spark.createDataFrame(piece, FACT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
        src = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
        target = os.path.join(folder, f"in-{i:03d}.parquet")
        with open(os.path.join(staging, src), "rb") as a, open(target, "wb") as b:
            b.write(a.read())
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _expected(rows, lag=96):
    clock = max(r[3] for r in rows)
    out = {}
    for r in rows:
        if r[0] is None or r[1] is None:
            continue
        bucket = r[1].replace(minute=0, second=0, microsecond=0)
        close = bucket + dt.timedelta(hours=lag + 1)
        if r[3] < close and close <= clock:
            key = (bucket, r[4], r[7])
            out[key] = out.get(key, 0) + 1
    return out


def test_hourly_count_stream_resumes_without_repeats(spark, scratch):
    rows = _rows()
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _write_files(spark, rows, incoming, 0, 2)
    st.to_table(st.hourly_count_stream(st.read_serve_stream(spark, incoming, 1)), out, ck)
    _write_files(spark, rows, incoming, 2, 4)
    st.to_table(st.hourly_count_stream(st.read_serve_stream(spark, incoming, 1)), out, ck)
    got = spark.read.parquet(out)
    assert got.groupBy("bucket", *[c for c in got.columns if c.endswith("_id")]).count().where("count > 1").count() == 0
    result = {(r["bucket"], r["institution_id"], r["display_id"]): r["n"] for r in got.collect()}
    assert result == _expected(rows)


def test_rows_stamped_before_their_hour_do_not_close_earlier_hours(spark, scratch):
    # The second row carries an update time just before its serve hour; the third is still in time for its hour.
    rows = [serve_row(1, "2024-01-01 00:30:00", 1, 1, updated="2024-01-01 01:00:00"),
            serve_row(2, "2024-01-05 01:10:00", 1, 1, updated="2024-01-05 00:10:00"),
            serve_row(3, "2024-01-01 00:40:00", 1, 1, updated="2024-01-05 00:50:00"),
            serve_row(4, "2024-01-20 00:00:00", 1, 1, updated="2024-01-20 00:00:00")]
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for part in range(4):
        _write_files(spark, rows, incoming, part, part + 1)
        st.to_table(st.hourly_count_stream(st.read_serve_stream(spark, incoming, 1)), out, ck)
    result = {(r["bucket"], r["institution_id"], r["display_id"]): r["n"] for r in spark.read.parquet(out).collect()}
    assert result == _expected(rows) and result[dt.datetime(2024, 1, 1), 1, 1] == 2


def test_catalog_corrects_the_first_serve_and_dense_points_match_brute_force(spark, scratch):
    rows = _rows() + [serve_row(900, "2023-12-30 00:00:00", 1, 1, updated="2024-01-09 00:00:00")]
    incoming, catalog, out = (os.path.join(scratch, x) for x in ("incoming", "catalog", "out"))
    os.makedirs(incoming)
    _write_files(spark, rows, incoming, 0, 4)
    for _ in range(2):
        st.series_catalog_to(st.read_serve_stream(spark, incoming, 1), catalog, os.path.join(scratch, "ck1"))
    found = {(r["institution_id"], r["display_id"]): (r["first_arrival"], r["first_served"]) for r in st.read_catalog(spark, catalog).collect()}
    series = {(r[4], r[7]) for r in rows}
    assert found == {s: (min(r[3] for r in rows if (r[4], r[7]) == s), min(r[1] for r in rows if (r[4], r[7]) == s)) for s in series}
    st.dense_points_to(st.hourly_count_stream(st.read_serve_stream(spark, incoming, 1)), catalog, out, os.path.join(scratch, "ck2"))
    counts = _expected(rows)
    points = {(r["bucket"], r["institution_id"], r["display_id"]): r["value"] for r in st.read_batches(spark, out, st.DENSE_SCHEMA).collect()}
    assert points == {(h, *s): counts.get((h, *s), 0) for h in {k[0] for k in counts} for s in series if found[s][0] < h + dt.timedelta(hours=97)}


def test_late_rows_and_first_arrivals(spark, scratch):
    rows = _rows() + [serve_row(5, "2024-01-01 05:00:00", 1, 1, updated="2024-03-01 00:00:00")]
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    _write_files(spark, rows, incoming, 0, 4)
    st.to_table(st.late_row_stream(st.read_serve_stream(spark, incoming, 1)), os.path.join(scratch, "late"),
                os.path.join(scratch, "ck1"))
    late = spark.read.parquet(os.path.join(scratch, "late"))
    expected_late = sum(1 for r in rows if r[1] is not None and
                        r[3] >= r[1].replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=97))
    assert late.count() == expected_late
    again = os.path.join(scratch, "again")
    os.makedirs(again)
    for start, stop in ((0, 2), (2, 4)):  # stopped after half of the files, then resumed
        _write_files(spark, rows, again, start, stop)
        st.first_arrivals_to(st.read_serve_stream(spark, again, 1), os.path.join(scratch, "first"), os.path.join(scratch, "ck2"))
    first = spark.read.parquet(os.path.join(scratch, "first"))
    assert first.groupBy("serve_id").count().where("count > 1").count() == 0
    five = first.where("serve_id = 5").collect()[0]
    assert five["updated_ts"] < dt.datetime(2024, 3, 1)
    assert first.count() == len({r[0] for r in rows if r[0] is not None})


def test_ingest_quarantines_rows_without_time(spark, scratch):
    rows = _rows() + [serve_row(77, None, 1, 1, updated="2024-01-02 00:00:00")]
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    _write_files(spark, rows, incoming, 0, 4)
    st.ingest_to(st.read_serve_stream(spark, incoming, 1), os.path.join(scratch, "t"), os.path.join(scratch, "q"),
                 os.path.join(scratch, "ck"))
    table = spark.read.schema(st.INGEST_SCHEMA).parquet(os.path.join(scratch, "t"))
    assert table.count() == len(rows) - 1
    assert table.where(F.col("part_date") != F.col("served_ts").cast("date")).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == 1


def test_session_puts_stream_state_in_rocksdb_unless_a_store_is_named(spark):
    prior = spark.conf.get(STATE_STORE_KEY, None)
    hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.unset(STATE_STORE_KEY)
        assert build_session().conf.get(STATE_STORE_KEY) == ROCKSDB_STATE_STORE
        spark.conf.set(STATE_STORE_KEY, hdfs)
        assert build_session().conf.get(STATE_STORE_KEY) == hdfs
    finally:
        if prior is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, prior)
