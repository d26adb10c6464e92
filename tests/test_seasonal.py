"""Anomaly scores and forecasts against a brute-force computation over made-up serve rows, and the
forecast's held-out accuracy on the sample tables."""

import datetime as dt
import math
from collections import Counter

import pytest

from seriesfeed.operators import seasonal
from seriesfeed.plans import forecast_jobs
from seriesfeed.sources.tables import FACT_SCHEMA
from seriesfeed.spec import DIMS
from tests.fixtures import serve_row

TRAIN_START = dt.datetime(2024, 1, 1)          # a Monday
START, END = dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15, 6)
WEEKS = 2

# Made-up serves: (serve_id, served_ts, institution, display); channel 1, location 1, method 0.
ROWS = [
    *[serve_row(i, "2024-01-01 01:10:00", 1, 1) for i in range(3)],       # week 1, Monday 01:00
    *[serve_row(10 + i, "2024-01-08 01:20:00", 1, 1) for i in range(5)],  # week 2, Monday 01:00
    *[serve_row(100 + i, "2024-01-15 01:30:00", 1, 1) for i in range(20)],  # scored hour: a spike
    serve_row(200, "2024-01-15 01:40:00", 1, 1),
    serve_row(200, "2024-01-15 01:40:00", 1, 1),                          # the same row twice
    serve_row(None, "2024-01-15 01:45:00", 1, 1),                         # no id: not counted
    serve_row(300, "2024-01-01 02:00:00", 2, None),                       # NULL dimension, trained
    serve_row(301, "2024-01-08 02:59:59.999999", 2, None),
    *[serve_row(310 + i, "2024-01-01 03:00:00", 2, None) for i in range(30)],
    *[serve_row(350 + i, "2024-01-08 03:00:00", 2, None) for i in range(30)],  # 03:00 drops to 0
    serve_row(400, "2024-01-14 23:59:59.999999", 3, 1),                   # last training instant
    serve_row(401, "2024-01-15 00:00:00", 3, 1),                          # first scored instant
    serve_row(402, "2023-12-31 23:00:00", 3, 1),                          # before training
    serve_row(500, "2024-02-01 00:00:00", 4, 1),                          # known series, no training
    serve_row(501, None, 4, 2),                                           # no event time
    serve_row(600, "2014-06-01 05:00:00", 5, 1),                          # too old for the catalog
]


def _how(t: dt.datetime) -> int:
    return t.weekday() * 24 + t.hour


def _brute_profiles(rows, key_of, train_start, weeks):
    """(key, how) -> list of the weekly counts, zeros included."""
    train_end = train_start + dt.timedelta(weeks=weeks)
    per_hour = Counter()
    for r in rows:
        t = r[1]
        if r[0] is not None and t is not None and train_start <= t < train_end:
            per_hour[(key_of(r), t.replace(minute=0, second=0, microsecond=0))] += 1
    weekly = {}
    for (key, hour), n in per_hour.items():
        week = (hour - train_start) // dt.timedelta(weeks=1)
        weekly.setdefault((key, _how(hour)), [0] * weeks)[week] += n
    return weekly


def _stats(counts):
    mean = sum(counts) / len(counts)
    return mean, math.sqrt(max(sum(c * c for c in counts) / len(counts) - mean * mean, 0.0))


def _series(r):
    return (r[4], r[5], r[6], r[7], r[8])


def test_anomaly_scores_match_brute_force(spark, scratch):
    facts = spark.createDataFrame(ROWS, FACT_SCHEMA)
    got = forecast_jobs.baseline_anomalies(facts, START, END, WEEKS, scratch).collect()
    catalog = {_series(r) for r in ROWS if r[2] is not None and r[2] >= dt.date(2015, 1, 1)}
    profiles = _brute_profiles(ROWS, _series, TRAIN_START, WEEKS)
    hours = [START + dt.timedelta(hours=h) for h in range(6)]
    values = Counter((_series(r), r[1].replace(minute=0, second=0, microsecond=0))
                     for r in ROWS if r[0] is not None and r[1] is not None and START <= r[1] < END)
    expected = {}
    for s in catalog:
        for h in hours:
            weekly = profiles.get((s, _how(h)))
            mean, spread = _stats(weekly) if weekly else (0.0, 0.0)
            value = values.get((s, h), 0)
            score = (value - mean) / max(spread, math.sqrt(mean), 1.0)
            flag = "spike" if score >= 4 else "drop" if score <= -4 else None
            active = sum(1 for c in weekly if c > 0) if weekly else 0
            expected[(h, *s)] = (value, mean, spread, active, score, flag)
    assert len(got) == len(catalog) * len(hours)
    for r in got:
        e = expected[(r["bucket"], *(r[d] for d in DIMS))]
        assert (r["value"], r["weeks_active"], r["flag"]) == (e[0], e[3], e[5])
        assert r["expected"] == pytest.approx(e[1]) and r["spread"] == pytest.approx(e[2])
        assert r["score"] == pytest.approx(e[4])
    flags = {(r["bucket"].hour, r["institution_id"], r["flag"]) for r in got if r["flag"]}
    assert flags == {(1, 1, "spike"), (3, 2, "drop")}


def test_forecast_matches_brute_force(spark):
    facts = spark.createDataFrame(ROWS, FACT_SCHEMA)
    history_end = START
    got = forecast_jobs.institution_forecast(facts, history_end, WEEKS, horizon_days=2).collect()
    profiles = _brute_profiles(ROWS, lambda r: r[4], TRAIN_START, WEEKS)
    institutions = {key for key, _ in profiles}
    assert len(got) == len(institutions) * 48
    for r in got:
        weekly = profiles.get((r["institution_id"], _how(r["bucket"])))
        mean, spread = _stats(weekly) if weekly else (0.0, 0.0)
        assert r["how"] == _how(r["bucket"])
        assert r["forecast"] == pytest.approx(mean)
        assert r["low"] == pytest.approx(max(mean - 2 * spread, 0.0))
        assert r["high"] == pytest.approx(mean + 2 * spread)


def test_seasonal_forecast_beats_a_flat_mean_on_held_out_days(spark, sf_small):
    result = forecast_jobs.forecast_backtest(spark, sf_small).collect()
    actual = sum(r["actual_total"] for r in result)
    seasonal_err = sum(r["wape"] * r["actual_total"] for r in result if r["wape"] is not None) / actual
    flat_err = sum(r["flat_wape"] * r["actual_total"] for r in result if r["flat_wape"] is not None) / actual
    assert actual > 0 and seasonal_err < flat_err


def test_profile_needs_no_dense_training_grid(spark):
    counts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), 1, 4), (dt.datetime(2024, 1, 8, 5), 1, 2)],
                                   "bucket timestamp_ntz, k bigint, n bigint")
    row = seasonal.hour_of_week_profile(counts, ["k"], weeks=4).collect()[0]
    stats = row["profile"][5]
    assert stats["mean"] == pytest.approx(1.5) and stats["weeks_active"] == 2
    assert stats["spread"] == pytest.approx(math.sqrt((16 + 4) / 4 - 1.5 ** 2))
