"""Estimates for ranges of days against exact answers."""

import datetime as dt
import os

import numpy as np
import pytest

from seriesfeed.operators.day_summaries import estimate_ranges, summarize_days
from seriesfeed.plans.estimate_jobs import FIRST_DAY, all_ranges, date_range_estimates
from seriesfeed.sources.tables import FACT_SCHEMA
from tests.conftest import data_root
from tests.fixtures import serve_row
from tests.oracle import duck_connection

DIM_PLACES = range(4, 9)


def _exact(rows, first, last):
    own = [r for r in rows if r[1] is not None and first <= r[1].date() <= last]
    delays = np.sort([(r[3] - r[1]) / dt.timedelta(hours=1) for r in own])
    quantiles = [delays[-(-len(own) * p // 100) - 1] if own else None for p in (50, 90)]
    return len(own), len({r[0] for r in own} - {None}), len({tuple(r[i] for i in DIM_PLACES) for r in own}), *quantiles


def _check(found, rows):
    for r in found:
        for got, want in zip(r[2:], _exact(rows, r[0], r[1])):
            assert got == want if not want else got == pytest.approx(want, rel=0.05), (r, want)


def test_every_range_of_the_quarter_is_close_to_the_facts(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = duck_connection(folder).sql("SELECT * FROM offer_serves").fetchall()
    found = date_range_estimates(spark, folder).collect()
    assert len({(r[0], r[1]) for r in found}) == len(found) == 91 * 92 // 2
    _check(found[::17], rows)


def test_empty_days_nulls_repeats_and_rows_stamped_before_their_event(spark):
    rows = [serve_row(1, "2024-01-02 10:00:00", 1, 1, updated="2024-01-02 10:00:00"),
            serve_row(1, "2024-01-02 10:00:00", 1, 1, updated="2024-01-02 10:00:00"),
            serve_row(2, "2024-01-02 11:00:00", 1, None, updated="2024-01-02 10:30:00"),
            serve_row(None, "2024-01-05 23:59:59.999999", None, 1, updated="2024-02-05 00:00:00"),
            serve_row(4, None, 1, 1)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    found = estimate_ranges(summarize_days(facts), all_ranges(spark, FIRST_DAY, 7)).collect()
    assert len(found) == 28
    _check(found, rows)
    nothing = estimate_ranges(summarize_days(facts.limit(0)), all_ranges(spark, FIRST_DAY, 2)).collect()
    assert [tuple(r[2:]) for r in nothing] == [(0, 0.0, 0.0, None, None)] * 3
