"""Small hand-made serve tables for edge cases (made-up rows, built by the tests)."""

from __future__ import annotations

import datetime as dt

from seriesfeed.sources.tables import FACT_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def serve_row(serve_id, served, institution, display, channel=1, location=1, method=0, updated=None,
              served_date="same", offer_id=1):
    served_ts = ts(served) if served else None
    if served_date == "same":
        served_date = served_ts.date() if served_ts else None
    updated_ts = ts(updated) if updated else (served_ts or ts("2024-03-01 00:00:00")) + dt.timedelta(hours=1)
    return (serve_id, served_ts, served_date, updated_ts, institution, channel, location, display, method,
            None, None, None, None, None, None, offer_id)


# The edge fixture: one row per case, channel and location 1 and method 0 throughout.
EDGE_ROWS = [
    serve_row(1, "2024-01-10 09:15:00", 1, 1),            # same day as the start, but earlier
    serve_row(2, "2024-01-10 11:00:00", 1, 1),            # exactly the lower bound
    serve_row(3, "2024-01-10 11:59:59.999999", 1, 1),     # last instant of an hour
    serve_row(None, "2024-01-10 11:30:00", 2, 1),         # no id: not counted
    serve_row(5, "2024-01-10 13:10:00", 1, None),         # NULL dimension; hour 12 is empty
    serve_row(6, "2024-01-11 11:00:00", 2, 1),            # exactly the upper bound
    serve_row(7, "2014-12-31 23:00:00", 9, 1),            # too old for the catalog
    serve_row(8, "2024-02-01 00:00:00", 3, 1),            # series first seen after the window
    serve_row(9, None, 1, 1),                             # no event time
]


def edge_facts(spark):
    return spark.createDataFrame(EDGE_ROWS, FACT_SCHEMA)
