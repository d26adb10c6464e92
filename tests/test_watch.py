"""The watch over deliveries against a plain loop over all receipts, however they are cut into loads."""

import datetime as dt
import os
import random

import pytest

from seriesfeed.streaming import watch
from seriesfeed.streaming.hourly import read_batches

START = dt.datetime(2024, 3, 1, 8)


def _expected(staged, receipts):
    posts = [r for r in receipts if (r[0], r[1]) in staged]
    found = set()
    for queue, batch in staged:
        if not (own := [r[4] for r in posts if r[0] == queue]):
            continue
        due = min(own) + dt.timedelta(hours=1)
        tries = sorted((r[4], r[3]) for r in posts if r[:2] == (queue, batch) and r[4] <= due)
        if due <= max(r[4] for r in receipts) and not any(s is not None and 200 <= s < 300 for _, s in tries):
            found.add((queue, batch, due, len(tries), tries[-1][1] if tries else None))
    return found


@pytest.mark.parametrize("loads", [1, 4])
def test_overdue_batches_are_reported_once_across_restarts(spark, scratch, loads):
    # Made-up receipts: queues start at different times, some batches are never posted or only succeed too late.
    rng = random.Random(5)
    staged = {(f"queue:{q}", b) for q in range(8) for b in range(4)}
    receipts = [(f"queue:{q}", rng.randrange(5), 1000, rng.choice([200, 503, None]), START + dt.timedelta(minutes=25 * q + m, microseconds=q), 5)
                for q in range(7) for m in [0, *sorted(rng.sample(range(1, 90), 5)), 60]]
    receipts = list({(r[0], r[4]): r for r in receipts}.values())
    receipts.append(("queue:unknown", 0, 1, 200, max(r[4] for r in receipts) + dt.timedelta(minutes=15), 5))
    receipts.sort(key=lambda r: r[4])
    assert len({r[4] for r in receipts}) == len(receipts)
    incoming, out, state, checkpoint = (os.path.join(scratch, x) for x in ("in", "out", "state", "checkpoint"))
    table = spark.createDataFrame(sorted(staged), "queue_name string, batch_no bigint")
    for load in range(loads):
        part = receipts[len(receipts) * load // loads : len(receipts) * (load + 1) // loads]
        spark.createDataFrame(part, watch.RECEIPT_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(watch.RECEIPT_SCHEMA).parquet(incoming)
        watch.overdue_batches_to(stream, table, out, state, checkpoint)
    found = [tuple(r)[:5] for r in read_batches(spark, out, watch.REPORT_SCHEMA).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(staged, receipts)
    assert any(r[3] == 0 for r in found) and any(r[4] == 503 for r in found)
