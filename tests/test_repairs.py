"""Batches under two limits and a history that is sent again after a stop (made-up rows)."""

import datetime as dt
import os
import random

import pytest

from seriesfeed.operators import size_batches
from seriesfeed.operators.size_batches import batches_by_size


def plain_batches(sizes, most_rows, most_bytes):
    """Batch numbers by one loop over the records."""
    found, rows, held, batch = [], 0, 0, -1
    for size in sizes:
        if not rows or rows == most_rows or held + size > most_bytes:
            rows, held, batch = 0, 0, batch + 1
        rows, held = rows + 1, held + size
        found.append(batch)
    return found


def test_batches_equal_a_loop_over_each_queue(spark, monkeypatch):
    monkeypatch.setattr(size_batches, "BLOCK_ROWS", 37)
    chosen = random.Random(3)
    queues = {name: [chosen.choice([1, 3, 9, 40, 200]) for _ in range(size)] for name, size in (("a", 700), ("b", 1), ("c", 36), ("d", 300))}
    rows = [(name, 5 * i, size) for name, sizes in queues.items() for i, size in enumerate(sizes)]
    found = {}
    for x in batches_by_size(spark.createDataFrame(rows, "name string, seq long, bytes long"), "name", "seq", "bytes", 50, 160).orderBy("seq").collect():
        found.setdefault(x.name, []).append(x.batch_no)
    assert found == {name: plain_batches(sizes, 50, 160) for name, sizes in queues.items()}
