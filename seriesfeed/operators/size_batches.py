"""Request batches under two limits at once, records and bytes, cut in parallel.

A batch takes as many of the next records as fit, so where it ends depends on where it began, back to the
start of the queue. Blocks of records are therefore solved for every place at which a first batch may
begin in them: from each record a jump leads to the next batch, and doubling the jumps leads to the last one.
What a block does to a batch that is open when it begins is then a small table; following these tables
from block to block gives every block its true start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.operators.ordering import with_positions
from seriesfeed.session import ship_package

#: Records that are cut by one task at a time.
BLOCK_ROWS = 1 << 16


def next_starts(sizes: np.ndarray, most_rows: int, most_bytes: int) -> np.ndarray:
    """Where the batch after the one that begins at each record would begin."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    fits = np.searchsorted(before, before[:-1] + most_bytes, side="right") - 1
    here = np.arange(len(sizes))
    return np.clip(fits, here + 1, np.minimum(here + most_rows, len(sizes)))


def last_starts(following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each record as a start: the last start within the block, and the batches begun up to it."""
    here = np.arange(len(following))
    jump, made = np.where(following < len(following), following, here), (following < len(following)).astype(np.int64)
    while (jump[jump] != jump).any():
        jump, made = jump[jump], made + made[jump]
    return jump, made + 1


def batches_by_size(records: DataFrame, group: str, seq: str, size: str, most_rows: int, most_bytes: int) -> DataFrame:
    """``records`` with ``batch_no``, from 0 in each ``group`` in the order of ``seq``.

    Each batch takes as many of the next records as fit into both limits; a record larger than
    ``most_bytes`` is a batch alone. ``seq`` must be unique in its group."""
    ship_package(records.sparkSession)
    placed = with_positions(records, [group, seq]).withColumn("_block", F.floor(F.col("position") / BLOCK_ROWS).cast("long"))
    kind = records.schema[group].dataType.simpleString()

    def summarize(rows: pa.Table) -> pa.Table:
        sizes = rows.sort_by("position").column(size).to_numpy()
        last, made = last_starts(next_starts(sizes, most_rows, most_bytes))
        before = np.concatenate([[0], np.cumsum(sizes)])
        starts = last[: most_rows + 1]
        columns = [before[1 : most_rows + 1], len(sizes) - starts, before[-1] - before[starts], made[: most_rows + 1]]
        return pa.table({"group": rows.column(group)[:1], "block": rows.column("_block")[:1], "n": [len(sizes)], "bytes": [int(before[-1])],
                         **{name: [x.tolist()] for name, x in zip(("head", "open_rows", "open_bytes", "made"), columns)}})

    def follow(blocks: pa.Table) -> pa.Table:
        rows = held = 0
        batch, found = -1, []
        blocks = blocks.sort_by("block")
        for x in blocks.to_pylist():
            # The open batch goes on with as many records as still fit.
            start = min(int(np.searchsorted(x["head"], most_bytes - held, side="right")), most_rows - rows) if rows else 0
            found.append((start, batch))
            if start >= x["n"]:
                rows, held = rows + x["n"], held + x["bytes"]
            else:
                rows, held, batch = x["open_rows"][start], x["open_bytes"][start], batch + x["made"][start]
        starts, batches = zip(*found)
        return pa.table({"group": blocks.column("group"), "block": blocks.column("block"), "start": pa.array(starts, pa.int64()), "batch": pa.array(batches, pa.int64())})

    def number(rows: pa.Table, entry: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        following = next_starts(rows.column("size").to_numpy(), most_rows, most_bytes)
        at, starts = entry.column("start")[0].as_py(), []
        while at < len(following):
            starts.append(at)
            at = int(following[at])
        batch = entry.column("batch")[0].as_py() + np.searchsorted(starts, np.arange(len(following)), side="right")
        return pa.table({"position": rows.column("position"), "batch_no": pa.array(batch, pa.int64())})

    lists = "head array<long>, open_rows array<long>, open_bytes array<long>, made array<long>"
    blocks = placed.select(group, "_block", "position", size).groupBy(group, "_block").applyInArrow(summarize, f"group {kind}, block long, n long, bytes long, {lists}")
    entries = blocks.groupBy("group").applyInArrow(follow, f"group {kind}, block long, start long, batch long")
    light = placed.select(F.col(group).alias("group"), F.col("_block").alias("block"), "position", F.col(size).alias("size"))
    numbers = light.groupBy("group", "block").cogroup(entries.groupBy("group", "block")).applyInArrow(number, "position long, batch_no long")
    return placed.join(numbers, "position").drop("position", "_block")
