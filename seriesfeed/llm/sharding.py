"""Shards of nearly equal size that keep equal texts together, by a minimax contiguous partition."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesfeed.session import shared_dir

#: Atomic groups, by a hash of the text; bounds what the driver sees of the corpus.
GROUPS = 1 << 16
#: Rows that one task numbers.
NUMBERED_ROWS = 10_000


def _shards_needed(ends: list[int], capacity: int, start: int = 0) -> int:
    """Shards that greedy filling takes for the groups from `start` on; ends[i] is the size of the first i groups."""
    needed = 0
    while start < len(ends) - 1:
        start = bisect_right(ends, ends[start] + capacity) - 1
        needed += 1
    return needed


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard but the first; the largest shard is as small as can be.

    A binary search finds the least capacity for which greedy filling needs no more than `shards`.
    Within it, each shard is cut where it comes closest to an even share of what is left; groups larger
    than such a share are left out of it."""
    ends = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _shards_needed(ends, middle) <= shards else (middle + 1, high)
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        rest, large = ends[-1] - ends[start], 0
        for size in sorted(sizes[start:], reverse=True)[: left - 1]:
            if size * (left - large) <= rest:
                break
            rest, large = rest - size, large + 1
        share = rest / (left - large)
        stop = bisect_right(ends, ends[start] + share) - 1
        last = bisect_right(ends, ends[start] + low) - 1
        if stop < last and ends[stop + 1] - ends[start] - share < share - (ends[stop] - ends[start]):
            stop += 1
        stop = max(stop, min(start + 1, len(sizes)))
        while stop < last and _shards_needed(ends, low, stop) > left - 1:
            stop += 1
        cuts.append(stop)
        start = stop
    return cuts


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` and `slot` of every document.

    `size` is the UTF-8 length of the text plus 16 bytes; NULL counts as an empty text. Equal texts
    share a shard. `slot` numbers a shard's documents from 0 without gaps, also where one text fills it.
    Repeated rows get slots of their own. The texts are read once; later steps read their digests."""
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    digests = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
    ).checkpoint()
    groups = digests.groupBy("group").agg(F.sum("size"), F.count("*")).orderBy("group").collect()
    cuts = [groups[i][0] if i < len(groups) else GROUPS for i in cut_evenly([x[1] for x in groups], shards)]
    number = reduce(add, [(F.col("group") >= cut).cast("int") for cut in cuts], F.lit(0))
    rows = [0] * shards
    for group, _, count in groups:
        rows[bisect_right(cuts, group)] += count
    parts = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(-(-max(rows) // NUMBERED_ROWS) or 1))
    placed = digests.withColumn("shard", number).withColumn("part", parts)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return placed.withColumn("nth", F.row_number().over(within)).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")
    )
