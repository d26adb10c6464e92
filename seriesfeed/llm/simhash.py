"""Near-duplicate documents by SimHash fingerprints, joined with vantage-point trees.

A tree splits fingerprints by their Hamming distance from a vantage point. By the triangle
inequality, two fingerprints within the allowed distance either both lie inside the radius, or both lie
beyond the radius less that distance. Copying the boundary shell to the outer side therefore keeps
every pair together in some leaf.

Each shard of the fingerprints has a tree of its own. Two fingerprints that differ in at most three bits agree
in one of four parts, so a shard holds those with the same value, or one of a few values, in some part: four
copies of each at any size of the corpus. A shard that many crowd into is dealt into blocks, and each pair
of blocks becomes a shard, so no task grows with the number of fingerprints that look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seriesfeed.llm.components import connected_components
from seriesfeed.llm.words import text_slices
from seriesfeed.session import shared_dir

SEED = 42
#: Distinct fingerprints of a shard or block; one tree joins up to about twice as many.
SHARD_ROWS = 16_000
#: Fingerprints that are compared pair by pair.
_LEAF = 1024
_PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word sequences of a text, without regard to the case of A to Z; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """`doc_id` and `fingerprint`, as a signed number, of every whole text; NULL counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = np.array([fingerprint(x, shingle) for x in texts.cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def choose_split(prints: np.ndarray, distance: int, random: np.random.Generator) -> tuple[np.uint64, int, np.ndarray, np.ndarray] | None:
    """The best of a few vantage points: (vantage, radius, inner, outer), the last two as positions.

    None if no split saves at least a twentieth of the comparisons."""
    best, least = None, 0.95 * len(prints) ** 2
    for vantage in random.choice(prints, 4):
        far = np.bitwise_count(prints ^ vantage)
        radius = int(np.median(far))
        inner, outer = np.flatnonzero(far <= radius), np.flatnonzero(far.astype(int) > radius - distance)
        if (cost := len(inner) ** 2 + len(outer) ** 2) < least:
            best, least = (vantage, radius, inner, outer), cost
    return best


def deal_shards(prints: DataFrame, rows: int, distance: int) -> DataFrame:
    """The rows with `shard`, `one` and `other`, which together name a group for one tree.

    Any two fingerprints within `distance` bits share a group, and no group has many more than 2 * SHARD_ROWS."""
    if rows <= 2 * SHARD_ROWS:
        return prints.select("*", *[F.lit(-1).cast("long").alias(x) for x in ("shard", "one", "other")])
    buckets, cuts = -(-rows // SHARD_ROWS), [64 * part // (distance + 1) for part in range(distance + 2)]
    shards = []
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        value = F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
        shards.append(F.pmod(F.xxhash64(value), F.lit(buckets)) + part * buckets)
    dealt = prints.withColumn("shard", F.explode(F.array(*shards)))
    # At most one row for every 2 * SHARD_ROWS that were dealt.
    crowded = dealt.groupBy("shard").count().where(F.col("count") > 2 * SHARD_ROWS).select("shard", F.ceil(F.col("count") / SHARD_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), "blocks")
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own"))
    paired = (dealt.join(F.broadcast(crowded), "shard", "left").withColumn("own", own)
              .withColumn("next", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(others))))
    return paired.select(*prints.columns, "shard", F.least("own", "next").alias("one"), F.greatest("own", "next").alias("other"))


def _unite(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups of linked positions; `root` names the least position of each group."""
    while len(one):
        a, b = root[one], root[other]
        apart = a != b
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def link_prints(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first position that it is linked to over steps of at most `distance` bits."""
    random = np.random.default_rng(3)
    root, open_parts = np.arange(len(prints)), [np.arange(len(prints))]
    while open_parts:
        part = open_parts.pop()
        split = choose_split(prints[part], distance, random) if len(part) > _LEAF else None
        if split:
            open_parts += [part[split[2]], part[split[3]]]
            continue
        own = prints[part]
        step = max(1, _PAIRS_AT_ONCE // max(1, len(part)))
        for start in range(0, len(part), step):
            near = np.bitwise_count(own[start : start + step, None] ^ own[None, start:]) <= distance
            one, other = np.nonzero(near)
            _unite(root, part[one[other > one] + start], part[other[other > one] + start])
    return root


def similar_documents(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` (signed) and `component_id` of every document.

    Two documents are linked if their fingerprints differ in at most `distance` bits; `component_id` is
    the least `doc_id` that can be reached over links. Equal fingerprints are joined once, however many
    documents share them. All texts without a word share fingerprint 0. Repeated rows come back as
    often as they are given. A NULL `doc_id` names no component, but its row gets one from others."""
    spark = documents.sparkSession
    shared_dir(spark)
    prints = add_fingerprints(documents, shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    named = nodes.where("first IS NOT NULL")

    def link(own: pa.Table) -> pa.Table:
        first = own.column("first").to_numpy()
        root = link_prints(own.column("fingerprint").to_numpy().view(np.uint64), distance)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"node": first[tied], "other": first[root[tied]]})

    groups = deal_shards(named, named.count(), distance).groupBy("shard", "one", "other")
    links = groups.applyInArrow(link, "node long, other long")
    components = nodes.join(connected_components(links).withColumnRenamed("node", "first"), "first", "left")
    return prints.join(components.select("fingerprint", F.coalesce("root", "first").alias("component_id")), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents, with all their columns, without near-duplicates: the least `doc_id` of each component stays.

    Of repeated rows with that id, one stays. Rows without an id are kept as they are."""
    kept = similar_documents(documents.where("doc_id IS NOT NULL"), shingle, distance).where("doc_id = component_id").select("doc_id").distinct()
    one = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.unionByName(documents.where("doc_id IS NULL"))
