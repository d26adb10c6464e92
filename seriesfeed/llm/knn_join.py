"""Exact top-k search by inner product, as a k-nearest-neighbour join over Voronoi cells.

Adding one coordinate to the data makes all its vectors equally long, so that the greatest inner
product is the least distance. Pivots part the data into cells; counts by cell and distance bound
how far each query's k-th neighbour can be, and with it the ring of each cell that its group of
queries needs. Only those rows are sent to the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the driver samples to place the pivots.
SAMPLE_ROWS = 5000
#: Queries of a group, and data rows that meet them in one task.
GROUP_QUERIES = 4096
BLOCK_ROWS = 16_384
_RINGS = 64
_SCORES_AT_ONCE = 1 << 22


class Space(NamedTuple):
    """Pivots in the space with the added coordinate, the vectors' common length squared, and the width of a ring."""

    pivots: np.ndarray
    square: float
    ring: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, padded with zeros or cut to `width`."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    found = np.zeros((len(sizes), width))
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found[row[place < width], place[place < width]] = flat[place < width]
    return found


def _distances(vectors: np.ndarray, extra: np.ndarray, space: Space) -> np.ndarray:
    """Distance of each vector, with its added coordinate, from each pivot."""
    own = np.column_stack([vectors, extra])
    squares = (own**2).sum(axis=1)[:, None] - 2 * own @ space.pivots.T + (space.pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(0, squares))


def _added(vectors: np.ndarray, square: float) -> np.ndarray:
    return np.sqrt(np.maximum(0, square - (vectors**2).sum(axis=1)))


def place_pivots(sample: np.ndarray, square: float, rounds: int = 5) -> np.ndarray:
    """Means of groups of near vectors; at most 64, and fewer for a small sample."""
    own = np.column_stack([sample, _added(sample, square)])
    pivots = own[np.random.default_rng(3).choice(len(own), min(64, max(1, int(len(own) ** 0.5))), replace=False)]
    for _ in range(rounds):
        cell = _distances(sample, own[:, -1], Space(pivots, square, 1.0)).argmin(axis=1)
        pivots = np.stack([own[cell == i].mean(axis=0) if (cell == i).any() else x for i, x in enumerate(pivots)])
    return pivots


def _reach(distances: np.ndarray, rings: np.ndarray, ring: float, k: int, own: int) -> np.ndarray:
    """Upper bound of each query's distance from its k-th neighbour, up to `own` rows of its own not counted.

    rings[c, r] is the number of data rows in ring r of cell c: none is farther from the pivot than (r + 1) * ring."""
    cell, place = np.nonzero(rings)
    count = rings[cell, place]
    if count.sum() < k + own:
        return np.full(len(distances), np.inf)
    farthest = distances[:, cell] + (place + 1) * ring
    order = farthest.argsort(axis=1)
    enough = (np.cumsum(count[order], axis=1) >= k + own).argmax(axis=1)
    return np.take_along_axis(farthest, np.take_along_axis(order, enough[:, None], 1), 1)[:, 0]


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k highest inner products among rows with another id: (query id, id, score). Ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    found = []
    step = max(1, _SCORES_AT_ONCE // max(1, len(ids)))
    for start in range(0, len(queries), step):
        own = query_ids[start : start + step]
        scores = queries[start : start + step] @ vectors.T
        scores[own[:, None] == ids] = -np.inf
        least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        row, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        score = scores[row, place]
        order = np.lexsort((place, -score, row))
        row, place, score = row[order], place[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((own[row[first]], ids[place[first]], score[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k_join(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score`: the k highest inner products of each query.

    Both tables have `vec_id` (long) and `vector` (array of double); other columns are ignored. A
    query's own `vec_id` is no candidate, however many rows have it. Queries with the same `vec_id` are one
    query, with the greatest of their vectors; repeated rows of the data are a candidate each. Ties go to the smaller id. NULL ids and vectors, and vectors
    with a NULL or non-finite component, take no part; shorter vectors are filled up with zeros.
    Scores are exact for whole numbers as long as they stay below 2^53."""
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    queries, data = (x.select("vec_id", "vector").where(usable) for x in (queries, data))
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, width, longest = data.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    schema = "query_id long, vec_id long, score double"
    if not rows:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(1, width)
    sample = data.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < max(1, int((1 << 20) * SAMPLE_ROWS / rows))) if rows > SAMPLE_ROWS else data
    pivots = place_pivots(_matrix(sample.select("vector").toArrow().column(0).combine_chunks(), width), longest)
    space = Space(pivots, longest, max(1e-9, 2 * longest**0.5 / _RINGS))

    def homes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _distances(vectors, _added(vectors, space.square), space)
        cell = distances.argmin(axis=1)
        return cell, distances[np.arange(len(cell)), cell]

    def count_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(pivots), _RINGS + 1), np.int64)
        for own in batches:
            cell, distance = homes(_matrix(own.column("vector"), width))
            np.add.at(totals, (cell, np.minimum(_RINGS, distance // space.ring).astype(int)), 1)
        cell, ring = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(ring), pa.array(totals[cell, ring])], ["cell", "ring", "rows"])

    rings = np.zeros((len(pivots), _RINGS + 1), np.int64)
    for cell, ring, count in data.mapInArrow(count_rings, "cell long, ring long, rows long").groupBy("cell", "ring").agg(F.sum("rows")).collect():
        rings[cell, ring] = count

    own_rows = data.select("vec_id").join(queries.select("vec_id"), "vec_id", "left_semi").groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0

    def home_of_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in batches:
            vectors = _matrix(own.column("vector"), width)
            cell = _distances(vectors, np.zeros(len(vectors)), space).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *own.columns], ["cell", "vec_id", "vector"])

    # Neighbouring cells share a group of queries; a cell with many queries has several.
    placed = queries.mapInArrow(home_of_queries, "cell long, vec_id long, vector array<double>")
    groups, group, free = {}, -1, 0
    along = np.argsort(((pivots - pivots[0]) ** 2).sum(axis=1))
    counts = dict(placed.groupBy("cell").count().collect())
    for cell in along.tolist():
        if count := counts.get(cell, 0):
            parts = -(-count // GROUP_QUERIES)
            if count > free:
                group, free = group + 1, parts * GROUP_QUERIES
            groups[cell] = (group, parts)
            group, free = group + parts - 1, free - count
    if not groups:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = lambda at: F.element_at(F.create_map(*[F.lit(x) for cell, found in groups.items() for x in (cell, found[at])]), F.col("cell"))
    grouped = placed.select((part(0) + F.pmod(F.xxhash64("vec_id"), part(1))).alias("group"), "vec_id", "vector")

    def needed_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in batches:
            distances = _distances(_matrix(own.column("vector"), width), np.zeros(len(own)), space)
            reach = _reach(distances, rings, space.ring, k, own_rows)[:, None] * (1 + 1e-9) + 1e-6 * space.ring
            number = np.repeat(own.column("group").to_numpy(), len(pivots))
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.tile(np.arange(len(pivots)), len(own))), pa.array((distances - reach).ravel()), pa.array((distances + reach).ravel())], ["group", "cell", "low", "high"])

    needs = grouped.mapInArrow(needed_rings, "group long, cell long, low double, high double").groupBy("group", "cell").agg(F.min("low"), F.max("high")).collect()
    low, high = np.full((2, group + 1, len(pivots)), np.inf)
    for number, cell, least, most in needs:
        low[number, cell], high[number, cell] = least, most
    edges = np.arange(_RINGS + 1) * space.ring
    sent = ((edges + space.ring >= low[:, :, None]) & (edges <= high[:, :, None])) * rings
    blocks = np.maximum(1, -(-sent.sum(axis=(1, 2)) // BLOCK_ROWS)).astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in batches:
            cell, distance = homes(_matrix(own.column("vector"), width))
            row, number = np.nonzero((distance[:, None] >= low.T[cell]) & (distance[:, None] <= high.T[cell]))
            block = own.column("vec_id").to_numpy()[row] % blocks[number]
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(block), *own.take(pa.array(row)).columns], ["group", "block", "vec_id", "vector"])

    def solve(asked: pa.Table, own: pa.Table) -> pa.Table:
        if not len(asked) or not len(own):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        parts = [x for side in (asked, own) for x in (side.column("vec_id").to_numpy(), _matrix(side.column("vector").combine_chunks(), width))]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], best_of(*parts, k))))

    in_blocks = F.element_at(F.array(*[F.lit(int(x)) for x in blocks]), (F.col("group") + 1).cast("int"))
    asked = grouped.select("group", F.explode(F.sequence(F.lit(0).cast("long"), in_blocks.cast("long") - 1)).alias("block"), "vec_id", "vector")
    met = data.mapInArrow(send, "group long, block long, vec_id long, vector array<double>")
    best = asked.groupBy("group", "block").cogroup(met.groupBy("group", "block")).applyInArrow(solve, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
