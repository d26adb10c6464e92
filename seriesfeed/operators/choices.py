"""Exact numbers of distinct rows for every choice of columns, without a copy of the rows for each choice.

Grouping by all choices at once sends every row through a shuffle as often as there are choices. Rows that
can be equal in a choice are brought together once instead; each task then counts all choices of its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.session import ship_package

SIZES_SCHEMA = "dims string, n bigint"


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    """Each value's number among the distinct ones; NULL is a value of its own."""
    found = values.combine_chunks().dictionary_encode(null_encoding="encode")
    found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
    return found.indices.to_numpy(zero_copy_only=False).astype("int64")


def make_counter(columns: Sequence[str], given: str):
    """Counts a partition's distinct values of ``given`` together with each non-empty choice of ``columns``.

    A choice goes on from the numbered groups of the one before it, so that only one path of choices is in memory."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not sum(part.num_rows for part in parts):
            return
        rows = pa.Table.from_batches(parts)
        codes = {c: _codes(rows[c]) for c in columns}
        dims, sizes = [], []

        def extend(chosen: list[str], groups: np.ndarray, start: int) -> None:
            for at in range(start, len(columns)):
                own = codes[columns[at]]
                # Both are below the number of rows, so the product fits.
                finer, distinct = pd.factorize(groups * (int(own.max()) + 1) + own)
                dims.append(",".join([*chosen, columns[at]]))
                sizes.append(len(distinct))
                extend([*chosen, columns[at]], finer, at + 1)

        extend([], _codes(rows[given]), 0)
        yield pa.RecordBatch.from_pydict({"dims": pa.array(dims, pa.string()), "n": pa.array(sizes, pa.int64())})

    return count


def choice_sizes(rows: DataFrame, columns: Sequence[str], given: str) -> DataFrame:
    """Distinct rows of ``given`` and each non-empty choice of ``columns`` (``dims``, joined by commas)."""
    ship_package(rows.sparkSession)
    counted = rows.repartition(given).mapInArrow(make_counter(columns, given), SIZES_SCHEMA)
    return counted.groupBy("dims").agg(F.sum("n").alias("n"))


def distinct_choices(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of each non-empty choice of ``columns``.

    The choices with the last column are counted where its values lie together; those without it from the
    distinct rest, and so on."""
    *rest, last = columns
    if not rest:
        return rows.select(last).distinct().agg(F.lit(last).alias("dims"), F.count(F.lit(1)).alias("n")).where("n > 0")
    alone = rows.select(last).distinct().agg(F.lit(last).alias("dims"), F.count(F.lit(1)).alias("n")).where("n > 0")
    with_last = choice_sizes(rows, rest, last).withColumn("dims", F.concat("dims", F.lit(f",{last}")))
    return with_last.unionByName(alone).unionByName(distinct_choices(rows.select(*rest).distinct(), rest))
