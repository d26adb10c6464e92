"""Streaming hourly counts, dense points, late rows, first arrivals, catalog upkeep and ingest.

The arrival clock is ``updated_ts``: hour H of the event time closes when a row that arrived at
or after H + 1 hour + lag has been seen. Spark's watermark follows the greatest *event time* of
the rows it sees, so every input row is turned into a "clock" event at its arrival time, and
every counted row also into a "count" event in its own hour, moved back by a fixed lead. Rows may
carry an arrival time before their hour, by less than the lead, and still never move the clock
ahead. One windowed aggregation with a watermark of ``lag + lead`` hours then closes hour H
exactly when the arrival clock reaches H + 1 hour + lag, emits it once (append mode) and forgets
it; the state holds only the open hours. Rows that arrive after their hour closed
are dropped by the count filter and reported by :func:`late_row_stream`.

All queries run with a checkpoint, so a restart resumes where the last one stopped and no hour
is emitted twice. ``foreachBatch`` writers are made idempotent by writing each micro-batch into
its own ``batch_id`` partition with dynamic overwrite.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from seriesfeed.functions.times import EPOCH, hour_bucket, hours_after, hours_between, ntz
from seriesfeed.session import ROCKSDB_STATE_STORE, STATE_STORE_KEY, ship_package
from seriesfeed.sources.tables import FACT_SCHEMA
from seriesfeed.spec import DIMS

_LONG_DIM = T.LongType()


def read_serve_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Serve files of a folder as a stream, read with the declared fact schema."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _instant(ts) -> F.Column:
    """The hour of a wall-clock NTZ time as an instant on the UTC time line (what watermarks require).
    Hours open and close at hour starts, so the clock needs no finer times."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600)


def _wall(instant: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz(EPOCH))


def hourly_count_stream(stream: DataFrame, dims: Sequence[str] = DIMS, lag_hours: int = 96,
                        ts_col: str = "served_ts", arrival_col: str = "updated_ts",
                        count_col: str = "serve_id", lead_hours: int = 48) -> DataFrame:
    """Closed hours' counts per series, each hour emitted once (append mode).

    ``lead_hours`` must exceed the longest time by which an arrival time lies before its event hour."""
    bucket = hour_bucket(ts_col)
    counted = (F.col(ts_col).isNotNull() & F.col(count_col).isNotNull()
               & (F.col(arrival_col) < hours_after(bucket, lag_hours + 1)))
    clock = F.struct(F.lit(False).alias("counted"), _instant(arrival_col).alias("ev"),
                     *[F.lit(None).cast(_LONG_DIM).alias(d) for d in dims])
    count = F.struct(F.lit(True).alias("counted"), _instant(hours_after(bucket, -lead_hours)).alias("ev"),
                     *[F.col(d).cast(_LONG_DIM).alias(d) for d in dims])
    events = stream.select(F.explode(F.when(counted, F.array(clock, count)).otherwise(F.array(clock))).alias("e"))
    # The clock events must reach the watermark: "counted" is aggregated, not grouped on, so the
    # final filter is on an aggregate result and cannot be pushed below the watermark.
    return (events.select("e.*")
            .withWatermark("ev", f"{lag_hours + lead_hours} hours")
            .groupBy(F.window("ev", "1 hour"), *dims)
            .agg(F.count(F.when(F.col("counted"), F.lit(1))).alias("n"))
            .where(F.col("n") > 0)
            .select(hours_after(_wall(F.col("window.start")), lead_hours).alias("bucket"), *dims, "n"))


def late_row_stream(stream: DataFrame, lag_hours: int = 96, ts_col: str = "served_ts",
                    arrival_col: str = "updated_ts") -> DataFrame:
    """Rows that arrive after their hour closed (a stateless side output)."""
    bucket = hour_bucket(ts_col)
    late = F.col(ts_col).isNotNull() & (F.col(arrival_col) >= hours_after(bucket, lag_hours + 1))
    return stream.where(late).select("serve_id", ts_col, arrival_col, bucket.alias("bucket"),
                                     hours_between(ts_col, arrival_col).alias("delay_hours"))


def run_available(writer, checkpoint: str) -> None:
    """Processes everything available now, then stops; progress stays in ``checkpoint``.

    A processing-time trigger is used rather than an available-now one: after the last batch
    with data it still runs the no-data batch that applies the advanced watermark, so windows
    that closed with the last rows are emitted now rather than on the next run.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def to_table(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] | None = None) -> None:
    """Appends a stream to a Parquet table (exactly once: the file sink commits through its log)."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch into its own partition; a replayed batch replaces its own rows only."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    from seriesfeed.sources.outbox import outbox_exists

    if not outbox_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).where(F.col("batch_id") < batch_id)


def earliest_rows(id_col: str, arrival_col: str):
    """Keeps each id's earliest row of a partition. Rows that arrive at the same time are ordered by their
    columns, NULL lowest."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not sum(part.num_rows for part in parts):
            return
        rows = pa.Table.from_batches(parts)
        order = [id_col, arrival_col, *(c for c in rows.column_names if c not in (id_col, arrival_col))]
        rows = rows.take(pc.sort_indices(rows, [(c, "ascending") for c in order], null_placement="at_start"))
        ids = rows[id_col].combine_chunks()
        changes = pc.not_equal(ids.slice(1), ids.slice(0, len(ids) - 1))
        first = pa.chunked_array([pa.array([True]), changes])
        yield from rows.filter(first).to_batches()

    return keep


class FirstArrival(StatefulProcessor):
    """Passes on the earliest row of an id that was not seen lately; the state remembers the id for
    ``remember`` milliseconds, which bounds the state where reloads stop after some time."""

    def __init__(self, arrival_col: str, remember: int):
        self.arrival_col, self.remember = arrival_col, remember

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean", self.remember)

    def handleInputRows(self, key, rows, timerValues):
        if not self.seen.exists():
            self.seen.update((True,))
            # Rows that arrive at the same time are ordered by their columns, NULL lowest.
            yield min(rows, key=lambda row: [(x is not None, x) for x in (row[self.arrival_col], *row)])

    def close(self) -> None:
        pass


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams that start within keep their state in RocksDB, as keyed state needs it."""
    before = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)


def first_arrivals_to(stream: DataFrame, path: str, checkpoint: str, id_col: str = "serve_id",
                      arrival_col: str = "updated_ts", remember: int | None = None) -> None:
    """Appends each id's first arrival to a table, once, also across restarts.

    Seen ids live in the stream's keyed state, so a micro-batch looks up only its own ids and never
    reads what was passed on before. Each micro-batch is first reduced to one row an id. Rows without an id
    are dropped. With ``remember``, ids are forgotten so many milliseconds after they were seen."""
    ship_package(stream.sparkSession)
    rows = stream.where(F.col(id_col).isNotNull())
    if remember is None:
        firsts = rows.repartition(id_col).mapInArrow(earliest_rows(id_col, arrival_col), stream.schema).dropDuplicates([id_col])
    else:
        firsts = rows.groupBy(id_col).transformWithState(FirstArrival(arrival_col, remember), stream.schema, "Append", "ProcessingTime")
    with rocksdb_state(stream.sparkSession):
        to_table(firsts, path, checkpoint)


CATALOG_SCHEMA = ("institution_id bigint, channel_id bigint, location_id bigint, display_id bigint, "
                  "method_id bigint, first_arrival timestamp_ntz, first_served timestamp_ntz")


def series_catalog_to(stream: DataFrame, path: str, checkpoint: str, dims: Sequence[str] = DIMS,
                      date_col: str = "served_date", year: int = 2014) -> None:
    """Records each new series (rows after ``year``) when its first rows arrive, and again when later
    ones carry an earlier event time. :func:`read_catalog` gives one row per series."""
    from seriesfeed.operators.filters import after_year

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (batch.where(after_year(date_col, year)).groupBy(*dims)
                 .agg(F.min("updated_ts").alias("first_arrival"), F.min("served_ts").alias("first_served")))
        # A known series with no earlier time to report is told nothing new. The catalog is joined where it
        # lies: broadcast, all of it would pass through the driver in every micro-batch.
        known = _catalog_of(_earlier_batches(spark, path, batch_id, CATALOG_SCHEMA), dims).alias("k")
        same = F.coalesce(F.col("k.first_served") <= F.col("f.first_served"), F.col("f.first_served").isNull())
        for d in dims:
            same = same & F.col(f"k.{d}").eqNullSafe(F.col(f"f.{d}"))
        write_batch(fresh.alias("f").join(known.hint("merge"), same, "left_anti"), path, batch_id)

    run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def _catalog_of(rows: DataFrame, dims: Sequence[str]) -> DataFrame:
    return rows.groupBy(*dims).agg(F.min("first_arrival").alias("first_arrival"), F.min("first_served").alias("first_served"))


def read_catalog(spark: SparkSession, path: str, dims: Sequence[str] = DIMS) -> DataFrame:
    """The streamed catalog: each series once, with its least arrival and event time so far."""
    return _catalog_of(read_batches(spark, path, CATALOG_SCHEMA), dims)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from seriesfeed.sources.outbox import outbox_exists

    if not outbox_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.schema(schema + ", batch_id bigint").parquet(path)


DENSE_SCHEMA = ("bucket timestamp_ntz, institution_id bigint, channel_id bigint, location_id bigint, "
                "display_id bigint, method_id bigint, value bigint")


def dense_points_to(counts_stream: DataFrame, catalog_path: str, path: str, checkpoint: str,
                    dims: Sequence[str] = DIMS, lag_hours: int = 96) -> None:
    """Zero-fills every closed hour with the series known when it closed (first arrival before
    H + 1 hour + lag) and appends the dense points. The catalog must be kept at least as far as
    the counts (run the catalog stream first). The points themselves are never shuffled."""
    from seriesfeed.operators.series import dense_grid

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.persist()
        hours = counts.select("bucket").distinct()
        if n_hours := hours.count():
            catalog = read_catalog(batch.sparkSession, catalog_path, dims)
            grid = dense_grid(hours, catalog, counts, dims, spine_bound=n_hours, carry=["first_arrival"])
            known = F.col("first_arrival") < hours_after("bucket", lag_hours + 1)
            write_batch(grid.where(known).drop("first_arrival"), path, batch_id)
        counts.unpersist()

    run_available(counts_stream.writeStream.outputMode("append").foreachBatch(handle), checkpoint)


INGEST_SCHEMA = FACT_SCHEMA + ", part_date date"


def ingest_to(stream: DataFrame, path: str, quarantine_path: str, checkpoint: str, ts_col: str = "served_ts") -> None:
    """Loads serve files into a table partitioned by the event date; rows without an event time
    go to a quarantine table. Each file is loaded once (two file sinks, one checkpoint each). A micro-batch's
    rows of a date are brought together first; otherwise every task would write a file for every date."""
    good = (stream.where(F.col(ts_col).isNotNull()).withColumn("part_date", F.col(ts_col).cast("date"))
            .hint("rebalance", "part_date"))
    bad = stream.where(F.col(ts_col).isNull())
    to_table(good, path, f"{checkpoint}/loaded", partition_by=["part_date"])
    to_table(bad, quarantine_path, f"{checkpoint}/quarantine")
