"""Live watch over deliveries: batches that no receipt confirms in time are reported while posting goes on.

Receipts are a stream in order of posting time, and that time is the clock. A queue's batches are due a fixed
time after its first post. Between micro-batches only queues that are not due yet are remembered, with one row
for each batch that was posted, plus the names of all queues seen. A micro-batch reads what the one before
it left and writes under its own number, so repeating it after a crash reports nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesfeed.functions.times import ntz
from seriesfeed.sources.files import snapshot_table
from seriesfeed.streaming.hourly import read_batches, run_available, write_batch

RECEIPT_SCHEMA = "queue_name string, batch_no bigint, n_points bigint, status int, posted_ts timestamp_ntz, elapsed_ms bigint"
REPORT_SCHEMA = "queue_name string, batch_no bigint, due timestamp_ntz, attempts bigint, last_status int"
_SEEN_SCHEMA = "queue_name string"
_OPEN_SCHEMA = ("queue_name string, batch_no bigint, due timestamp_ntz, attempts bigint, last_ts timestamp_ntz, "
                "last_status int, delivered boolean")


def staged_batches(queue: DataFrame, batch_size: int = 1000) -> DataFrame:
    """The batches that hold a record, by queue."""
    return queue.select("queue_name", F.floor(F.col("seq") / batch_size).alias("batch_no")).distinct()


def overdue_batches_to(receipts: DataFrame, staged: DataFrame, path: str, state: str, checkpoint: str, minutes: int = 60) -> None:
    """Appends every `staged` batch without a success within `minutes` of its queue's first post to the table `path`, once.

    `staged` (`queue_name`, `batch_no`) is read in each micro-batch, so pass a stored table. Receipts of other
    batches only move the clock. A success has a status from 200 to 299; one that comes too late
    withdraws nothing. Receipts of the same instant must arrive in the same load. `state` is a folder of the watch's own."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = batch.agg(F.max("posted_ts")).first()[0]
        earlier = read_batches(spark, f"{state}/seen", _SEEN_SCHEMA).where(F.col("batch_id") < batch_id).select("queue_name")
        # Two folders take turns: one is read while the other is written.
        before = spark.read.schema(_OPEN_SCHEMA).parquet(f"{state}/open{(batch_id - 1) % 2}") if batch_id else spark.createDataFrame([], _OPEN_SCHEMA)

        posts = batch.join(staged, ["queue_name", "batch_no"], "left_semi")
        first = posts.groupBy("queue_name").agg(F.min("posted_ts").alias("first"))
        started = first.join(earlier, "queue_name", "left_anti").select("queue_name", F.timestamp_add("MINUTE", F.lit(minutes), "first").alias("due"))
        due = before.select("queue_name", "due").distinct().union(started)
        success = F.coalesce(F.col("status").between(200, 299), F.lit(False))
        fresh = posts.join(due, "queue_name").where("posted_ts <= due").select(
            "queue_name", "batch_no", "due", F.lit(1).cast("long").alias("attempts"), F.col("posted_ts").alias("last_ts"),
            F.col("status").alias("last_status"), success.alias("delivered"))
        watched = before.union(fresh).groupBy("queue_name", "batch_no", "due").agg(
            F.sum("attempts").alias("attempts"), F.max("last_ts").alias("last_ts"),
            F.max_by(F.struct("last_status"), "last_ts").getField("last_status").alias("last_status"), F.bool_or("delivered").alias("delivered"))
        watched = snapshot_table(watched, f"{state}/watched{batch_id % 2}")

        over = F.lit(False) if clock is None else F.col("due") <= ntz(clock)
        closing = watched.where(over)
        tried = closing.select("queue_name", "batch_no", "attempts", "last_status", "delivered")
        report = (staged.join(closing.select("queue_name", "due").distinct(), "queue_name").join(tried, ["queue_name", "batch_no"], "left")
                  .where("delivered IS NOT TRUE")
                  .select("queue_name", "batch_no", "due", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"))
        write_batch(report, path, batch_id)
        write_batch(started.select("queue_name"), f"{state}/seen", batch_id)
        watched.where(~over).write.mode("overwrite").parquet(f"{state}/open{batch_id % 2}")

    run_available(receipts.writeStream.foreachBatch(handle), checkpoint)
