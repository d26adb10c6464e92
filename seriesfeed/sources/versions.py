"""The latest version of each id, kept in hash buckets of small change files that are merged now and then.

Every load adds one folder with its own rows, dealt to buckets by a hash of the id, and whatever the caller
derived from them. A log row makes both visible at once, so a load that breaks off leaves nothing behind
that anyone reads. A later load looks only into the buckets that its ids fall into. Merging folds the
change files of a bucket into one file without repeats; readers of an earlier state still find what they
need, because no file is ever changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.operators.audit import latest_versions
from seriesfeed.sources.outbox import outbox_exists

LOG_SCHEMA = "load date, merged boolean, folder string, buckets array<int>, logged timestamp"


@dataclass(frozen=True)
class VersionStore:
    """The versions below ``root``; ``schema`` names the id first, then the version, then the other columns."""

    root: str
    schema: str
    buckets: int = 64

    @property
    def columns(self) -> list[str]:
        return [x.split()[0] for x in self.schema.split(", ")]

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.columns[0]), F.lit(self.buckets)).cast("int")

    def log(self, spark: SparkSession) -> list:
        """One row for each load and merge, oldest first; of a load that was applied again, the last one."""
        if not outbox_exists(spark, f"{self.root}/log"):
            return []
        rows = spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy("logged").collect()
        return sorted({(x.load, x.merged): x for x in rows}.values(), key=lambda x: (x.load, x.merged))

    def stage(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Writes the latest version of each id among ``rows`` to a new folder; returns it and what it holds."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        latest = latest_versions(rows, *self.columns[:2], self.columns).withColumn("bucket", self.bucket())
        latest.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/versions")
        return folder, rows.sparkSession.read.schema(f"{self.schema}, bucket int").parquet(f"{folder}/versions")

    def commit(self, spark: SparkSession, load: dt.date, folder: str, buckets: Sequence[int], merged: bool = False) -> None:
        """Makes a staged folder part of the store, in one write."""
        row = spark.createDataFrame([(load, merged, folder, sorted(buckets))], LOG_SCHEMA.rsplit(", ", 1)[0])
        row.withColumn("logged", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def files(self, spark: SparkSession, before: dt.date, buckets: Sequence[int]) -> dict[int, list[str]]:
        """For each bucket, the folders that hold its versions as they were before a load: a merged one, and later changes."""
        found: dict[int, list[str]] = {x: [] for x in buckets}
        for row in self.log(spark):
            if row.load < before:
                for bucket in found.keys() & set(row.buckets):
                    path = f"{row.folder}/versions/bucket={bucket}"
                    found[bucket] = [path] if row.merged else [*found[bucket], path]
        return found

    def read(self, spark: SparkSession, before: dt.date, buckets: Sequence[int]) -> DataFrame:
        """The versions that were known before a load in some buckets; an id has a row for each change file."""
        paths = [x for own in self.files(spark, before, buckets).values() for x in own]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def merge(self, spark: SparkSession, most: int = 4) -> None:
        """Folds the files of every bucket that has more than ``most`` of them into one."""
        log = self.log(spark)
        if not log:
            return
        last = log[-1].load
        files = self.files(spark, last + dt.timedelta(days=1), range(self.buckets))
        full = [bucket for bucket, paths in files.items() if len(paths) > most]
        if full:
            folder, _ = self.stage(self.read(spark, last + dt.timedelta(days=1), full))
            self.commit(spark, last, folder, full, merged=True)
