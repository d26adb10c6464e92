"""Reading the serve facts from a SQL warehouse over JDBC, in parallel slices.

The read is split into ``num_partitions`` range slices of a numeric or date column, so every
executor holds its own connection; the date range and column list are pushed into the database's
query. The password travels only in the reader options: it is not part of any returned object's
text, and errors raised here name the table, never the credentials.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcSource:
    url: str
    table: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    query_timeout_seconds: int = 600
    fetch_size: int = 10000
    extra: dict = field(default_factory=dict, repr=False)

    def options(self) -> dict:
        opts = {"url": self.url, "dbtable": self.table, "queryTimeout": str(self.query_timeout_seconds),
                "fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true", **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts


def scan_jdbc(spark: SparkSession, source: JdbcSource, partition_column: str, lower, upper,
              num_partitions: int, columns: Sequence[str] | None = None,
              date_col: str | None = None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Reads ``source`` in ``num_partitions`` slices of ``partition_column`` between ``lower`` and
    ``upper`` (bounds only shape the slices; rows outside them are still read by the end slices).

    With ``date_col``, ``start`` and ``end``, whole days from ``start`` to ``end`` (both inclusive)
    are kept; the predicate is pushed to the database.
    """
    reader = spark.read.format("jdbc").options(**source.options())
    reader = reader.option("partitionColumn", partition_column).option("lowerBound", str(lower)) \
        .option("upperBound", str(upper)).option("numPartitions", str(num_partitions))
    df = reader.load()
    if date_col is not None and start is not None and end is not None:
        df = df.where(F.col(date_col).between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")))
    return df.select(*columns) if columns else df
