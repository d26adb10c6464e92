"""Writing results as tables or delimited text and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` as a Parquet table at ``path`` and returns the table read back.

    The written table cuts the lineage: later stages read files, so a lost executor never forces
    the whole upstream plan to be recomputed.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(points: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Writes a CSV folder: a header line, then one line per row; NULL is an empty field.

    Works for any row count, including zero rows (Spark still writes the header).
    """
    (points.write.mode("overwrite")
     .option("header", True)
     .option("timestampNTZFormat", timestamp_format)
     .option("nullValue", "")
     .csv(path))


def read_csv(spark, path: str, schema: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Reads a CSV folder written by :func:`export_csv` with a declared schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("timestampNTZFormat", timestamp_format)
            .option("nullValue", "")
            .option("mode", "FAILFAST")
            .csv(path))
