"""Reading the fact and state tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FACT_TABLE = "offer_serves"

# Columns of the serve fact table, in table order.
FACT_COLUMNS = (
    "serve_id", "served_ts", "served_date", "updated_ts",
    "institution_id", "channel_id", "location_id", "display_id", "method_id",
    "src_channel_id", "src_location_id", "src_display_id", "src_method_id",
    "txn_id", "src_txn_id", "offer_id",
)

FACT_SCHEMA = (
    "serve_id bigint, served_ts timestamp_ntz, served_date date, updated_ts timestamp_ntz, "
    "institution_id bigint, channel_id bigint, location_id bigint, display_id bigint, method_id bigint, "
    "src_channel_id bigint, src_location_id bigint, src_display_id bigint, src_method_id bigint, "
    "txn_id bigint, src_txn_id bigint, offer_id bigint"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Reads one table; selecting ``columns`` lets the Parquet scan prune the rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan_facts(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None,
               source: str = FACT_TABLE) -> DataFrame:
    """The serve fact table of ``data_dir``, optionally narrowed to ``columns``."""
    return read_table(spark, data_dir, source, columns)


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Spreads a scan over the cluster's cores when it arrives in fewer partitions than that.

    For CPU-heavy row work (parsing JSON text, regular expressions). A table stored in a few large
    row groups is read by as many tasks only; a table that already spans the cluster is returned
    unchanged, so the round-robin shuffle is paid only where it buys parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
