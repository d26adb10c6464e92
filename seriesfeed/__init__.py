"""Hourly metric series from event tables: count, zero-fill, encode, batch and deliver with Spark.

The package turns a fact table of served offers into dense hourly metric series (one point per
hour and known series, zeros included), encodes every point as a named JSON time-series record,
cuts the ordered records into request batches, delivers them in order and keeps a run ledger so
that every run resumes where the last one ended. Everything is expressed with DataFrames, Spark
SQL functions and Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (hour buckets, epoch seconds, metric names, JSON records).
* ``sources``   - readers and writers (Parquet tables, JDBC, CSV export, outbox, transports).
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, grids, ordering, batches, audits).
* ``plans``     - complete jobs that read a folder of tables and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the hourly feed.
"""

from seriesfeed.spec import DEFAULT_SPEC, MetricSpec

__all__ = ["DEFAULT_SPEC", "MetricSpec"]
