"""Readers and writers: Parquet tables, JDBC, CSV export, outbox staging and delivery transports."""
