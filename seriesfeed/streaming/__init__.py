"""Structured Streaming versions of the hourly feed, driven by the arrival clock ``updated_ts``."""
