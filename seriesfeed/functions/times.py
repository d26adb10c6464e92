"""Time expressions that never depend on the session time zone.

Event times are ``TIMESTAMP_NTZ`` (wall-clock, no zone). ``date_trunc``, ``timestampdiff``,
``date_format`` and ``unix_seconds`` go through the session zone, so hour buckets, epoch seconds and
texts are built from dates, time fields and casts instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"

# Text times of the run store: 'yyyy-MM-dd HH:mm:ss' with an optional '.' and six fraction digits.
RUN_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{6})?)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss[.ffffff]'`` text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def hour_bucket(ts) -> Column:
    """Truncates a wall-clock time to the start of its hour."""
    ts = _col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def hours_after(ts, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def epoch_seconds(ts, utc_offset_seconds: int = 0) -> Column:
    """Whole seconds from 1970-01-01 00:00 to ``ts``, minus a fixed UTC offset of the wall clock."""
    ts = _col(ts)
    secs = F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return secs - F.lit(utc_offset_seconds) if utc_offset_seconds else secs


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts``."""
    ts = _col(ts)
    fraction = (F.date_part(F.lit("SECOND"), ts) - F.second(ts)) * 1000000
    return epoch_seconds(ts) * 1000000 + fraction.cast("long")


def from_epoch_seconds(secs) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` for whole epoch seconds (the inverse of :func:`epoch_seconds`)."""
    return F.timestamp_add("SECOND", _col(secs), ntz(EPOCH))


def calendar_time(secs) -> Column:
    """As :func:`from_epoch_seconds`, but NULL for times outside the years 1 to 9999."""
    secs = _col(secs)
    return F.when(secs.between(-62135596800, 253402300799), from_epoch_seconds(secs))


def seconds_between(start, end) -> Column:
    """Signed length of ``[start, end)`` in seconds, with microsecond fractions."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1e6)


def hours_between(start, end) -> Column:
    """Signed hours from ``start`` to ``end``, with fractions."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(3.6e9)


def ceil_hour(ts) -> Column:
    """Rounds up to a whole hour; a time already on an hour start is kept."""
    ts = _col(ts)
    floor = hour_bucket(ts)
    return F.when(floor == ts, floor).otherwise(F.timestamp_add("HOUR", F.lit(1), floor))


def parse_run_time(text) -> Column:
    """Parses run-store text times; anything but the two accepted layouts gives NULL."""
    text = _col(text)
    parts = [F.regexp_extract(text, RUN_TIME_PATTERN, i) for i in range(1, 7)]
    ok = text.rlike(RUN_TIME_PATTERN)
    sec = parts[5].cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
        parts[3].cast("int"), parts[4].cast("int"), sec,
    )
    return F.when(ok & (sec < 60), made)


def format_time(ts, fractions: bool = False) -> Column:
    """Renders a time as 'yyyy-MM-dd HH:mm:ss', optionally with six fraction digits."""
    text = _col(ts).cast("string")
    whole = F.substring(text, 1, 19)
    return F.concat(whole, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")) if fractions else whole


def floor_hour_py(value: dt.datetime) -> dt.datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def cutoff_hour(now: dt.datetime, lag_hours: int) -> dt.datetime:
    """Exclusive upper bound of closed hours at ``now``: the start of the hour of ``now - lag``.

    An hour is never closed early: with ``now - lag`` inside hour H, hour H is still open.
    """
    return floor_hour_py(now - dt.timedelta(hours=lag_hours))


def parse_timestamps(df, col: str, fmt: str = "yyyy-MM-dd HH:mm:ss", out: str | None = None):
    """Adds a ``TIMESTAMP_NTZ`` column (``out``, default ``col``) and a ``parse_ok`` flag.

    ``parse_ok`` is false only for a non-NULL value that did not parse.

    Timestamp columns pass through; text is parsed with the Spark datetime pattern ``fmt`` and bad
    text gives NULL with ``parse_ok`` false instead of failing the job.
    """
    from pyspark.sql import types as T

    out = out or col
    kind = df.schema[col].dataType
    if isinstance(kind, T.TimestampNTZType):
        parsed = F.col(col)
    elif isinstance(kind, T.StringType):
        # Parsed on the UTC line and read back as wall-clock time, so no session zone applies.
        instant = F.try_to_timestamp(F.concat(F.col(col), F.lit(" +0000")), F.lit(fmt + " Z"))
        parsed = F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz(EPOCH))
    else:
        parsed = F.col(col).cast("timestamp_ntz")
    return df.withColumn(out, parsed).withColumn("parse_ok", F.col(out).isNotNull() | F.col(col).isNull())
