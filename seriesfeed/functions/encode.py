"""Metric names, JSON records, composite keys and flags as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesfeed.functions.times import epoch_seconds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_value(c) -> Column:
    """Text of one label value: NULL is written ``None``; '.' and '=' become '_' so names stay parseable."""
    return F.coalesce(F.translate(_col(c).cast("string"), ".=", "__"), F.lit("None"))


def metric_name(labels: Sequence[str], columns: Sequence, ver: str | None, what: str | None) -> Column:
    """``ver=V.Label=value.(...).what=W``; the ``ver`` and ``what`` parts are left out when ``None``."""
    parts: list[Column] = []
    if ver is not None:
        parts.append(F.lit(f"ver={ver}"))
    for label, c in zip(labels, columns):
        parts.append(F.concat(F.lit(f"{label}="), label_value(c)))
    if what is not None:
        parts.append(F.lit(f"what={what}"))
    return F.concat_ws(".", *parts)


def metric_record(name, timestamp, value, tags_json: str | Column) -> Column:
    """One JSON record ``{"name", "timestamp", "value", "tags"}``; tags are kept as a JSON object."""
    tags = F.parse_json(F.lit(tags_json)) if isinstance(tags_json, str) else F.parse_json(tags_json)
    return F.to_json(F.struct(
        _col(name).alias("name"),
        _col(timestamp).cast("long").alias("timestamp"),
        _col(value).cast("long").alias("value"),
        tags.alias("tags"),
    ))


def encode_points(grid, spec, bucket: str = "bucket", value: str = "value"):
    """Adds ``epoch``, ``name`` and ``record`` to a grid of points (the point encoder)."""
    epoch = epoch_seconds(bucket)
    name = metric_name(spec.labels, spec.columns, spec.ver, spec.what)
    return (grid.withColumn("epoch", epoch)
            .withColumn("name", name)
            .withColumn("record", metric_record("name", "epoch", value, spec.tags)))


def composite_key(cols: Sequence, sep: str = "+") -> Column:
    """Joins the parts' text with ``sep``; NULL when any part is NULL (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(c).cast("string"))
    return F.concat(*pieces)


def placement_flag(c, threshold: int = 1) -> Column:
    """1 when the id is a real one (greater than the placeholder ids 0 and 1), else 0; NULL gives 0."""
    return F.when(_col(c) > threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def batch_body(records_in_order: Column) -> Column:
    """Request body: ``[`` + records joined by ``,\\n`` + ``\\n]``."""
    return F.concat(F.lit("["), F.array_join(records_in_order, ",\n"), F.lit("\n]"))
