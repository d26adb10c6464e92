"""Metric definitions: which columns form a series, and how a point is named and tagged."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

# Series dimensions of the standard hourly serve metric, in name order.
DIMS = ("institution_id", "channel_id", "location_id", "display_id", "method_id")
# Label written in the metric name for each dimension above, same order.
LABELS = ("InstitutionID", "ChannelID", "LocationID", "DisplayID", "MarkServedMethodID")
# Metadata of the standard metric: version label, name suffix and tags.
DEFAULT_VER = "1"
DEFAULT_WHAT = "offerserved_counts_per_hour"
DEFAULT_TAGS = '{"target_type":"counter"}'


@dataclass(frozen=True)
class MetricSpec:
    """One metric definition.

    ``labels`` and ``columns`` are parallel: label ``labels[i]`` is written with the value of fact
    column ``columns[i]``. ``what`` may be ``None`` (legacy names without a suffix); ``ver`` may be
    ``None`` (legacy names without a version part).
    """

    labels: tuple[str, ...] = LABELS
    columns: tuple[str, ...] = DIMS
    ver: str | None = DEFAULT_VER
    what: str | None = DEFAULT_WHAT
    tags: str = DEFAULT_TAGS
    ts_col: str = "served_ts"
    date_col: str = "served_date"
    count_col: str = "serve_id"
    lag_hours: int = 96
    lookback_days: int = 5
    batch_size: int = 1000
    spec_id: int | None = None
    time_format: str = field(default="%Y-%m-%d %H:%M:%S")

    def __post_init__(self):
        if not self.labels or len(self.labels) != len(self.columns):
            raise ValueError("labels and columns must be non-empty and of equal length")
        for label in self.labels:
            if "." in label or "=" in label:
                raise ValueError(f"label {label!r} contains '.' or '='")
        parsed = json.loads(self.tags)
        if not isinstance(parsed, dict):
            raise ValueError("tags must be a JSON object")
        if self.lag_hours < 0 or self.lookback_days <= 0 or self.batch_size <= 0:
            raise ValueError("lag_hours >= 0, lookback_days > 0 and batch_size > 0 are required")

    @property
    def dims(self) -> list[str]:
        return list(self.columns)

    @classmethod
    def from_row(cls, row) -> "MetricSpec":
        """Builds a spec from a row of a metric definition table."""
        return cls(
            labels=tuple(row["labels"]),
            columns=tuple(row["columns"]),
            ver=row["ver"],
            what=row["what"],
            tags=row["tags"],
            lag_hours=int(row["lag_hours"]),
            lookback_days=int(row["lookback_days"]),
            batch_size=int(row["batch_size"]),
            spec_id=int(row["spec_id"]),
            time_format=row["time_format"],
        )


DEFAULT_SPEC = MetricSpec()
