"""Staged metric records: validation and parsing, repeats, series, hourly totals and receipts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _vtype(v: F.Column) -> F.Column:
    return F.schema_of_variant(v)


def parse_records(queue: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``parse_ok``, ``name``, ``epoch``, ``value`` and ``labels`` to queue rows.

    A record parses when it is a JSON object whose name is a string, timestamp a number without a
    fraction (``1709938800.0`` is accepted), value an integer and tags an object. Fields of
    records that do not parse are NULL.
    """
    v = F.try_parse_json(F.col(record))
    name_v = F.try_variant_get(v, "$.name", "variant")
    ts_v = F.try_variant_get(v, "$.timestamp", "variant")
    value_v = F.try_variant_get(v, "$.value", "variant")
    tags_v = F.try_variant_get(v, "$.tags", "variant")
    ts_type = _vtype(ts_v)
    ts_num = F.try_variant_get(v, "$.timestamp", "decimal(38,6)")
    ts_double = F.try_variant_get(v, "$.timestamp", "double")
    # The written digits decide: a cast to fewer of them would round a small fraction away.
    plain = F.try_variant_get(v, "$.timestamp", "string").rlike(r"^-?\d+(\.0*)?$")
    ts_is_whole = (F.when(ts_type.isin(*_INTEGER_TYPES) | ts_type.startswith("DECIMAL"), plain)
                   .when(ts_type.isin("DOUBLE", "FLOAT"), ts_double == F.floor(ts_double)))
    ok = (_vtype(v).startswith("OBJECT")
          & (_vtype(name_v) == "STRING")
          & ts_is_whole & ts_num.cast("long").isNotNull()
          & _vtype(value_v).isin(*_INTEGER_TYPES)
          & _vtype(tags_v).startswith("OBJECT"))
    ok = F.coalesce(ok, F.lit(False))
    name = F.try_variant_get(v, "$.name", "string")
    return (queue.withColumn("parse_ok", ok)
            .withColumn("name", F.when(ok, name))
            .withColumn("epoch", F.when(ok, ts_num.cast("long")))
            .withColumn("value", F.when(ok, F.try_variant_get(v, "$.value", "bigint")))
            .withColumn("labels", F.when(ok, name_labels(F.col("name")))))


def name_labels(name: F.Column) -> F.Column:
    """Map of a metric name's ``label=value`` parts (split at the first '='; a part without '='
    maps to NULL; the last of duplicate labels wins).

    Names without a repeated label, nearly all of them, take ``str_to_map``; only names that
    repeat a label go through the slower element-by-element de-duplication.
    """
    keys = name_label_keys(name)
    simple = F.str_to_map(name, F.lit(r"\."), F.lit("="))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), simple).otherwise(_labels_last_wins(name))


def _labels_last_wins(name: F.Column) -> F.Column:
    parts = F.split(name, r"\.", -1)

    def entry(p: F.Column) -> F.Column:
        at = F.instr(p, "=")
        key = F.when(at > 0, F.substring_index(p, "=", 1)).otherwise(p)
        value = F.when(at > 0, F.substring(p, at + 1, 1 << 30))
        return F.struct(key.alias("k"), value.alias("v"))

    entries = F.transform(parts, entry)
    rev = F.reverse(entries)
    keys = F.transform(rev, lambda e: e["k"])
    keep = F.filter(rev, lambda e, i: F.array_position(keys, e["k"]) == i + 1)
    return F.map_from_entries(keep)


def name_label_keys(name: F.Column) -> F.Column:
    """The label names of a metric name, in name order (duplicates kept): each '.'-separated
    part up to its first '='."""
    return F.split(F.regexp_replace(name, r"=[^.]*", ""), r"\.", -1)


def first_copies(queue: DataFrame, group: Sequence[str] = ("queue_name",), record: str = "record",
                 seq: str = "seq") -> DataFrame:
    """One row per distinct record text of each queue, at its least ``seq`` (a re-push is skipped).

    A partial ``min`` per (queue, text), so repeated texts are collapsed before the shuffle.
    """
    return queue.groupBy(*group, record).agg(F.min(seq).alias(seq))


def repeated_records(queue: DataFrame) -> DataFrame:
    """Rows whose record text already occurred at a lower ``seq`` of the same queue."""
    firsts = first_copies(queue).withColumnRenamed("seq", "first_seq")
    return (queue.join(firsts, ["queue_name", "record"])
            .where(F.col("seq") > F.col("first_seq"))
            .select("queue_name", "seq", "first_seq"))


def queue_batches(queue: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Batch number of every staged record: batch b holds seq ``b*size`` to ``b*size + size - 1``."""
    return queue.withColumn("batch_no", F.floor(F.col("seq") / batch_size).cast("long"))


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """The latest receipt (greatest ``posted_ts``) of every (queue, batch)."""
    latest = F.max_by(F.struct("status", "posted_ts"), "posted_ts")
    return (receipts.groupBy("queue_name", "batch_no").agg(latest.alias("_r"))
            .select("queue_name", "batch_no", F.col("_r.status").alias("status")))


def delivered(status: F.Column) -> F.Column:
    return F.coalesce((status >= 200) & (status < 300), F.lit(False))
