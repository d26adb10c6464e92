"""Jobs over the serve facts that build hour axes, catalogs, counts and dense grids.

Each job takes a session and the folder holding the tables (``<name>.parquet``) and returns a
DataFrame. The windows default to the standard sample report: the dates 2024-02-05 to 2024-02-10
(inclusive) for date-based queries and ``[2024-02-05 11:00, 2024-02-10 11:00)`` for hour-aligned
ones. The ``*_SQL`` constants state the same results in plain SQL over the same tables; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.encode import composite_key, encode_points
from seriesfeed.functions.times import format_time
from seriesfeed.operators import series as ops
from seriesfeed.operators.filters import date_range, time_window
from seriesfeed.plans import points as pts
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.tables import read_table
from seriesfeed.spec import DEFAULT_SPEC, DIMS, MetricSpec

# The standard sample report.
REPORT_DATES = (dt.date(2024, 2, 5), dt.date(2024, 2, 10))
REPORT_WINDOW = (dt.datetime(2024, 2, 5, 11), dt.datetime(2024, 2, 10, 11))

# --- SQL building blocks (DuckDB dialect) -----------------------------------------------------
DIM_LIST = "institution_id, channel_id, location_id, display_id, method_id"
NULL_SAFE_DIMS = " AND ".join(f"c.{d} IS NOT DISTINCT FROM s.{d}" for d in DIMS)
PLAIN_DIMS = " AND ".join(f"c.{d} = s.{d}" for d in DIMS)
STANDARD_NAME_SQL = (
    "concat_ws('.', 'ver=1', "
    "'InstitutionID=' || coalesce(CAST(institution_id AS VARCHAR), 'None'), "
    "'ChannelID=' || coalesce(CAST(channel_id AS VARCHAR), 'None'), "
    "'LocationID=' || coalesce(CAST(location_id AS VARCHAR), 'None'), "
    "'DisplayID=' || coalesce(CAST(display_id AS VARCHAR), 'None'), "
    "'MarkServedMethodID=' || coalesce(CAST(method_id AS VARCHAR), 'None'), "
    "'what=offerserved_counts_per_hour')"
)
STANDARD_RECORD_SQL = (
    "CAST(json_object('name', name, 'timestamp', epoch, 'value', value, "
    "'tags', json('{\"target_type\":\"counter\"}')) AS VARCHAR)"
)
CATALOG_CTE = f"""series AS (
  SELECT DISTINCT {DIM_LIST} FROM offer_serves WHERE served_date >= DATE '2015-01-01')"""


def exact_grid_sql(source: str = "offer_serves", start: str = "TIMESTAMP '2024-02-05 11:00:00'",
                   end: str = "TIMESTAMP '2024-02-10 11:00:00'") -> str:
    """CTEs ``win``, ``counts`` and ``grid`` of the hour-aligned NULL-safe grid (needs ``series``)."""
    return f"""win AS (
  SELECT date_trunc('hour', served_ts) AS bucket, * FROM {source}
  WHERE served_ts >= {start} AND served_ts < {end}),
counts AS (SELECT bucket, {DIM_LIST}, count(serve_id) AS n FROM win GROUP BY ALL),
grid AS (
  SELECT sp.bucket, s.institution_id, s.channel_id, s.location_id, s.display_id, s.method_id,
         CAST(coalesce(c.n, 0) AS BIGINT) AS value
  FROM (SELECT DISTINCT bucket FROM win) sp CROSS JOIN series s
  LEFT JOIN counts c ON c.bucket = sp.bucket AND {NULL_SAFE_DIMS})"""


EXACT_GRID_BODY = exact_grid_sql()
EXACT_GRID_CTE = f"{CATALOG_CTE},\n{EXACT_GRID_BODY}"
REFERENCE_GRID_BODY = f"""rwin AS (
  SELECT date_trunc('hour', served_ts) AS bucket, * FROM offer_serves
  WHERE served_date BETWEEN DATE '2024-02-05' AND DATE '2024-02-10' AND served_ts IS NOT NULL),
rcounts AS (SELECT bucket, {DIM_LIST}, count(serve_id) AS n FROM rwin GROUP BY ALL),
rgrid AS (
  SELECT sp.bucket, s.institution_id, s.channel_id, s.location_id, s.display_id, s.method_id,
         CAST(coalesce(c.n, 0) AS BIGINT) AS value
  FROM (SELECT DISTINCT bucket FROM rwin) sp CROSS JOIN series s
  LEFT JOIN rcounts c ON c.bucket = sp.bucket AND {PLAIN_DIMS})"""
REFERENCE_GRID_CTE = f"{CATALOG_CTE},\n{REFERENCE_GRID_BODY}"
ORDER_SQL = ("bucket, institution_id NULLS LAST, channel_id NULLS LAST, location_id NULLS LAST, "
             "display_id NULLS LAST, method_id NULLS LAST")


def _facts(spark, data_dir, spec: MetricSpec = DEFAULT_SPEC, extra=()):
    cols = list(dict.fromkeys([*pts.fact_columns(spec), *extra]))
    return read_table(spark, data_dir, "offer_serves", cols)


# --- hourly_counts ----------------------------------------------------------------------------
HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', served_ts) AS bucket, {DIM_LIST}, count(serve_id) AS n
FROM offer_serves
WHERE served_date BETWEEN DATE '2024-02-05' AND DATE '2024-02-10' AND served_ts IS NOT NULL
GROUP BY ALL
"""


def hourly_counts(spark: SparkSession, data_dir: str, start_date=REPORT_DATES[0],
                  end_date=REPORT_DATES[1]) -> DataFrame:
    """Serve counts per hour and series over a date range, without zero fill."""
    facts = _facts(spark, data_dir)
    window = facts.where(date_range("served_date", start_date, end_date))
    return ops.hourly_counts(window, DIMS)


# --- series_catalog ---------------------------------------------------------------------------
SERIES_CATALOG_SQL = f"SELECT DISTINCT {DIM_LIST} FROM offer_serves WHERE served_date >= DATE '2015-01-01'"


def build_series_catalog(spark: SparkSession, data_dir: str, out_path: str,
                         dims=DIMS, year: int = 2014) -> DataFrame:
    """Writes the catalog of known series as a table at ``out_path`` and returns it read back."""
    facts = read_table(spark, data_dir, "offer_serves", ["served_date", *dims])
    return snapshot_table(ops.series_catalog(facts, dims, "served_date", year), out_path)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All known series after 2014, written as a reusable table."""
    return build_series_catalog(spark, data_dir, new_work_dir(spark, "series_catalog"))


# --- hour_spine -------------------------------------------------------------------------------
HOUR_SPINE_SQL = """
SELECT DISTINCT date_trunc('hour', served_ts) AS bucket FROM offer_serves
WHERE served_date BETWEEN DATE '2024-02-05' AND DATE '2024-02-10' AND served_ts IS NOT NULL
"""


def hour_spine(spark: SparkSession, data_dir: str, start_date=REPORT_DATES[0],
               end_date=REPORT_DATES[1]) -> DataFrame:
    """Observed hours of a date range: the time axis of the reference grid."""
    facts = read_table(spark, data_dir, "offer_serves", ["served_date", "served_ts"])
    return ops.hour_spine(facts.where(date_range("served_date", start_date, end_date)))


# --- hourly_metric_points (flagship) ----------------------------------------------------------
HOURLY_METRIC_POINTS_SQL = f"""
WITH {REFERENCE_GRID_CTE},
enc AS (SELECT *, CAST(epoch(bucket) AS BIGINT) AS epoch, {STANDARD_NAME_SQL} AS name FROM rgrid)
SELECT bucket, {DIM_LIST}, value, epoch, name, {STANDARD_RECORD_SQL} AS record FROM enc
"""


def hourly_metric_points(spark: SparkSession, data_dir: str, start_date=REPORT_DATES[0],
                         end_date=REPORT_DATES[1], spec_id: int = 1) -> DataFrame:
    """Dense hourly serve counts for every known series over a date range, as named records."""
    spec = pts.load_spec(spark, data_dir, spec_id)
    facts = _facts(spark, data_dir, spec)
    return pts.hourly_metric_points(facts, spec, start_date, end_date).select(
        "bucket", *spec.dims, "value", "epoch", "name", "record")


# --- hourly_points_exact_window ---------------------------------------------------------------
HOURLY_POINTS_EXACT_WINDOW_SQL = f"WITH {EXACT_GRID_CTE} SELECT * FROM grid"


def exact_window_points(spark: SparkSession, data_dir: str, start=REPORT_WINDOW[0],
                        end=REPORT_WINDOW[1], spec: MetricSpec = DEFAULT_SPEC,
                        catalog: DataFrame | None = None) -> DataFrame:
    facts = _facts(spark, data_dir, spec)
    return pts.pipeline_grid(facts, spec, start, end, catalog=catalog)


def hourly_points_exact_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-aligned dense grid of the half-open sample window, NULL-safe matching."""
    return exact_window_points(spark, data_dir)


# --- hourly_points_calendar -------------------------------------------------------------------
HOURLY_POINTS_CALENDAR_SQL = f"""
WITH win AS (
  SELECT date_trunc('hour', served_ts) AS bucket, * FROM offer_serves
  WHERE served_ts >= TIMESTAMP '2024-02-05 11:00:00' AND served_ts < TIMESTAMP '2024-02-10 11:00:00'),
{CATALOG_CTE},
counts AS (SELECT bucket, {DIM_LIST}, count(serve_id) AS n FROM win GROUP BY ALL),
spine AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-05 11:00:00', TIMESTAMP '2024-02-10 10:00:00',
                                        INTERVAL 1 HOUR)) AS bucket)
SELECT sp.bucket, s.institution_id, s.channel_id, s.location_id, s.display_id, s.method_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM spine sp CROSS JOIN series s
LEFT JOIN counts c ON c.bucket = sp.bucket AND {NULL_SAFE_DIMS}
"""


def hourly_points_calendar(spark: SparkSession, data_dir: str, start=REPORT_WINDOW[0],
                           end=REPORT_WINDOW[1]) -> DataFrame:
    """Dense grid on a calendar axis: every hour of the window, also hours without serves."""
    facts = _facts(spark, data_dir)
    return pts.pipeline_grid(facts, DEFAULT_SPEC, start, end, calendar=True, spark=spark)


# --- profile_point_diff -----------------------------------------------------------------------
PROFILE_POINT_DIFF_SQL = f"""
WITH {CATALOG_CTE},
{REFERENCE_GRID_BODY},
{EXACT_GRID_BODY}
SELECT coalesce(r.bucket, p.bucket) AS bucket,
       coalesce(r.institution_id, p.institution_id) AS institution_id,
       coalesce(r.channel_id, p.channel_id) AS channel_id,
       coalesce(r.location_id, p.location_id) AS location_id,
       coalesce(r.display_id, p.display_id) AS display_id,
       coalesce(r.method_id, p.method_id) AS method_id,
       r.value AS ref_value, p.value AS pipe_value
FROM rgrid r FULL OUTER JOIN grid p
  ON r.bucket = p.bucket AND {' AND '.join(f'r.{d} IS NOT DISTINCT FROM p.{d}' for d in DIMS)}
WHERE r.value IS DISTINCT FROM p.value
"""


def profile_point_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points where the reference profile and the hour-aligned NULL-safe profile differ.

    Both profiles' counts come from one scan. In an hour that both cover, only series with serves can
    differ, so the dense grid is built for the hours of a single profile alone."""
    facts = _facts(spark, data_dir)
    work = new_work_dir(spark, "profile_point_diff")
    by_date, by_time = date_range("served_date", *REPORT_DATES), time_window("served_ts", *REPORT_WINDOW)
    known, complete = F.col("serve_id").isNotNull(), F.lit(True)
    for d in DIMS:
        complete &= F.col(d).isNotNull()
    counts = snapshot_table(
        facts.where((by_date | by_time) & F.col("served_ts").isNotNull())
        .groupBy(ops.hour_bucket("served_ts").alias("bucket"), *DIMS)
        .agg(F.count_if(by_date & known & complete).alias("ref_value"), F.count_if(by_time & known).alias("pipe_value"),
             F.bool_or(F.coalesce(by_date, F.lit(False))).alias("in_ref"), F.bool_or(by_time).alias("in_pipe")),
        f"{work}/counts")
    catalog = snapshot_table(ops.series_catalog(facts, DIMS), f"{work}/catalog")
    hours = snapshot_table(counts.groupBy("bucket").agg(F.bool_or("in_ref").alias("in_ref"), F.bool_or("in_pipe").alias("in_pipe")),
                           f"{work}/hours")
    shared = counts.drop("in_ref", "in_pipe").where("ref_value <> pipe_value").join(hours.where("in_ref AND in_pipe").select("bucket"), "bucket")
    same_series = [shared[d].eqNullSafe(catalog[d]) for d in DIMS]
    columns = ["bucket", *DIMS, "ref_value", "pipe_value"]
    parts = [shared.join(catalog, same_series, "left_semi").select(*columns)]
    for own, other, covers in (("ref_value", "pipe_value", "in_ref AND NOT in_pipe"), ("pipe_value", "ref_value", "in_pipe AND NOT in_ref")):
        axis = hours.where(covers).select("bucket")
        grid = ops.dense_grid(axis, catalog, counts.join(axis, "bucket", "left_semi"), DIMS, count_name=own, value_name=own)
        parts.append(grid.withColumn(other, F.lit(None).cast("long")).select(*columns))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- series_join_keys -------------------------------------------------------------------------
SERIES_JOIN_KEYS_SQL = f"""
SELECT *, strftime(bucket, '%Y-%m-%d %H:%M:%S') || '+' || CAST(institution_id AS VARCHAR) || '+' ||
          CAST(channel_id AS VARCHAR) || '+' || CAST(location_id AS VARCHAR) || '+' ||
          CAST(display_id AS VARCHAR) || '+' || CAST(method_id AS VARCHAR) AS key_text
FROM ({HOURLY_COUNTS_SQL})
"""


def series_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text join key per counted hour and series; NULL when any part is NULL."""
    counts = hourly_counts(spark, data_dir)
    return counts.withColumn("key_text", composite_key([format_time("bucket"), *DIMS]))


# --- null_dimension_loss ----------------------------------------------------------------------
NULL_DIMENSION_LOSS_SQL = f"""
SELECT date_trunc('hour', served_ts) AS bucket, count(*) AS n_lost,
       count(DISTINCT ({DIM_LIST})) AS n_series
FROM offer_serves
WHERE served_date BETWEEN DATE '2024-02-05' AND DATE '2024-02-10'
  AND served_ts IS NOT NULL AND serve_id IS NOT NULL
  AND (institution_id IS NULL OR channel_id IS NULL OR location_id IS NULL OR display_id IS NULL
       OR method_id IS NULL)
GROUP BY 1
"""


def null_dimension_loss(spark: SparkSession, data_dir: str, start_date=REPORT_DATES[0],
                        end_date=REPORT_DATES[1]) -> DataFrame:
    """Per hour, the serves plain-equality matching loses because a dimension is NULL."""
    facts = _facts(spark, data_dir)
    any_null = None
    for d in DIMS:
        any_null = F.col(d).isNull() if any_null is None else any_null | F.col(d).isNull()
    rows = facts.where(date_range("served_date", start_date, end_date)
                       & F.col("served_ts").isNotNull() & F.col("serve_id").isNotNull() & any_null)
    per_series = rows.groupBy(ops.hour_bucket("served_ts").alias("bucket"), *DIMS).agg(F.count("*").alias("n"))
    return per_series.groupBy("bucket").agg(F.sum("n").cast("long").alias("n_lost"),
                                            F.count("*").alias("n_series"))


# --- grid_sparsity ----------------------------------------------------------------------------
GRID_SPARSITY_SQL = f"""
WITH {EXACT_GRID_CTE}
SELECT bucket, count(*) AS n_points, count(*) FILTER (WHERE value > 0) AS n_nonzero,
       (count(*) - count(*) FILTER (WHERE value > 0)) / count(*) AS zero_share
FROM grid GROUP BY bucket
"""


def grid_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of the sample window's dense grid: points sent and how many are zeros."""
    grid = exact_window_points(spark, data_dir)
    return (grid.groupBy("bucket")
            .agg(F.count("*").alias("n_points"), F.count_if(F.col("value") > 0).alias("n_nonzero"))
            .withColumn("zero_share", (F.col("n_points") - F.col("n_nonzero")) / F.col("n_points")))


# --- spec_metric_points -----------------------------------------------------------------------
def spec_metric_points(spark: SparkSession, data_dir: str, start=REPORT_WINDOW[0],
                       end=REPORT_WINDOW[1]) -> DataFrame:
    """Dense hourly points for every active metric definition, each with its own naming.

    The facts are read once for the series and once for the counts, over the columns of all
    definitions together; each definition then sums up its own columns from those stored tables."""
    rows = read_table(spark, data_dir, "metric_specs").where(F.col("active")).orderBy("spec_id").collect()
    specs = [MetricSpec.from_row(row) for row in rows]
    if not specs:
        return spark.createDataFrame([], "spec_id bigint, bucket timestamp_ntz, name string, value bigint, "
                                         "epoch bigint, record string")
    facts = read_table(spark, data_dir, "offer_serves")
    columns = list(dict.fromkeys(c for spec in specs for c in spec.columns))
    work = new_work_dir(spark, "spec_metric_points")
    series = snapshot_table(ops.series_catalog(facts, columns), f"{work}/series")
    counts = snapshot_table(ops.hourly_counts(facts.where(time_window("served_ts", start, end)), columns), f"{work}/counts")
    hours = counts.select("bucket").distinct()
    sizes = series.agg(*[F.approx_count_distinct(F.xxhash64(*spec.dims)) for spec in specs]).first()
    out = None
    for spec, n_series in zip(specs, sizes):
        own = counts.groupBy("bucket", *spec.dims).agg(F.sum("n").alias("n"))
        grid = ops.dense_grid(hours, series.select(*spec.dims).distinct(), own, spec.dims, spine_bound=ops.window_hours(start, end),
                              n_series=n_series)
        points = encode_points(grid, spec).select(F.lit(spec.spec_id).cast("long").alias("spec_id"), "bucket", "name",
                                                  "value", "epoch", "record")
        out = points if out is None else out.unionByName(points)
    return out


def spec_points_sql(spec_id: int, labels, columns, ver, what, tags: str, facts: str = "offer_serves",
                    start: str = "2024-02-05 11:00:00", end: str = "2024-02-10 11:00:00") -> str:
    """SQL of one definition's hour-aligned points over a window (DuckDB dialect)."""
    cols = ", ".join(columns)
    match = " AND ".join(f"c.{c} IS NOT DISTINCT FROM s.{c}" for c in columns)
    parts = [f"'ver={ver}'"] if ver is not None else []
    parts += [f"'{label}=' || coalesce(CAST(g.{c} AS VARCHAR), 'None')" for label, c in zip(labels, columns)]
    if what is not None:
        parts.append(f"'what={what}'")
    return f"""SELECT CAST({spec_id} AS BIGINT) AS spec_id, bucket, name, value, epoch,
       CAST(json_object('name', name, 'timestamp', epoch, 'value', value, 'tags', json('{tags}')) AS VARCHAR) AS record
FROM (
  WITH win AS (SELECT date_trunc('hour', served_ts) AS bucket, * FROM {facts}
               WHERE served_ts >= TIMESTAMP '{start}' AND served_ts < TIMESTAMP '{end}'),
  s AS (SELECT DISTINCT {cols} FROM {facts} WHERE served_date >= DATE '2015-01-01'),
  c AS (SELECT bucket, {cols}, count(serve_id) AS n FROM win GROUP BY ALL),
  g AS (SELECT sp.bucket, s.*, CAST(coalesce(c.n, 0) AS BIGINT) AS value
        FROM (SELECT DISTINCT bucket FROM win) sp CROSS JOIN s
        LEFT JOIN c ON c.bucket = sp.bucket AND {match})
  SELECT g.bucket, g.value, CAST(epoch(g.bucket) AS BIGINT) AS epoch, concat_ws('.', {', '.join(parts)}) AS name
  FROM g)"""


# The active definitions of the metric definition table: spec id, labels, columns, ver, what, tags.
ACTIVE_SPECS = [
    (1, ("InstitutionID", "ChannelID", "LocationID", "DisplayID", "MarkServedMethodID"),
     ("institution_id", "channel_id", "location_id", "display_id", "method_id"),
     "1", "offerserved_counts_per_hour", '{"target_type":"counter"}'),
    (2, ("InstitutionID", "OfferID", "SourceChannelID", "LocationID", "SourceDisplayID", "DisplayID",
         "MarkServedMethodID", "SourceMarkServedMethodID"),
     ("institution_id", "offer_id", "src_channel_id", "location_id", "src_display_id", "display_id", "method_id",
      "src_method_id"),
     "1", "offerserved_counts_per_hour", '{"target_type":"counter"}'),
    (3, ("InstitutionID", "ChannelID"), ("institution_id", "channel_id"), "2", "serves_by_channel_per_hour",
     '{"target_type":"counter", "team":"ads"}'),
]
SPEC_METRIC_POINTS_SQL = "\nUNION ALL\n".join(spec_points_sql(*s) for s in ACTIVE_SPECS)
