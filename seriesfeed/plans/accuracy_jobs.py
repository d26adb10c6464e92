"""Jobs that judge a metric: how true its delivered counts are, and what its dimensions cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.times import hour_bucket, hours_after
from seriesfeed.operators.choices import choice_sizes, distinct_choices
from seriesfeed.operators.filters import after_year
from seriesfeed.sources.tables import read_table

# --- metric_accuracy_daily --------------------------------------------------------------------
METRIC_ACCURACY_DAILY_SQL = """
WITH r AS (SELECT *, CAST(served_ts AS DATE) AS day,
                  updated_ts < date_trunc('hour', served_ts) + INTERVAL 97 HOUR AS on_time
           FROM offer_serves WHERE served_ts IS NOT NULL AND serve_id IS NOT NULL),
t AS (SELECT day, institution_id, count(*) FILTER (on_time) AS sent, count(DISTINCT serve_id) AS actual,
             count(DISTINCT serve_id) - count(DISTINCT serve_id) FILTER (on_time) AS missed,
             count(*) FILTER (on_time) - count(DISTINCT serve_id) FILTER (on_time) AS extra
      FROM r GROUP BY ALL)
SELECT *, (sent - actual) / actual AS error_share FROM t"""


def metric_accuracy_daily(spark: SparkSession, data_dir: str, lag_hours: int = 96) -> DataFrame:
    """Delivered counts against real serves per day and institution: late serves missed, repeats counted twice.

    Rows are reduced per serve before the second grouping, so a busy institution is spread over its serves."""
    rows = read_table(spark, data_dir, "offer_serves", ["serve_id", "served_ts", "updated_ts", "institution_id"])
    on_time = F.col("updated_ts") < hours_after(hour_bucket("served_ts"), lag_hours + 1)
    serves = (rows.where(F.col("served_ts").isNotNull() & F.col("serve_id").isNotNull())
              .groupBy(F.col("served_ts").cast("date").alias("day"), "institution_id", "serve_id")
              .agg(F.count_if(on_time).alias("copies")))
    return (serves.groupBy("day", "institution_id")
            .agg(F.sum("copies").alias("sent"), F.count(F.lit(1)).alias("actual"),
                 F.count_if(F.col("copies") == 0).alias("missed"),
                 F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).cast("long").alias("extra"))
            .withColumn("error_share", (F.col("sent") - F.col("actual")) / F.col("actual")))


# --- dimension_set_costs ----------------------------------------------------------------------
CANDIDATES = ("institution_id", "channel_id", "location_id", "display_id", "method_id", "offer_id")
DIMENSION_SET_COSTS_SQL = f"""
WITH r AS (SELECT date_trunc('hour', served_ts) AS bucket, * FROM offer_serves
           WHERE served_date >= DATE '2015-01-01' AND served_ts IS NOT NULL),
c AS (SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in CANDIDATES)}) AS dims,
             bucket, {', '.join(CANDIDATES)}, bool_or(serve_id IS NOT NULL) AS hit
      FROM r GROUP BY bucket, CUBE ({', '.join(CANDIDATES)}))
SELECT dims, count(DISTINCT ({', '.join(CANDIDATES)})) AS n_series, count(*) FILTER (hit) AS n_nonzero,
       count(*) FILTER (hit) / (count(DISTINCT ({', '.join(CANDIDATES)})) * (SELECT count(DISTINCT bucket) FROM r))
         AS fill_share
FROM c WHERE dims <> '' GROUP BY dims"""


def dimension_set_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and non-zero hourly points that every choice of dimensions would give; none for a table without serves.

    Cells are brought together by hour, so that every choice is counted where they lie; series are counted from
    the distinct full combinations."""
    rows = read_table(spark, data_dir, "offer_serves", ["serve_id", "served_ts", "served_date", *CANDIDATES])
    rows = rows.where(after_year("served_date", 2014) & F.col("served_ts").isNotNull())
    bucket = hour_bucket("served_ts").alias("bucket")
    cells = choice_sizes(rows.where(F.col("serve_id").isNotNull()).select(bucket, *CANDIDATES).distinct(), CANDIDATES, "bucket")
    series = distinct_choices(rows.select(*CANDIDATES).distinct(), CANDIDATES)
    # One row per choice of dimensions, and one with the number of hours.
    observed = rows.select(bucket).distinct().agg(F.count(F.lit(1)).alias("observed"))
    costs = series.withColumnRenamed("n", "n_series").join(F.broadcast(cells.withColumnRenamed("n", "n_nonzero")), "dims", "left")
    return (costs.withColumn("n_nonzero", F.coalesce("n_nonzero", F.lit(0))).crossJoin(F.broadcast(observed))
            .select("dims", "n_series", "n_nonzero",
                    (F.col("n_nonzero") / (F.col("n_series") * F.col("observed"))).alias("fill_share")))
