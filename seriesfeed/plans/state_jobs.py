"""Jobs over the feed's own state: the run store, the staged metric queues and the post receipts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesfeed.functions.times import calendar_time, epoch_seconds, from_epoch_seconds, hour_bucket, hours_after, ntz
from seriesfeed.operators import queue as q
from seriesfeed.operators import runlog
from seriesfeed.operators.series import broadcast_hours
from seriesfeed.plans.fact_jobs import SPAN
from seriesfeed.session import new_work_dir
from seriesfeed.sources.files import snapshot_table
from seriesfeed.sources.tables import read_table, spread_thin_scan
from seriesfeed.spec import DIMS

NEXT_WINDOW_NOW = dt.datetime(2024, 2, 14, 9, 5, 7)
# The run store also holds later runs; those known at that time end by this hour.
KNOWN_UNTIL = dt.datetime(2024, 2, 10, 9)


def _ts_sql(c: str) -> str:
    """DuckDB form of the run-store time parse (two layouts, anything else NULL)."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
            f"(\\.[0-9]{{6}})?') THEN try_strptime({c}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END")


PARSED_RUN_LOG_SQL = f"""SELECT
  CASE WHEN regexp_full_match(run_key, 'run-[0-9]+') THEN CAST(substr(run_key, 5) AS BIGINT) END AS run_id,
  run_key, {_ts_sql('from_text')} AS from_ts, {_ts_sql('to_text')} AS to_ts,
  CASE WHEN regexp_full_match(rows_text, '-?[0-9]+') THEN CAST(rows_text AS BIGINT) END AS n_points,
  CASE WHEN regexp_full_match(counts_text, '-?[0-9]+') THEN CAST(counts_text AS BIGINT) END AS total_value,
  simulation = 'True' AS dry_run,
  CASE WHEN regexp_full_match(runtime_text, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?')
       THEN CAST(runtime_text AS DOUBLE) END AS runtime_seconds,
  simulation
FROM run_log"""


def _run_log(spark, data_dir):
    return read_table(spark, data_dir, "run_log")


def run_log_ledger(log: DataFrame) -> DataFrame:
    """Typed ledger rows where ``dry_run`` marks every record that is not a real run."""
    typed = runlog.parse_run_log(log.withColumnRenamed("simulation", "simulation"))
    real = log.select("run_key", (F.col("simulation") == "False").alias("_real"))
    return (typed.join(real, "run_key")
            .withColumn("dry_run", ~F.coalesce(F.col("_real"), F.lit(False))).drop("_real"))


# --- run_ledger_parse -------------------------------------------------------------------------
RUN_LEDGER_PARSE_SQL = f"""
WITH p AS ({PARSED_RUN_LOG_SQL})
SELECT run_id, run_key, from_ts, to_ts, n_points, total_value, dry_run, runtime_seconds,
       (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS window_seconds,
       coalesce(run_id IS NOT NULL AND from_ts IS NOT NULL AND to_ts IS NOT NULL AND n_points IS NOT NULL
                AND total_value IS NOT NULL AND runtime_seconds IS NOT NULL AND simulation IN ('True', 'False'),
                false) AS parse_ok
FROM p"""


def run_ledger_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run ledger from the run store's text records; failures also go to a quarantine table."""
    work = new_work_dir(spark, "run_ledger_parse")
    log = _run_log(spark, data_dir)
    typed = runlog.parse_run_log(log)
    ledger = snapshot_table(typed, f"{work}/ledger")
    bad_keys = ledger.where(~F.col("parse_ok")).select("run_key")
    snapshot_table(log.join(bad_keys, "run_key", "left_semi"), f"{work}/quarantine")
    return ledger


# --- run_log_audit ----------------------------------------------------------------------------
RUN_LOG_AUDIT_SQL = f"""
WITH p AS (SELECT CASE WHEN regexp_full_match(run_key, 'run-[0-9]+') THEN CAST(substr(run_key, 5) AS BIGINT) END
                  AS run_id, from_text, to_text, simulation,
                  {_ts_sql('from_text')} AS f, {_ts_sql('to_text')} AS t FROM run_log),
o AS (SELECT *, lag(run_id) OVER w AS prev_id, lag(to_text) OVER w AS prev_to, row_number() OVER w AS rn
      FROM p WINDOW w AS (ORDER BY run_id))
SELECT run_id, CASE WHEN rn = 1 THEN run_id - 1 ELSE run_id - prev_id - 1 END AS missing_before,
       t < f AS backwards, CASE WHEN rn = 1 THEN NULL ELSE from_text = prev_to END AS continues,
       simulation = 'True' AS dry_run
FROM o"""


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter gaps, backward windows and windows that do not continue the previous run."""
    return runlog.audit_run_log(_run_log(spark, data_dir))


# --- run_coverage_hours -----------------------------------------------------------------------
RUN_COVERAGE_HOURS_SQL = f"""
WITH p AS ({PARSED_RUN_LOG_SQL}),
w AS (SELECT from_ts, to_ts FROM p WHERE simulation = 'False' AND from_ts IS NOT NULL AND to_ts IS NOT NULL),
h AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00',
                                    INTERVAL 1 HOUR)) AS bucket)
SELECT h.bucket, count(w.from_ts) AS n_runs
FROM h LEFT JOIN w ON w.from_ts < h.bucket + INTERVAL 1 HOUR AND w.to_ts > h.bucket AND w.to_ts > w.from_ts
GROUP BY h.bucket"""


def run_coverage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many real runs covered each hour of the span (0: never sent; 2 or more: sent again)."""
    ledger = run_log_ledger(_run_log(spark, data_dir))
    return runlog.coverage_hours(spark, ledger, *SPAN)


# --- next_window ------------------------------------------------------------------------------
NEXT_WINDOW_SQL = f"""
WITH p AS ({PARSED_RUN_LOG_SQL}),
k AS (SELECT * FROM p WHERE to_ts <= TIMESTAMP '2024-02-10 09:00:00'),
a AS (SELECT CAST(coalesce(max(run_id), 0) + 1 AS BIGINT) AS run_id,
             max(to_ts) FILTER (WHERE simulation = 'False') AS last_to FROM k)
SELECT run_id,
       coalesce(CASE WHEN date_trunc('hour', last_to) = last_to THEN last_to
                     ELSE date_trunc('hour', last_to) + INTERVAL 1 HOUR END,
                TIMESTAMP '2024-02-05 09:00:00') AS from_ts,
       TIMESTAMP '2024-02-10 09:00:00' AS to_ts
FROM a WHERE coalesce(CASE WHEN date_trunc('hour', last_to) = last_to THEN last_to
                           ELSE date_trunc('hour', last_to) + INTERVAL 1 HOUR END,
                      TIMESTAMP '2024-02-05 09:00:00') < TIMESTAMP '2024-02-10 09:00:00'"""


def known_runs(ledger: DataFrame, until: dt.datetime = KNOWN_UNTIL) -> DataFrame:
    """Runs recorded by a moment of the history: those whose window ends by ``until``."""
    return ledger.where(F.col("to_ts") <= ntz(until))


def next_window(spark: SparkSession, data_dir: str, now: dt.datetime = NEXT_WINDOW_NOW,
                lag_hours: int = 96, lookback_days: int = 5) -> DataFrame:
    """The next run's window from the run records known at ``now``."""
    ledger = known_runs(run_log_ledger(_run_log(spark, data_dir)))
    return runlog.next_window(ledger, now, lag_hours, lookback_days)


# --- run_reconciliation -----------------------------------------------------------------------
RUN_RECONCILIATION_SQL = f"""
WITH p AS ({PARSED_RUN_LOG_SQL}),
l AS (SELECT run_id, from_ts, to_ts, total_value AS recorded FROM p
      WHERE simulation = 'False' AND from_ts IS NOT NULL AND to_ts IS NOT NULL AND from_ts < to_ts)
SELECT l.run_id, l.recorded, count(o.serve_id) AS recomputed, count(o.serve_id) - l.recorded AS diff
FROM l LEFT JOIN offer_serves o ON o.served_ts >= l.from_ts AND o.served_ts < l.to_ts
GROUP BY l.run_id, l.recorded, l.from_ts, l.to_ts"""


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each real run said it sent against what the facts now hold for its window.

    Each window is expanded to its hours (a table of runs x hours, bounded by the run history,
    not by the facts). The facts of the least start to the greatest end meet them on the hour, the
    exact bounds are applied, and counts per run leave each task.
    """
    ledger = run_log_ledger(_run_log(spark, data_dir))
    windows = runlog.real_windows(ledger).select("run_id", "from_ts", "to_ts",
                                                 F.col("total_value").alias("recorded"))
    # As numbers: a window may start in a year that Python's dates don't know.
    first, last = windows.agg(F.min(epoch_seconds("from_ts")), F.max(epoch_seconds("to_ts")) + 1).first()
    facts = read_table(spark, data_dir, "offer_serves", ["serve_id", "served_ts"])
    if first is not None:
        facts = facts.where((F.col("served_ts") >= from_epoch_seconds(F.lit(first))) & (F.col("served_ts") < from_epoch_seconds(F.lit(last))))
    hours = broadcast_hours(runlog.window_hours(windows).select("run_id", "from_ts", "to_ts", "bucket"))
    matched = (facts.withColumn("bucket", hour_bucket("served_ts")).join(hours, "bucket")
               .where((F.col("served_ts") >= F.col("from_ts")) & (F.col("served_ts") < F.col("to_ts")))
               .groupBy("run_id").agg(F.count("serve_id").alias("recomputed")))
    return (windows.join(matched, "run_id", "left")
            .select("run_id", "recorded", F.coalesce("recomputed", F.lit(0)).cast("long").alias("recomputed"))
            .withColumn("diff", F.col("recomputed") - F.col("recorded")))


# --- metric queue -----------------------------------------------------------------------------
def _json_ok_sql(c: str = "record") -> str:
    return (f"coalesce(CASE WHEN json_valid({c}) THEN json_type({c}) = 'OBJECT' "
            f"AND json_type({c}, '$.name') = 'VARCHAR' "
            f"AND json_type({c}, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND CAST(json_extract({c}, '$.timestamp') AS DOUBLE) = floor(CAST(json_extract({c}, '$.timestamp') AS DOUBLE)) "
            f"AND json_type({c}, '$.value') IN ('BIGINT', 'UBIGINT') "
            f"AND json_type({c}, '$.tags') = 'OBJECT' END, false)")


PARSED_QUEUE_SQL = f"""SELECT queue_name, seq, record, {_json_ok_sql()} AS parse_ok FROM metric_queue"""
LABELS_SQL = ("map_from_entries(list_filter(list_reverse(list_transform(string_split(name, '.'), lambda p: "
              "{'k': CASE WHEN instr(p, '=') > 0 THEN substr(p, 1, instr(p, '=') - 1) ELSE p END, "
              "'v': CASE WHEN instr(p, '=') > 0 THEN substr(p, instr(p, '=') + 1) END})), "
              "lambda e, i: list_position(list_transform(list_reverse(list_transform(string_split(name, '.'), lambda p: "
              "CASE WHEN instr(p, '=') > 0 THEN substr(p, 1, instr(p, '=') - 1) ELSE p END)), lambda x: x), e.k) = i))")
QUEUE_RECORD_PARSE_SQL = f"""
WITH p AS ({PARSED_QUEUE_SQL}),
f AS (SELECT queue_name, seq, parse_ok,
             CASE WHEN parse_ok THEN json_extract_string(record, '$.name') END AS name,
             CASE WHEN parse_ok THEN CAST(CAST(json_extract(record, '$.timestamp') AS DOUBLE) AS BIGINT) END AS epoch,
             CASE WHEN parse_ok THEN CAST(json_extract(record, '$.value') AS BIGINT) END AS value FROM p)
SELECT queue_name, seq, parse_ok, name, epoch, value, CASE WHEN parse_ok THEN {LABELS_SQL} END AS labels FROM f"""


def _queue(spark, data_dir):
    return read_table(spark, data_dir, "metric_queue")


def queue_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates and parses staged records; records that do not parse go to a quarantine table."""
    work = new_work_dir(spark, "queue_record_parse")
    parsed = snapshot_table(q.parse_records(spread_thin_scan(_queue(spark, data_dir))), f"{work}/parsed")
    snapshot_table(parsed.where(~F.col("parse_ok")).select("queue_name", "seq", "record"), f"{work}/quarantine")
    return parsed.select("queue_name", "seq", "parse_ok", "name", "epoch", "value", "labels")


QUEUE_SERIES_CATALOG_SQL = f"""
WITH p AS ({QUEUE_RECORD_PARSE_SQL}), m AS (SELECT p.*, q.queue_name AS qn FROM p JOIN metric_queue q USING (queue_name, seq))
SELECT name, count(DISTINCT queue_name) AS n_queues, count(*) AS n_records, min(epoch) AS first_epoch,
       max(epoch) AS last_epoch
FROM p WHERE parse_ok GROUP BY name"""


def queue_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged metric name with its queues, time range and record count."""
    parsed = q.parse_records(spread_thin_scan(_queue(spark, data_dir))).where("parse_ok")
    return parsed.groupBy("name").agg(F.count_distinct("queue_name").alias("n_queues"),
                                      F.count(F.lit(1)).alias("n_records"),
                                      F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"))


QUEUE_DUPLICATE_RECORDS_SQL = """
SELECT queue_name, seq, first_seq FROM (
  SELECT queue_name, seq, min(seq) OVER (PARTITION BY queue_name, record) AS first_seq FROM metric_queue)
WHERE seq > first_seq"""


def queue_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records pushed twice into a queue, with the seq of the first copy."""
    return q.repeated_records(_queue(spark, data_dir))


SHIPPED_HOURLY_TOTALS_SQL = f"""
WITH d AS (SELECT queue_name, record, min(seq) AS seq FROM metric_queue GROUP BY ALL),
p AS (SELECT *, {_json_ok_sql()} AS ok FROM d),
f AS (SELECT json_extract_string(record, '$.name') AS name,
             CAST(CAST(json_extract(record, '$.timestamp') AS DOUBLE) AS BIGINT) AS epoch,
             CAST(json_extract(record, '$.value') AS BIGINT) AS value FROM p WHERE ok)
SELECT epoch, count(*) AS n_records, count(DISTINCT name) AS n_names, CAST(sum(value) AS BIGINT) AS total_value
FROM f GROUP BY epoch"""


def shipped_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour (epoch): staged records, distinct names and summed values; re-pushes counted once."""
    firsts = q.first_copies(_queue(spark, data_dir))
    parsed = q.parse_records(firsts).where("parse_ok")
    return parsed.groupBy("epoch").agg(F.count(F.lit(1)).alias("n_records"),
                                       F.count_distinct("name").alias("n_names"),
                                       F.sum("value").cast("long").alias("total_value"))


STANDARD_NAME_PATTERN = (r"^ver=[^.]*\.InstitutionID=([^.]*)\.ChannelID=([^.]*)\.LocationID=([^.]*)"
                         r"\.DisplayID=([^.]*)\.MarkServedMethodID=([^.]*)\.what=[^.]*$")


def _dim_sql(i: int) -> str:
    v = f"regexp_extract(name, '{STANDARD_NAME_PATTERN}', {i})"
    return f"CASE WHEN {v} = 'None' THEN NULL ELSE TRY_CAST({v} AS BIGINT) END"


def _dim_ok_sql(i: int) -> str:
    v = f"regexp_extract(name, '{STANDARD_NAME_PATTERN}', {i})"
    return f"({v} = 'None' OR TRY_CAST({v} AS BIGINT) IS NOT NULL)"


SHIPPED_VS_CURRENT_COUNTS_SQL = f"""
WITH p AS ({QUEUE_RECORD_PARSE_SQL}),
s AS (SELECT queue_name, seq, name, epoch, value AS shipped,
             {', '.join(f'{_dim_sql(i + 1)} AS {d}' for i, d in enumerate(DIMS))},
             {' AND '.join(_dim_ok_sql(i + 1) for i in range(len(DIMS)))} AS dims_ok
      FROM p WHERE parse_ok AND regexp_full_match(name, '{STANDARD_NAME_PATTERN}')),
c AS (SELECT date_trunc('hour', served_ts) AS bucket, {', '.join(DIMS)}, count(serve_id) AS n
      FROM offer_serves WHERE served_ts IS NOT NULL GROUP BY ALL),
j AS (SELECT s.queue_name, s.seq, s.name, s.epoch, s.shipped,
             CAST(CASE WHEN s.dims_ok THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS current
      FROM s LEFT JOIN c ON s.dims_ok AND c.bucket = make_timestamp(s.epoch * 1000000)
       AND {' AND '.join(f'c.{d} IS NOT DISTINCT FROM s.{d}' for d in DIMS)})
SELECT * FROM j WHERE shipped <> current"""


def shipped_vs_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged hourly values of standard records that no longer match the serve counts in the facts.

    Standard names are recognised with one anchored pattern (exactly the standard labels, in
    order); its groups are the five dimension values ('None' is NULL).
    """
    parsed = q.parse_records(spread_thin_scan(_queue(spark, data_dir))).where("parse_ok")
    std = parsed.where(F.col("name").rlike(STANDARD_NAME_PATTERN))
    cols = []
    oks = F.lit(True)
    for i, d in enumerate(DIMS, start=1):
        text = F.regexp_extract("name", STANDARD_NAME_PATTERN, i)
        number = text.try_cast("bigint")
        cols.append(F.when(text == "None", F.lit(None)).otherwise(number).cast("long").alias(d))
        oks = oks & ((text == "None") | number.isNotNull())
    # Parsed once and stored: the staged hours and the comparison both read the small table.
    records = snapshot_table(
        std.select("queue_name", "seq", "name", "epoch", F.col("value").alias("shipped"),
                   calendar_time("epoch").alias("bucket"), oks.alias("_ok"), *cols),
        f"{new_work_dir(spark, 'shipped_vs_current_counts')}/records")
    first, last = records.agg(F.min("bucket"), F.max("bucket")).first()
    facts = read_table(spark, data_dir, "offer_serves", ["serve_id", "served_ts", *DIMS]).where(
        F.col("served_ts").isNotNull())
    if first is not None:  # the scan skips what lies outside the staged span
        facts = facts.where((F.col("served_ts") >= ntz(first)) & (F.col("served_ts") < hours_after(ntz(last), 1)))
    # Of that span, only the staged hours are counted: a semi-join on them first (adaptive execution
    # broadcasts the staged hours when they turn out small).
    hours = records.select("bucket").distinct()
    facts = facts.withColumn("bucket", hour_bucket("served_ts")).join(hours, "bucket", "left_semi")
    counts = facts.groupBy("bucket", *DIMS).agg(F.count("serve_id").alias("n"))
    r, c = records.alias("r"), counts.alias("c")
    cond = F.col("r._ok") & (F.col("r.bucket") == F.col("c.bucket"))
    for d in DIMS:
        cond = cond & F.col(f"r.{d}").eqNullSafe(F.col(f"c.{d}"))
    joined = r.join(c, cond, "left").select(
        "r.queue_name", "r.seq", "r.name", "r.epoch", "r.shipped",
        F.when(F.col("r._ok"), F.coalesce(F.col("c.n"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("current"))
    return joined.where(F.col("shipped") != F.col("current"))


# --- receipts ---------------------------------------------------------------------------------
QUEUE_SIZES_SQL = ("SELECT queue_name, count(*) AS n_records, CAST(ceil(count(*) / 1000.0) AS BIGINT) AS n_batches "
                   "FROM metric_queue GROUP BY queue_name")
DELIVERY_STATUS_SUMMARY_SQL = f"""
WITH qs AS ({QUEUE_SIZES_SQL}),
lr AS (SELECT queue_name, batch_no, arg_max_null(status, posted_ts) AS status FROM post_receipts GROUP BY ALL),
b AS (SELECT qs.queue_name,
             count(*) FILTER (WHERE lr.status BETWEEN 200 AND 299) AS delivered,
             count(*) FILTER (WHERE lr.batch_no IS NOT NULL AND NOT coalesce(lr.status BETWEEN 200 AND 299, false)) AS failed,
             count(lr.batch_no) AS with_receipt
      FROM qs LEFT JOIN lr ON lr.queue_name = qs.queue_name AND lr.batch_no >= 0 AND lr.batch_no < qs.n_batches
      GROUP BY qs.queue_name),
a AS (SELECT queue_name, count(*) AS attempts, min(posted_ts) AS first_post, max(posted_ts) AS last_post
      FROM post_receipts GROUP BY queue_name)
SELECT qs.queue_name, qs.n_records, qs.n_batches, b.delivered, b.failed, qs.n_batches - b.with_receipt AS unsent,
       coalesce(a.attempts, 0) AS attempts, a.first_post, a.last_post
FROM qs JOIN b USING (queue_name) LEFT JOIN a USING (queue_name)"""


def queue_sizes(queue: DataFrame, batch_size: int = 1000) -> DataFrame:
    return (queue.groupBy("queue_name").agg(F.count(F.lit(1)).alias("n_records"))
            .withColumn("n_batches", F.ceil(F.col("n_records") / batch_size).cast("long")))


def delivery_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged queue: batches delivered, failed or never posted, and when posting ran."""
    sizes = queue_sizes(_queue(spark, data_dir))
    receipts = read_table(spark, data_dir, "post_receipts")
    latest = q.latest_receipts(receipts)
    valid = latest.join(sizes, "queue_name").where((F.col("batch_no") >= 0) & (F.col("batch_no") < F.col("n_batches")))
    states = valid.groupBy("queue_name").agg(
        F.count_if(q.delivered(F.col("status"))).alias("delivered"),
        F.count_if(~q.delivered(F.col("status"))).alias("failed"),
        F.count(F.lit(1)).alias("_with"))
    attempts = receipts.groupBy("queue_name").agg(F.count(F.lit(1)).alias("attempts"),
                                                  F.min("posted_ts").alias("first_post"),
                                                  F.max("posted_ts").alias("last_post"))
    out = sizes.join(states, "queue_name", "left").join(attempts, "queue_name", "left")
    return out.select("queue_name", "n_records", "n_batches",
                      F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                      F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
                      (F.col("n_batches") - F.coalesce("_with", F.lit(0))).cast("long").alias("unsent"),
                      F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "first_post", "last_post")


RECEIPT_CONSISTENCY_SQL = f"""
WITH qs AS ({QUEUE_SIZES_SQL}),
r AS (SELECT r.queue_name, r.batch_no, r.posted_ts, r.n_points, qs.queue_name AS known,
             least(1000, qs.n_records - 1000 * r.batch_no) AS exp
      FROM post_receipts r LEFT JOIN qs ON qs.queue_name = r.queue_name),
c AS (SELECT queue_name, batch_no, posted_ts, n_points, CASE WHEN known IS NULL THEN NULL ELSE exp END AS expected,
             CASE WHEN known IS NULL THEN 'no_queue' WHEN batch_no < 0 OR exp <= 0 THEN 'no_batch'
                  WHEN n_points <> exp THEN 'size' END AS problem FROM r)
SELECT * FROM c WHERE problem IS NOT NULL"""


def receipt_consistency(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Receipts naming a missing queue or batch, or a point count that does not match the queue."""
    sizes = queue_sizes(_queue(spark, data_dir), batch_size)
    receipts = read_table(spark, data_dir, "post_receipts")
    j = receipts.join(sizes, "queue_name", "left")
    exp = F.when(F.col("n_records").isNotNull(),
                 F.least(F.lit(batch_size).cast("long"), F.col("n_records") - batch_size * F.col("batch_no")))
    problem = (F.when(F.col("n_records").isNull(), F.lit("no_queue"))
               .when((F.col("batch_no") < 0) | (exp <= 0), F.lit("no_batch"))
               .when(F.col("n_points") != exp, F.lit("size")))
    return (j.select("queue_name", "batch_no", "posted_ts", "n_points", exp.alias("expected"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


DELIVERY_LATENCY_DAILY_SQL = """
SELECT CAST(posted_ts AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) - count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS failed,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM post_receipts GROUP BY 1"""


def delivery_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery health: attempts, failures and post durations."""
    r = read_table(spark, data_dir, "post_receipts")
    ok = F.count_if(q.delivered(F.col("status")))
    return (r.groupBy(F.col("posted_ts").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"), ok.alias("ok"),
                 F.avg("elapsed_ms").alias("mean_ms"), F.max("elapsed_ms").alias("max_ms"))
            .withColumn("failed", F.col("attempts") - F.col("ok"))
            .select("day", "attempts", "ok", "failed", "mean_ms", "max_ms"))


# --- metric_spec_check ------------------------------------------------------------------------
def metric_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates metric definitions before a run; ``problem`` names the first failing check."""
    specs = read_table(spark, data_dir, "metric_specs")
    fact_cols = read_table(spark, data_dir, "offer_serves").columns
    known = F.array(*[F.lit(c) for c in fact_cols])
    checks = [
        ("labels", (F.size("labels") > 0) & (F.size("labels") == F.size("columns"))),
        ("columns", F.forall("columns", lambda c: F.array_contains(known, c))),
        ("label_chars", F.forall("labels", lambda x: ~(x.contains(".") | x.contains("=")))),
        ("tags", F.schema_of_variant(F.try_parse_json("tags")).startswith("OBJECT")),
        ("settings", (F.col("lag_hours") >= 0) & (F.col("lookback_days") > 0) & (F.col("batch_size") > 0)),
    ]
    problem = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        problem = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(problem)
    return specs.select("spec_id", problem.alias("problem")).select(
        "spec_id", F.col("problem").isNull().alias("ok"), "problem")


def metric_spec_check_sql(fact_columns) -> str:
    cols = ", ".join(f"'{c}'" for c in fact_columns)
    return f"""
SELECT spec_id, problem IS NULL AS ok, problem FROM (
  SELECT spec_id, CASE
    WHEN NOT coalesce(len(labels) > 0 AND len(labels) = len(columns), false) THEN 'labels'
    WHEN NOT coalesce(list_bool_and(list_transform(columns, lambda c: list_contains([{cols}], c))), false) THEN 'columns'
    WHEN NOT coalesce(NOT list_bool_or(list_transform(labels, lambda l: contains(l, '.') OR contains(l, '='))), false)
         THEN 'label_chars'
    WHEN NOT coalesce(json_valid(tags) AND json_type(tags) = 'OBJECT', false) THEN 'tags'
    WHEN NOT coalesce(lag_hours >= 0 AND lookback_days > 0 AND batch_size > 0, false) THEN 'settings'
  END AS problem FROM metric_specs)"""


METRIC_SPEC_CHECK_SQL = metric_spec_check_sql(
    ("serve_id", "served_ts", "served_date", "updated_ts", "institution_id", "channel_id", "location_id",
     "display_id", "method_id", "src_channel_id", "src_location_id", "src_display_id", "src_method_id",
     "txn_id", "src_txn_id", "offer_id"))
