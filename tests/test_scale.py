"""Work and storage that must grow with the input alone: plans without copied rows, few jobs, packed requests."""

import datetime as dt
import gzip
import os
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seriesfeed.operators.choices import distinct_choices
from seriesfeed.plans.accuracy_jobs import CANDIDATES, dimension_set_costs
from seriesfeed.plans.grid_jobs import hourly_metric_points, spec_metric_points
from seriesfeed.sources.tables import FACT_SCHEMA
from seriesfeed.spec import DEFAULT_SPEC
from seriesfeed.streaming import hourly as st
from tests.fixtures import serve_row


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_dimension_choices_are_counted_without_a_copy_of_the_rows_for_each(spark, scratch):
    rows = [serve_row(None if i % 7 == 0 else i, f"2024-01-01 {i % 5:02d}:10:00", institution=1 + i % 3, display=None if i % 4 == 0 else i % 6,
                      updated="2024-01-02 00:00:00") for i in range(60)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    facts.write.parquet(f"{scratch}/offer_serves.parquet")
    costs = dimension_set_costs(spark, scratch)
    assert "Expand" not in _plan(costs)
    at = [FACT_SCHEMA.split(", ").index(f"{c} bigint") for c in CANDIDATES]
    found = {r["dims"]: (r["n_series"], r["n_nonzero"]) for r in costs.collect()}
    assert found == {",".join(CANDIDATES[k] for k in own): (
        len({tuple(r[at[k]] for k in own) for r in rows}),
        len({(r[1].hour, *(r[at[k]] for k in own)) for r in rows if r[0] is not None}))
        for size in range(1, 7) for own in combinations(range(6), size)}
    assert distinct_choices(facts.where("false").select(*CANDIDATES), CANDIDATES).count() == 0


def _numbered(spark, n, size=4):
    rows = [(0, i // size, i, f'{{"i":{i}}}') for i in range(n)]
    return spark.createDataFrame(rows, "lane int, batch_id long, position long, record string")


def test_first_arrivals_take_the_earliest_row_of_a_load_and_call_no_code_for_each_id(spark, scratch):
    late, early = (serve_row(1, "2024-01-01 05:00:00", n, 1, updated=f"2024-01-0{n} 00:00:00") for n in (4, 2))
    tied = [serve_row(2, "2024-01-01 05:00:00", 1, display, updated="2024-01-02 00:00:00") for display in (7, None)]
    again = serve_row(1, "2024-01-01 05:00:00", 9, 1, updated="2024-01-01 12:00:00")
    for rows in ([late, early, *tied], [again, serve_row(None, "2024-01-01 05:00:00", 1, 1)]):
        spark.createDataFrame(rows, FACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        st.first_arrivals_to(st.read_serve_stream(spark, f"{scratch}/incoming"), f"{scratch}/out", f"{scratch}/checkpoint")
    found = {r["serve_id"]: (r["institution_id"], r["display_id"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert found == {1: (2, 1), 2: (1, None)} and spark.read.parquet(f"{scratch}/out").count() == 2
    with open(f"{scratch}/checkpoint/state/0/_metadata/metadata") as state:
        assert "dedupe" in state.read()


def test_a_load_writes_few_files_for_each_date_however_many_files_arrive(spark, scratch):
    rows = [serve_row(i, f"2024-01-{1 + i % 5:02d} 05:00:00", 1, 1) for i in range(240)]
    spark.createDataFrame(rows, FACT_SCHEMA).repartition(12).write.parquet(f"{scratch}/incoming")
    st.ingest_to(st.read_serve_stream(spark, f"{scratch}/incoming"), f"{scratch}/out", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/out").count() == 240
    dates = [names for folder, _, names in os.walk(f"{scratch}/out") if "part_date=" in folder]
    assert [sum(name.endswith(".parquet") for name in names) for names in dates] == [1] * 5


def test_a_written_grid_stores_each_metric_name_once_however_many_series_there_are(spark, scratch):
    n = 100_000
    (spark.createDataFrame([serve_row(1, f"2024-02-06 {hour:02d}:10:00", 1, 1) for hour in range(3)], FACT_SCHEMA)
     .crossJoin(spark.range(n)).withColumn("institution_id", F.col("id")).drop("id").write.parquet(f"{scratch}/offer_serves.parquet"))
    spark.createDataFrame(
        [(1, DEFAULT_SPEC.what, "1", DEFAULT_SPEC.tags, list(DEFAULT_SPEC.labels), list(DEFAULT_SPEC.columns), 96, 5, 1000, "%Y", True)],
        "spec_id long, what string, ver string, tags string, labels array<string>, columns array<string>, lag_hours int, "
        "lookback_days int, batch_size int, time_format string, active boolean").write.parquet(f"{scratch}/metric_specs.parquet")
    for job in (spec_metric_points, hourly_metric_points):
        out = f"{scratch}/{job.__name__}"
        job(spark, scratch).write.parquet(out)
        points = spark.read.parquet(out)
        assert points.count() == 3 * n and points.select("name").distinct().count() == n
        for file in os.listdir(out):
            if file.endswith(".parquet"):
                stored = pq.ParquetFile(f"{out}/{file}").metadata
                name = stored.schema.names.index("name")
                assert all("PLAIN" not in stored.row_group(g).column(name).encodings for g in range(stored.num_row_groups))
