"""Physical-plan properties the jobs rely on for scale."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barline.operators import cleaning
from barline.operators.dataset import prepare_dataset
from barline.operators.indicators import indicator_table
from barline.plans import common, jobs
from barline.session import write_table
from barline.sources import loading
from barline.sources.tables import read_price_bars


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_table_stays_in_the_jvm_with_two_exchanges(spark, sf001):
    plan = plan_of(indicator_table(cleaning.clean_bars(read_price_bars(spark, sf001))))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # one exchange to pick the latest delivery per bar, one to group series
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" in plan


def test_range_filter_reaches_the_parquet_scan(spark, sf001):
    clean = cleaning.clean_bars(read_price_bars(spark, sf001))
    df = loading.bars_by_range(clean, dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1),
                               symbols=["KTR"], validate=False)
    plan = plan_of(df)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "ts" in scan.split("PushedFilters")[1][:400]
    assert "symbol" in scan.split("PushedFilters")[1][:400]


def test_cleaning_prunes_unused_columns(spark, sf001):
    clean = cleaning.clean_bars(read_price_bars(spark, sf001)).select("symbol", "ts", "Close")
    scan = [line for line in plan_of(clean).split("\n") if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "fetched_at" not in read_schema and "Dividends" not in read_schema


def test_signal_jobs_scan_the_signals_twice(spark, sf001):
    runs = common.winners(spark, sf001)  # one scan; the other is in the job's own plan
    for df in (jobs.timeline_mismatch(spark, sf001), jobs.evaluate_signals(spark, sf001)):
        assert "LeftAnti" not in plan_of(df)
        scans = [line for line in plan_of(df).split("\n") if "FileScan parquet" in line and "signals.parquet" in line]
        assert len(scans) == 1, scans
    assert runs.count() == runs.select("symbol", "model").distinct().count()


def test_period_filter_reaches_the_parquet_scan(spark, sf001):
    plan = plan_of(jobs.bars_by_period(spark, sf001, period="1mo"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scan) == 1 and "LessThanOrEqual(ts," in scan[0] and "GreaterThanOrEqual(" in scan[0]


def test_row_numbers_and_counts_of_a_split_share_a_window(spark):
    rows = spark.range(10).select(F.lit("A").alias("symbol"), F.timestamp_seconds("id").alias("ts"), F.col("id").cast("double").alias("Close"))
    plan = prepare_dataset(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Window [" in line for line in plan.splitlines()) == 2  # the next bar's price, then the split


def test_columns_of_distinct_values_have_no_dictionary(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(100).selectExpr("id % 3 AS a", "cast(id AS double) AS b").coalesce(1), path, distinct_cols=["b"])
    file = next((tmp_path / "table").glob("*.parquet"))
    a, b = (pq.ParquetFile(file).metadata.row_group(0).column(i).has_dictionary_page for i in (0, 1))
    assert a and not b
