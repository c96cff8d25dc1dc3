"""Shared building blocks of the jobs: table loading and the standard derived tables.

Each helper returns a lazy DataFrame; nothing is computed until a job writes
or returns its result, so Catalyst sees the whole plan (pruning, pushdown,
exchange reuse) of every job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barline.operators.cleaning import clean_bars
from barline.operators.dataset import prepare_dataset, timeline_rows
from barline.operators.indicators import indicator_table
from barline.operators.resample import resample_bars
from barline.operators.signals import (
    align_signals, attach_labels, effective_signals, test_timeline, winning_runs)
from barline.session import run_path, write_table
from barline.sources.loading import bars_by_period
from barline.sources.tables import read_outcome_labels, read_price_bars, read_signals

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Calendar buckets (days, weeks, months, years) are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_price_bars(spark, data_dir))


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_table(clean(spark, data_dir))


def dataset(spark: SparkSession, data_dir: str, train_ratio: float = 0.7, symbols: Sequence[str] | None = None,
            period: str | None = None, interval: str | None = None) -> DataFrame:
    """The prepared dataset of all bars, or of some symbols, a trailing period and a coarser bar size."""
    bars = clean(spark, data_dir)
    if interval:
        bars = resample_bars(bars, interval)
    if symbols or period:
        bars = bars_by_period(bars, symbols, period or "max")
    return prepare_dataset(indicator_table(bars), train_ratio)


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of every symbol (``symbol, ts, Close, r, Target_Up_1d``)."""
    return test_timeline(timeline_rows(clean(spark, data_dir)))


def winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective run of every pair, written: jobs read ``signals`` once for it and once for its rows."""
    return write_table(winning_runs(read_signals(spark, data_dir)), run_path(spark, "winning_runs"))


def effective(spark: SparkSession, data_dir: str, runs: DataFrame) -> DataFrame:
    return effective_signals(read_signals(spark, data_dir), runs)


def aligned(spark: SparkSession, data_dir: str, runs: DataFrame | None = None) -> DataFrame:
    runs = winners(spark, data_dir) if runs is None else runs
    return align_signals(effective(spark, data_dir, runs), timeline(spark, data_dir), runs)


def labelled(spark: SparkSession, data_dir: str, runs: DataFrame | None = None) -> DataFrame:
    return attach_labels(aligned(spark, data_dir, runs), read_outcome_labels(spark, data_dir))
