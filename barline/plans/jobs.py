"""Batch jobs: each takes ``(spark, data_dir)`` and returns its result table.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that publish a
table for later jobs write it below the session's shared workspace
(``spark.checkpoint.dir``) into a folder of their own, and return the table as
read back from storage.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import cleaning, dataset as ds, evaluation as ev, indicators as ind
from barline.operators import resample, signals as sg
from barline.operators.ema import ema as ema_op
from barline.operators.ema import macd as macd_op
from barline.plans import common
from barline.session import case_sensitive, run_path, write_table
from barline.sources import loading, store
from barline.sources.tables import (
    read_load_requests, read_price_bars, read_signals, read_trades)


# ---------------------------------------------------------------- bars

def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean bar table: latest complete delivery per bar, adjusted.

    Incomplete rows are written next to it with their reason.
    """
    raw = read_price_bars(spark, data_dir)
    base = run_path(spark, "clean_bars")
    write_table(cleaning.incomplete_rows(raw), base + "/incomplete")
    return write_table(cleaning.clean_bars(raw), base + "/bars")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_keep_last(read_price_bars(spark, data_dir))


def bar_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.bar_validation_report(read_price_bars(spark, data_dir))


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.revision_audit(read_price_bars(spark, data_dir))


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.adjust_prices(read_price_bars(spark, data_dir))


def bars_by_period(spark: SparkSession, data_dir: str, symbols=None, period: str = "2y",
                   as_of=None) -> DataFrame:
    """Bars of a trailing period; its end is found first, so that only the period's rows are cleaned."""
    common.use_utc(spark)
    if as_of is None:
        as_of = cleaning.complete_rows(read_price_bars(spark, data_dir)).agg(F.max("ts")).first()[0]
    return loading.bars_by_period(common.clean(spark, data_dir), symbols, period, as_of)


def bars_by_range(spark: SparkSession, data_dir: str, start=datetime(2025, 1, 1),
                  end=datetime(2026, 1, 1), symbols=None) -> DataFrame:
    return loading.bars_by_range(common.clean(spark, data_dir), start, end, symbols)


def resample_bars(spark: SparkSession, data_dir: str, size: str = "1wk") -> DataFrame:
    common.use_utc(spark)
    return resample.resample_bars(common.clean(spark, data_dir), size)


def load_bars_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every load request; invalid and empty requests are written aside."""
    common.use_utc(spark)
    requests = read_load_requests(spark, data_dir)
    base = run_path(spark, "load_bars_for_requests")
    write_table(loading.invalid_requests(requests), base + "/invalid_requests")
    loaded = write_table(loading.load_requests(requests, read_price_bars(spark, data_dir)),
                         base + "/bars")
    write_table(loading.empty_requests(requests, loaded), base + "/empty_requests")
    return loaded


def materialize_bar_requests(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Serve every request from a store of results; give ``store_dir`` to go on with an earlier one."""
    common.use_utc(spark)
    return store.materialize_requests(read_load_requests(spark, data_dir), read_price_bars(spark, data_dir),
                                      store_dir or run_path(spark, "bar_request_store"))


def bar_store_upkeep(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """One run of the request store for each day with deliveries or requests; the versions written.

    With a ``store_dir`` of earlier runs, only the days after the last one are run.
    """
    common.use_utc(spark)
    requests, bars = read_load_requests(spark, data_dir), read_price_bars(spark, data_dir)
    store_dir = store_dir or run_path(spark, "bar_request_store")
    days = (requests.select(F.to_date("requested_at").alias("day")).union(bars.select(F.to_date("fetched_at")))
            .distinct().orderBy("day").collect())
    done = store.finished_runs(spark, store_dir).agg(F.max(F.to_date("until"))).first()[0]
    for row in days:
        if done is None or row.day >= done:
            store.keep_requests_current(requests, bars, store_dir,
                                        datetime.combine(row.day, time(), timezone.utc) + timedelta(days=1))
    runs = store.finished_runs(spark, store_dir).select("part", F.date_sub(F.to_date("until"), 1).alias("day"))
    return store.all_versions(spark, store_dir).join(runs, "part").select(
        F.col("key").cast("bigint").alias("request_id"), "version", "day", "n_rows", "n_new", "n_changed", "n_gone")


def tick_bars(spark: SparkSession, data_dir: str, size: str = "1d") -> DataFrame:
    return resample.tick_bars(read_trades(spark, data_dir), size)


# ---------------------------------------------------------------- indicators

def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicator table: the twelve standard features per clean bar."""
    return write_table(common.indicators(spark, data_dir), run_path(spark, "indicator_table"))


def request_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators over exactly the bars each request loads (warm-up per request)."""
    common.use_utc(spark)
    loaded = loading.load_requests(read_load_requests(spark, data_dir),
                                   read_price_bars(spark, data_dir))
    slim = loaded.select("request_id", "symbol", "ts", "Close")
    out = ind.basic_indicators(slim, keys=("request_id",))
    return out.select("request_id", "symbol", "ts", *ind.INDICATOR_COLS)


def tick_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = resample.tick_bars(read_trades(spark, data_dir), "1h")
    return ind.indicator_table(bars)


def _clean_close(spark, data_dir):
    return common.clean(spark, data_dir).select("symbol", "ts", "Close")


def simple_return(spark: SparkSession, data_dir: str, periods: int = 1) -> DataFrame:
    out = ind.simple_return(_clean_close(spark, data_dir), periods)
    return out.select("symbol", "ts", "Close", f"Return_{periods}d")


def rolling_return_mean(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    out = ind.rolling_return_mean(ind.simple_return(_clean_close(spark, data_dir)), window)
    return out.select("symbol", "ts", f"Return_{window}d_mean")


def moving_average(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    out = ind.moving_average(_clean_close(spark, data_dir), window)
    return out.select("symbol", "ts", "Close", f"MA{window}")


def distance_from_ma(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    out = ind.distance_from_ma(ind.moving_average(_clean_close(spark, data_dir), window),
                               f"MA{window}")
    return out.select("symbol", "ts", f"MA{window}", f"Dist_MA{window}")


def volatility(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    out = ind.volatility(_clean_close(spark, data_dir), window)
    return out.select("symbol", "ts", "Return_1d", f"Volatility_{window}d")


def rsi(spark: SparkSession, data_dir: str, period: int = 14) -> DataFrame:
    return ind.rsi(_clean_close(spark, data_dir), period).select("symbol", "ts", "Close", "RSI")


def ema(spark: SparkSession, data_dir: str, span: int = 12) -> DataFrame:
    return ema_op(_clean_close(spark, data_dir), span).select(
        "symbol", "ts", "Close", f"EMA_{span}")


def macd(spark: SparkSession, data_dir: str, fast: int = 12, slow: int = 26,
         signal: int = 9) -> DataFrame:
    out = macd_op(_clean_close(spark, data_dir), fast, slow, signal)
    return out.select("symbol", "ts", "Close", "MACD", "MACD_Signal", "MACD_Hist")


def select_indicators(spark: SparkSession, data_dir: str, cols=("MA20", "RSI")) -> DataFrame:
    return ds.select_indicators(common.indicators(spark, data_dir), cols)


def indicator_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.indicator_panels(common.indicators(spark, data_dir))


# ---------------------------------------------------------------- dataset

def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ds.direction_label(_clean_close(spark, data_dir))
    return out.select("symbol", "ts", "Close", "Tomorrow_Close", "Target_Up_1d")


def chrono_split(spark: SparkSession, data_dir: str, train_ratio: float = 0.7) -> DataFrame:
    out = ds.chrono_split(_clean_close(spark, data_dir), train_ratio)
    return out.select("symbol", "ts", "row_number", "split")


def prepare_dataset(spark: SparkSession, data_dir: str, train_ratio: float = 0.7) -> DataFrame:
    """Write the prepared dataset: labelled, complete rows split per series."""
    out = common.dataset(spark, data_dir, train_ratio).select(*ds.DATASET_COLS)
    return write_table(out, run_path(spark, "prepared_dataset"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.feature_matrix(common.dataset(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.standard_scale(common.dataset(spark, data_dir)).select(
        "symbol", "ts", "split", "scaled")


def always_up_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.always_up(common.timeline(spark, data_dir))


def ma_trend_vs_buy_hold(spark: SparkSession, data_dir: str, signal_lag: int = 0) -> DataFrame:
    bars = _clean_close(spark, data_dir)
    enriched = ind.moving_average(ind.simple_return(bars), 20)
    return ev.ma_trend_vs_buy_hold(enriched, signal_lag)


# ---------------------------------------------------------------- signals

def effective_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the effective signal table that backtests read."""
    out = common.effective(spark, data_dir, common.winners(spark, data_dir))
    return write_table(out, run_path(spark, "effective_signals"))


def align_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.aligned(spark, data_dir).select("symbol", "model", "ts", "signal", "present")


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.labelled(spark, data_dir).select("symbol", "model", "ts", "y_true")


def attach_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = ind.simple_return(_clean_close(spark, data_dir))
    return sg.attach_returns(read_signals(spark, data_dir), bars)


def timeline_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = common.winners(spark, data_dir)
    return sg.timeline_mismatch(common.effective(spark, data_dir, runs), common.timeline(spark, data_dir), runs)


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = common.winners(spark, data_dir)
    return sg.signal_coverage(runs, common.effective(spark, data_dir, runs), common.timeline(spark, data_dir))


def evaluate_signals(spark: SparkSession, data_dir: str, signal_lag: int = 0) -> DataFrame:
    runs = common.winners(spark, data_dir)
    return ev.evaluate(common.labelled(spark, data_dir, runs), signal_lag, runs)


def model_performance(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """One submitted model's labels, predictions, returns and equity on every bar it was tested on.

    ``model`` is the exact name, by default the first one in the order of code points; KeyError if
    it has no run. Its metrics and confusion counts by symbol are written beside the bars.
    """
    runs = common.winners(spark, data_dir)
    if model is None:
        model = runs.agg(F.min("model")).first()[0]
    runs = runs.where(F.col("model") == F.lit(model))
    if runs.isEmpty():
        raise KeyError(f"unknown model {model!r}")
    base = run_path(spark, "model_performance")
    labelled = write_table(common.labelled(spark, data_dir, runs), base + "/labelled")
    write_table(ev.evaluate(labelled, 0, runs).join(ev.confusion_matrix(labelled, runs), sg.PAIR), base + "/metrics")
    return write_table(ev.performance_bars(labelled).drop("model"), base + "/bars")


def equity_curve(spark: SparkSession, data_dir: str, signal_lag: int = 0) -> DataFrame:
    aligned = write_table(common.aligned(spark, data_dir), run_path(spark, "aligned"))
    return ev.equity_curve(aligned, signal_lag)


def portfolio_backtest(spark: SparkSession, data_dir: str, signal_lag: int = 0) -> DataFrame:
    """Each submitted model's symbols as one portfolio, day by day, against holding them."""
    common.use_utc(spark)
    return ev.portfolio_equity(common.aligned(spark, data_dir), signal_lag)


def trade_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.trade_markers(common.aligned(spark, data_dir))


def signed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.signed_direction(common.labelled(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = common.winners(spark, data_dir)
    return ev.confusion_matrix(common.labelled(spark, data_dir, runs), runs)


def precision_recall_f1(spark: SparkSession, data_dir: str, positive_label: int = 1) -> DataFrame:
    return ev.precision_recall_f1(confusion_matrix(spark, data_dir), positive_label)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(ev.confusion_matrix(common.labelled(spark, data_dir)))


def equity_curves_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide equity table; its columns are the model names present in the signals table.

    The distinct names are a small aggregate (one row per model name) that fixes
    the output schema, the only value brought to the driver. Names that differ only in capitals
    need a session that tells them apart, so the table then belongs to one of its own.
    """
    signals = read_signals(spark, data_dir)
    names = sorted(r[0] for r in signals.select("model").distinct().collect())
    if len({c.lower() for c in ("symbol", "ts", ev.BUY_HOLD, *names)}) < len(names) + 3:
        spark = case_sensitive(spark)
    curves = equity_curve(spark, data_dir)
    return ev.equity_curves_wide(curves, common.timeline(spark, data_dir), names)


def lookahead_vs_causal_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = common.winners(spark, data_dir)
    return ev.lookahead_vs_causal(common.aligned(spark, data_dir, runs), runs)


def best_model_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model_per_symbol(evaluate_signals(spark, data_dir, 0))
