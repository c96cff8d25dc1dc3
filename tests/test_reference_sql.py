"""Every batch job against its reference SQL (DuckDB) on the small scale factor."""

import pytest

from barline.plans import jobs
from barline.plans import reference_sql as ref
from tests.frames import assert_same, duck

CASES = [
    ("clean_bars", jobs.clean_bars, ref.CLEAN_BARS, ["symbol", "ts"]),
    ("dedup_keep_last", jobs.dedup_keep_last, ref.DEDUP_KEEP_LAST, ["symbol", "ts"]),
    ("adjust_prices", jobs.adjust_prices, ref.ADJUST_PRICES, ["batch_id", "ts"]),
    ("bar_validation_report", jobs.bar_validation_report, ref.BAR_VALIDATION_REPORT, ["symbol"]),
    ("revision_audit", jobs.revision_audit, ref.REVISION_AUDIT, ["symbol", "ts"]),
    ("resample_bars", jobs.resample_bars, ref.RESAMPLE_BARS, ["symbol", "ts"]),
    ("tick_bars", jobs.tick_bars, ref.TICK_BARS, ["symbol", "ts"]),
    ("tick_indicator_table", jobs.tick_indicator_table, ref.TICK_INDICATOR_TABLE,
     ["symbol", "ts"]),
    ("load_bars_for_requests", jobs.load_bars_for_requests, ref.LOAD_BARS_FOR_REQUESTS,
     ["request_id", "ts"]),
    ("simple_return", jobs.simple_return, ref.SIMPLE_RETURN, ["symbol", "ts"]),
    ("rolling_return_mean", jobs.rolling_return_mean, ref.ROLLING_RETURN_MEAN, ["symbol", "ts"]),
    ("moving_average", jobs.moving_average, ref.MOVING_AVERAGE, ["symbol", "ts"]),
    ("distance_from_ma", jobs.distance_from_ma, ref.DISTANCE_FROM_MA, ["symbol", "ts"]),
    ("volatility", jobs.volatility, ref.VOLATILITY, ["symbol", "ts"]),
    ("rsi", jobs.rsi, ref.RSI, ["symbol", "ts"]),
    ("ema", jobs.ema, ref.EMA, ["symbol", "ts"]),
    ("macd", jobs.macd, ref.MACD, ["symbol", "ts"]),
    ("indicator_table", jobs.indicator_table, ref.INDICATOR_TABLE, ["symbol", "ts"]),
    ("direction_label", jobs.direction_label, ref.DIRECTION_LABEL, ["symbol", "ts"]),
    ("chrono_split", jobs.chrono_split, ref.CHRONO_SPLIT, ["symbol", "ts"]),
    ("select_indicators", jobs.select_indicators, ref.SELECT_INDICATORS, ["symbol", "ts"]),
    ("prepare_dataset", jobs.prepare_dataset, ref.PREPARE_DATASET, ["symbol", "ts"]),
    ("always_up_baseline", jobs.always_up_baseline, ref.ALWAYS_UP_BASELINE, ["symbol"]),
    ("ma_trend_vs_buy_hold", jobs.ma_trend_vs_buy_hold, ref.MA_TREND_VS_BUY_HOLD, ["symbol"]),
    ("effective_signals", jobs.effective_signals, ref.EFFECTIVE_SIGNALS,
     ["symbol", "model", "ts"]),
    ("align_signals", jobs.align_signals, ref.ALIGN_SIGNALS, ["symbol", "model", "ts"]),
    ("align_labels", jobs.align_labels, ref.ALIGN_LABELS, ["symbol", "model", "ts"]),
    ("attach_returns", jobs.attach_returns, ref.ATTACH_RETURNS, ["run_id", "ts"]),
    ("timeline_mismatch", jobs.timeline_mismatch, ref.TIMELINE_MISMATCH,
     ["symbol", "model", "ts"]),
    ("signal_coverage", jobs.signal_coverage, ref.SIGNAL_COVERAGE, ["symbol", "model"]),
    ("evaluate_signals", jobs.evaluate_signals, ref.EVALUATE_SIGNALS, ["symbol", "model"]),
    ("confusion_matrix", jobs.confusion_matrix, ref.CONFUSION_MATRIX, ["symbol", "model"]),
    ("precision_recall_f1", jobs.precision_recall_f1, ref.PRECISION_RECALL_F1,
     ["symbol", "model"]),
    ("classification_report", jobs.classification_report, ref.CLASSIFICATION_REPORT,
     ["symbol", "model", "row_label"]),
    ("equity_curve", jobs.equity_curve, ref.EQUITY_CURVE, ["symbol", "model", "ts"]),
    ("portfolio_backtest", jobs.portfolio_backtest, ref.PORTFOLIO_BACKTEST, ["model", "day"]),
    ("trade_markers", jobs.trade_markers, ref.TRADE_MARKERS, ["symbol", "model", "ts"]),
    ("signed_direction", jobs.signed_direction, ref.SIGNED_DIRECTION, ["symbol", "model", "ts"]),
    ("lookahead_vs_causal_equity", jobs.lookahead_vs_causal_equity,
     ref.LOOKAHEAD_VS_CAUSAL_EQUITY, ["symbol", "model"]),
    ("best_model_per_symbol", jobs.best_model_per_symbol, ref.BEST_MODEL_PER_SYMBOL, ["symbol"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_root, scale, name, job, sql, keys):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir, sql), keys)


def test_timeline_rows_equal_prepared_rows(spark, sf001):
    from barline.operators.dataset import prepare_dataset, timeline_rows
    from barline.operators.indicators import indicator_table
    from barline.plans import common
    clean = common.clean(spark, sf001)
    full = prepare_dataset(indicator_table(clean)).select("symbol", "ts", "split", "Return_1d",
                                                          "Target_Up_1d")
    fast = timeline_rows(clean).select("symbol", "ts", "split", "Return_1d", "Target_Up_1d")
    assert full.exceptAll(fast).isEmpty() and fast.exceptAll(full).isEmpty()


PAIR_CASES = [c for c in CASES if c[0] in (
    "evaluate_signals", "confusion_matrix", "precision_recall_f1", "lookahead_vs_causal_equity",
    "best_model_per_symbol", "signal_coverage")]


@pytest.mark.parametrize("name,job,sql,keys", PAIR_CASES, ids=[c[0] for c in PAIR_CASES])
def test_pairs_without_test_rows_still_reported(spark, data_root, name, job, sql, keys):
    # At this scale some symbols with submitted runs have too few bars for test rows.
    data_dir = f"{data_root}/sf0.1"
    assert_same(job(spark, data_dir), duck(data_dir, sql), keys)
