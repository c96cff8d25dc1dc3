"""Scoring signals: strategy returns, equity curves, markers and classification metrics.

The backtest is column arithmetic: a strategy's return on a bar is the bar's
return times the exposure, and equity is the running product of ``1 + return``.
By default (``signal_lag=0``) a signal earns the return *into* its own bar,
which looks ahead one bar; ``signal_lag=1`` is the causal version where a
signal earns the next bar's return.

Per-pair statistics are aggregations over ``(symbol, model)``; running values
are windows over the same keys ordered by time, so one exchange serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.metrics import (
    accuracy_column, confusion_aggs, prf_columns, ratio_or_zero)
from barline.operators.signals import PAIR

BUY_HOLD = "BuyHold"


def _pair_window(keys=PAIR):
    return Window.partitionBy(*keys).orderBy("ts")


def with_strategy_returns(aligned: DataFrame, signal_lag: int = 0, keys=PAIR) -> DataFrame:
    """``strategy_return = r * signal`` of the row ``signal_lag`` rows earlier (0 before the start)."""
    if signal_lag < 0:
        raise ValueError("signal_lag must be >= 0")
    if signal_lag == 0:
        s = F.col("signal")
    else:
        s = F.lag("signal", signal_lag, 0.0).over(_pair_window(keys))
    return aligned.withColumn("strategy_return", F.col("r") * s)


def running_equity(factor_col: str, keys=PAIR) -> F.Column:
    """Running product of ``1 + x`` in time order; a null ``x`` gives null on its row only.

    ``product`` multiplies zero and negative factors exactly (a log-sum would not).
    """
    w = _pair_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(factor_col)
    return F.when(x.isNotNull(), F.product(F.lit(1.0) + x).over(w))


def equity_curve(aligned: DataFrame, signal_lag: int = 0) -> DataFrame:
    """Per pair and timeline bar: signal, strategy return, strategy equity and buy-and-hold.

    The running products start anew each year and are multiplied by what the years before have
    grown to, so that a long series runs in a task per year. ``aligned`` is read twice; pass a
    written table. Only ``signal_lag`` > 0 first brings a pair's bars together, to shift its signals.
    """
    bars = with_strategy_returns(aligned, signal_lag).withColumn("_year", F.year("ts"))
    keys = [*PAIR, "_year"]
    growth = {"_equity": "strategy_return", "_buy_hold": "r"}
    years = bars.groupBy(*keys).agg(*[
        F.coalesce(F.product(F.lit(1.0) + F.col(x)), F.lit(1.0)).alias(c) for c, x in growth.items()])
    earlier = Window.partitionBy(*PAIR).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    start = years.select(*keys, *[
        F.coalesce(F.product(c).over(earlier), F.lit(1.0)).alias(c) for c in growth])
    out = bars.join(start, keys).withColumns({
        "equity": F.col("_equity") * running_equity("strategy_return", keys),
        "buy_hold": F.col("_buy_hold") * running_equity("r", keys),
    })
    return out.select(*PAIR, "ts", "signal", "strategy_return", "equity", "buy_hold")


def portfolio_equity(aligned: DataFrame, signal_lag: int = 0) -> DataFrame:
    """Every model's signals on all its symbols traded as one equal-weight portfolio, by UTC day.

    A symbol's day is the compounded return of its bars; the portfolio earns the mean over the
    symbols that trade that day. A model's days are bounded by the calendar.
    """
    by_symbol = (with_strategy_returns(aligned, signal_lag)
                 .groupBy("model", "symbol", F.to_date("ts").alias("day"))
                 .agg((F.product(F.lit(1.0) + F.col("strategy_return")) - 1).alias("traded"),
                      (F.product(F.lit(1.0) + F.col("r")) - 1).alias("held")))
    days = by_symbol.groupBy("model", "day").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.avg("traded").alias("portfolio_return"),
        F.avg("held").alias("hold_return"))
    so_far = Window.partitionBy("model").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.withColumns({
        "equity": F.product(F.lit(1.0) + F.col("portfolio_return")).over(so_far),
        "buy_hold": F.product(F.lit(1.0) + F.col("hold_return")).over(so_far),
    }).select("model", "day", "n_symbols", "portfolio_return", "hold_return", "equity", "buy_hold")


def with_all_pairs(per_pair: DataFrame, pairs: DataFrame | None,
                   defaults: dict[str, F.Column]) -> DataFrame:
    """Give every pair with a run a row, even when its symbol has no timeline rows.

    Such a pair has nothing to score: counts are 0, metrics null, and a final
    equity is the empty product, 1.
    """
    if pairs is None:
        return per_pair
    out = pairs.select(*PAIR).distinct().join(per_pair, PAIR, "left")
    return out.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def predicted(signal_col: str = "signal") -> F.Column:
    """Long signals are class 1, flat and short are class 0."""
    return F.when(F.col(signal_col) > 0, 1).otherwise(0)


def evaluate(labelled: DataFrame, signal_lag: int = 0, pairs: DataFrame | None = None
             ) -> DataFrame:
    """Per pair: row counts, metrics over labelled rows, final strategy and buy-and-hold equity.

    ``pairs`` (``symbol, model``), when given, are all pairs with a run; pairs
    without timeline rows then still get a row.
    """
    out = with_strategy_returns(labelled, signal_lag).withColumn("_pred", predicted())
    agg = out.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("y_true").cast("bigint").alias("n_labelled"),
        *confusion_aggs(F.col("y_true"), F.col("_pred")),
        F.product(F.lit(1.0) + F.col("strategy_return")).alias("final_equity_strategy"),
        F.product(F.lit(1.0) + F.col("r")).alias("final_equity_buy_hold"),
    )
    zero, one = F.lit(0).cast("bigint"), F.lit(1.0)
    agg = with_all_pairs(agg, pairs, {
        "n_rows": zero, "n_labelled": zero, "tn": zero, "fp": zero, "fn": zero, "tp": zero,
        "final_equity_strategy": one, "final_equity_buy_hold": one})
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    m = prf_columns(tn, fp, fn, tp)
    return agg.select(
        *PAIR, "n_rows", "n_labelled",
        accuracy_column(tn, fp, fn, tp).alias("accuracy"),
        m["precision"].alias("precision"), m["recall"].alias("recall"), m["f1"].alias("f1"),
        "final_equity_strategy", "final_equity_buy_hold")


def performance_bars(labelled: DataFrame, signal_lag: int = 0) -> DataFrame:
    """Per pair and timeline bar: label, prediction, returns and equity of signal and buy-and-hold."""
    out = with_strategy_returns(labelled, signal_lag)
    return out.select(*PAIR, "ts", "y_true", predicted().alias("y_pred"),
                      F.col("strategy_return").alias("returns_strategy"), F.col("r").alias("returns_buy_hold"),
                      running_equity("strategy_return").alias("equity_strategy"),
                      running_equity("r").alias("equity_buy_hold"))


def confusion_matrix(labelled: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    out = labelled.withColumn("_pred", predicted())
    counts = out.groupBy(*PAIR).agg(*confusion_aggs(F.col("y_true"), F.col("_pred")))
    zero = F.lit(0).cast("bigint")
    return with_all_pairs(counts, pairs, {c: zero for c in ("tn", "fp", "fn", "tp")})


def precision_recall_f1(counts: DataFrame, positive_label: int = 1) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    m = prf_columns(tn, fp, fn, tp, positive_label)
    return counts.select(*PAIR, *[m[k].alias(k) for k in ("precision", "recall", "f1")])


def classification_report(counts: DataFrame) -> DataFrame:
    """Per pair: class rows '0' and '1' (when seen), 'accuracy', 'macro avg', 'weighted avg'."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    sup0, sup1 = tn + fp, fn + tp
    seen0 = (sup0 > 0) | ((tn + fn) > 0)
    seen1 = (sup1 > 0) | ((fp + tp) > 0)
    p0, r0, f0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp), \
        ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    p1, r1, f1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn), \
        ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    k = seen0.cast("double") + seen1.cast("double")
    w0 = F.when(seen0, F.lit(1.0)).otherwise(F.lit(0.0))
    w1 = F.when(seen1, F.lit(1.0)).otherwise(F.lit(0.0))

    def macro(a, b):
        return (a * w0 + b * w1) / k

    def weighted(a, b):
        return (a * sup0 + b * sup1) / n.cast("double")

    acc = (tn + tp).cast("double") / n.cast("double")

    def row(label, keep, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), keep.alias("_keep"),
                        p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", seen0, p0, r0, f0, sup0),
        row("1", seen1, p1, r1, f1, sup1),
        row("accuracy", F.lit(True), acc, acc, acc, n),
        row("macro avg", F.lit(True), macro(p0, p1), macro(r0, r1), macro(f0, f1), n),
        row("weighted avg", F.lit(True), weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    out = counts.where(n > 0).select(*PAIR, F.inline(rows))
    return out.where("_keep").drop("_keep")


def trade_markers(aligned: DataFrame) -> DataFrame:
    """'buy' where the position turns long, 'sell' where it stops; flat assumed before the start."""
    pos = predicted()
    prev = F.lag(pos, 1, 0).over(_pair_window())
    marker = F.when((prev == 0) & (pos == 1), "buy").when((prev == 1) & (pos == 0), "sell")
    out = aligned.withColumn("marker", marker)
    return out.where(F.col("marker").isNotNull()).select(*PAIR, "ts", "marker", "Close")


def signed_direction(labelled: DataFrame) -> DataFrame:
    """Actual and predicted direction as +1 / -1 (actual null when unlabelled)."""
    actual = F.when(F.col("y_true") == 1, 1).when(F.col("y_true") == 0, -1)
    pred = F.when(F.col("signal") > 0, 1).otherwise(-1)
    return labelled.select(*PAIR, "ts", actual.cast("int").alias("actual"),
                           pred.cast("int").alias("predicted"))


def equity_curves_wide(curves: DataFrame, timeline: DataFrame, model_names: list[str]) -> DataFrame:
    """One row per symbol and timeline bar: a column of equity per model, plus ``BuyHold``.

    ``model_names`` fixes the output schema (one column each, exact spelling).
    A model called ``BuyHold`` would collide with the buy-and-hold column and is
    rejected.
    """
    if BUY_HOLD in model_names:
        raise ValueError(f"a model may not be named {BUY_HOLD!r}")
    # Internal positional names: model names may differ only in case, which
    # Spark's case-insensitive resolution could not tell apart.
    tmp = [f"_m{i}" for i in range(len(model_names))]
    bh = timeline.select("symbol", "ts", "r").withColumn(
        BUY_HOLD, running_equity("r", keys=["symbol"])).drop("r")
    if model_names:
        wide = curves.groupBy("symbol", "ts").agg(*[
            F.max(F.when(F.col("model") == F.lit(m), F.col("equity"))).alias(t)
            for m, t in zip(model_names, tmp)])
        bh = bh.join(wide, ["symbol", "ts"], "left")
    return bh.select("symbol", "ts", *tmp, BUY_HOLD).toDF("symbol", "ts", *model_names, BUY_HOLD)


def always_up(timeline: DataFrame) -> DataFrame:
    """The constant 'up' prediction scored per symbol: the baseline any model must beat."""
    up = F.col("Target_Up_1d") == 1
    agg = timeline.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.avg(up.cast("double")).alias("share_up"),
        F.count_if(up).alias("_n_up"),
        F.product(F.lit(1.0) + F.col("r")).alias("_eq"),
    )
    p = F.col("share_up")
    return agg.select(
        "symbol", F.lit("AlwaysUp").alias("model"), "n_test",
        p.alias("accuracy"), p.alias("precision"),
        F.when(F.col("_n_up") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("recall"),
        F.when(F.col("_n_up") > 0, 2 * p / (1 + p)).otherwise(F.lit(0.0)).alias("f1"),
        F.col("_eq").alias("final_equity_strategy"),
        F.col("_eq").alias("final_equity_buy_hold"))


def ma_trend_vs_buy_hold(indicators: DataFrame, signal_lag: int = 0) -> DataFrame:
    """Hold while price is above its 20-bar average; compare final equity with buy-and-hold.

    Returns are those computed before rows without an average are dropped.
    """
    kept = indicators.where(F.col("MA20").isNotNull()).withColumns({
        "r": F.col("Return_1d"),
        "signal": F.when(F.col("Close") > F.col("MA20"), 1.0).otherwise(0.0),
    })
    out = with_strategy_returns(kept, signal_lag, keys=["symbol"])
    return out.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.product(F.lit(1.0) + F.col("strategy_return")).alias("final_equity_strategy"),
        F.product(F.lit(1.0) + F.col("r")).alias("final_equity_buy_hold"))


def lookahead_vs_causal(aligned: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Final equity with same-bar (lag 0) and next-bar (lag 1) trading, next to buy-and-hold."""
    lag1 = F.lag("signal", 1, 0.0).over(_pair_window())
    out = aligned.withColumns({
        "_r0": F.col("r") * F.col("signal"),
        "_r1": F.col("r") * lag1,
    })
    per_pair = out.groupBy(*PAIR).agg(
        F.product(F.lit(1.0) + F.col("_r0")).alias("equity_lag0"),
        F.product(F.lit(1.0) + F.col("_r1")).alias("equity_lag1"),
        F.product(F.lit(1.0) + F.col("r")).alias("buy_hold"))
    one = F.lit(1.0)
    return with_all_pairs(per_pair, pairs,
                          {"equity_lag0": one, "equity_lag1": one, "buy_hold": one})


def best_model_per_symbol(scores: DataFrame) -> DataFrame:
    """Per symbol, the model with the highest final equity (ties: smallest name; nulls last).

    ``min`` over a struct whose fields encode the ordering is an ordinary
    aggregate, so it combines map-side like any other.
    """
    eq = F.col("final_equity_strategy")
    key = F.struct(
        eq.isNull().alias("k_null"), (-eq).alias("k_neg"),
        F.col("model").alias("model"), eq.alias("final_equity_strategy"),
        F.col("accuracy").alias("accuracy"),
        F.col("final_equity_buy_hold").alias("final_equity_buy_hold"))
    agg = scores.groupBy("symbol").agg(F.min(key).alias("_b"),
                                       F.count(F.lit(1)).cast("bigint").alias("n_models"))

    def b(field: str) -> F.Column:
        return F.col("_b." + field)

    return agg.select(
        "symbol", b("model").alias("model"),
        b("final_equity_strategy").alias("final_equity_strategy"),
        b("accuracy").alias("accuracy"),
        b("final_equity_buy_hold").alias("final_equity_buy_hold"),
        F.coalesce(b("final_equity_strategy") > b("final_equity_buy_hold"), F.lit(False))
        .alias("beats_buy_hold"),
        "n_models")
