"""Model jobs: per-symbol fits, predictions, backtests and comparisons.

Every job builds the prepared dataset once, writes it, and reads it back, so
the fits, the predictions and the scoring all start from storage instead of
recomputing the indicator plan. Fitted models are written as tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.models import backtest as bt
from barline.models import fitting as fit
from barline.models import pooled
from barline.operators import evaluation as ev
from barline.operators.dataset import DATASET_COLS, TARGET, prepare_dataset
from barline.operators.indicators import FEATURES
from barline.plans import common
from barline.session import run_path, write_table


def prepared(spark: SparkSession, data_dir: str, base: str, **choice) -> DataFrame:
    """The prepared dataset, written once under ``base`` and read back; ``choice`` as in ``common.dataset``."""
    return write_table(common.dataset(spark, data_dir, **choice).select(*DATASET_COLS), base + "/dataset",
                       distinct_cols=FEATURES)


def _logistic(ds: DataFrame, base: str) -> DataFrame:
    return write_table(fit.fit_logistic_models(ds), base + "/models/logistic")


def _forest(ds: DataFrame, base: str) -> DataFrame:
    return write_table(fit.fit_forest_models(ds), base + "/models/forest")


def _mlp(ds: DataFrame, base: str) -> DataFrame:
    return write_table(fit.fit_mlp_models(ds), base + "/models/mlp")


def _signals(ds: DataFrame, name: str, models: DataFrame) -> DataFrame:
    return _predictions(fit.test_rows(ds), name, models)


def _predictions(test: DataFrame, name: str, models: DataFrame) -> DataFrame:
    if name == fit.LOGREG:
        pred = fit.predict_logistic(models, test)
    elif name == fit.FOREST:
        pred = fit.predict_forest(models, test)
    else:
        pred = fit.predict_mlp(models, test)
    return fit.as_signals(pred, name)


def fit_logistic(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Per-symbol L2 logistic regression coefficients (``symbol, term, coefficient``)."""
    base = run_path(spark, "fit_logistic")
    ds = prepared(spark, data_dir, base)
    models = write_table(fit.fit_logistic_models(ds, c), base + "/models/logistic")
    return fit.logistic_terms(models)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_path(spark, "fit_random_forest")
    models = _forest(prepared(spark, data_dir, base), base)
    return models.select("symbol", "n_train", "n_trees", "train_accuracy").distinct()


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_path(spark, "fit_mlp")
    models = _mlp(prepared(spark, data_dir, base), base)
    return models.select("symbol", "n_train", "layers", "train_accuracy")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's impurity importances per symbol, ranked (ties by feature name)."""
    from pyspark.sql import Window
    base = run_path(spark, "feature_importance")
    models = _forest(prepared(spark, data_dir, base), base)
    imp = models.where(F.col("tree_id") == 0).select(
        "symbol", F.inline(F.arrays_zip(F.array(*[F.lit(c) for c in FEATURES]).alias("feature"),
                                        F.col("importances").alias("importance"))))
    w = Window.partitionBy("symbol").orderBy(F.desc("importance"), "feature")
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def _all_signals(spark: SparkSession, data_dir: str, base: str, **choice):
    ds = prepared(spark, data_dir, base, **choice)
    parts = [_signals(ds, fit.LOGREG, _logistic(ds, base)),
             _signals(ds, fit.FOREST, _forest(ds, base)),
             _signals(ds, fit.MLP, _mlp(ds, base))]
    sig = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return ds, write_table(sig, base + "/predictions")


def as_submission(sig: DataFrame, run: str) -> DataFrame:
    """Signals in the layout of the signals table; each model and symbol of a run has its own id."""
    return sig.select(
        F.xxhash64(F.lit(run), "model", "symbol").alias("run_id"), "model", "symbol", "ts", "signal",
        F.current_timestamp().alias("submitted_at"))


def predict_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the three models, published in the signals layout."""
    base = run_path(spark, "predict_signals")
    ds, sig = _all_signals(spark, data_dir, base)
    write_table(as_submission(sig, base), base + "/signals")
    return sig.select("symbol", "model", "ts", "probability_up", "signal")


def strategy_result_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_path(spark, "strategy_result_bars")
    ds, sig = _all_signals(spark, data_dir, base)
    bars = bt.result_bars(sig, fit.test_rows(ds))
    return bars.select("symbol", "model", "ts", "prediction", "Return_1d", "strategy_return",
                       "equity", "buy_hold")


def _backtest_one(spark: SparkSession, data_dir: str, name: str, job: str) -> DataFrame:
    base = run_path(spark, job)
    ds = prepared(spark, data_dir, base)
    models = {fit.LOGREG: _logistic, fit.FOREST: _forest, fit.MLP: _mlp}[name](ds, base)
    sig = _signals(ds, name, models)
    bars = write_table(bt.result_bars(sig, fit.test_rows(ds)), base + "/test_predictions")
    return bt.backtest_summary(bars, models)


def backtest_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest_one(spark, data_dir, fit.LOGREG, "backtest_logistic")


def backtest_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest_one(spark, data_dir, fit.FOREST, "backtest_random_forest")


def backtest_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest_one(spark, data_dir, fit.MLP, "backtest_mlp")


def model_comparison_run(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                         period: str | None = None, interval: str | None = None,
                         train_ratio: float = 0.7) -> DataFrame:
    """Load, enrich, prepare once, train three models per symbol, trade and compare them.

    By default on all bars as they are stored; ``symbols``, a trailing ``period`` such as ``5y`` and
    a coarser bar size ``interval`` choose others, and ``train_ratio`` is the share of train rows.
    Writes the dataset, the three model tables, the per-bar test predictions and
    returns, the summary and the equity curves; returns the summary.
    """
    base = run_path(spark, "model_comparison_run")
    ds, sig = _all_signals(spark, data_dir, base, symbols=symbols, period=period, interval=interval,
                           train_ratio=train_ratio)
    bars = write_table(bt.result_bars(sig, fit.test_rows(ds)), base + "/test_predictions")
    write_table(bt.curves_long(bars), base + "/equity_curves")
    return write_table(bt.compare_models(bars), base + "/summary")


def fitted_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of every fitted model on its symbol's test rows."""
    ds, sig = _all_signals(spark, data_dir, run_path(spark, "fitted_model_report"))
    truth = fit.test_rows(ds).select("symbol", "ts", F.col(TARGET).alias("y_true"))
    return ev.classification_report(ev.confusion_matrix(sig.join(truth, ["symbol", "ts"])))


def next_bar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the bar after each symbol's latest one will close higher, by three classifiers.

    They learn from the symbol's whole labelled history. A latest bar without all twelve
    indicators has a row with a null forecast.
    """
    base = run_path(spark, "next_bar_forecast")
    ind = write_table(common.indicators(spark, data_dir), base + "/indicators", distinct_cols=FEATURES)
    ds = write_table(prepare_dataset(ind).select(*DATASET_COLS).withColumn("split", F.lit("train")),
                     base + "/dataset", distinct_cols=FEATURES)
    latest = (ind.groupBy("symbol").agg(F.max_by(F.struct("ts", "Close", *FEATURES), "ts").alias("bar"))
              .select("symbol", "bar.*"))
    complete = latest.dropna(subset=FEATURES)
    out = None
    for name, fitted in ((fit.LOGREG, _logistic), (fit.FOREST, _forest), (fit.MLP, _mlp)):
        models = fitted(ds, base)
        rows = (latest.join(models.select("symbol").distinct(), "symbol")
                .select("symbol", F.lit(name).alias("model"), "ts", "Close")
                .join(_predictions(complete, name, models).drop("model", "ts"), "symbol", "left"))
        out = rows if out is None else out.unionByName(rows)
    return out


def pooled_logistic(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """One logistic regression over all symbols' standardised train rows (MLlib)."""
    base = run_path(spark, "pooled_logistic")
    ds = prepared(spark, data_dir, base)
    data = write_table(pooled.scaled_vectors(ds).where(F.col("split") == "train"),
                       base + "/train")
    n_train = data.count()
    model = pooled.fit_pooled_logistic(data, n_train, c)
    model.write().save(base + "/model")
    return pooled.terms_frame(spark, model, FEATURES, n_train)


def custom_estimator(spark: SparkSession, data_dir: str, estimator=None,
                     name: str = "Custom") -> DataFrame:
    """Backtest a caller-supplied MLlib classifier through prepare, fit, predict and score.

    The estimator is fitted once on all symbols' standardised train rows; its
    test predictions are the signals, scored like any submitted model. The
    default is a depth-5 decision tree.
    """
    base = run_path(spark, "custom_estimator")
    est = estimator or DecisionTreeClassifier(maxDepth=5, seed=42)
    ds = prepared(spark, data_dir, base)
    data = pooled.scaled_vectors(ds)
    model, pred = pooled.fit_and_predict(est, data)
    model.write().save(base + "/model")
    sig = pred.select("symbol", F.lit(name).alias("model"), "ts", "probability_up",
                      F.col("prediction").alias("signal"))
    bars = bt.result_bars(sig, fit.test_rows(ds))
    return bt.compare_models(bars)


def buy_sell_probabilities(spark: SparkSession, data_dir: str, hidden=(64, 32, 16),
                           max_iter: int = 2000) -> DataFrame:
    """Probability of a strong buy and of a strong sell for every test bar.

    A strong buy is a next-bar return above the bar's 10-bar volatility, a strong
    sell one below minus that volatility. Each label gets its own network
    (standardised features, layers 64-32-16), fitted per symbol on train rows.
    """
    base = run_path(spark, "buy_sell_probabilities")
    ds = prepared(spark, data_dir, base)
    nxt = F.try_divide("Tomorrow_Close", "Close") - F.lit(1.0)
    ds = ds.withColumns({
        "strong_buy": (nxt > F.col("Volatility_10d")).cast("int"),
        "strong_sell": (nxt < -F.col("Volatility_10d")).cast("int"),
    })
    test = fit.test_rows(ds)
    out = None
    for label in ("strong_buy", "strong_sell"):
        models = write_table(fit.fit_mlp_models(ds, hidden, max_iter, target_col=label),
                             f"{base}/models/{label}")
        pred = fit.predict_mlp(models, test).withColumnRenamed("probability_up", f"p_{label}")
        out = pred if out is None else out.join(pred, ["symbol", "ts"], "full")
    truth = test.select("symbol", "ts", "strong_buy", "strong_sell")
    return out.join(truth, ["symbol", "ts"], "left").select(
        "symbol", "ts", "p_strong_buy", "p_strong_sell", "strong_buy", "strong_sell")
