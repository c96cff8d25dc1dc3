"""Submitted signals on the test timeline: effective runs, alignment, labels.

A *run* is one submission of one model for one symbol. For every
``(symbol, model)`` only the latest run counts (``submitted_at``, then
``run_id``), and it replaces earlier runs wholesale. The *timeline* of a symbol
is its test rows of the prepared dataset; signals are placed on it as exposures
(missing means flat, no carrying forward) and labels are attached from the
model's own label rows when it has any, otherwise from the shared ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["symbol", "model"]


def run_table(signals: DataFrame) -> DataFrame:
    """One row per run: ``symbol, model, run_id, submitted_at``.

    A plain aggregation: partial aggregation folds each run's rows before the
    shuffle, so even a symbol with a huge signal history sends one row per run.
    """
    return signals.groupBy("symbol", "model", "run_id").agg(
        F.max("submitted_at").alias("submitted_at"))


def winning_runs(signals: DataFrame) -> DataFrame:
    """Per ``(symbol, model)``: the effective run and how many runs were submitted."""
    runs = run_table(signals)
    best = F.max(F.struct("submitted_at", "run_id")).alias("_best")
    return runs.groupBy(*PAIR).agg(best, F.count(F.lit(1)).alias("n_runs")).select(
        *PAIR, F.col("_best.run_id").alias("run_id"),
        F.col("_best.submitted_at").alias("submitted_at"), "n_runs")


def effective_signals(signals: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Rows of each pair's effective run, repeats once: ``symbol, model, ts, run_id, signal, submitted_at``.

    Rows of replaced runs are removed by a semi join on ``run_id`` against the
    winners (one row per pair); Spark picks the join strategy from the measured
    size of that side at run time. ``runs`` is the result of ``winning_runs`` if it
    has been written before, which saves a scan of the signals.
    """
    winners = (winning_runs(signals) if runs is None else runs).select("run_id")
    rows = signals.join(winners, "run_id", "left_semi").dropDuplicates(["run_id", "ts"])
    return rows.select("symbol", "model", "ts", "run_id", "signal", "submitted_at")


def test_timeline(dataset: DataFrame) -> DataFrame:
    """The test rows of the prepared dataset: ``symbol, ts, Close, r, Target_Up_1d``."""
    return dataset.where(F.col("split") == "test").select(
        "symbol", "ts", "Close", F.col("Return_1d").alias("r"), "Target_Up_1d")


def pair_timeline(runs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Every timeline row of every ``(symbol, model)`` in ``runs``."""
    return timeline.join(runs.select(*PAIR).distinct(), "symbol", "inner")


def align_signals(effective: DataFrame, timeline: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Grid of pair x timeline with ``signal`` (0 when absent or null) and ``present``.

    Run rows at timestamps off the timeline fall away in the left join. The pairs come from
    ``runs``, one row each, or else from the signals themselves.
    """
    grid = pair_timeline(effective if runs is None else runs, timeline)
    sig = effective.select(*PAIR, "ts", F.col("signal").alias("_signal"),
                           F.lit(True).alias("_present"))
    out = grid.join(sig, [*PAIR, "ts"], "left")
    return out.withColumns({
        "signal": F.coalesce(F.col("_signal"), F.lit(0.0)),
        "present": F.coalesce(F.col("_present"), F.lit(False)),
    }).drop("_signal", "_present")


def attach_labels(aligned: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``y_true`` to an aligned grid, choosing the label set per pair.

    A pair uses the rows whose ``model`` equals its name if the symbol has any,
    else the rows with a null model. Repeated label rows count once.
    """
    labels = labels.dropDuplicates(["symbol", "ts", "model"])
    own = labels.where(F.col("model").isNotNull())
    own_rows = own.select(*PAIR, "ts", F.col("y_true").alias("_y_own"))
    own_pairs = own.select(*PAIR).distinct().withColumn("_has_own", F.lit(True))
    shared = labels.where(F.col("model").isNull()).select(
        "symbol", "ts", F.col("y_true").alias("_y_shared"))
    out = (aligned.join(own_pairs, PAIR, "left")
           .join(own_rows, [*PAIR, "ts"], "left")
           .join(shared, ["symbol", "ts"], "left"))
    y = F.when(F.col("_has_own").isNotNull(), F.col("_y_own")).otherwise(F.col("_y_shared"))
    return out.withColumn("y_true", y.cast("int")).drop("_has_own", "_y_own", "_y_shared")


def attach_returns(signals: DataFrame, bars_with_returns: DataFrame) -> DataFrame:
    """Each distinct signal row with the price and one-bar return of its bar (inner join)."""
    rows = signals.dropDuplicates(["run_id", "ts"])
    bars = bars_with_returns.select("symbol", "ts", "Close", "Return_1d")
    out = rows.join(bars, ["symbol", "ts"], "inner")
    return out.select("run_id", "model", "symbol", "ts", "signal", "Close", "Return_1d")


def timeline_mismatch(effective: DataFrame, timeline: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Timestamps on only one side: the effective run or the symbol's test timeline.

    Both sides are stacked with a mark and one aggregation tells which marks a timestamp has.
    """
    grid = pair_timeline(effective if runs is None else runs, timeline)
    both = (effective.select(*PAIR, "ts", F.lit("signal_only").alias("side"))
            .unionByName(grid.select(*PAIR, "ts", F.lit("timeline_only").alias("side"))))
    sides = both.groupBy(*PAIR, "ts").agg(F.count_if(F.col("side") == "signal_only").alias("in_run"),
                                          F.count_if(F.col("side") == "timeline_only").alias("on_timeline"))
    side = F.when(F.col("on_timeline") == 0, "signal_only").when(F.col("in_run") == 0, "timeline_only")
    return sides.withColumn("side", side).where(F.col("side").isNotNull()).select(*PAIR, "ts", "side")


def require_same_timeline(effective: DataFrame, timeline: DataFrame) -> None:
    """Raise ``ValueError`` if any pair's effective run and its timeline differ.

    One action: the mismatch table is probed with ``isEmpty`` (it stops at the
    first offending row).
    """
    bad = timeline_mismatch(effective, timeline)
    if not bad.isEmpty():
        first = bad.first()
        raise ValueError(f"signals and timeline differ, e.g. {first.symbol}/{first.model} at "
                         f"{first.ts} ({first.side})")


def signal_coverage(runs: DataFrame, effective: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per pair in ``runs``: effective run, run count, and how its timestamps cover the timeline."""
    winners = runs.select(*PAIR, "run_id", "n_runs")
    grid = pair_timeline(runs, timeline).select(*PAIR, "ts").withColumn("_on_t", F.lit(True))
    run_ts = effective.select(*PAIR, "ts", "signal").withColumn("_on_s", F.lit(True))
    both = grid.join(run_ts, [*PAIR, "ts"], "full")
    on_t = F.col("_on_t").isNotNull()
    on_s = F.col("_on_s").isNotNull()
    counts = both.groupBy(*PAIR).agg(
        F.count_if(on_t).alias("timeline_rows"),
        F.count_if(on_s).alias("signal_rows"),
        F.count_if(on_t & on_s).alias("matched"),
        F.count_if(on_s & ~on_t).alias("signal_only"),
        F.count_if(on_t & ~on_s).alias("timeline_only"),
        F.count_if(on_t & on_s & F.col("signal").isNull()).alias("null_signals"),
    )
    out = winners.join(counts, PAIR, "left")
    cols = ["timeline_rows", "signal_rows", "matched", "signal_only", "timeline_only",
            "null_signals"]
    return out.select(*PAIR, "run_id", F.col("n_runs").cast("bigint"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
