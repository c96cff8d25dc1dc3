"""Scoring signal submissions as they stream in.

Every micro-batch of submitted signal rows is appended to a signal log
(idempotent per batch id), which drops replaced runs whenever it is folded. The ``(symbol, model)`` pairs it touched are
re-scored from all rows logged for them so far: the effective run is picked
again (a late submission may or may not win), aligned to the test timeline and
scored, and the pair's result row is upserted into the score log. Only touched
pairs are recomputed, from the log buckets of their symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators.evaluation import evaluate
from barline.operators.signals import align_signals, attach_labels, effective_signals
from barline.sources.tables import SIGNALS_SCHEMA, read_arrivals
from barline.streaming.epoch_log import read_latest, read_log, touched_buckets, write_epoch

PAIR = ["symbol", "model"]


def read_signal_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None):
    return read_arrivals(spark, SIGNALS_SCHEMA, source_dir, max_files_per_trigger)


def start_signal_scoring(spark: SparkSession, source_dir: str, timeline: DataFrame,
                         labels: DataFrame, out_dir: str, checkpoint_dir: str,
                         signal_lag: int = 0, max_files_per_trigger: int | None = None):
    """Start the scoring stream. ``timeline`` and ``labels`` are static tables.

    ``timeline`` is the test timeline (``symbol, ts, Close, r, Target_Up_1d``);
    pass it read back from storage so each micro-batch does not recompute it.
    """
    signal_log = out_dir + "/signals"
    score_log = out_dir + "/scores"

    def score(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, signal_log, batch_id, PAIR,
                    fold=lambda log: effective_signals(log).select(*batch.columns))
        touched = batch.select(*PAIR).distinct()
        seen = read_log(spark, signal_log, touched_buckets(batch)).drop("_epoch").join(touched, PAIR, "left_semi")
        eff = effective_signals(seen)
        scored = evaluate(attach_labels(align_signals(eff, timeline), labels), signal_lag,
                          pairs=eff.select(*PAIR))
        write_epoch(scored, score_log, batch_id, PAIR)

    return (read_signal_stream(spark, source_dir, max_files_per_trigger).writeStream
            .foreachBatch(score)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    out = read_latest(spark, out_dir + "/scores", PAIR)
    return out.select("symbol", "model", "n_rows", "n_labelled", "accuracy", "precision",
                      "recall", "f1", "final_equity_strategy", "final_equity_buy_hold")
