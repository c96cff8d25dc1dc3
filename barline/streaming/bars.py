"""Streaming maintenance of the clean bar table and the indicator table.

Vendor batches arrive as files. A streaming aggregation keyed by
``(symbol, ts)`` keeps, in Spark's checkpointed state store, the complete
delivery with the highest ``batch_id``; each micro-batch emits only the bars
it changed (update mode), and :mod:`barline.streaming.epoch_log` stores them
idempotently. Incomplete rows go to a separate exactly-once file sink. Reading
the log back with :func:`current_bars` gives the clean bar table.

The indicator stream reuses the same upsert and, for every symbol a
micro-batch touched, recomputes its indicators from the earliest changed bar
on (:func:`refreshed_series`): rows before a change cannot move, rows after it
can (the EMA carries forward). A table of last states holds the newest bars of
every series with their averages, so new bars are added without a look into
the logs; only changes to older bars read them, and then only the buckets of
their symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.operators.cleaning import CLEAN_COLS, adjust, is_complete
from barline.operators.ema import with_emas
from barline.operators.indicators import INDICATOR_COLS, basic_indicators
from barline.sources.tables import PRICE_BARS_SCHEMA, read_arrivals
from barline.session import drop_table, path_exists
from barline.streaming.epoch_log import read_latest, touched_buckets, write_epoch
from barline.streaming.state import bounded_state_stores, stored_batch

KEYS = ["symbol", "ts"]
_REST = ["interval", "Open", "High", "Low", "Close", "AdjClose", "Volume"]


def read_bar_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None):
    """Vendor deliveries as a stream of files, oldest first, with the declared schema."""
    return read_arrivals(spark, PRICE_BARS_SCHEMA, source_dir, max_files_per_trigger)


def latest_per_bar(bars: DataFrame) -> DataFrame:
    """Streaming state: the complete delivery with the highest batch_id per bar.

    Same rule as the batch de-duplication: ``max_by(value, batch_id)`` per column,
    the bar size (constant per symbol) in the key.
    """
    values = [c for c in _REST if c != "interval"]
    out = bars.where(is_complete()).groupBy(*KEYS, "interval").agg(
        F.max("batch_id").alias("batch_id"),
        *[F.max_by(c, "batch_id").alias(c) for c in values])
    return out.select(*KEYS, "batch_id", *_REST)


def _clean_rows(updates: DataFrame) -> DataFrame:
    return adjust(updates).select(*CLEAN_COLS)


def start_bar_upsert(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     with_indicators: bool = False, max_files_per_trigger: int | None = None):
    """Start the upsert (and optionally the indicator) stream; returns the started queries.

    ``out_dir/bars`` is the bar change log, ``out_dir/rejected`` the incomplete
    rows, ``out_dir/indicators`` the indicator change log and ``out_dir/tails`` the
    last state of every series. A table has indicators from its first run on or never. Progress lives under
    ``checkpoint_dir``; restarting with the same folders resumes where it stopped.
    All queries use the ``availableNow`` trigger: they process what has arrived
    and stop.
    """
    bars = read_bar_stream(spark, source_dir, max_files_per_trigger)
    bar_log = out_dir + "/bars"
    ind_log = out_dir + "/indicators"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed, changed_at = stored_batch(spark, _clean_rows(batch), out_dir + "/changed")
        write_epoch(changed, bar_log, batch_id, KEYS)
        if with_indicators:
            series = refreshed_series(spark, changed, out_dir).persist()
            write_epoch(series.where("_fresh").drop("_fresh"), ind_log, batch_id, KEYS)
            write_epoch(last_states(series), out_dir + "/tails", batch_id, ["symbol"])
            series.unpersist()
        drop_table(spark, changed_at)

    with bounded_state_stores(spark):
        q_bars = (latest_per_bar(bars).writeStream.outputMode("update")
                  .foreachBatch(upsert)
                  .option("checkpointLocation", checkpoint_dir + "/bars")
                  .trigger(availableNow=True).start())
    q_rejected = (bars.where(~is_complete()).writeStream.format("parquet")
                  .option("path", out_dir + "/rejected")
                  .option("checkpointLocation", checkpoint_dir + "/rejected")
                  .trigger(availableNow=True).start())
    return [q_bars, q_rejected]


CONTEXT_ROWS = 50  # longest trailing window (MA50) needs the 49 bars before a row
TAIL_ROWS = 100    # bars of each series that its last state holds
EMA_STATE = ["EMA_12", "EMA_26", "MACD_Signal"]
_TAIL = ["ts", "Close", *EMA_STATE]


def _split_by_reach(spark: SparkSession, touched: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Touched series with their last state, and those whose changes begin before what it holds.

    A state with fewer than ``TAIL_ROWS`` bars holds its whole series, and a series without one is new.
    """
    tails = read_latest(spark, out_dir + "/tails", ["symbol"], touched_buckets(touched))
    known = touched.join(tails, "symbol", "left")
    earlier = F.size(F.filter("tail", lambda b: b["ts"] < F.col("_from")))
    reached = F.col("tail").isNull() | (F.size("tail") < TAIL_ROWS) | (earlier >= CONTEXT_ROWS)
    return known.where(reached), known.where(~reached).select(touched.columns)


def _from_tails(near: DataFrame, changed: DataFrame) -> DataFrame:
    """The bars of the last states, with the changed ones in their places."""
    held = near.select("symbol", "_from", F.inline("tail"))
    fresh = changed.select("symbol", "ts", "Close").join(near.select("symbol", "_from"), "symbol")
    return held.join(fresh, KEYS, "left_anti").unionByName(fresh, allowMissingColumns=True)


def _from_logs(spark: SparkSession, far: DataFrame, out_dir: str) -> DataFrame:
    """The bars of whole series from the change logs, with the stored averages."""
    buckets = touched_buckets(far)
    bars = current_bars(spark, out_dir, buckets).select("symbol", "ts", "Close").join(far, "symbol")
    if not path_exists(spark, out_dir + "/indicators"):
        return bars.withColumns({c: F.lit(None).cast("double") for c in EMA_STATE})
    stored = read_latest(spark, out_dir + "/indicators", KEYS, buckets).select(*KEYS, *EMA_STATE)
    return bars.join(stored, KEYS, "left")


def refreshed_series(spark: SparkSession, changed: DataFrame, out_dir: str) -> DataFrame:
    """Every touched series from its earliest changed bar on, after up to ``TAIL_ROWS`` bars before it.

    Rows before the earliest change cannot move. The trailing windows need the
    ``CONTEXT_ROWS`` bars before it; the three EMA scans restart from the stored
    values at the bar just before it (the fast and slow EMA and the signal line),
    which is exact because the EMA at a row depends on earlier rows only through
    the previous value. New bars and recent revisions find all this in the last
    state of their series; only older changes read the logs. ``_fresh`` marks the
    rows whose indicators are new.
    """
    touched = changed.groupBy("symbol").agg(F.min("ts").alias("_from"))
    if path_exists(spark, out_dir + "/tails"):
        near, far = _split_by_reach(spark, touched, out_dir)
        rows = _from_tails(near, changed)
        if not far.isEmpty():
            rows = rows.unionByName(_from_logs(spark, far, out_dir))
    else:
        rows = _from_logs(spark, touched, out_dir)
    fresh, seeded = F.col("_k") == 0, F.col("_k") == 1
    before = F.col("ts") < F.col("_from")
    back = Window.partitionBy("symbol", before).orderBy(F.desc("ts"))
    rows = rows.withColumn("_k", F.when(before, F.row_number().over(back)).otherwise(0)).where(
        F.col("_k") <= TAIL_ROWS).drop("_from").withColumnsRenamed({c: "_old_" + c for c in EMA_STATE})
    out = basic_indicators(rows, with_macd=False).withColumns({
        f"_x{span}": F.when(seeded, F.col(f"_old_EMA_{span}")).when(fresh, F.col("Close")) for span in (12, 26)})
    out = with_emas(out, [("_x12", 12, "EMA_12"), ("_x26", 26, "EMA_26")])
    out = out.withColumn("MACD", F.col("EMA_12") - F.col("EMA_26")).withColumn(
        "_x9", F.when(seeded, F.col("_old_MACD_Signal")).when(fresh, F.col("MACD")))
    out = with_emas(out, [("_x9", 9, "MACD_Signal")])
    out = out.withColumn("MACD_Hist", F.col("MACD") - F.col("MACD_Signal"))
    out = out.withColumns({c: F.when(fresh, F.col(c)).otherwise(F.col("_old_" + c)) for c in EMA_STATE})
    return out.select(*KEYS, *INDICATOR_COLS, "EMA_12", "EMA_26", fresh.alias("_fresh"))


def last_states(series: DataFrame) -> DataFrame:
    """``symbol, tail``: the newest ``TAIL_ROWS`` bars of each series with their averages."""
    back = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    newest = series.withColumn("_k", F.row_number().over(back)).where(F.col("_k") <= TAIL_ROWS)
    return newest.groupBy("symbol").agg(F.collect_list(F.struct(*_TAIL)).alias("tail"))


def run_bar_upsert(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   with_indicators: bool = False) -> None:
    """Run the streams over everything that has arrived, then return."""
    for q in start_bar_upsert(spark, source_dir, out_dir, checkpoint_dir, with_indicators):
        q.awaitTermination()


def current_bars(spark: SparkSession, out_dir: str, buckets: list[int] | None = None) -> DataFrame:
    """The clean bar table as stored, or some buckets of it: the newest version of every bar."""
    # The bar size is constant per symbol, so it can be part of the key.
    return read_latest(spark, out_dir + "/bars", [*KEYS, "interval"], buckets).select(*CLEAN_COLS)


def current_indicators(spark: SparkSession, out_dir: str) -> DataFrame:
    """The indicator table as stored: the newest computed row of every bar."""
    return read_latest(spark, out_dir + "/indicators", KEYS).select(*KEYS, *INDICATOR_COLS)
