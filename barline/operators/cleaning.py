"""Vendor bar deliveries to clean bars.

A vendor delivers bars in batches; history arrives in overlapping chunks, some
chunks are re-sent with revisions, rows repeat and fields go missing. These
operators decide, for every ``(symbol, ts)``, which delivered row is the bar.

All of them are aggregations keyed by ``(symbol, ts)`` (or finer), so the
shuffle spreads one symbol's history over many tasks and partial aggregation
collapses repeated deliveries before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLS = ["Open", "High", "Low", "Close"]
VALUE_COLS = ["Open", "High", "Low", "Close", "AdjClose", "Volume", "Dividends", "StockSplits"]
RAW_COLS = [
    "symbol", "ts", "interval", "Open", "High", "Low", "Close", "AdjClose", "Volume",
    "Dividends", "StockSplits", "batch_id", "fetched_at",
]
CLEAN_COLS = ["symbol", "ts", "interval", "Open", "High", "Low", "Close", "Volume", "batch_id"]


def is_complete(prefix: str = "") -> Column:
    """A delivered row is complete when every price and the volume are present and Close is not 0.

    NaN must already be null (``sources.tables.read_price_bars`` does that).
    """
    cond = F.lit(True)
    for name in ("Open", "High", "Low", "Close", "AdjClose", "Volume"):
        cond = cond & F.col(prefix + name).isNotNull()
    return cond & (F.col(prefix + "Close") != 0)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate delivered batches (columns matched by name; missing columns become null).

    Each input should carry its ``batch_id`` so that :func:`dedup_keep_last`
    can order deliveries; empty batches simply contribute no rows.
    """
    if not batches:
        raise ValueError("no batches given")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def complete_rows(bars: DataFrame) -> DataFrame:
    """Rows that can be used as bars. Incomplete rows are set aside, never used."""
    return bars.where(is_complete())


def incomplete_rows(bars: DataFrame) -> DataFrame:
    """The set-aside rows, with the reason they were rejected."""
    reason = (
        F.when(F.col("Close").isNull(), "missing Close")
        .when(F.col("Close") == 0, "zero Close")
        .when(F.col("Open").isNull(), "missing Open")
        .when(F.col("High").isNull(), "missing High")
        .when(F.col("Low").isNull(), "missing Low")
        .when(F.col("AdjClose").isNull(), "missing AdjClose")
        .otherwise("missing Volume")
    )
    return bars.where(~is_complete()).withColumn("reason", reason)


def dedup_keep_last(bars: DataFrame, keys: tuple[str, ...] = ("symbol", "ts"),
                    order_col: str = "batch_id",
                    constant_cols: tuple[str, ...] = ("interval",)) -> DataFrame:
    """One row per bar: the complete delivery with the highest ``batch_id`` wins.

    Incomplete rows are removed first, so a late incomplete row never displaces a
    complete one. Every value column is taken with ``max_by(column, batch_id)``;
    rows sharing the highest ``batch_id`` of a bar are copies, so all columns
    come from the same delivery. ``max_by`` over fixed-width values keeps the
    aggregation a hash aggregation with a map-side partial step: re-sent chunks
    shrink before the shuffle, without sorting the raw deliveries.
    ``constant_cols`` are constant within a series (the vendor delivers one bar
    size per symbol) and join the grouping key instead, since a string cannot be
    carried in a hash-aggregation buffer.
    """
    group = [*keys, *[c for c in constant_cols if c in bars.columns]]
    rest = [c for c in bars.columns if c not in group and c != order_col]
    out = complete_rows(bars).groupBy(*group).agg(
        F.max(order_col).alias(order_col),
        *[F.max_by(c, order_col).alias(c) for c in rest])
    return out.select(*bars.columns)


def adjust(bars: DataFrame, enabled: bool | Column = True) -> DataFrame:
    """Scale Open, High, Low and Close by ``AdjClose / Close``; Volume is unchanged.

    The adjusted Close is AdjClose itself. ``enabled`` may be a boolean column,
    so one pass can serve requests that want raw and adjusted prices.
    """
    if "AdjClose" not in bars.columns:
        return bars
    f = F.try_divide(F.col("AdjClose"), F.nullif(F.col("Close"), F.lit(0.0)))
    on = enabled if isinstance(enabled, Column) else F.lit(bool(enabled))
    cols = {
        "Open": F.when(on, F.col("Open") * f).otherwise(F.col("Open")),
        "High": F.when(on, F.col("High") * f).otherwise(F.col("High")),
        "Low": F.when(on, F.col("Low") * f).otherwise(F.col("Low")),
        "Close": F.when(on, F.col("AdjClose")).otherwise(F.col("Close")),
    }
    return bars.withColumns(cols)


def clean_bars(price_bars: DataFrame) -> DataFrame:
    """Latest complete delivery of every bar, prices adjusted for splits and dividends."""
    kept = dedup_keep_last(price_bars)
    return adjust(kept).select(*CLEAN_COLS)


def adjust_prices(price_bars: DataFrame) -> DataFrame:
    """Every distinct complete delivered row, adjusted; no de-duplication across batches.

    ``(batch_id, ts)`` identifies a delivered row (one symbol per batch, copies
    inside a batch are exact), so duplicates are dropped on that key.
    """
    rows = complete_rows(price_bars).dropDuplicates(["batch_id", "ts"])
    return adjust(rows).select("batch_id", "symbol", "ts", *PRICE_COLS, "Volume")


def bar_validation_report(price_bars: DataFrame) -> DataFrame:
    """Per symbol: rows read, incomplete, repeated, superseded and kept, plus the kept time span.

    Three aggregation levels, each on a coarser key: exact rows, then bars, then
    symbols. Every level shrinks the data before the next shuffle.
    """
    complete = is_complete()
    exact = (
        price_bars.withColumn("_complete", complete)
        .groupBy(*RAW_COLS, "_complete")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_bar = exact.groupBy("symbol", "ts").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.when(~F.col("_complete"), F.col("_copies")).otherwise(0)).alias("incomplete"),
        F.sum(F.when(F.col("_complete"), F.col("_copies") - 1).otherwise(0)).alias("repeated"),
        F.count_if(F.col("_complete")).alias("distinct_complete"),
    )
    kept = F.col("distinct_complete") > 0
    return per_bar.groupBy("symbol").agg(
        F.sum("rows").cast("bigint").alias("rows_read"),
        F.sum("incomplete").cast("bigint").alias("incomplete_rows"),
        F.sum("repeated").cast("bigint").alias("repeated_rows"),
        F.sum(F.greatest(F.col("distinct_complete") - 1, F.lit(0))).cast("bigint")
        .alias("superseded_rows"),
        F.count_if(kept).cast("bigint").alias("bars_kept"),
        F.min(F.when(kept, F.col("ts"))).alias("first_ts"),
        F.max(F.when(kept, F.col("ts"))).alias("last_ts"),
    )


def revision_audit(price_bars: DataFrame) -> DataFrame:
    """Bars whose complete deliveries disagree in any value, with first and last versions."""
    distinct_rows = complete_rows(price_bars).select(
        "symbol", "ts", "batch_id", *VALUE_COLS).distinct()
    values = F.struct(*[F.col(c) for c in VALUE_COLS])
    audit = distinct_rows.groupBy("symbol", "ts").agg(
        F.count_distinct(values).alias("n_versions"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min_by("Close", "batch_id").alias("first_close"),
        F.max_by("Close", "batch_id").alias("last_close"),
        F.max_by("Volume", "batch_id").alias("last_volume"),
    )
    return audit.where(F.col("n_versions") > 1).select(
        "symbol", "ts", F.col("n_versions").cast("bigint"), "first_batch_id", "last_batch_id",
        "first_close", "last_close", "last_volume")
