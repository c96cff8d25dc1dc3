"""OHLCV roll-ups: finer bars to coarser bars, and trade prints to bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bar sizes in increasing order of coarseness.
SIZE_ORDER = ["1m", "5m", "30m", "1h", "1d", "1wk", "1mo"]
FIXED_SIZE_SECONDS = {"1m": 60, "5m": 300, "30m": 1800, "1h": 3600, "1d": 86400}
CALENDAR_UNITS = {"1d": "DAY", "1wk": "WEEK", "1mo": "MONTH"}


def size_rank(size: Column | str) -> Column:
    """Position of a bar size in :data:`SIZE_ORDER` (null for unknown sizes)."""
    c = F.col(size) if isinstance(size, str) else size
    expr = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(SIZE_ORDER))):
        expr = F.when(c == F.lit(s), F.lit(i)).otherwise(expr)
    return expr


def check_size(size: str, allowed) -> str:
    if size not in allowed:
        raise ValueError(f"unsupported bar size {size!r}; expected one of {sorted(allowed)}")
    return size


def fixed_bucket(ts: Column, size: str) -> Column:
    """Start of the fixed-length bucket holding ``ts``, aligned to UTC midnight.

    Integer arithmetic on epoch microseconds, independent of the session zone.
    """
    step = FIXED_SIZE_SECONDS[size] * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def calendar_bucket(ts: Column, size: Column | str) -> Column:
    """UTC calendar day, Monday-start week or month holding ``ts`` (session zone must be UTC)."""
    c = F.lit(size) if isinstance(size, str) else size
    return (F.when(c == "1d", F.date_trunc("DAY", ts))
            .when(c == "1wk", F.date_trunc("WEEK", ts))
            .when(c == "1mo", F.date_trunc("MONTH", ts)))


def bar_size_bucket(ts: Column, size: Column | str) -> Column:
    """Bucket start for any supported size; sizes up to a day are fixed-length."""
    c = F.lit(size) if isinstance(size, str) else size
    expr = calendar_bucket(ts, c)
    for s in ("1m", "5m", "30m", "1h"):
        expr = F.when(c == s, fixed_bucket(ts, s)).otherwise(expr)
    return expr


def ohlcv_aggs(order: Column | None = None) -> list[Column]:
    """Open of the earliest bar, High max, Low min, Close of the latest, Volume sum, bar count."""
    order = order if order is not None else F.col("ts")
    return [
        F.min_by("Open", order).alias("Open"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
        F.max_by("Close", order).alias("Close"),
        F.sum("Volume").cast("bigint").alias("Volume"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
    ]


def resample_bars(bars: DataFrame, size: str = "1wk", keys=("symbol",),
                  interval_col: str = "interval") -> DataFrame:
    """Roll clean bars up to ``size`` (1d, 1wk or 1mo) per symbol.

    A series whose own bar size is already at least as coarse keeps its bars
    (each as a bucket of one). One aggregation keyed by ``(symbol, bucket)``:
    partial aggregation runs before the shuffle.
    """
    check_size(size, CALENDAR_UNITS)
    keep = size_rank(F.col(interval_col)) >= size_rank(F.lit(size))
    bucket = F.when(keep, F.col("ts")).otherwise(calendar_bucket(F.col("ts"), size))
    out = bars.withColumn("_bucket", bucket).groupBy(*keys, "_bucket").agg(*ohlcv_aggs())
    return out.withColumnRenamed("_bucket", "ts").select(
        *keys, "ts", "Open", "High", "Low", "Close", "Volume", "n_bars")


def tick_bars(trades: DataFrame, size: str = "1d") -> DataFrame:
    """Roll trade prints up into OHLCV bars per symbol.

    Copies of a print (same ``trade_id``) count once; prints without a price are
    ignored. Open and Close are ordered by ``(ts, trade_id)`` so the result does
    not depend on arrival order.

    Copies are identical, so they share symbol and bucket: the first step groups
    by ``(symbol, bucket, trade_id)`` with ``first`` over fixed-width columns, a
    hash aggregation whose map-side step already drops copies that land in the
    same task. The second step rolls prints up per ``(symbol, bucket)``, again
    with a map-side partial step, so a symbol with a large share of all prints
    is pre-reduced in every task before the shuffle.
    """
    check_size(size, FIXED_SIZE_SECONDS)
    prints = (trades.where(F.col("price").isNotNull())
              .withColumn("_bucket", fixed_bucket(F.col("ts"), size))
              .groupBy("symbol", "_bucket", "trade_id")
              .agg(F.first("ts").alias("ts"), F.first("price").alias("price"),
                   F.first("size").alias("size")))
    return _roll_up(prints)


def _roll_up(prints: DataFrame) -> DataFrame:
    order = F.struct(F.col("ts"), F.col("trade_id"))
    out = prints.groupBy("symbol", "_bucket").agg(
        F.min_by("price", order).alias("Open"),
        F.max("price").alias("High"),
        F.min("price").alias("Low"),
        F.max_by("price", order).alias("Close"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("Volume"),
        F.count(F.lit(1)).cast("bigint").alias("n_trades"),
    )
    return out.withColumnRenamed("_bucket", "ts").select(
        "symbol", "ts", "Open", "High", "Low", "Close", "Volume", "n_trades")
