"""Technical indicators per series, as window expressions over ``(symbol, ts)``.

Every function appends columns and keeps every row. Windows count rows, not
time, and a trailing statistic is null until its window holds ``n`` values.
All trailing windows share one partitioning and ordering, so a chain of them
plans as one exchange on the series keys and one sort.

Default column names follow the conventions later steps look columns up by:
``Return_{n}d``, ``Return_{n}d_mean``, ``MA{n}``, ``Dist_{ma}``,
``Volatility_{n}d``, ``RSI``, ``MACD``, ``MACD_Signal``, ``MACD_Hist``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.functions.columns import full_window, safe_div, series_window
from barline.operators.ema import macd

FEATURES = [
    "Return_1d", "Return_5d_mean", "Return_20d_mean", "MA20", "MA50", "Dist_MA20", "Dist_MA50",
    "Volatility_10d", "RSI", "MACD", "MACD_Signal", "MACD_Hist",
]
KEYS: tuple[str, ...] = ("symbol",)


def _need(df: DataFrame, col: str, what: str) -> None:
    if col not in df.columns:
        raise ValueError(f"{what} column {col!r} not found in {df.columns}")


def by_series(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Hash-partition by the series keys with the session's shuffle partition count.

    Every window below partitions by the same keys, so this is the only
    exchange of the chain. The count is explicit because the work per row is
    high (two dozen window operators) while the bytes are few: adaptive
    execution would otherwise merge all series into a handful of tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *keys)


def simple_return(df: DataFrame, periods: int = 1, price_col: str = "Close",
                  col_name: str | None = None, keys: Sequence[str] = KEYS,
                  ts_col: str = "ts") -> DataFrame:
    """``p[t] / p[t - n] - 1`` as ``Return_{n}d``; a negative ``n`` looks forward.

    Null when the other row does not exist, either price is null, or the
    denominator is 0.
    """
    _need(df, price_col, "price")
    if periods == 0:
        raise ValueError("periods must be non-zero")
    w = series_window(keys, ts_col)
    p = F.col(price_col)
    other = F.lag(p, periods).over(w) if periods > 0 else F.lead(p, -periods).over(w)
    return df.withColumn(col_name or f"Return_{periods}d", safe_div(p, other) - F.lit(1.0))


def rolling_return_mean(df: DataFrame, window: int, source_col: str = "Return_1d",
                        col_name: str | None = None, keys: Sequence[str] = KEYS,
                        ts_col: str = "ts") -> DataFrame:
    """Trailing mean of ``source_col`` over ``window`` rows, as ``Return_{n}d_mean``."""
    _need(df, source_col, "source")
    name = col_name or f"Return_{window}d_mean"
    return df.withColumn(name, full_window(F.avg, F.col(source_col), keys, ts_col, window))


def moving_average(df: DataFrame, window: int, price_col: str = "Close",
                   col_name: str | None = None, keys: Sequence[str] = KEYS,
                   ts_col: str = "ts") -> DataFrame:
    """Trailing simple moving average of the price as ``MA{n}``."""
    _need(df, price_col, "price")
    name = col_name or f"MA{window}"
    return df.withColumn(name, full_window(F.avg, F.col(price_col), keys, ts_col, window))


def distance_from_ma(df: DataFrame, ma_col: str, price_col: str = "Close",
                     col_name: str | None = None) -> DataFrame:
    """``(p - MA) / MA`` as ``Dist_{ma_col}``, a fraction; null where MA is null or 0."""
    _need(df, price_col, "price")
    _need(df, ma_col, "moving-average")
    p, ma = F.col(price_col), F.col(ma_col)
    return df.withColumn(col_name or f"Dist_{ma_col}", safe_div(p - ma, ma))


def volatility(df: DataFrame, window: int = 10, return_col: str | None = "Return_1d",
               price_col: str = "Close", col_name: str | None = None,
               keys: Sequence[str] = KEYS, ts_col: str = "ts") -> DataFrame:
    """Trailing sample standard deviation of returns as ``Volatility_{n}d``, not annualised.

    ``Return_1d`` is added first when it is the source and absent. With
    ``return_col=None`` one-bar returns are used without being kept.
    """
    name = col_name or f"Volatility_{window}d"
    out = df
    if return_col is None:
        out = simple_return(out, 1, price_col, "__vol_ret", keys, ts_col)
        src = "__vol_ret"
    else:
        if return_col not in out.columns:
            if return_col != "Return_1d":
                raise ValueError(f"return column {return_col!r} not found")
            out = simple_return(out, 1, price_col, "Return_1d", keys, ts_col)
        src = return_col
    out = out.withColumn(name, full_window(F.stddev_samp, F.col(src), keys, ts_col, window))
    return out.drop("__vol_ret") if return_col is None else out


def rsi(df: DataFrame, period: int = 14, price_col: str = "Close", col_name: str = "RSI",
        keys: Sequence[str] = KEYS, ts_col: str = "ts") -> DataFrame:
    """Relative strength index from simple trailing means of gains and losses.

    Null when the mean loss is 0 (a constant price too); 0 when there are losses
    and no gains. Gains and losses stay null where the price change is null, so
    the index starts after ``period`` changes.
    """
    _need(df, price_col, "price")
    w = series_window(keys, ts_col)
    d = F.col(price_col) - F.lag(price_col).over(w)
    out = df.withColumn("__rsi_d", d)
    gain = F.when(F.col("__rsi_d") > 0, F.col("__rsi_d")).when(F.col("__rsi_d") <= 0, F.lit(0.0))
    loss = F.when(F.col("__rsi_d") < 0, -F.col("__rsi_d")).when(F.col("__rsi_d") >= 0, F.lit(0.0))
    out = out.withColumns({"__rsi_gain": gain, "__rsi_loss": loss})
    g = full_window(F.avg, F.col("__rsi_gain"), keys, ts_col, period)
    lo = full_window(F.avg, F.col("__rsi_loss"), keys, ts_col, period)
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_div(g, lo))
    out = out.withColumn(col_name, F.when(lo != 0, value))
    return out.drop("__rsi_d", "__rsi_gain", "__rsi_loss")


def basic_indicators(df: DataFrame, price_col: str = "Close", keys: Sequence[str] = KEYS,
                     ts_col: str = "ts", with_macd: bool = True) -> DataFrame:
    """The twelve standard features, in their usual order, over one shared window spec.

    Three projections instead of one per indicator (lags; trailing windows;
    plain arithmetic), then the EMA scans: the same windows as the single
    indicator functions, with a short plan. Everything runs after a single
    exchange on the series keys.
    """
    _need(df, price_col, "price")
    w = series_window(keys, ts_col)
    p = F.col(price_col)
    prev = F.lag(p).over(w)
    out = by_series(df, keys).withColumns({
        "Return_1d": safe_div(p, prev) - F.lit(1.0),
        "__d": p - prev,
    })
    r, d = F.col("Return_1d"), F.col("__d")
    gain = F.when(d > 0, d).when(d <= 0, F.lit(0.0))
    loss = F.when(d < 0, -d).when(d >= 0, F.lit(0.0))
    out = out.withColumns({
        "Return_5d_mean": full_window(F.avg, r, keys, ts_col, 5),
        "Return_20d_mean": full_window(F.avg, r, keys, ts_col, 20),
        "MA20": full_window(F.avg, p, keys, ts_col, 20),
        "MA50": full_window(F.avg, p, keys, ts_col, 50),
        "Volatility_10d": full_window(F.stddev_samp, r, keys, ts_col, 10),
        "__g": full_window(F.avg, gain, keys, ts_col, 14),
        "__l": full_window(F.avg, loss, keys, ts_col, 14),
    })
    ma20, ma50, lo = F.col("MA20"), F.col("MA50"), F.col("__l")
    out = out.withColumns({
        "Dist_MA20": safe_div(p - ma20, ma20),
        "Dist_MA50": safe_div(p - ma50, ma50),
        "RSI": F.when(lo != 0, F.lit(100.0) - F.lit(100.0)
                      / (F.lit(1.0) + safe_div(F.col("__g"), lo))),
    }).drop("__d", "__g", "__l")
    if not with_macd:
        return out
    return macd(out, price_col=price_col, keys=keys, ts_col=ts_col)


INDICATOR_COLS = ["Close", *FEATURES]


def indicator_table(bars: DataFrame, keys: Sequence[str] = KEYS, ts_col: str = "ts",
                    price_col: str = "Close") -> DataFrame:
    """``symbol, ts, Close`` and the twelve features for every bar of every series."""
    slim = bars.select(*keys, ts_col, F.col(price_col).alias("Close"))
    return basic_indicators(slim, "Close", keys, ts_col).select(*keys, ts_col, *INDICATOR_COLS)
