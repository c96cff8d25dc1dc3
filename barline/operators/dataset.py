"""From indicators to a model-ready dataset: labels, chronological split, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.columns import series_window, whole_series
from barline.operators.indicators import FEATURES, INDICATOR_COLS

KEYS: tuple[str, ...] = ("symbol",)
TARGET = "Target_Up_1d"


def check_ratio(train_ratio: float) -> float:
    if not (0.0 < float(train_ratio) < 1.0):
        raise ValueError(f"train_ratio must lie strictly between 0 and 1, got {train_ratio}")
    return float(train_ratio)


def direction_label(df: DataFrame, price_col: str = "Close", target_col: str = TARGET,
                    keys: Sequence[str] = KEYS, ts_col: str = "ts") -> DataFrame:
    """``Tomorrow_Close`` is the next row's price; the label is 1 only if it is strictly higher."""
    if price_col not in df.columns:
        raise ValueError(f"price column {price_col!r} not found")
    w = series_window(keys, ts_col)
    out = df.withColumn("Tomorrow_Close", F.lead(price_col).over(w))
    up = F.when(F.col("Tomorrow_Close") > F.col(price_col), 1).otherwise(0).cast("int")
    return out.withColumn(target_col, up)


def split_column(n: F.Column, row_number: F.Column, train_ratio: float) -> F.Column:
    """'train' for the first ``floor(n * ratio)`` rows (floating-point product), else 'test'."""
    cut = F.floor(n.cast("double") * F.lit(float(train_ratio)))
    return F.when(row_number <= cut, F.lit("train")).otherwise(F.lit("test"))


def chrono_split(df: DataFrame, train_ratio: float = 0.7, keys: Sequence[str] = KEYS,
                 ts_col: str = "ts") -> DataFrame:
    """Number rows per series in time order and mark the first share 'train', the rest 'test'."""
    ratio = check_ratio(train_ratio)
    out = df.withColumns({
        "row_number": F.row_number().over(series_window(keys, ts_col)).cast("bigint"),
        "__n": F.count(F.lit(1)).over(whole_series(keys, ts_col)),
    })
    return out.withColumn("split", split_column(F.col("__n"), F.col("row_number"), ratio)) \
        .drop("__n")


DATASET_COLS = ["symbol", "ts", *INDICATOR_COLS, "Tomorrow_Close", TARGET, "split"]


def prepare_dataset(indicators: DataFrame, train_ratio: float = 0.7,
                    keys: Sequence[str] = KEYS, ts_col: str = "ts") -> DataFrame:
    """Label, drop rows with any null, then split every series chronologically.

    Labels are computed before rows are dropped, so the last bar and the bars
    next to a dropped one keep their true next-bar direction. A series that has
    too few complete rows simply contributes nothing.
    """
    ratio = check_ratio(train_ratio)
    labelled = direction_label(indicators, keys=keys, ts_col=ts_col)
    complete = labelled.na.drop(how="any")
    w = series_window(keys, ts_col)
    out = complete.withColumns({
        "__rn": F.row_number().over(w),
        "__n": F.count(F.lit(1)).over(whole_series(keys, ts_col)),
    })
    out = out.withColumn("split", split_column(F.col("__n"), F.col("__rn"), ratio))
    return out.drop("__rn", "__n")


def timeline_rows(bars: DataFrame, train_ratio: float = 0.7, keys: Sequence[str] = KEYS,
                  ts_col: str = "ts") -> DataFrame:
    """The prepared dataset's rows and split without the MACD columns.

    For clean bars (Close never null) the three MACD lines are defined on every
    row (the EMA has no warm-up), so they never decide which rows are complete.
    Leaving them out skips the EMA scans when only the row set, returns and
    labels are needed, as in signal scoring; the rows and splits are exactly
    those of :func:`prepare_dataset`.
    """
    from barline.operators.indicators import basic_indicators
    ratio = check_ratio(train_ratio)
    out = basic_indicators(bars.select(*keys, ts_col, "Close"), keys=keys, ts_col=ts_col,
                           with_macd=False)
    labelled = direction_label(out, keys=keys, ts_col=ts_col)
    complete = labelled.where(F.col("Close").isNotNull()).na.drop(how="any")
    w = series_window(keys, ts_col)
    complete = complete.withColumns({
        "__rn": F.row_number().over(w),
        "__n": F.count(F.lit(1)).over(whole_series(keys, ts_col)),
    })
    return complete.withColumn("split", split_column(F.col("__n"), F.col("__rn"), ratio)) \
        .drop("__rn", "__n")


def select_indicators(indicators: DataFrame, cols: Sequence[str] = ("MA20", "RSI"),
                      dropna: bool = True, keys: Sequence[str] = KEYS,
                      ts_col: str = "ts") -> DataFrame:
    """Chosen indicator columns in the given order; rows with a null in any of them dropped."""
    cols = list(cols)
    for c in cols:
        if c not in indicators.columns:
            raise KeyError(f"unknown indicator {c!r}; available: {indicators.columns}")
    out = indicators.select(*keys, ts_col, *cols)
    return out.na.drop(how="any", subset=cols) if dropna else out


def feature_matrix(dataset: DataFrame, feature_cols: Sequence[str] = FEATURES,
                   target_col: str = TARGET) -> DataFrame:
    """``features`` as an ordered array of doubles, ``label`` as a double, and the split."""
    feature_cols = list(feature_cols)
    for c in [*feature_cols, target_col]:
        if c not in dataset.columns:
            raise ValueError(f"column {c!r} not found")
    feats = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return dataset.select("symbol", "ts", feats.alias("features"),
                          F.col(target_col).cast("double").alias("label"), "split")


def standard_scale(dataset: DataFrame, feature_cols: Sequence[str] = FEATURES,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Z-score every row with its series' training statistics, as the array ``scaled``.

    The statistics are whole-partition window aggregates over the series keys,
    which reuse the partitioning the indicators already produced: no join and no
    second exchange.
    """
    feature_cols = list(feature_cols)
    part = whole_series(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    train = F.col("split") == "train"
    scaled = []
    for c in feature_cols:
        v = F.when(train, F.col(c))
        m = F.avg(v).over(part)
        sd = F.stddev_pop(v).over(part)
        sd = F.when((sd.isNull()) | (sd == 0), F.lit(1.0)).otherwise(sd)
        scaled.append((F.col(c) - m) / sd)
    return dataset.select(*keys, "ts", "split", F.array(*scaled).alias("scaled"),
                          *[c for c in dataset.columns if c not in (*keys, "ts", "split")])


DEFAULT_PANELS: list[tuple[str, list[str]]] = [
    ("price", ["{price}", "MA20", "MA50"]),
    ("macd", ["MACD", "MACD_Signal", "MACD_Hist"]),
    ("rsi", ["RSI"]),
]


def indicator_panels(indicators: DataFrame, panels: list[tuple[str, list[str]]] | None = None,
                     price_col: str = "Close", keys: Sequence[str] = KEYS,
                     ts_col: str = "ts") -> DataFrame:
    """Chart layout in long form: ``(panel, panel_order, series, mark, value)`` per bar.

    Absent columns are skipped and empty panels dropped; names starting with
    ``macd_hist`` or ``volume`` (any case) are drawn as bars, the rest as lines.
    Only non-null values produce rows.
    """
    spec = panels if panels is not None else [
        (name, [c.format(price=price_col) for c in cols]) for name, cols in DEFAULT_PANELS]
    kept = []
    for name, cols in spec:
        present = [c for c in cols if c in indicators.columns]
        if present:
            kept.append((name, present))
    if not kept:
        raise KeyError("no panel has a column present in the data")
    entries = []
    for order, (name, cols) in enumerate(kept, start=1):
        for c in cols:
            low = c.lower()
            mark = "bar" if low.startswith("macd_hist") or low.startswith("volume") else "line"
            entries.append(F.struct(
                F.lit(name).alias("panel"), F.lit(order).alias("panel_order"),
                F.lit(c).alias("series"), F.lit(mark).alias("mark"),
                F.col(c).cast("double").alias("value")))
    out = indicators.select(*keys, ts_col, F.inline(F.array(*entries)))
    return out.where(F.col("value").isNotNull())
