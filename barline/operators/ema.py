"""Exponential moving average as a blocked linear scan, entirely in Spark SQL.

The recursion ``y[t] = (1 - a) * y[t-1] + a * x[t]`` (``a = 2 / (span + 1)``,
``y[0] = x[0]``) has no built-in window function. Every row applies an affine
map ``y -> A * y + B`` to the previous value, and maps compose, so the value at
row ``t`` is ``sum_j B[j] * prod_{k=j+1..t} A[k]``. Inside a window that sum is
``exp(L[t]) * sum_j B[j] * exp(-L[j])`` with ``L`` the running sum of ``ln A``.

``exp(-L)`` overflows on long series, so rows are cut into blocks whose total
log-decay stays under ``BLOCK_NATS``. Within a block the closed form is exact and
bounded; a block starts from the value at the end of the previous block, and the
influence of anything older has decayed by more than ``exp(-(BLOCK_NATS - 70))``
(below 1e-100), far under double precision. The result equals the recursion to
rounding, needs no Python, spills like any window, and costs one exchange on the
series keys (the block window is partitioned by keys plus block, which the same
hash partitioning already satisfies).

Missing values follow the usual "ignore nothing, no bias adjustment" convention:
before the first value the result is null; on a missing row it repeats the last
value; after ``g`` missing rows the next value gets weight ``a`` against the old
value's ``(1 - a) ** (g + 1)``, the two renormalised to sum to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.columns import as_keys, series_window

BLOCK_NATS = 300.0
# A map whose weight on the old value is below this is a restart: the old value
# cannot change the result in double precision.
RESET_BELOW = 1e-30


def ema_column_name(span: int) -> str:
    return f"EMA_{span}"


def with_ema(df: DataFrame, value_col: str, span: float, out_col: str,
             keys: Sequence[str] = ("symbol",), ts_col: str = "ts") -> DataFrame:
    """Append ``out_col``, the EMA of ``value_col`` with the given span, per series."""
    return with_emas(df, [(value_col, span, out_col)], keys, ts_col)


def with_emas(df: DataFrame, specs: Sequence[tuple[str, float, str]],
              keys: Sequence[str] = ("symbol",), ts_col: str = "ts") -> DataFrame:
    """Append several EMAs ``(value_col, span, out_col)`` at once, per series.

    The scans run side by side: window functions over the same window spec in
    one projection share a single window operator (and sort), so two EMAs cost
    little more than one.
    """
    keys = as_keys(keys)
    for _, span, _ in specs:
        if span < 1:
            raise ValueError(f"span must be at least 1, got {span}")
    w = series_window(keys, ts_col)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tmp = "__ema_"
    rn = F.col(tmp + "rn")
    values = sorted({v for v, _, _ in specs})
    vid = {v: i for i, v in enumerate(values)}

    def center(v):
        return F.col(f"{tmp}c{vid[v]}")

    def prev(v):
        return F.col(f"{tmp}prev{vid[v]}")

    def centred(v):
        # Every step is a convex combination, so EMA(x - c) + c = EMA(x).
        # Centring on the series' first value keeps magnitudes small and makes
        # a constant series come out exactly constant.
        return F.col(v).cast("double") - center(v)

    # 1. row number and centre of every input; 2. previous row with a value
    out = df.withColumns({tmp + "rn": F.row_number().over(w), **{
        f"{tmp}c{vid[v]}": F.first(F.col(v).cast("double"), ignorenulls=True).over(whole)
        for v in values}})
    out = out.withColumns({
        f"{tmp}prev{vid[v]}": F.last(F.when(F.col(v).isNotNull(), rn), ignorenulls=True)
        .over(before) for v in values})

    # 3. the affine map of every row, and the block it falls in
    cols = {}
    for k, (v, span, _) in enumerate(specs):
        a = 2.0 / (span + 1.0)
        q = 1.0 - a
        x = centred(v)
        present = x.isNotNull()
        old_w = F.lit(0.0) if q == 0.0 else F.pow(F.lit(q), (rn - prev(v)).cast("double"))
        a_raw = old_w / (old_w + F.lit(a))
        first = present & prev(v).isNull()
        restart = first | (present & (a_raw < RESET_BELOW))
        coef_a = F.when(~present, F.lit(1.0)).when(restart, F.lit(0.0)).otherwise(a_raw)
        coef_b = (F.when(~present, F.lit(0.0)).when(first, x)
                  .otherwise(F.lit(a) * x / (old_w + F.lit(a))))
        step = F.when(restart, F.lit(BLOCK_NATS)).otherwise(-F.log(coef_a))
        cols.update({
            f"{tmp}A{k}": coef_a, f"{tmp}B{k}": coef_b, f"{tmp}r{k}": restart,
            f"{tmp}blk{k}": F.floor(F.sum(step).over(upto) / F.lit(BLOCK_NATS)),
        })
    out = out.withColumns(cols)

    def block_window(k):
        return Window.partitionBy(*keys, f"{tmp}blk{k}").orderBy(ts_col)

    # 4. running log-decay inside each block
    out = out.withColumns({
        f"{tmp}L{k}": F.sum(F.when(F.col(f"{tmp}r{k}"), F.lit(0.0))
                            .otherwise(F.log(F.col(f"{tmp}A{k}"))))
        .over(block_window(k).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for k in range(len(specs))})
    # 5. block-local value, whether the block restarts, and block ends
    cols = {}
    for k in range(len(specs)):
        wb = block_window(k)
        lk = F.col(f"{tmp}L{k}")
        cols[f"{tmp}local{k}"] = F.exp(lk) * F.sum(F.col(f"{tmp}B{k}") * F.exp(-lk)).over(
            wb.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cols[f"{tmp}fresh{k}"] = F.max(F.col(f"{tmp}r{k}")).over(
            wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        cols[f"{tmp}end{k}"] = F.coalesce(
            F.lead(F.col(f"{tmp}blk{k}")).over(w) != F.col(f"{tmp}blk{k}"), F.lit(True))
    out = out.withColumns(cols)
    # 6. value carried in from the end of the previous block
    out = out.withColumns({
        f"{tmp}carry{k}": F.last(F.when(F.col(f"{tmp}end{k}"), F.col(f"{tmp}local{k}")),
                                 ignorenulls=True).over(before)
        for k in range(len(specs))})
    # 7. the values; rows before the first value of a series stay null
    cols = {}
    for k, (v, _, out_col) in enumerate(specs):
        carry = F.col(f"{tmp}carry{k}")
        value = F.col(f"{tmp}local{k}") + F.when(
            ~F.col(f"{tmp}fresh{k}") & carry.isNotNull(),
            F.exp(F.col(f"{tmp}L{k}")) * carry).otherwise(F.lit(0.0))
        seen = prev(v).isNotNull() | F.col(v).isNotNull()
        cols[out_col] = F.when(seen, value + center(v))
    out = out.withColumns(cols)
    return out.drop(*[c for c in out.columns if c.startswith(tmp)])


def ema(df: DataFrame, span: int = 12, price_col: str = "Close", col_name: str | None = None,
        keys: Sequence[str] = ("symbol",), ts_col: str = "ts") -> DataFrame:
    """EMA of the price per series as ``EMA_{span}``; no warm-up nulls."""
    if price_col not in df.columns:
        raise ValueError(f"price column {price_col!r} not found")
    return with_ema(df, price_col, span, col_name or ema_column_name(span), keys, ts_col)


def macd(df: DataFrame, fast_period: int = 12, slow_period: int = 26, signal_period: int = 9,
         price_col: str = "Close", macd_col: str = "MACD", signal_col: str = "MACD_Signal",
         hist_col: str = "MACD_Hist", keys: Sequence[str] = ("symbol",),
         ts_col: str = "ts") -> DataFrame:
    """MACD line (fast EMA minus slow EMA), its signal EMA and the histogram.

    All three start at 0 on the first row of a series.
    """
    if price_col not in df.columns:
        raise ValueError(f"price column {price_col!r} not found")
    fast, slow = "__macd_fast", "__macd_slow"
    out = with_emas(df, [(price_col, fast_period, fast), (price_col, slow_period, slow)],
                    keys, ts_col)
    out = out.withColumn(macd_col, F.col(fast) - F.col(slow)).drop(fast, slow)
    out = with_ema(out, macd_col, signal_period, signal_col, keys, ts_col)
    return out.withColumn(hist_col, F.col(macd_col) - F.col(signal_col))
