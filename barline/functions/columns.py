"""Column helpers shared by the operators: series windows and null-safe arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_KEYS: tuple[str, ...] = ("symbol",)


def as_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys: Sequence[str] = DEFAULT_KEYS, ts_col: str = "ts") -> WindowSpec:
    """Rows of one series in time order. Windows count rows, not time."""
    return Window.partitionBy(*as_keys(keys)).orderBy(ts_col)


def trailing(keys: Sequence[str], ts_col: str, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series_window(keys, ts_col).rowsBetween(-(n - 1), Window.currentRow)


def running(keys: Sequence[str], ts_col: str) -> WindowSpec:
    """All rows of the series up to and including the current one."""
    return series_window(keys, ts_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_series(keys: Sequence[str], ts_col: str | None = None) -> WindowSpec:
    """All rows of the series. With ``ts_col`` one operator serves it and the windows in time order."""
    if ts_col is None:
        return Window.partitionBy(*as_keys(keys))
    return series_window(keys, ts_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def full_window(agg, x: Column, keys: Sequence[str], ts_col: str, n: int) -> Column:
    """``agg(x)`` over the trailing ``n`` rows, null unless all ``n`` rows hold a value.

    Spark aggregates partial frames at the start of a series and skips nulls; the
    count guard gives the "no partial window" rule instead.
    """
    w = trailing(keys, ts_col, n)
    return F.when(F.count(x).over(w) == n, agg(x).over(w))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is null or zero (never an error, never infinity)."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))


def require_columns(df, cols: Sequence[str], what: str = "column") -> None:
    """Raise ``ValueError`` naming the first absent column (no job needed)."""
    present = set(df.columns)
    for c in cols:
        if c not in present:
            raise ValueError(f"{what} {c!r} not found; available: {sorted(present)}")


def clean_zero(c: Column) -> Column:
    """Adding 0.0 turns a negative zero into a positive one."""
    return c + F.lit(0.0)
