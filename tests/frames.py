"""Comparing a Spark result with an expected pandas frame, independent of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["price_bars", "trades", "signals", "outcome_labels", "load_requests"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype("boolean")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return out


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-7,
                atol: float = 1e-9) -> None:
    """Same columns, same rows matched on ``keys``, numbers equal within tolerance."""
    got = spark_df.toPandas()
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns], (
        list(got.columns), list(expected.columns))
    expected = expected.copy()
    expected.columns = got.columns
    g, e = _norm(got), _norm(expected)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    assert not g.duplicated(keys).any(), "duplicate keys in result"
    g = g.sort_values(keys, na_position="first").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first").reset_index(drop=True)
    for k in keys:
        assert (g[k].astype(str) == e[k].astype(str)).all(), f"keys differ in {k}"
    for c in g.columns:
        if c in keys:
            continue
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            an, bn = a.isna().to_numpy(), b.isna().to_numpy()
            bad = np.nonzero(an != bn)[0]
            assert len(bad) == 0, f"{c}: null mismatch at {g.iloc[bad[:3]][keys].to_dict('records')}"
            ok = np.isclose(a[~an].to_numpy(), b[~bn].to_numpy(), rtol=rtol, atol=atol)
            assert ok.all(), f"{c}: {int((~ok).sum())} values differ, e.g. " \
                f"{a[~an].to_numpy()[~ok][:3]} vs {b[~bn].to_numpy()[~ok][:3]}"
        else:
            sa, sb = a.astype(str).to_numpy(), b.astype(str).to_numpy()
            assert (sa == sb).all(), f"{c}: differs, e.g. {sa[sa != sb][:3]} vs {sb[sa != sb][:3]}"
