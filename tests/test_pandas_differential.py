"""Jobs without reference SQL, checked against plain pandas computations of the same rules."""

import numpy as np
import pandas as pd

from barline.operators.indicators import FEATURES
from barline.plans import jobs


def pandas_indicators(close: pd.Series) -> pd.DataFrame:
    r = close / close.shift(1).replace(0, np.nan) - 1
    d = close.diff()
    gain = d.where(d > 0, 0.0).where(d.notna())
    loss = (-d).where(d < 0, 0.0).where(d.notna())
    g = gain.rolling(14).mean()
    lo = loss.rolling(14).mean()
    ma20, ma50 = close.rolling(20).mean(), close.rolling(50).mean()
    fast = close.ewm(span=12, adjust=False).mean()
    slow = close.ewm(span=26, adjust=False).mean()
    macd = fast - slow
    signal = macd.ewm(span=9, adjust=False).mean()
    return pd.DataFrame({
        "Return_1d": r, "Return_5d_mean": r.rolling(5).mean(),
        "Return_20d_mean": r.rolling(20).mean(), "MA20": ma20, "MA50": ma50,
        "Dist_MA20": (close - ma20) / ma20, "Dist_MA50": (close - ma50) / ma50,
        "Volatility_10d": r.rolling(10).std(ddof=1),
        "RSI": (100 - 100 / (1 + g / lo)).where(lo != 0),
        "MACD": macd, "MACD_Signal": signal, "MACD_Hist": macd - signal,
    })


def compare(got: pd.DataFrame, exp: pd.DataFrame, cols):
    for c in cols:
        a, b = got[c].to_numpy(dtype=float), exp[c].to_numpy(dtype=float)
        assert (np.isnan(a) == np.isnan(b)).all(), c
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=1e-8, atol=1e-10), c


def test_request_indicators_restart_warm_up_per_request(spark, sf001):
    loaded = jobs.load_bars_for_requests(spark, sf001).toPandas()
    got = jobs.request_indicators(spark, sf001).toPandas()
    got = got.sort_values(["request_id", "ts"]).reset_index(drop=True)
    parts = []
    for rid, g in loaded.sort_values(["request_id", "ts"]).groupby("request_id", sort=True):
        ind = pandas_indicators(g["Close"].reset_index(drop=True))
        ind.insert(0, "request_id", rid)
        parts.append(ind)
    exp = pd.concat(parts, ignore_index=True)
    assert len(got) == len(exp) and (got["request_id"].to_numpy() == exp["request_id"]).all()
    compare(got, exp, FEATURES)


def test_indicator_table_matches_pandas(spark, sf001):
    got = jobs.indicator_table(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    exp = pd.concat([pandas_indicators(g["Close"].reset_index(drop=True))
                     for _, g in got.groupby("symbol", sort=True)], ignore_index=True)
    compare(got.reset_index(drop=True), exp, FEATURES)


def test_standard_scale_uses_train_statistics(spark, sf001):
    ds = jobs.prepare_dataset(spark, sf001).toPandas()
    scaled = jobs.standard_scale(spark, sf001).toPandas()
    merged = ds.merge(scaled, on=["symbol", "ts", "split"]).sort_values(["symbol", "ts"])
    for sym, g in merged.groupby("symbol"):
        train = g[g.split == "train"][FEATURES]
        m, sd = train.mean(), train.std(ddof=0).replace(0, 1.0)
        exp = ((g[FEATURES] - m) / sd).to_numpy()
        got = np.vstack(g["scaled"].to_numpy())
        assert np.allclose(got, exp, rtol=1e-8, atol=1e-9), sym
        assert np.allclose(got[g.split.to_numpy() == "train"].mean(axis=0), 0, atol=1e-9)


def test_feature_matrix_order_and_labels(spark, sf001):
    ds = jobs.prepare_dataset(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    fm = jobs.feature_matrix(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    assert np.allclose(np.vstack(fm["features"].to_numpy()), ds[FEATURES].to_numpy())
    assert (fm["label"].to_numpy() == ds["Target_Up_1d"].to_numpy()).all()
    assert (fm["split"].to_numpy() == ds["split"].to_numpy()).all()


def test_indicator_panels_cover_every_value(spark, sf001):
    ind = jobs.indicator_table(spark, sf001).toPandas()
    panels = jobs.indicator_panels(spark, sf001).toPandas()
    layout = {"price": ["Close", "MA20", "MA50"], "macd": ["MACD", "MACD_Signal", "MACD_Hist"],
              "rsi": ["RSI"]}
    for order, (panel, series) in enumerate(layout.items(), start=1):
        for s in series:
            rows = panels[(panels.panel == panel) & (panels.series == s)]
            assert len(rows) == ind[s].notna().sum()
            assert (rows.panel_order == order).all()
            assert set(rows["mark"]) == {"bar" if s == "MACD_Hist" else "line"}
