import datetime as dt
import math
import random

import pandas as pd
import pytest

from barline.operators import ema as E
from barline.operators import indicators as I

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2020, 1, 1)


def frame(spark, prices, symbol="A", col="Close"):
    rows = [(symbol, T0 + i * DAY, None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, f"symbol string, ts timestamp, {col} double")


def column(df, name):
    return [r[name] for r in df.orderBy("symbol", "ts").collect()]


def close(a, b, tol=1e-9):
    return all((x is None and y is None) or (x is not None and y is not None
                                              and math.isclose(x, y, rel_tol=tol, abs_tol=tol))
               for x, y in zip(a, b)) and len(a) == len(b)


def recursion(values, span):
    """EMA by its defining recursion, with the missing-value weighting."""
    a = 2.0 / (span + 1.0)
    out, y, old = [], None, 1.0
    for v in values:
        if y is None:
            if v is not None:
                y, old = float(v), 1.0
            out.append(y)
            continue
        old *= 1.0 - a
        if v is not None:
            y = (old * y + a * v) / (old + a)
            old = 1.0
        out.append(y)
    return out


GOLDEN = [100, 102, 101, 101, 104, 105, 107, 103]


def test_golden_window_indicators(spark):
    df = frame(spark, GOLDEN)
    out = I.simple_return(df)
    out = I.rolling_return_mean(out, 3)
    out = I.moving_average(out, 3)
    out = I.distance_from_ma(out, "MA3")
    out = I.volatility(out, 3)
    out = I.rsi(out, 3)
    r = {c: column(out, c) for c in out.columns}
    assert close(r["Return_1d"], [None, 0.02, -0.009804, 0, 0.029703, 0.009615, 0.019048,
                                  -0.037383], 1e-5)
    assert close(r["Return_3d_mean"], [None, None, None, 0.003399, 0.006633, 0.013106,
                                       0.019455, -0.002907], 1e-3)
    assert close(r["MA3"], [None, None, 101, 101.333333, 102, 103.333333, 105.333333, 105],
                 1e-6)
    assert close(r["Dist_MA3"], [None, None, 0, -0.003289, 0.019608, 0.016129, 0.015823,
                                 -0.019048], 1e-3)
    assert close(r["Volatility_3d"], [None, None, None, 0.01519, 0.020572, 0.015156, 0.01005,
                                      0.030228], 1e-3)
    assert close(r["RSI"], [None, None, None, 66.666667, 75, None, None, 42.857143], 1e-6)


def test_golden_macd(spark):
    out = E.macd(frame(spark, GOLDEN), 2, 4, 3)
    assert close(column(out, "MACD"), [0, 0.533333, 0.231111, 0.109037, 0.855546, 1.043369,
                                       1.336035, -0.028375], 1e-5)
    assert close(column(out, "MACD_Signal"), [0, 0.266667, 0.248889, 0.178963, 0.517254,
                                              0.780311, 1.058173, 0.514899], 1e-5)
    assert close(column(out, "MACD_Hist"), [0, 0.266667, -0.017778, -0.069926, 0.338291,
                                            0.263057, 0.277862, -0.543274], 1e-4)


def test_ema_with_gaps(spark):
    out = E.with_ema(frame(spark, [None, 10, None, 20, 30], col="x"), "x", 4, "e")
    assert close(column(out, "e"), [None, 10, 10, 15.263158, 21.157895], 1e-7)


@pytest.mark.parametrize("span", [2, 9, 12, 26])
def test_ema_long_series_crosses_blocks(spark, span):
    # A long made-up random walk with missing values, including one long gap.
    rng = random.Random(span)
    values, p = [], 100.0
    for i in range(6000):
        p *= math.exp(rng.gauss(0, 0.02))
        values.append(None if (rng.random() < 0.02 or 3000 <= i < 3400) else p)
    got = column(E.with_ema(frame(spark, values, col="x"), "x", span, "e"), "e")
    assert close(got, recursion(values, span), 1e-9)


def test_zero_price_gives_null_returns(spark):
    assert column(I.simple_return(frame(spark, [10, 0, 5])), "Return_1d") == [None, -1.0, None]


def test_negative_periods_look_forward(spark):
    got = column(I.simple_return(frame(spark, [100, 110, 121]), -1), "Return_-1d")
    assert close(got, [100 / 110 - 1, 110 / 121 - 1, None])


def test_constant_price(spark):
    out = I.basic_indicators(frame(spark, [50.0] * 60))
    rows = out.orderBy("ts").collect()
    assert all(r["RSI"] is None for r in rows)
    assert all(r["MACD"] == 0 and r["MACD_Signal"] == 0 for r in rows)
    assert rows[-1]["Volatility_10d"] == 0 and rows[-1]["Return_1d"] == 0


def test_falling_price_rsi_zero(spark):
    out = I.rsi(frame(spark, list(range(100, 70, -1))), 14)
    vals = column(out, "RSI")
    assert vals[:14] == [None] * 14 and all(v == 0 for v in vals[14:])


def test_series_do_not_mix(spark):
    a = [100 + math.sin(i) * 5 for i in range(80)]
    b = [50 + math.cos(i) * 3 for i in range(80)]
    rows = ([("A", T0 + i * DAY, p) for i, p in enumerate(a)]
            + [("B", T0 + i * DAY, p) for i, p in enumerate(b)])
    random.Random(1).shuffle(rows)
    both = I.basic_indicators(spark.createDataFrame(rows, "symbol string, ts timestamp, Close double"))
    alone = I.basic_indicators(frame(spark, a))
    got = both.where("symbol = 'A'").orderBy("ts").toPandas()
    exp = alone.orderBy("ts").toPandas()
    pd.testing.assert_frame_equal(got.reset_index(drop=True), exp.reset_index(drop=True),
                                  check_exact=False, rtol=1e-9)


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError):
        I.moving_average(frame(spark, [1, 2, 3]), 2, price_col="Price")


def test_partition_count_does_not_matter(spark):
    rng = random.Random(7)
    rows = [(s, T0 + i * DAY, 100 + rng.gauss(0, 1) + i * 0.01)
            for s in ("A", "B", "C") for i in range(120)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, Close double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = I.indicator_table(df.repartition(5)).orderBy("symbol", "ts").toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = I.indicator_table(df.repartition(2)).orderBy("symbol", "ts").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    pd.testing.assert_frame_equal(one, many, check_exact=False, rtol=1e-12)


def test_appending_bars_leaves_earlier_values(spark):
    rng = random.Random(3)
    prices = [100 * math.exp(sum(rng.gauss(0, 0.01) for _ in range(i + 1))) for i in range(150)]
    short = I.indicator_table(frame(spark, prices[:100])).orderBy("ts").toPandas()
    longer = I.indicator_table(frame(spark, prices)).orderBy("ts").toPandas().head(100)
    pd.testing.assert_frame_equal(short, longer, check_exact=False, rtol=1e-12)
