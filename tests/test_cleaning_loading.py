import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barline.operators import cleaning, dataset as ds, resample
from barline.sources import loading
from barline.sources.store import plan_actions
from barline.sources.tables import LOAD_REQUESTS_SCHEMA, PRICE_BARS_SCHEMA, TRADES_SCHEMA, clear_nans

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 1, 1)
NAN = float("nan")


def bars(spark, rows):
    """Rows of (symbol, ts, Open, Close, AdjClose, Volume, batch_id); other columns filled in."""
    full = [(s, ts, "1d", o, max(o, c) if o is not None and c is not None else o,
             min(o, c) if o is not None and c is not None else o, c, a, v, 0.0, 0.0, b, T0)
            for s, ts, o, c, a, v, b in rows]
    return clear_nans(spark.createDataFrame(full, PRICE_BARS_SCHEMA))


def test_late_incomplete_row_never_wins(spark):
    df = bars(spark, [("A", T0, 10.0, 10.0, 10.0, 5, 0), ("A", T0, 11.0, 11.0, 11.0, 6, 1),
                      ("A", T0, 12.0, 12.0, 12.0, None, 2)])
    kept = cleaning.dedup_keep_last(df).collect()
    assert len(kept) == 1 and kept[0].batch_id == 1 and kept[0].Close == 11.0


def test_adjustment_scales_prices_not_volume(spark):
    df = bars(spark, [("A", T0, 98.0, 100.0, 50.0, 1000, 0)])
    row = cleaning.clean_bars(df).collect()[0]
    assert math.isclose(row.Open, 49.0) and row.Close == 50.0 and row.Volume == 1000


def test_nan_and_zero_close_are_incomplete(spark):
    df = bars(spark, [("A", T0, 1.0, NAN, 1.0, 1, 0), ("A", T0 + DAY, 1.0, 0.0, 1.0, 1, 0),
                      ("A", T0 + 2 * DAY, 1.0, 1.0, 1.0, 1, 0)])
    assert cleaning.clean_bars(df).count() == 1
    reasons = sorted(r.reason for r in cleaning.incomplete_rows(df).collect())
    assert reasons == ["missing Close", "zero Close"]


def test_validation_report_adds_up(spark):
    rows = [("A", T0, 1.0, 1.0, 1.0, 1, 0), ("A", T0, 1.0, 1.0, 1.0, 1, 0),
            ("A", T0, 2.0, 2.0, 2.0, 1, 1), ("A", T0 + DAY, 1.0, None, 1.0, 1, 1)]
    r = cleaning.bar_validation_report(bars(spark, rows)).collect()[0]
    assert (r.rows_read, r.incomplete_rows, r.repeated_rows, r.superseded_rows, r.bars_kept) == \
        (4, 1, 1, 1, 1)
    assert r.first_ts == T0 and r.last_ts == T0


def test_revision_audit_ignores_equal_redeliveries(spark):
    rows = [("A", T0, 1.0, 1.0, 1.0, 1, 0), ("A", T0, 1.0, 1.0, 1.0, 1, 3),
            ("A", T0 + DAY, 1.0, 1.0, 1.0, 1, 0), ("A", T0 + DAY, 1.0, 1.5, 1.5, 2, 4)]
    out = cleaning.revision_audit(bars(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.ts, r.n_versions, r.first_batch_id, r.last_batch_id, r.first_close, r.last_close,
            r.last_volume) == (T0 + DAY, 2, 0, 4, 1.0, 1.5, 2)


def test_range_is_half_open_and_checked(spark):
    df = cleaning.clean_bars(bars(spark, [("A", T0 + i * DAY, 1.0, 1.0, 1.0, 1, 0)
                                          for i in range(5)]))
    got = loading.bars_by_range(df, T0 + DAY, T0 + 3 * DAY).collect()
    assert [r.ts for r in got] == [T0 + DAY, T0 + 2 * DAY]
    with pytest.raises(ValueError):
        loading.bars_by_range(df, T0 + 3 * DAY, T0 + DAY)
    with pytest.raises(RuntimeError):
        loading.bars_by_range(df, T0 + 30 * DAY, T0 + 40 * DAY)


def test_period_lookback_is_inclusive(spark):
    df = cleaning.clean_bars(bars(spark, [("A", T0 + i * DAY, 1.0, 1.0, 1.0, 1, 0)
                                          for i in range(40)]))
    got = loading.bars_by_period(df, ["A"], "1mo", as_of=T0 + 39 * DAY).collect()
    # as_of 2024-02-09 minus one calendar month is 2024-01-09, kept inclusively
    assert got[0].ts == dt.datetime(2024, 1, 9)
    assert got[-1].ts == T0 + 39 * DAY


def test_chrono_split_counts(spark):
    for n, expect in [(90, 62), (170, 118), (180, 125)]:
        df = spark.range(n).select(F.lit("A").alias("symbol"),
                                   F.timestamp_seconds(F.col("id") * 86400).alias("ts"))
        out = ds.chrono_split(df, 0.7)
        assert out.where("split = 'train'").count() == expect
    with pytest.raises(ValueError):
        ds.chrono_split(df, 1.0)


def test_tick_bars_ignore_copies_and_missing_prices(spark):
    t = dt.datetime(2026, 10, 1, 15, 0)
    rows = [(1, "X", t, 10.0, 100, "V", [], t), (1, "X", t, 10.0, 100, "V", [], t),
            (2, "X", t, 12.0, None, "V", None, t), (3, "X", t + dt.timedelta(minutes=5), NAN,
                                                     50, "V", [], t),
            (0, "X", t + dt.timedelta(hours=2), 11.0, 10, "V", [], t)]
    df = clear_nans(spark.createDataFrame(rows, TRADES_SCHEMA))
    b = resample.tick_bars(df, "1d").collect()[0]
    assert (b.Open, b.High, b.Low, b.Close, b.Volume, b.n_trades) == (10.0, 12.0, 10.0, 11.0, 110, 3)


def requests(spark, rows):
    return spark.createDataFrame(rows, LOAD_REQUESTS_SCHEMA)


def test_request_classification_and_cache_actions(spark):
    t = dt.datetime(2026, 12, 1)
    rows = [
        (1, " A ", "1d", "1y", None, None, None, True, False, t),
        (2, "A", "1d", "1y", None, None, None, True, False, t + DAY),
        (3, "A", "1d", "1y", None, None, None, True, True, t + 2 * DAY),
        (4, "A", "1d", None, None, None, None, True, False, t),
        (5, "A", "1d", "5d", T0 + DAY, T0, None, True, False, t),
        (6, "A", "1d", "5d", T0, T0 + DAY, None, True, False, t),
    ]
    req = requests(spark, rows)
    bad = {r.request_id: r.invalid_reason for r in loading.invalid_requests(req).collect()}
    assert set(bad) == {4, 5}
    modes = {r.request_id: r.mode for r in loading.classify_requests(req).collect()}
    assert modes[6] == "range"
    acts = {r.request_id: (r.action, r.cache_key) for r in plan_actions(req).collect()}
    assert [acts[i][0] for i in (1, 2, 3)] == ["build", "reuse", "rebuild"]
    assert acts[1][1] == acts[2][1] == acts[3][1] != acts[6][1]


def test_requests_roll_up_and_raw_prices(spark):
    rows = [("A", T0 + i * DAY, 10.0 + i, 20.0 + i, 10.0 + i, 1, 0) for i in range(14)]
    price_bars = bars(spark, rows)
    req = requests(spark, [
        (1, "A", "1wk", None, T0, T0 + 14 * DAY, None, False, False, T0),
        (2, "A", "1d", None, T0, T0 + 2 * DAY, None, True, False, T0),
    ])
    out = {(r.request_id, r.ts): r for r in loading.load_requests(req, price_bars).collect()}
    weekly = sorted(k[1] for k in out if k[0] == 1)
    assert weekly == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)]
    first_week = out[(1, dt.datetime(2024, 1, 1))]
    assert (first_week.Open, first_week.Close, first_week.Volume) == (10.0, 26.0, 7)
    daily = out[(2, T0)]
    assert math.isclose(daily.Open, 10.0 * 10.0 / 20.0) and daily.Close == 10.0


def test_single_load_dispatch(spark):
    rows = [("A", T0 + i * DAY, 10.0, 20.0, 10.0, 1, 0) for i in range(10)]
    price_bars = bars(spark, rows)
    ranged = loading.load_bars(price_bars, "A", start=T0 + DAY, end=T0 + 3 * DAY, period="max")
    assert [r.ts for r in ranged.collect()] == [T0 + DAY, T0 + 2 * DAY]
    raw = loading.load_bars(price_bars, "A", period="5d", auto_adjust=False).collect()
    assert [r.ts for r in raw][0] == T0 + 4 * DAY and raw[0].Close == 20.0
    with pytest.raises(ValueError):
        loading.load_bars(price_bars, "A")
    with pytest.raises(RuntimeError):
        loading.load_bars(price_bars, "ZZ", period="max")


def test_union_batches_keeps_every_row(spark):
    a = bars(spark, [("A", T0, 1.0, 1.0, 1.0, 1, 0)])
    b = bars(spark, [("A", T0, 2.0, 2.0, 2.0, 1, 1)]).drop("Dividends")
    out = cleaning.union_batches(a, b, a.limit(0))
    assert out.count() == 2 and cleaning.dedup_keep_last(out).collect()[0].Close == 2.0
