import datetime as dt
import math

import pytest

from barline.operators import evaluation as ev
from barline.operators import signals as sg

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2021, 3, 1)
RETURNS = [0.10, -0.05, 0.02, -0.10, 0.04]
SIGNALS = {0: 1.0, 1: 1.0, 3: -1.0, 4: 0.0}          # row 2 has no signal
LABELS = [0, 1, 0, 1, 1]


def timeline(spark, returns=RETURNS):
    rows = [("S", T0 + i * DAY, 100.0 + i, r, 0) for i, r in enumerate(returns)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, Close double, r double, "
                                       "Target_Up_1d int")


def effective(spark, sig=SIGNALS, model="m"):
    rows = [(1, model, "S", T0 + i * DAY, v, T0) for i, v in sig.items()]
    df = spark.createDataFrame(rows, "run_id bigint, model string, symbol string, ts timestamp, "
                                     "signal double, submitted_at timestamp")
    return sg.effective_signals(df)


def labels(spark, ys=LABELS):
    rows = [("S", T0 + i * DAY, None, y) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, model string, y_true int")


def by_ts(df):
    return df.orderBy("ts").collect()


def approx(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))


def test_golden_equity_and_markers(spark):
    aligned = sg.align_signals(effective(spark), timeline(spark))
    lag0 = by_ts(ev.equity_curve(aligned, 0))
    lag1 = by_ts(ev.equity_curve(aligned, 1))
    assert [r["signal"] for r in lag0] == [1.0, 1.0, 0.0, -1.0, 0.0]
    assert approx([r["equity"] for r in lag0], [1.1, 1.045, 1.045, 1.1495, 1.1495])
    assert approx([r["equity"] for r in lag1], [1.0, 0.95, 0.969, 0.969, 0.93024])
    assert approx([r["buy_hold"] for r in lag0], [1.1, 1.045, 1.0659, 0.95931, 0.9976824])
    marks = [(r["ts"], r["marker"]) for r in by_ts(ev.trade_markers(aligned))]
    assert marks == [(T0, "buy"), (T0 + 2 * DAY, "sell")]


def test_golden_metrics_and_report(spark):
    labelled = sg.attach_labels(sg.align_signals(effective(spark), timeline(spark)), labels(spark))
    cm = ev.confusion_matrix(labelled).collect()[0]
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (1, 1, 2, 1)
    score = ev.evaluate(labelled).collect()[0]
    assert math.isclose(score.accuracy, 0.4)
    rep = {r.row_label: r for r in ev.classification_report(ev.confusion_matrix(labelled)).collect()}
    assert approx([rep["0"].precision, rep["0"].recall, rep["0"].f1], [1 / 3, 0.5, 0.4])
    assert approx([rep["1"].precision, rep["1"].recall, rep["1"].f1], [0.5, 1 / 3, 0.4])
    assert approx([rep["macro avg"].precision, rep["macro avg"].recall], [5 / 12, 5 / 12])
    w = rep["weighted avg"]
    assert approx([w.precision, w.recall, w.f1], [(1 / 3 * 2 + 0.5 * 3) / 5, 0.4, 0.4])
    assert rep["accuracy"].support == 5 and rep["0"].support == 2 and rep["1"].support == 3


def test_always_flat_signal(spark):
    flat = effective(spark, {i: 0.0 for i in range(5)})
    labelled = sg.attach_labels(sg.align_signals(flat, timeline(spark)), labels(spark))
    m = ev.precision_recall_f1(ev.confusion_matrix(labelled)).collect()[0]
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    assert by_ts(ev.equity_curve(sg.align_signals(flat, timeline(spark))))[-1].equity == 1.0
    assert ev.trade_markers(sg.align_signals(flat, timeline(spark))).count() == 0


def test_no_labels_gives_null_metrics(spark):
    labelled = sg.attach_labels(sg.align_signals(effective(spark), timeline(spark)),
                                labels(spark, [None] * 5))
    s = ev.evaluate(labelled).collect()[0]
    assert s.n_labelled == 0 and s.accuracy is None and s.precision is None
    assert math.isclose(s.final_equity_strategy, 1.1495)


def test_own_labels_replace_shared(spark):
    own = spark.createDataFrame([("S", T0, "m", 1)],
                                "symbol string, ts timestamp, model string, y_true int")
    lab = labels(spark).unionByName(own)
    out = by_ts(sg.attach_labels(sg.align_signals(effective(spark), timeline(spark)), lab))
    assert [r.y_true for r in out] == [1, None, None, None, None]


def test_positive_label_zero_swaps_classes(spark):
    labelled = sg.attach_labels(sg.align_signals(effective(spark), timeline(spark)), labels(spark))
    m = ev.precision_recall_f1(ev.confusion_matrix(labelled), positive_label=0).collect()[0]
    assert approx([m.precision, m.recall, m.f1], [1 / 3, 0.5, 0.4])


def test_growth_factors_with_nulls_zero_and_negative(spark):
    aligned = sg.align_signals(effective(spark, {i: 1.0 for i in range(5)}),
                               timeline(spark, [None, 1.0, None, -4.0, -1.0]))
    eq = [r.equity for r in by_ts(ev.equity_curve(aligned))]
    assert eq == [None, 2.0, None, -6.0, 0.0]


def test_latest_run_replaces_earlier(spark):
    rows = [(1, "m", "S", T0, 1.0, T0), (1, "m", "S", T0 + DAY, 1.0, T0),
            (2, "m", "S", T0 + DAY, -1.0, T0 + DAY), (2, "m", "S", T0 + DAY, -1.0, T0 + DAY),
            (3, "M", "S", T0, 0.5, T0)]
    df = spark.createDataFrame(rows, "run_id bigint, model string, symbol string, ts timestamp, "
                                     "signal double, submitted_at timestamp")
    eff = {(r.model, r.ts): (r.run_id, r.signal) for r in sg.effective_signals(df).collect()}
    assert eff == {("m", T0 + DAY): (2, -1.0), ("M", T0): (3, 0.5)}


def test_buy_hold_name_is_rejected(spark):
    with pytest.raises(ValueError):
        ev.equity_curves_wide(None, None, ["a", "BuyHold"])


def test_best_model_ties_and_nulls(spark):
    rows = [("S", "b", 1.2, 0.5, 1.0), ("S", "a", 1.2, 0.4, 1.0), ("S", "c", None, 0.9, 1.0),
            ("T", "z", None, None, 1.0)]
    scores = spark.createDataFrame(rows, "symbol string, model string, final_equity_strategy "
                                         "double, accuracy double, final_equity_buy_hold double")
    best = {r.symbol: r for r in ev.best_model_per_symbol(scores).collect()}
    assert best["S"].model == "a" and best["S"].beats_buy_hold and best["S"].n_models == 3
    assert best["T"].model == "z" and best["T"].beats_buy_hold is False


def test_timeline_check_raises_on_mismatch(spark):
    with pytest.raises(ValueError):
        sg.require_same_timeline(effective(spark), timeline(spark))
    sg.require_same_timeline(effective(spark, {i: 1.0 for i in range(5)}), timeline(spark))


def test_equity_runs_on_over_the_years(spark):
    """Total losses, short positions and missing returns included."""
    rows = []
    for symbol, lost in (("A", None), ("B", 500)):
        for i in range(900):
            r = None if i % 97 == 5 else -1.0 if i == lost else ((i * 37) % 11 - 5) / 100
            rows.append(("m", symbol, T0 + i * DAY, float(i % 3 - 1), r))
    bars = spark.createDataFrame(rows, "model string, symbol string, ts timestamp, signal double, r double")
    for lag in (0, 1):
        got = {(x.symbol, x.ts): x for x in ev.equity_curve(bars, lag).collect()}
        assert len(got) == len(rows)
        for symbol in "AB":
            equity = hold = 1.0
            signals = [0.0] * lag + [x[3] for x in rows if x[1] == symbol]
            for (_, _, ts, _, r), signal in zip([x for x in rows if x[1] == symbol], signals):
                found = got[symbol, ts]
                if r is None:
                    assert found.equity is None and found.buy_hold is None
                    continue
                equity, hold = equity * (1 + r * signal), hold * (1 + r)
                assert approx([found.equity, found.buy_hold], [equity, hold])


def test_wide_curves_hold_each_models_equity(spark):
    """Names that differ in capitals keep their own columns; a bar that a model lacks is null."""
    bars = timeline(spark)
    curves = spark.createDataFrame(
        [("S", m, T0 + i * DAY, start + i) for m, start in (("m", 10.0), ("M", 20.0)) for i in range(4)],
        "symbol string, model string, ts timestamp, equity double")
    wide = ev.equity_curves_wide(curves, bars, ["M", "m"])
    assert wide.columns == ["symbol", "ts", "M", "m", "BuyHold"]
    rows = sorted((tuple(r) for r in wide.collect()), key=lambda r: r[1])
    assert [r[2:4] for r in rows] == [(20.0 + i, 10.0 + i) for i in range(4)] + [(None, None)]
    assert approx([r[4] for r in rows], [math.prod(1 + r for r in RETURNS[:i + 1]) for i in range(5)])
