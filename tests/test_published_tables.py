"""Written tables: where they go, which may be dropped, and signals that can be scored again."""

import datetime as dt
from types import SimpleNamespace

import pytest

from barline import session
from barline.operators.signals import effective_signals
from barline.plans import jobs
from barline.plans.model_jobs import as_submission
from barline.sources.tables import PRICE_BARS_SCHEMA, SIGNALS_SCHEMA


@pytest.mark.parametrize("folder", ["file:///shared/work", "hdfs:///work", "/work"])
def test_work_folder_is_the_configured_one_as_given(folder):
    configured = SimpleNamespace(conf={session.CHECKPOINT_CONF: folder + "/"})
    assert session.run_path(configured, "x").startswith(folder + "/runs/x-")


def test_only_own_tables_can_be_dropped(spark, tmp_path):
    path = str(tmp_path / "own")
    assert session.write_table(spark.range(3), path).count() == 3
    session.drop_table(spark, path)
    assert not (tmp_path / "own").exists()
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        session.drop_table(spark, path)


def test_published_predictions_are_effective_signals(spark):
    day = dt.datetime(2026, 1, 5)
    rows = [(s, m, day + dt.timedelta(days=k), 0.5, float(k % 2))
            for s in ("A", "B") for m in ("LogReg", "MLP") for k in range(3)]
    predicted = spark.createDataFrame(rows, "symbol string, model string, ts timestamp, p double, signal double")
    back = effective_signals(as_submission(predicted, "run"))
    assert {tuple(r) for r in back.select("symbol", "model", "ts", "signal").collect()} == {
        (s, m, t, v) for s, m, t, _, v in rows}
    assert back.select("run_id").distinct().count() == 4


def test_wide_equity_of_models_that_differ_in_capitals_can_be_written(spark, tmp_path):
    start = dt.datetime(2026, 1, 5)
    days = [start + dt.timedelta(days=k) for k in range(120)]
    prices = [50.0 + k * 37 % 11 for k in range(120)]
    bars = [("A", t, "1d", p, p, p, p, p, 9, 0.0, 0.0, 1, t) for t, p in zip(days, prices)]
    spark.createDataFrame(bars, PRICE_BARS_SCHEMA).write.parquet(str(tmp_path / "price_bars.parquet"))
    runs = [{"run_id": n, "model": m, "symbol": "A", "ts": t, "signal": s, "submitted_at": start}
            for n, (m, s) in enumerate([("Trend", 0.0), ("trend", 1.0)]) for t in days]
    spark.createDataFrame(runs, SIGNALS_SCHEMA).write.parquet(str(tmp_path / "signals.parquet"))
    wide = jobs.equity_curves_wide(spark, str(tmp_path))
    wide.write.parquet(str(tmp_path / "wide"))
    written = wide.sparkSession.read.parquet(str(tmp_path / "wide"))
    assert written.columns == ["symbol", "ts", "Trend", "trend", "BuyHold"]
    rows = written.collect()
    assert rows and all(r[2] == 1.0 and r[3] == pytest.approx(r[4]) for r in rows)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
