"""Forecasts and reports of fitted models on the smallest tables."""

from pyspark.sql import functions as F

from barline.plans import common, model_jobs


def test_forecast_has_the_latest_bar_of_each_symbol(spark, tiny):
    rows = model_jobs.next_bar_forecast(spark, tiny).collect()
    latest = {r.symbol: r.ts for r in common.clean(spark, tiny).groupBy("symbol").agg(F.max("ts").alias("ts")).collect()}
    assert rows and len({(r.symbol, r.model) for r in rows}) == len(rows)
    assert {r.model for r in rows} == {"LogReg", "RandomForest", "MLP"}
    for r in rows:
        assert r.ts == latest[r.symbol] and (r.signal is None) == (r.probability_up is None)
        assert r.signal is None or r.signal == float(r.probability_up > 0.5)


def test_report_agrees_with_the_comparison(spark, tiny):
    report = {(r.symbol, r.model): r.precision for r in
              model_jobs.fitted_model_report(spark, tiny).where("row_label = 'accuracy'").collect()}
    scores = {(r.symbol, r.model): r.accuracy for r in model_jobs.model_comparison_run(spark, tiny).collect()}
    assert report and report == scores
