"""Properties stated for jobs whose values depend on fitted models or stored results."""

import numpy as np

from barline.plans import common, jobs, model_jobs


def test_materialized_requests_match_loaded_rows(spark, sf001):
    stored = jobs.materialize_bar_requests(spark, sf001).toPandas()
    loaded = jobs.load_bars_for_requests(spark, sf001).groupBy("request_id").count().toPandas()
    counts = dict(zip(loaded.request_id, loaded["count"]))
    for r in stored.itertuples():
        assert r.n_rows == counts.get(r.request_id, 0), r.request_id
    assert set(stored.action) <= {"build", "rebuild", "reuse"}
    builds = stored.groupby("cache_key").action.apply(lambda a: int((a == "build").sum()))
    assert (builds == 1).all()


def test_model_comparison_invariants(spark, tiny):
    summary = model_jobs.model_comparison_run(spark, tiny).toPandas()
    assert set(summary.model) == {"LogReg", "RandomForest", "MLP"}
    for c in ("accuracy", "precision", "recall", "f1"):
        v = summary[c].dropna()
        assert ((v >= 0) & (v <= 1)).all(), c
    timeline = common.timeline(spark, tiny).toPandas()
    bh = timeline.groupby("symbol").r.apply(lambda r: float(np.prod(1 + r)))
    for r in summary.itertuples():
        assert np.isclose(r.final_equity_buy_hold, bh[r.symbol], rtol=1e-12)
        assert r.final_equity_strategy > 0


def test_feature_importance_ranks_all_features(spark, tiny):
    imp = model_jobs.feature_importance(spark, tiny).toPandas()
    for sym, g in imp.groupby("symbol"):
        assert len(g) == 12 and np.isclose(g.importance.sum(), 1.0)
        assert sorted(g["rank"]) == list(range(1, 13))
        ordered = g.sort_values("rank")
        assert (np.diff(ordered.importance.to_numpy()) <= 0).all()
