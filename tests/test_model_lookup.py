"""Looking up one model, and choosing what the model comparison runs on."""

import pytest

from barline.plans import common, jobs


def test_performance_ends_where_the_scores_do(spark, tiny):
    scores = {(r.symbol, r.model): r for r in jobs.evaluate_signals(spark, tiny).collect()}
    first = min(m for _, m in scores)
    rows = jobs.model_performance(spark, tiny).orderBy("symbol", "ts").collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r.symbol, []).append(r)
    assert set(by_symbol) == {s for (s, m), r in scores.items() if m == first and r.n_rows}
    for symbol, bars in by_symbol.items():
        score = scores[symbol, first]
        assert len(bars) == score.n_rows and sum(b.y_true is not None for b in bars) == score.n_labelled
        assert bars[-1].equity_strategy == pytest.approx(score.final_equity_strategy, rel=1e-9)
        assert bars[-1].equity_buy_hold == pytest.approx(score.final_equity_buy_hold, rel=1e-9)
        equity = 1.0
        for b in bars:
            equity *= 1 + b.returns_strategy
            assert b.equity_strategy == pytest.approx(equity, rel=1e-9)


def test_unknown_model(spark, tiny):
    with pytest.raises(KeyError):
        jobs.model_performance(spark, tiny, "no such model")


def test_dataset_of_chosen_bars(spark, tiny):
    clean = common.clean(spark, tiny)
    symbol = clean.groupBy("symbol").count().orderBy("count", ascending=False).first().symbol
    chosen = common.dataset(spark, tiny, 0.5, [symbol], "2y", "1wk")
    parts = {r.split: r["count"] for r in chosen.groupBy("split").count().collect()}
    assert {r.symbol for r in chosen.select("symbol").distinct().collect()} == {symbol}
    assert abs(parts["train"] - parts["test"]) <= 1 and sum(parts.values()) < 105
