"""Streams over small made-up feeds written file by file, in arrival order."""

import datetime as dt
import os
import time

import pytest

from barline.operators.indicators import INDICATOR_COLS, indicator_table
from barline.sources.tables import PRICE_BARS_SCHEMA, SIGNALS_SCHEMA
from barline.streaming import bars as sbars
from barline.streaming import scoring

D1 = dt.datetime(2026, 10, 1, 15, 0)
DAY = dt.timedelta(days=1)


def arrive(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(0.05)


def trade(i, ts, price, size=10, symbol="X"):
    return (i, symbol, ts, price, size, "V", [], ts)


def test_bar_upsert_keeps_the_highest_complete_batch(spark, tmp_path):
    feed, out, cp = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "cp")

    def row(batch, close, volume=100):
        return ("A", D1, "1d", close, close, close, close, close, volume, 0.0, 0.0, batch, D1)

    arrive(spark, [row(1, 10.0)], PRICE_BARS_SCHEMA, feed, "a")
    sbars.run_bar_upsert(spark, feed + "/*", out, cp)
    arrive(spark, [row(3, 12.0, None), row(2, 11.0)], PRICE_BARS_SCHEMA, feed, "b")
    sbars.run_bar_upsert(spark, feed + "/*", out, cp)
    arrive(spark, [row(0, 9.0)], PRICE_BARS_SCHEMA, feed, "c")
    sbars.run_bar_upsert(spark, feed + "/*", out, cp)
    got = sbars.current_bars(spark, out).collect()
    assert len(got) == 1 and (got[0].batch_id, got[0].Close) == (2, 11.0)
    rejected = spark.read.parquet(out + "/rejected").collect()
    assert [r.batch_id for r in rejected] == [3]


def test_new_bars_extend_indicators_from_the_last_states(spark, tmp_path, monkeypatch):
    feed, out, cp = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "cp")

    def rows(batch, symbol, days):
        closes = [(d, 50 + (d * 37 % 11) + batch / 8) for d in days]
        return [(symbol, D1 + d * DAY, "1d", c, c, c, c, c, 9, 0.0, 0.0, batch, D1) for d, c in closes]

    def run(name, *parts):
        arrive(spark, [r for p in parts for r in p], PRICE_BARS_SCHEMA, feed, name)
        sbars.run_bar_upsert(spark, feed + "/*", out, cp, with_indicators=True)
        got = {(r.symbol, r.ts): r for r in sbars.current_indicators(spark, out).collect()}
        whole = indicator_table(sbars.current_bars(spark, out)).collect()
        assert len(got) == len(whole)
        for r in whole:
            for c in INDICATOR_COLS:
                want = r[c] if r[c] is None else pytest.approx(r[c], rel=1e-9, abs=1e-9)
                assert got[r.symbol, r.ts][c] == want, (r.symbol, r.ts, c)

    run("a", rows(1, "LONG", range(160)), rows(1, "SHORT", range(1, 30)))
    read = []
    monkeypatch.setattr(sbars, "_from_logs", lambda *a, logs=sbars._from_logs: read.append(1) or logs(*a))
    # new bars, a revision of a recent one, a new series, and a bar before the start of a short one
    run("b", rows(2, "LONG", [150, 160, 161]), rows(2, "NEW", range(3)), rows(2, "SHORT", [0, 30]))
    assert not read
    run("c", rows(3, "LONG", [20, 162]), rows(3, "NEW", [3]))  # a revision of an old bar needs the logs
    assert read
    run("d", rows(4, "LONG", range(163, 300)))


def micro_batches(query):
    query.awaitTermination()
    return len({p["batchId"] for p in query.recentProgress if p["numInputRows"]})


@pytest.mark.parametrize("with_indicators", [False, True])
def test_small_bar_files_share_a_micro_batch(spark, tmp_path, with_indicators):
    feed = str(tmp_path / "feed")
    for i in range(3):
        rows = [("A", D1 + i * DAY, "1d", 9.0, 9.0, 9.0, 9.0, 9.0, 5, 0.0, 0.0, i, D1)]
        arrive(spark, rows, PRICE_BARS_SCHEMA, feed, f"{i}")
    out = str(tmp_path / "out")
    started = sbars.start_bar_upsert(spark, feed + "/*", out, str(tmp_path / "cp"), with_indicators)
    assert micro_batches(started[0]) == 1
    started[1].awaitTermination()
    assert sbars.current_bars(spark, out).count() == 3


def test_small_signal_files_share_a_micro_batch(spark, tmp_path):
    feed = str(tmp_path / "feed")
    for i in range(3):
        arrive(spark, [(i, "m", "A", D1 + i * DAY, 1.0, D1)], SIGNALS_SCHEMA, feed, f"{i}")
    stream = scoring.read_signal_stream(spark, feed + "/*").writeStream.format("noop")
    assert micro_batches(stream.option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()) == 1


def test_small_micro_batches_have_few_state_stores(spark, tmp_path):
    feed, out, cp = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "cp")
    arrive(spark, [("A", D1, "1d", 10.0, 10.0, 10.0, 10.0, 10.0, 100, 0.0, 0.0, 1, D1)], PRICE_BARS_SCHEMA, feed, "a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        sbars.run_bar_upsert(spark, feed + "/*", out, cp, with_indicators=True)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [n for n in os.listdir(cp + "/bars/state/0") if n.isdigit()]
    assert 0 < len(stores) <= 3 * spark.sparkContext.defaultParallelism
    assert sbars.current_indicators(spark, out).count() == 1
