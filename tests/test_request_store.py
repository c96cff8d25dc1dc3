"""The lasting store of loaded bars, over several runs on small made-up tables."""

import datetime as dt

import pytest

from barline.session import path_exists
from barline.sources import loading, store
from barline.sources.tables import PRICE_BARS_SCHEMA

UTC = dt.timezone.utc
REQUESTS = ("request_id bigint, symbol string, interval string, period string, start_ts timestamp, "
            "end_ts timestamp, as_of timestamp, auto_adjust boolean, force_refresh boolean, requested_at timestamp")


def day(n, hour=0):
    return dt.datetime(2026, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=n)


def bar(symbol, n, close, batch, fetched):
    values = {"symbol": symbol, "ts": day(n), "interval": "1d", "Open": close, "High": close, "Low": close, "Close": close,
              "AdjClose": close, "Volume": 100, "Dividends": 0.0, "StockSplits": 0.0, "batch_id": batch, "fetched_at": fetched}
    return tuple(values[f.name] for f in PRICE_BARS_SCHEMA)


def request(i, symbol, asked, force=False, period="max"):
    return (i, symbol, "1d", period, None, None, None, True, force, asked)


@pytest.fixture
def tables(spark):
    bars = [bar("A", n, 10.0 + n, 1, day(10)) for n in range(5)] + [bar("B", n, 5.0, 2, day(10)) for n in range(3)]
    bars += [bar("A", 2, 99.0, 3, day(11, 5)), bar("A", 5, 15.0, 4, day(12, 5)), bar("B", 0, 5.0, 5, day(12, 6))]
    return spark.createDataFrame(bars, PRICE_BARS_SCHEMA)


def versions(df):
    return sorted((r.key, r.version, r.n_rows, r.n_new, r.n_changed, r.n_gone) for r in df.collect())


def results(spark, where):
    return sorted((r.key, r.ts, r.Close) for r in store.current_results(spark, where).collect())


def test_runs_replace_only_what_deliveries_changed(spark, tables, tmp_path):
    where = str(tmp_path / "store")
    requests = spark.createDataFrame([request(1, " A ", day(9)), request(2, "B", day(9)), request(3, "A", day(11, 1), period="5d")], REQUESTS)

    def run(n):
        return versions(store.keep_requests_current(requests, tables, where, day(n)))
    assert run(11) == [("1", 1, 5, 5, 0, 0), ("2", 1, 3, 3, 0, 0)]
    assert run(12) == [("1", 2, 5, 0, 1, 0), ("3", 1, 5, 5, 0, 0)]
    first = [r.part for r in store.all_versions(spark, where).where("key = '2'").collect()]
    assert run(13) == [("1", 3, 6, 1, 0, 0), ("3", 2, 6, 1, 0, 0)]  # B came again with the same values
    assert run(14) == []
    whole = loading.load_requests(requests, tables)
    assert results(spark, where) == sorted((str(r.request_id), r.ts, r.Close) for r in whole.collect())
    # the second run's results are all replaced, the first still has B
    retired = [r.part for r in store.retired_parts(spark, where).collect()]
    assert len(retired) == 1 and first[0] not in retired
    assert not path_exists(spark, f"{where}/bars/part={retired[0]}") and path_exists(spark, f"{where}/bars/part={first[0]}")


def test_a_run_writes_only_the_months_that_changed(spark, tmp_path):
    where = str(tmp_path / "store")
    days = [day(n) for n in range(0, 100, 3)]
    first = [bar(s, n, 10.0 + n, 1, day(100)) for s in ("A", "B") for n in range(0, 100, 3)]
    later = [bar("A", 33, 99.0, 2, day(101, 1)), bar("A", 102, 9.0, 3, day(102, 1)), bar("B", 102, 9.0, 4, day(102, 1))]
    bars = spark.createDataFrame(first + later, PRICE_BARS_SCHEMA)
    week = (4, "A", "1wk", "max", None, None, None, True, False, day(99))
    past = (5, "B", "1d", None, day(3), day(60), None, False, False, day(99))
    requests = spark.createDataFrame([request(1, "A", day(99)), request(2, "B", day(99), period="1mo"),
                                      request(3, "B", day(99), period="3mo"), week, past], REQUESTS)
    written = {}
    for n in (101, 102, 103):
        before = {r.part for r in store.finished_runs(spark, where).collect()}
        written[n] = {r.key: (r.version, r.n_new, r.n_changed, r.n_gone) for r in
                      store.keep_requests_current(requests, bars, where, day(n)).collect()}
        parts = [r.part for r in store.finished_runs(spark, where).collect() if r.part not in before]
        written[n, "bars"] = store._read(spark, where, "bars", store._BARS).where(store.F.col("part").isin(parts)).count()
        now = loading.load_requests(requests, bars.where(store.F.col("fetched_at") < day(n)))
        assert results(spark, where) == sorted((str(r.request_id), r.ts, r.Close) for r in now.collect())
    assert written[101]["1"] == (1, len(days), 0, 0)
    assert written[102] == {"1": (2, 0, 1, 0), "4": (2, 0, 1, 0)}
    assert written[102, "bars"] < 16  # February's bars, of 34 days and 15 weeks
    assert written[103] == {"1": (3, 1, 0, 0), "2": (2, 1, 0, 1), "3": (2, 1, 0, 1), "4": (3, 1, 0, 0)}


def test_a_failed_run_stays_invisible(spark, tables, tmp_path, monkeypatch):
    where = str(tmp_path / "store")
    requests = spark.createDataFrame([request(1, "A", day(9))], REQUESTS)
    store.keep_requests_current(requests, tables, where, day(11))
    before, write = results(spark, where), store.write_table

    def fail(df, path):
        if "/runs/" in path:
            raise OSError("storage is gone")
        return write(df, path)
    monkeypatch.setattr(store, "write_table", fail)
    with pytest.raises(OSError):
        store.keep_requests_current(requests, tables, where, day(12))
    assert results(spark, where) == before
    monkeypatch.undo()
    assert versions(store.keep_requests_current(requests, tables, where, day(12))) == [("1", 2, 5, 0, 1, 0)]


def test_a_second_run_reuses_stored_results(spark, tables, tmp_path):
    where = str(tmp_path / "store")
    requests = spark.createDataFrame([request(1, "A", day(1)), request(2, "A ", day(2)), request(3, "A", day(3), True),
                                      request(4, "B", day(1), True), request(5, "nothing", day(1))], REQUESTS)

    def run(table, bars):
        return {r.request_id: (r.action, r.n_rows) for r in store.materialize_requests(table, bars, where).collect()}
    early = tables.where("batch_id <= 2")
    assert run(requests, early) == {1: ("build", 5), 2: ("reuse", 5), 3: ("rebuild", 5), 4: ("build", 3), 5: ("build", 0)}
    # new bars of A only count once a refresh is forced
    assert run(requests.where("request_id in (1, 2, 5)"), tables) == {1: ("reuse", 5), 2: ("reuse", 5), 5: ("reuse", 0)}
    assert run(requests.where("request_id in (2, 3)"), tables) == {2: ("reuse", 6), 3: ("rebuild", 6)}
    assert {(r.key, r.version) for r in store.current_versions(spark, where).collect()} >= {
        (store.plan_actions(requests).where("request_id = 1").first().cache_key, 2)}
