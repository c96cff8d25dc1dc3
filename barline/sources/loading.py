"""Loading clean bars: trailing periods, half-open ranges, and batches of load requests.

A single load (``bars_by_period``, ``bars_by_range``) is a filtered scan of the
clean bar table; the symbol and time predicates sit directly above the scan.

A batch of requests is served in one job. Each request becomes a time window
``[lo, hi]`` on one symbol; windows are matched to bars with an equi-join on
``(symbol, month)`` plus a range filter, so one symbol's bars and requests are
spread over as many tasks as the requests cover months instead of landing in
one task. The request side is exploded to the months its window covers, clipped
to the months the symbol actually has bars in.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.operators.cleaning import adjust, complete_rows, dedup_keep_last
from barline.operators.resample import bar_size_bucket, ohlcv_aggs, size_rank

PERIODS = ["5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max"]
REQUEST_INTERVALS = ["30m", "1h", "1d", "1wk", "1mo"]
BAR_COLS = ["symbol", "ts", "Open", "High", "Low", "Close", "Volume"]


def check_period(period: str) -> str:
    if period not in PERIODS:
        raise ValueError(f"unsupported period {period!r}; expected one of {PERIODS}")
    return period


def period_start(as_of: Column, period: Column | str) -> Column:
    """Lower bound of a trailing lookback ending at ``as_of`` (null for ``max``).

    ``Nd``, ``Nmo`` and ``Ny`` are calendar days, months and years (month ends
    clamp, as calendar arithmetic does); ``ytd`` starts on 1 January of the
    as-of year (UTC session zone).
    """
    p = F.lit(period) if isinstance(period, str) else period
    expr = F.lit(None).cast("timestamp")
    for name in PERIODS:
        m = re.fullmatch(r"(\d+)(d|mo|y)", name)
        if m:
            n, unit = int(m.group(1)), m.group(2)
            if unit == "d":
                bound = as_of - F.make_interval(days=F.lit(n))
            elif unit == "mo":
                bound = as_of - F.make_interval(months=F.lit(n))
            else:
                bound = as_of - F.make_interval(years=F.lit(n))
        elif name == "ytd":
            bound = F.date_trunc("YEAR", as_of)
        else:
            continue
        expr = F.when(p == F.lit(name), bound).otherwise(expr)
    return expr


def _symbols_filter(bars: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    if symbols is None:
        return bars
    return bars.where(F.col("symbol").isin(list(symbols)))


def _fail_if_empty(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise RuntimeError(f"{what} returned no bars")
    return df


def bars_by_period(clean: DataFrame, symbols: Sequence[str] | None = None, period: str = "2y",
                   as_of: datetime | None = None, validate: bool = True) -> DataFrame:
    """Clean bars with ``as_of - period <= ts <= as_of``, sorted by symbol and time.

    ``as_of`` defaults to the latest bar of the whole table, taken as a one-row
    aggregate joined onto the bars (never collected).
    """
    check_period(period)
    bars = _symbols_filter(clean, symbols)
    if as_of is None:
        latest = clean.agg(F.max("ts").alias("_as_of"))
        bars = bars.crossJoin(F.broadcast(latest))
    else:
        bars = bars.withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    lo = period_start(F.col("_as_of"), period)
    cond = F.col("ts") <= F.col("_as_of")
    if period != "max":
        cond = cond & (F.col("ts") >= lo)
    out = bars.where(cond).select(*BAR_COLS).orderBy("symbol", "ts")
    return _fail_if_empty(out, "bars_by_period") if validate else out


def bars_by_range(clean: DataFrame, start, end, symbols: Sequence[str] | None = None,
                  validate: bool = True) -> DataFrame:
    """Clean bars with ``start <= ts < end``, sorted; ``start`` must precede ``end``."""
    if start is None or end is None or not (start < end):
        raise ValueError(f"start must be earlier than end (got {start!r}, {end!r})")
    bars = _symbols_filter(clean, symbols)
    out = bars.where((F.col("ts") >= F.lit(start).cast("timestamp"))
                     & (F.col("ts") < F.lit(end).cast("timestamp")))
    out = out.select(*BAR_COLS).orderBy("symbol", "ts")
    return _fail_if_empty(out, "bars_by_range") if validate else out


def load_bars(price_bars: DataFrame, symbol: str, interval: str = "1d", period: str | None = None,
              start=None, end=None, as_of=None, auto_adjust: bool = True,
              validate: bool = True) -> DataFrame:
    """One load: a full range if ``start`` and ``end`` are both given, else a trailing period.

    The range wins when both are given. Bars are the latest complete deliveries,
    adjusted or raw, rolled up when ``interval`` is coarser than the stored size.
    Served through :func:`load_requests` as a one-row request table.
    """
    if start is not None and end is not None:
        if not start < end:
            raise ValueError(f"start must be earlier than end (got {start!r}, {end!r})")
    elif period is not None:
        check_period(period)
    else:
        raise ValueError("give either a period or both start and end")
    if interval not in REQUEST_INTERVALS:
        raise ValueError(f"unsupported interval {interval!r}; expected one of {REQUEST_INTERVALS}")
    spark = price_bars.sparkSession
    ranged = start is not None and end is not None
    req = spark.createDataFrame(
        [(0, symbol, interval, None if ranged else period, start if ranged else None,
          end if ranged else None, None if ranged else as_of, bool(auto_adjust), False,
          datetime(1970, 1, 1))],
        "request_id bigint, symbol string, interval string, period string, start_ts timestamp, "
        "end_ts timestamp, as_of timestamp, auto_adjust boolean, force_refresh boolean, "
        "requested_at timestamp")
    out = load_requests(req, price_bars).drop("request_id").orderBy("ts")
    return _fail_if_empty(out, "load_bars") if validate else out


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``sym`` (trimmed symbol), ``mode`` ('range' or 'period') and ``invalid_reason``.

    A full range wins over a period; a range must have ``start_ts < end_ts``; a
    request with neither is invalid, as are unknown periods or intervals.
    """
    has_range = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    mode = F.when(has_range, "range").when(F.col("period").isNotNull(), "period")
    reason = (
        F.when(~F.col("interval").isin(REQUEST_INTERVALS), F.lit("unknown interval"))
        .when(has_range & (F.col("start_ts") >= F.col("end_ts")),
              F.lit("start_ts is not before end_ts"))
        .when(has_range, F.lit(None).cast("string"))
        .when(F.col("period").isNull(), F.lit("neither a period nor a full range"))
        .when(~F.col("period").isin(PERIODS), F.lit("unknown period"))
    )
    return requests.withColumns({
        "sym": F.trim(F.col("symbol")),
        "mode": mode,
        "invalid_reason": reason,
    })


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be served, with the reason."""
    c = classify_requests(requests)
    return c.where(F.col("invalid_reason").isNotNull()).select(
        "request_id", "symbol", "interval", "period", "start_ts", "end_ts", "as_of",
        "invalid_reason")


def kept_deliveries(price_bars: DataFrame) -> DataFrame:
    """Latest complete delivery per bar with raw prices and ``AdjClose`` kept."""
    return dedup_keep_last(price_bars).select(
        "symbol", "ts", "interval", "Open", "High", "Low", "Close", "AdjClose", "Volume")


def symbol_spans(complete: DataFrame, since: datetime | None = None) -> DataFrame:
    """Per symbol (``sym``) the time of its first and latest bar and its stored bar size.

    Complete deliveries serve as well as clean bars: every one of them has its clean bar. With
    ``since``, ``_last_before`` is the latest bar that had been delivered before that time.
    """
    before = [] if since is None else [
        F.max(F.when(F.col("fetched_at") < since, F.col("ts"))).alias("_last_before")]
    return complete.groupBy(F.col("symbol").alias("sym")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.first("interval").alias("_stored"), *before)


def request_windows(requests: DataFrame, spans: DataFrame) -> DataFrame:
    """Valid requests with their resolved window ``[lo, hi]`` (``hi_open`` for ranges).

    A period request without ``as_of`` ends at its symbol's latest clean bar.
    ``spans`` has one row per symbol, as :func:`symbol_spans` gives it.
    """
    c = classify_requests(requests).where(F.col("invalid_reason").isNull())
    c = c.join(spans, "sym", "left")
    as_of = F.coalesce(F.col("as_of"), F.col("_last"))
    is_range = F.col("mode") == "range"
    lo = F.when(is_range, F.col("start_ts")).otherwise(period_start(as_of, F.col("period")))
    hi = F.when(is_range, F.col("end_ts")).otherwise(as_of)
    return c.withColumns({"lo": lo, "hi": hi, "hi_open": is_range, "_as_of": as_of})


def in_window() -> Column:
    """Whether ``ts`` lies in the request's window."""
    return ((F.col("lo").isNull() | (F.col("ts") >= F.col("lo")))
            & F.when(F.col("hi_open"), F.col("ts") < F.col("hi")).otherwise(F.col("ts") <= F.col("hi")))


def result_time(ts: Column) -> Column:
    """The time of the request's bar that a stored bar at ``ts`` goes into."""
    coarser = size_rank(F.col("interval")) > size_rank(F.col("_stored"))
    return F.when(coarser, bar_size_bucket(ts, F.col("interval"))).otherwise(ts)


WINDOW_COLS = ["request_id", "sym", "interval", "auto_adjust", "lo", "hi", "hi_open", "_stored"]


def window_months(windows: DataFrame) -> DataFrame:
    """A row for each month (``_month``) of a request's window in which its symbol can have bars."""
    first_m = F.date_trunc("MONTH", F.greatest(F.coalesce(F.col("lo"), F.col("_first")),
                                                F.col("_first")))
    last_m = F.date_trunc("MONTH", F.least(F.col("hi"), F.col("_last")))
    months = F.when(
        F.col("_first").isNotNull() & (first_m <= last_m),
        F.sequence(first_m, last_m, F.make_interval(months=F.lit(1))),
    )
    return windows.select(*WINDOW_COLS, F.explode(months).alias("_month"))


def load_months(months: DataFrame, kept: DataFrame) -> DataFrame:
    """The bars that requests get from the given months of their windows (``WINDOW_COLS, _month``).

    Where a row names a month of the result in ``_part``, only bars of that month come out.
    """
    bars = kept.drop("interval").withColumn("_month", F.date_trunc("MONTH", F.col("ts")))
    joined = months.join(bars.withColumnRenamed("symbol", "sym"), ["sym", "_month"], "inner")
    rows = adjust(joined.where(in_window()), F.col("auto_adjust"))
    rows = rows.withColumn("_bucket", result_time(F.col("ts")))
    if "_part" in months.columns:
        rows = rows.where(F.col("_part").isNull() | (F.date_trunc("MONTH", "_bucket") == F.col("_part")))
    out = rows.groupBy("request_id", "sym", "_bucket").agg(*ohlcv_aggs()[:5])
    return out.select("request_id", F.col("sym").alias("symbol"), F.col("_bucket").alias("ts"),
                      "Open", "High", "Low", "Close", "Volume")


def load_requests(requests: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Bars of every valid request: ``request_id, symbol, ts, Open, High, Low, Close, Volume``.

    Prices are adjusted or raw per request, and rolled up when the request asks
    for a coarser size than the symbol is stored at.
    """
    windows = request_windows(requests, symbol_spans(complete_rows(price_bars)))
    return load_months(window_months(windows), kept_deliveries(price_bars))


def changed_months(windows: DataFrame, complete: DataFrame, since: datetime) -> DataFrame:
    """The months of earlier results that deliveries since ``since`` may have changed.

    One row for each month that has to be read again (``_month``) for a month of the result
    (``_part``). A result changes where a delivered bar lies in its window, and where a trailing
    period has left bars behind because its symbol has a later latest bar now.
    """
    def month(ts):
        return F.date_trunc("MONTH", result_time(ts))
    delivered = complete.where(F.col("fetched_at") >= since).select(F.col("symbol").alias("sym"), "ts").distinct()
    inside = windows.join(delivered, "sym").where(in_window()).withColumn("_part", month(F.col("ts")))
    start = F.greatest(period_start(F.col("_last_before"), F.col("period")), F.col("_first"))
    moved = (F.col("mode") == "period") & F.col("as_of").isNull() & (start < F.col("lo"))
    left = windows.where(moved).withColumn(
        "_part", F.explode(F.sequence(month(start), month(F.col("lo")), F.make_interval(months=F.lit(1)))))
    # the last week of a month takes bars from the next one
    one = F.make_interval(months=F.lit(1))
    read = F.when(F.col("interval") == "1wk", F.array("_part", F.col("_part") + one)).otherwise(F.array("_part"))
    cols = [*WINDOW_COLS, "_part"]
    return (inside.select(*cols).unionByName(left.select(*cols)).dropDuplicates(["request_id", "_part"])
            .withColumn("_month", F.explode(read)))


def empty_requests(requests: DataFrame, loaded: DataFrame) -> DataFrame:
    """Valid requests that return no bars (unknown symbol, window outside the data)."""
    valid = classify_requests(requests).where(F.col("invalid_reason").isNull())
    return valid.join(loaded.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", "symbol", "sym", "interval", "mode")


def cache_keys(requests: DataFrame) -> DataFrame:
    """Valid requests with a ``cache_key`` equal exactly when their parameters are equal.

    The parameters are the trimmed symbol, interval, auto_adjust and the mode:
    start and end for a range, period and as_of (null stays null) for a period.
    The key is the SHA-256 of their canonical JSON (times as epoch microseconds).
    """
    c = classify_requests(requests).where(F.col("invalid_reason").isNull())
    is_range = F.col("mode") == "range"
    params = F.struct(
        F.when(~is_range, F.unix_micros("as_of")).alias("as_of"),
        F.col("auto_adjust").alias("auto_adjust"),
        F.when(is_range, F.unix_micros("end_ts")).alias("end_ts"),
        F.col("interval").alias("interval"),
        F.col("mode").alias("mode"),
        F.when(~is_range, F.col("period")).alias("period"),
        F.when(is_range, F.unix_micros("start_ts")).alias("start_ts"),
        F.col("sym").alias("symbol"),
    )
    text = F.to_json(params, {"ignoreNullFields": "false"})
    return c.withColumn("cache_key", F.sha2(text, 256))
