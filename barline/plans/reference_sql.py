"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``price_bars``, ``signals``, ``outcome_labels``,
``trades``). They are written independently of the Spark code, as plain SQL
with window functions, and the tests compare every job with its statement.
The exponential averages use ``list_reduce`` over the running list of values,
which is quadratic but states the recursion literally.
"""

from __future__ import annotations


def _ema(values: str, span: int) -> str:
    a = 2.0 / (span + 1.0)
    return f"list_reduce({values}, lambda acc, x: acc * {1.0 - a!r}::DOUBLE + x * {a!r}::DOUBLE)"


# NaN is a missing value, tested through its text form (DuckDB's isnan inside CASE
# was seen to miss NaN values read from Parquet). A delivered row is complete when
# prices and volume are present and Close is not zero.
_RAW = """
raw AS (
  SELECT symbol, ts, "interval",
    CASE WHEN "Open"::VARCHAR IN ('nan', '-nan') THEN NULL ELSE "Open" END AS "Open",
    CASE WHEN High::VARCHAR IN ('nan', '-nan') THEN NULL ELSE High END AS High,
    CASE WHEN Low::VARCHAR IN ('nan', '-nan') THEN NULL ELSE Low END AS Low,
    CASE WHEN "Close"::VARCHAR IN ('nan', '-nan') THEN NULL ELSE "Close" END AS "Close",
    CASE WHEN AdjClose::VARCHAR IN ('nan', '-nan') THEN NULL ELSE AdjClose END AS AdjClose,
    Volume,
    CASE WHEN Dividends::VARCHAR IN ('nan', '-nan') THEN NULL ELSE Dividends END AS Dividends,
    CASE WHEN StockSplits::VARCHAR IN ('nan', '-nan') THEN NULL ELSE StockSplits END AS StockSplits,
    batch_id, fetched_at
  FROM price_bars),
complete AS (
  SELECT * FROM raw
  WHERE "Open" IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL AND "Close" IS NOT NULL
    AND AdjClose IS NOT NULL AND Volume IS NOT NULL AND "Close" <> 0),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY batch_id DESC) AS rn
    FROM complete) WHERE rn = 1),
clean AS (
  SELECT symbol, ts, "interval",
    "Open" * (AdjClose / "Close") AS "Open", High * (AdjClose / "Close") AS High,
    Low * (AdjClose / "Close") AS Low, AdjClose AS "Close", Volume, batch_id
  FROM kept)"""

_FULL = "CASE WHEN count({x}) OVER ({w}) = {n} THEN {agg}({x}) OVER ({w}) END"


def _win(n: int) -> str:
    return f"PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"


_S = "PARTITION BY symbol ORDER BY ts"

_IND = f"""
r1 AS (
  SELECT symbol, ts, "Close",
    "Close" / NULLIF(lag("Close") OVER ({_S}), 0) - 1 AS Return_1d,
    "Close" - lag("Close") OVER ({_S}) AS d
  FROM clean),
r2 AS (
  SELECT *,
    CASE WHEN d > 0 THEN d WHEN d <= 0 THEN 0.0 END AS gain,
    CASE WHEN d < 0 THEN -d WHEN d >= 0 THEN 0.0 END AS loss,
    {_FULL.format(x="Return_1d", w=_win(5), n=5, agg="avg")} AS Return_5d_mean,
    {_FULL.format(x="Return_1d", w=_win(20), n=20, agg="avg")} AS Return_20d_mean,
    {_FULL.format(x='"Close"', w=_win(20), n=20, agg="avg")} AS MA20,
    {_FULL.format(x='"Close"', w=_win(50), n=50, agg="avg")} AS MA50,
    {_FULL.format(x="Return_1d", w=_win(10), n=10, agg="stddev_samp")} AS Volatility_10d
  FROM r1),
r3 AS (
  SELECT *,
    {_FULL.format(x="gain", w=_win(14), n=14, agg="avg")} AS g14,
    {_FULL.format(x="loss", w=_win(14), n=14, agg="avg")} AS l14,
    {_ema('list("Close") OVER (' + _S + ' ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 12)}
      - {_ema('list("Close") OVER (' + _S + ' ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 26)}
      AS MACD
  FROM r2),
ind AS (
  SELECT symbol, ts, "Close", Return_1d, Return_5d_mean, Return_20d_mean, MA20, MA50,
    ("Close" - MA20) / NULLIF(MA20, 0) AS Dist_MA20,
    ("Close" - MA50) / NULLIF(MA50, 0) AS Dist_MA50,
    Volatility_10d,
    CASE WHEN l14 <> 0 THEN 100 - 100 / (1 + g14 / l14) END AS RSI,
    MACD,
    {_ema('list(MACD) OVER (' + _S + ' ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 9)}
      AS MACD_Signal
  FROM r3),
indicators AS (SELECT *, MACD - MACD_Signal AS MACD_Hist FROM ind)"""

_DATASET = f"""
labelled_bars AS (
  SELECT *, lead("Close") OVER ({_S}) AS Tomorrow_Close,
    CASE WHEN lead("Close") OVER ({_S}) > "Close" THEN 1 ELSE 0 END AS Target_Up_1d
  FROM indicators),
complete_rows AS (
  SELECT * FROM labelled_bars
  WHERE Return_1d IS NOT NULL AND Return_5d_mean IS NOT NULL AND Return_20d_mean IS NOT NULL
    AND MA20 IS NOT NULL AND MA50 IS NOT NULL AND Dist_MA20 IS NOT NULL
    AND Dist_MA50 IS NOT NULL AND Volatility_10d IS NOT NULL AND RSI IS NOT NULL
    AND MACD IS NOT NULL AND MACD_Signal IS NOT NULL AND MACD_Hist IS NOT NULL
    AND Tomorrow_Close IS NOT NULL),
dataset AS (
  SELECT * EXCLUDE (rn, n),
    CASE WHEN rn <= floor(n * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER ({_S}) AS rn, count(*) OVER (PARTITION BY symbol) AS n
        FROM complete_rows)),
timeline AS (
  SELECT symbol, ts, "Close", Return_1d AS r, Target_Up_1d FROM dataset WHERE split = 'test')"""

_SIGNALS = """
sig AS (
  SELECT run_id, model, symbol, ts,
    CASE WHEN signal::VARCHAR IN ('nan', '-nan') THEN NULL ELSE signal END AS signal,
    submitted_at
  FROM signals),
runs AS (SELECT symbol, model, run_id, max(submitted_at) AS submitted_at FROM sig GROUP BY ALL),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, model ORDER BY submitted_at DESC,
                                 run_id DESC) AS rn,
      count(*) OVER (PARTITION BY symbol, model) AS n_runs
    FROM runs) WHERE rn = 1),
eff AS (
  SELECT DISTINCT ON (s.run_id, s.ts) s.symbol, s.model, s.ts, s.run_id, s.signal, s.submitted_at
  FROM sig s JOIN winners w ON s.run_id = w.run_id),
pairs AS (SELECT DISTINCT symbol, model FROM eff),
aligned AS (
  SELECT t.symbol, p.model, t.ts, t."Close", t.r, t.Target_Up_1d,
    coalesce(e.signal, 0.0) AS signal, e.run_id IS NOT NULL AS present
  FROM timeline t JOIN pairs p ON p.symbol = t.symbol
  LEFT JOIN eff e ON e.symbol = t.symbol AND e.model = p.model AND e.ts = t.ts),
lab AS (SELECT DISTINCT symbol, ts, model, y_true FROM outcome_labels),
own_pairs AS (SELECT DISTINCT symbol, model FROM lab WHERE model IS NOT NULL),
labelled AS (
  SELECT a.*,
    CASE WHEN op.model IS NOT NULL THEN o.y_true ELSE sh.y_true END AS y_true
  FROM aligned a
  LEFT JOIN own_pairs op ON op.symbol = a.symbol AND op.model = a.model
  LEFT JOIN lab o ON o.symbol = a.symbol AND o.model = a.model AND o.ts = a.ts
  LEFT JOIN lab sh ON sh.symbol = a.symbol AND sh.model IS NULL AND sh.ts = a.ts),
per_pair AS (
  SELECT symbol, model,
    count(*) AS n_rows, count(y_true) AS n_labelled,
    count(*) FILTER (y_true = 0 AND signal <= 0) AS tn,
    count(*) FILTER (y_true = 0 AND signal > 0) AS fp,
    count(*) FILTER (y_true = 1 AND signal <= 0) AS fn,
    count(*) FILTER (y_true = 1 AND signal > 0) AS tp,
    product(1 + r * signal) AS final_equity_strategy,
    product(1 + r) AS final_equity_buy_hold
  FROM labelled GROUP BY symbol, model),
counts AS (
  SELECT p.symbol, p.model, coalesce(n_rows, 0) AS n_rows,
    coalesce(n_labelled, 0) AS n_labelled, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp,
    coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp,
    coalesce(final_equity_strategy, 1.0) AS final_equity_strategy,
    coalesce(final_equity_buy_hold, 1.0) AS final_equity_buy_hold
  FROM pairs p LEFT JOIN per_pair USING (symbol, model))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


CLEAN_BARS = _with(_RAW) + """
SELECT symbol, ts, "interval", "Open", High, Low, "Close", Volume, batch_id FROM clean"""

DEDUP_KEEP_LAST = _with(_RAW) + """
SELECT symbol, ts, "interval", "Open", High, Low, "Close", AdjClose, Volume, Dividends,
  StockSplits, batch_id, fetched_at FROM kept"""

ADJUST_PRICES = _with(_RAW) + """
SELECT DISTINCT ON (batch_id, ts) batch_id, symbol, ts,
  "Open" * (AdjClose / "Close") AS "Open", High * (AdjClose / "Close") AS High,
  Low * (AdjClose / "Close") AS Low, AdjClose AS "Close", Volume
FROM complete"""

BAR_VALIDATION_REPORT = _with(_RAW) + """,
flags AS (
  SELECT r.*, ("Open" IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL
    AND "Close" IS NOT NULL AND AdjClose IS NOT NULL AND Volume IS NOT NULL
    AND "Close" <> 0) AS ok
  FROM raw r),
exact AS (SELECT symbol, ts, ok, count(*) AS copies FROM flags GROUP BY symbol, ts, ok, batch_id,
  "interval", "Open", High, Low, "Close", AdjClose, Volume, Dividends, StockSplits, fetched_at),
per_bar AS (
  SELECT symbol, ts, sum(copies) AS n, sum(copies) FILTER (NOT ok) AS bad,
    sum(copies - 1) FILTER (ok) AS rep, count(*) FILTER (ok) AS versions
  FROM exact GROUP BY symbol, ts)
SELECT symbol, sum(n)::BIGINT AS rows_read, coalesce(sum(bad), 0)::BIGINT AS incomplete_rows,
  coalesce(sum(rep), 0)::BIGINT AS repeated_rows,
  coalesce(sum(greatest(versions - 1, 0)), 0)::BIGINT AS superseded_rows,
  count(*) FILTER (versions > 0)::BIGINT AS bars_kept,
  min(ts) FILTER (versions > 0) AS first_ts, max(ts) FILTER (versions > 0) AS last_ts
FROM per_bar GROUP BY symbol"""

REVISION_AUDIT = _with(_RAW) + """,
versions AS (SELECT DISTINCT symbol, ts, batch_id, "Open", High, Low, "Close", AdjClose, Volume,
  Dividends, StockSplits FROM complete)
SELECT symbol, ts,
  count(DISTINCT ("Open", High, Low, "Close", AdjClose, Volume, Dividends, StockSplits))::BIGINT
    AS n_versions,
  min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
  arg_min("Close", batch_id) AS first_close, arg_max("Close", batch_id) AS last_close,
  arg_max(Volume, batch_id) AS last_volume
FROM versions GROUP BY symbol, ts
HAVING count(DISTINCT ("Open", High, Low, "Close", AdjClose, Volume, Dividends, StockSplits)) > 1"""

RESAMPLE_BARS = _with(_RAW) + """,
bucketed AS (
  SELECT *, CASE WHEN "interval" IN ('1wk', '1mo') THEN ts
                 ELSE date_trunc('week', ts) END AS bucket
  FROM clean)
SELECT symbol, bucket AS ts, arg_min("Open", ts) AS "Open", max(High) AS High, min(Low) AS Low,
  arg_max("Close", ts) AS "Close", sum(Volume)::BIGINT AS Volume, count(*)::BIGINT AS n_bars
FROM bucketed GROUP BY symbol, bucket"""

TICK_BARS = """
WITH prints AS (
  SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, price, size FROM trades
  WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan'))
SELECT symbol, time_bucket(INTERVAL 1 DAY, ts) AS ts,
  arg_min(price, (ts, trade_id)) AS "Open", max(price) AS High, min(price) AS Low,
  arg_max(price, (ts, trade_id)) AS "Close", coalesce(sum(size), 0)::BIGINT AS Volume,
  count(*)::BIGINT AS n_trades
FROM prints GROUP BY symbol, time_bucket(INTERVAL 1 DAY, ts)"""

SIMPLE_RETURN = _with(_RAW, _IND) + """
SELECT symbol, ts, "Close", Return_1d FROM r1"""

ROLLING_RETURN_MEAN = _with(_RAW, _IND) + """
SELECT symbol, ts, Return_5d_mean FROM r2"""

MOVING_AVERAGE = _with(_RAW, _IND) + """
SELECT symbol, ts, "Close", MA20 FROM r2"""

DISTANCE_FROM_MA = _with(_RAW, _IND) + """
SELECT symbol, ts, MA20, ("Close" - MA20) / NULLIF(MA20, 0) AS Dist_MA20 FROM r2"""

VOLATILITY = _with(_RAW, _IND) + """
SELECT symbol, ts, Return_1d, Volatility_10d FROM r2"""

RSI = _with(_RAW, _IND) + """
SELECT symbol, ts, "Close", CASE WHEN l14 <> 0 THEN 100 - 100 / (1 + g14 / l14) END AS RSI
FROM r3"""

EMA = _with(_RAW) + f"""
SELECT symbol, ts, "Close",
  {_ema('list("Close") OVER (' + _S + ' ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 12)}
    AS EMA_12
FROM clean"""

MACD = _with(_RAW, _IND) + """
SELECT symbol, ts, "Close", MACD, MACD_Signal, MACD_Hist FROM indicators"""

INDICATOR_TABLE = _with(_RAW, _IND) + """
SELECT * FROM indicators"""

DIRECTION_LABEL = _with(_RAW) + f"""
SELECT symbol, ts, "Close", lead("Close") OVER ({_S}) AS Tomorrow_Close,
  CASE WHEN lead("Close") OVER ({_S}) > "Close" THEN 1 ELSE 0 END AS Target_Up_1d
FROM clean"""

CHRONO_SPLIT = _with(_RAW) + f"""
SELECT symbol, ts, rn AS row_number,
  CASE WHEN rn <= floor(n * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM (SELECT symbol, ts, row_number() OVER ({_S}) AS rn,
        count(*) OVER (PARTITION BY symbol) AS n FROM clean)"""

SELECT_INDICATORS = _with(_RAW, _IND) + """
SELECT symbol, ts, MA20, RSI FROM indicators WHERE MA20 IS NOT NULL AND RSI IS NOT NULL"""

PREPARE_DATASET = _with(_RAW, _IND, _DATASET) + """
SELECT symbol, ts, "Close", Return_1d, Return_5d_mean, Return_20d_mean, MA20, MA50, Dist_MA20,
  Dist_MA50, Volatility_10d, RSI, MACD, MACD_Signal, MACD_Hist, Tomorrow_Close, Target_Up_1d,
  split
FROM dataset"""

ALWAYS_UP_BASELINE = _with(_RAW, _IND, _DATASET) + """
SELECT symbol, 'AlwaysUp' AS model, count(*)::BIGINT AS n_test,
  avg(Target_Up_1d::DOUBLE) AS accuracy, avg(Target_Up_1d::DOUBLE) AS "precision",
  CASE WHEN sum(Target_Up_1d) > 0 THEN 1.0 ELSE 0.0 END AS recall,
  CASE WHEN sum(Target_Up_1d) > 0
       THEN 2 * avg(Target_Up_1d::DOUBLE) / (1 + avg(Target_Up_1d::DOUBLE)) ELSE 0.0 END AS f1,
  product(1 + r) AS final_equity_strategy, product(1 + r) AS final_equity_buy_hold
FROM timeline GROUP BY symbol"""

MA_TREND_VS_BUY_HOLD = _with(_RAW, _IND) + """
SELECT symbol, count(*)::BIGINT AS n_rows,
  product(1 + Return_1d * CASE WHEN "Close" > MA20 THEN 1.0 ELSE 0.0 END)
    AS final_equity_strategy,
  product(1 + Return_1d) AS final_equity_buy_hold
FROM r2 WHERE MA20 IS NOT NULL GROUP BY symbol"""

EFFECTIVE_SIGNALS = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT symbol, model, ts, run_id, signal, submitted_at FROM eff"""

ALIGN_SIGNALS = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT symbol, model, ts, signal, present FROM aligned"""

ALIGN_LABELS = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT symbol, model, ts, y_true FROM labelled"""

ATTACH_RETURNS = _with(_RAW, _IND, _SIGNALS) + """
SELECT s.run_id, s.model, s.symbol, s.ts, s.signal, b."Close", b.Return_1d
FROM (SELECT DISTINCT ON (run_id, ts) * FROM sig) s
JOIN r1 b ON b.symbol = s.symbol AND b.ts = s.ts"""

TIMELINE_MISMATCH = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT e.symbol, e.model, e.ts, 'signal_only' AS side FROM (SELECT DISTINCT symbol, model, ts
  FROM eff) e
WHERE NOT EXISTS (SELECT 1 FROM timeline t WHERE t.symbol = e.symbol AND t.ts = e.ts)
UNION ALL
SELECT symbol, model, ts, 'timeline_only' FROM aligned WHERE NOT present"""

SIGNAL_COVERAGE = _with(_RAW, _IND, _DATASET, _SIGNALS) + """,
both_sides AS (
  SELECT coalesce(a.symbol, e.symbol) AS symbol, coalesce(a.model, e.model) AS model,
    a.ts IS NOT NULL AS on_t, e.ts IS NOT NULL AS on_s, e.signal
  FROM (SELECT symbol, model, ts FROM aligned) a
  FULL JOIN eff e ON e.symbol = a.symbol AND e.model = a.model AND e.ts = a.ts)
SELECT w.symbol, w.model, w.run_id, w.n_runs::BIGINT AS n_runs,
  coalesce(count(*) FILTER (on_t), 0)::BIGINT AS timeline_rows,
  coalesce(count(*) FILTER (on_s), 0)::BIGINT AS signal_rows,
  coalesce(count(*) FILTER (on_t AND on_s), 0)::BIGINT AS matched,
  coalesce(count(*) FILTER (on_s AND NOT on_t), 0)::BIGINT AS signal_only,
  coalesce(count(*) FILTER (on_t AND NOT on_s), 0)::BIGINT AS timeline_only,
  coalesce(count(*) FILTER (on_t AND on_s AND signal IS NULL), 0)::BIGINT AS null_signals
FROM winners w LEFT JOIN both_sides b ON b.symbol = w.symbol AND b.model = w.model
GROUP BY w.symbol, w.model, w.run_id, w.n_runs"""

_METRICS = """
  CASE WHEN n_labelled > 0 THEN (tn + tp)::DOUBLE / n_labelled END AS accuracy,
  CASE WHEN n_labelled > 0 THEN CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END
    END AS "precision",
  CASE WHEN n_labelled > 0 THEN CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END
    END AS recall,
  CASE WHEN n_labelled > 0 THEN CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0
    ELSE 2.0 * tp / (2 * tp + fp + fn) END END AS f1"""

EVALUATE_SIGNALS = _with(_RAW, _IND, _DATASET, _SIGNALS) + f"""
SELECT symbol, model, n_rows::BIGINT AS n_rows, n_labelled::BIGINT AS n_labelled, {_METRICS},
  final_equity_strategy, final_equity_buy_hold
FROM counts"""

CONFUSION_MATRIX = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT symbol, model, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp
FROM counts"""

PRECISION_RECALL_F1 = _with(_RAW, _IND, _DATASET, _SIGNALS) + f"""
SELECT symbol, model, "precision", recall, f1 FROM (SELECT *, {_METRICS} FROM counts)"""

EQUITY_CURVE = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT symbol, model, ts, signal, r * signal AS strategy_return,
  product(1 + r * signal) OVER (PARTITION BY symbol, model ORDER BY ts) AS equity,
  product(1 + r) OVER (PARTITION BY symbol, model ORDER BY ts) AS buy_hold
FROM aligned"""

PORTFOLIO_BACKTEST = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT model, day, n_symbols, portfolio_return, hold_return,
  product(1 + portfolio_return) OVER (PARTITION BY model ORDER BY day) AS equity,
  product(1 + hold_return) OVER (PARTITION BY model ORDER BY day) AS buy_hold
FROM (
  SELECT model, day, count(*) AS n_symbols, avg(traded) AS portfolio_return, avg(held) AS hold_return
  FROM (SELECT model, symbol, ts::DATE AS day, product(1 + r * signal) - 1 AS traded,
          product(1 + r) - 1 AS held FROM aligned GROUP BY ALL)
  GROUP BY ALL)"""

TRADE_MARKERS = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT symbol, model, ts, marker, "Close" FROM (
  SELECT *, CASE
    WHEN pos = 1 AND coalesce(lag(pos) OVER (PARTITION BY symbol, model ORDER BY ts), 0) = 0
      THEN 'buy'
    WHEN pos = 0 AND coalesce(lag(pos) OVER (PARTITION BY symbol, model ORDER BY ts), 0) = 1
      THEN 'sell' END AS marker
  FROM (SELECT *, CASE WHEN signal > 0 THEN 1 ELSE 0 END AS pos FROM aligned))
WHERE marker IS NOT NULL"""

SIGNED_DIRECTION = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT symbol, model, ts,
  CASE WHEN y_true = 1 THEN 1 WHEN y_true = 0 THEN -1 END::INTEGER AS actual,
  CASE WHEN signal > 0 THEN 1 ELSE -1 END::INTEGER AS predicted
FROM labelled"""

LOOKAHEAD_VS_CAUSAL_EQUITY = _with(_RAW, _IND, _DATASET, _SIGNALS) + """
SELECT p.symbol, p.model, coalesce(equity_lag0, 1.0) AS equity_lag0,
  coalesce(equity_lag1, 1.0) AS equity_lag1, coalesce(buy_hold, 1.0) AS buy_hold
FROM pairs p LEFT JOIN (
  SELECT symbol, model, product(1 + r * signal) AS equity_lag0,
    product(1 + r * lag1) AS equity_lag1, product(1 + r) AS buy_hold
  FROM (SELECT *, coalesce(lag(signal) OVER (PARTITION BY symbol, model ORDER BY ts), 0.0)
          AS lag1 FROM aligned)
  GROUP BY symbol, model) USING (symbol, model)"""

BEST_MODEL_PER_SYMBOL = _with(_RAW, _IND, _DATASET, _SIGNALS) + f""",
scores AS (SELECT *, {_METRICS} FROM counts)
SELECT symbol, model, final_equity_strategy, accuracy, final_equity_buy_hold,
  coalesce(final_equity_strategy > final_equity_buy_hold, false) AS beats_buy_hold,
  n_models::BIGINT AS n_models
FROM (SELECT *, row_number() OVER (PARTITION BY symbol
        ORDER BY final_equity_strategy DESC NULLS LAST, model) AS rk,
        count(*) OVER (PARTITION BY symbol) AS n_models FROM scores)
WHERE rk = 1"""

CLASSIFICATION_REPORT = _with(_RAW, _IND, _DATASET, _SIGNALS) + """,
c AS (SELECT *, tn + fp + fn + tp AS n FROM counts WHERE tn + fp + fn + tp > 0),
cls AS (
  SELECT symbol, model, '0' AS row_label,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS rc,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f,
    tn + fp AS support, n
  FROM c WHERE tn + fp > 0 OR tn + fn > 0
  UNION ALL
  SELECT symbol, model, '1',
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END,
    fn + tp, n
  FROM c WHERE fn + tp > 0 OR fp + tp > 0)
SELECT symbol, model, row_label, p AS "precision", rc AS recall, f AS f1,
  support::BIGINT AS support FROM cls
UNION ALL
SELECT symbol, model, 'accuracy', (tn + tp)::DOUBLE / n, (tn + tp)::DOUBLE / n,
  (tn + tp)::DOUBLE / n, n::BIGINT FROM c
UNION ALL
SELECT symbol, model, 'macro avg', avg(p), avg(rc), avg(f), max(n)::BIGINT
FROM cls GROUP BY symbol, model
UNION ALL
SELECT symbol, model, 'weighted avg', sum(p * support) / max(n), sum(rc * support) / max(n),
  sum(f * support) / max(n), max(n)::BIGINT
FROM cls GROUP BY symbol, model"""

TICK_INDICATOR_TABLE = "WITH " + """
prints AS (
  SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, price FROM trades
  WHERE price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan')),
clean AS (
  SELECT symbol, time_bucket(INTERVAL 1 HOUR, ts) AS ts, arg_max(price, (ts, trade_id)) AS "Close"
  FROM prints GROUP BY symbol, time_bucket(INTERVAL 1 HOUR, ts))""" + "," + _IND + """
SELECT * FROM indicators"""

_PERIOD_START = """CASE period
      WHEN '5d' THEN as_of - INTERVAL 5 DAY WHEN '1mo' THEN as_of - INTERVAL 1 MONTH
      WHEN '3mo' THEN as_of - INTERVAL 3 MONTH WHEN '6mo' THEN as_of - INTERVAL 6 MONTH
      WHEN '1y' THEN as_of - INTERVAL 1 YEAR WHEN '2y' THEN as_of - INTERVAL 2 YEAR
      WHEN '5y' THEN as_of - INTERVAL 5 YEAR WHEN '10y' THEN as_of - INTERVAL 10 YEAR
      WHEN 'ytd' THEN date_trunc('year', as_of) END"""

_SIZE_RANK = """CASE {c} WHEN '30m' THEN 2 WHEN '1h' THEN 3 WHEN '1d' THEN 4 WHEN '1wk' THEN 5
      WHEN '1mo' THEN 6 END"""

LOAD_BARS_FOR_REQUESTS = _with(_RAW) + f""",
spans AS (SELECT symbol, max(ts) AS last_ts, any_value("interval") AS stored FROM kept
          GROUP BY symbol),
req AS (
  SELECT r.request_id, trim(r.symbol) AS sym, r."interval" AS want, r.auto_adjust,
    r.start_ts IS NOT NULL AND r.end_ts IS NOT NULL AS ranged, r.start_ts, r.end_ts, r.period,
    coalesce(r.as_of, s.last_ts) AS as_of, s.stored
  FROM load_requests r LEFT JOIN spans s ON s.symbol = trim(r.symbol)
  WHERE r."interval" IN ('30m', '1h', '1d', '1wk', '1mo')
    AND ((r.start_ts IS NOT NULL AND r.end_ts IS NOT NULL AND r.start_ts < r.end_ts)
      OR ((r.start_ts IS NULL OR r.end_ts IS NULL)
          AND r.period IN ('5d', '1mo', '3mo', '6mo', '1y', '2y', '5y', '10y', 'ytd', 'max')))),
win AS (
  SELECT *, CASE WHEN ranged THEN start_ts ELSE {_PERIOD_START} END AS lo,
    CASE WHEN ranged THEN end_ts ELSE as_of END AS hi
  FROM req),
picked AS (
  SELECT w.request_id, w.sym AS symbol, k.ts, w.want, w.stored,
    CASE WHEN w.auto_adjust THEN k."Open" * (k.AdjClose / k."Close") ELSE k."Open" END AS "Open",
    CASE WHEN w.auto_adjust THEN k.High * (k.AdjClose / k."Close") ELSE k.High END AS High,
    CASE WHEN w.auto_adjust THEN k.Low * (k.AdjClose / k."Close") ELSE k.Low END AS Low,
    CASE WHEN w.auto_adjust THEN k.AdjClose ELSE k."Close" END AS "Close", k.Volume
  FROM win w JOIN kept k ON k.symbol = w.sym
  WHERE (w.lo IS NULL OR k.ts >= w.lo)
    AND CASE WHEN w.ranged THEN k.ts < w.hi ELSE k.ts <= w.hi END),
bucketed AS (
  SELECT *, CASE WHEN {_SIZE_RANK.format(c="want")} > {_SIZE_RANK.format(c="stored")}
    THEN CASE want WHEN '1d' THEN date_trunc('day', ts) WHEN '1wk' THEN date_trunc('week', ts)
      WHEN '1mo' THEN date_trunc('month', ts) WHEN '1h' THEN time_bucket(INTERVAL 1 HOUR, ts)
      WHEN '30m' THEN time_bucket(INTERVAL 30 MINUTE, ts) END
    ELSE ts END AS bucket
  FROM picked)
SELECT request_id, symbol, bucket AS ts, arg_min("Open", ts) AS "Open", max(High) AS High,
  min(Low) AS Low, arg_max("Close", ts) AS "Close", sum(Volume)::BIGINT AS Volume
FROM bucketed GROUP BY request_id, symbol, bucket"""
