"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a complete query over the tables registered as views under
their own names (``daily_history``, ``daily_quotes``, ...).  They are
independent restatements used to test the Spark plans: plain window SQL for
the frames, and a recursive CTE for the exponential smoothing.

Shared fragments (bars cleaning, the indicator recursion) are spelled out
once and composed into the full statements below.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Scalar rules
# ---------------------------------------------------------------------------


def _isnan(x: str) -> str:
    """NaN test through the value's text: DuckDB folds ``isnan`` on Parquet columns from
    row-group statistics, which leave NaN out."""
    return f"(lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan'))"


def _price(x: str) -> str:
    """Nearest hundredth of the exact binary value (printf rounds the exact value)."""
    return f"(CASE WHEN {x} IS NULL OR {_isnan(x)} THEN NULL ELSE CAST(printf('%.2f', {x}) AS DOUBLE) + 0.0 END)"


def _ind(x: str) -> str:
    """Scale by 100, round half to even, unscale."""
    return f"(CASE WHEN {x} IS NULL OR {_isnan(x)} THEN NULL ELSE round_even(({x}) * 100.0, 0) / 100.0 + 0.0 END)"


def _nn(x: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN {_isnan(x)} THEN NULL ELSE {x} END)"


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT {_isnan(x)})"


_VOLUME = f"coalesce(TRY_CAST(trunc(CASE WHEN {_isnan('volume')} THEN NULL ELSE volume END) AS BIGINT), 0)"

_ADJ_FALLBACK = (
    f"(CASE WHEN {_present('adj_close')} AND adj_close > 0 THEN adj_close "
    f"WHEN close IS NULL OR {_isnan('close')} THEN NULL ELSE close END)"
)

_ALL_PRICES = " AND ".join(_present(c) for c in ("open", "high", "low", "close"))

_WINDOW_START = "DATE '2024-07-17'"
_WINDOW_END = "DATE '2026-07-17'"

# Python's white-space characters, as an RE2 class body (see the watchlist parser).
_WS = r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

TREND_SQL = (
    "CASE WHEN close > ma25 AND ma25 > ma75 THEN 'Bullish (上昇基調)' "
    "WHEN close < ma25 AND ma25 < ma75 THEN 'Bearish (下降基調)' ELSE 'Range (保ち合い)' END"
)

# ---------------------------------------------------------------------------
# Daily quotes
# ---------------------------------------------------------------------------

ROUND_PRICES = "SELECT seq, " + ", ".join(
    f"{_price(c)} AS {c}" for c in ("open", "high", "low", "close", "adj_close")
) + " FROM daily_quotes"

ROUND_INDICATORS = "SELECT seq, " + ", ".join(
    f"{_ind(c)} AS {c}" for c in ("open", "high", "low", "close", "adj_close")
) + " FROM daily_quotes"

TRADE_DATE = "SELECT seq, CAST(ts AS DATE) AS date FROM daily_quotes"

ADJ_CLOSE_FALLBACK = f"SELECT seq, {_ADJ_FALLBACK} AS adj_close FROM daily_quotes"

VOLUME_DEFAULT = f"SELECT seq, {_VOLUME} AS volume FROM daily_quotes"

DAILY_QUOTE_WINDOW = (
    f"SELECT * FROM daily_quotes WHERE CAST(ts AS DATE) BETWEEN {_WINDOW_START} AND {_WINDOW_END}"
)

DAILY_QUOTE_FILTER = f"SELECT * FROM daily_quotes WHERE {_ALL_PRICES} AND close > 0 AND open > 0"

DAILY_QUOTE_REJECTS = f"""
SELECT seq, ticker, reason FROM (
  SELECT seq, ticker,
    CASE WHEN NOT ({_ALL_PRICES}) THEN 'missing_price'
         WHEN close <= 0 THEN 'close_not_positive'
         WHEN open <= 0 THEN 'open_not_positive' END AS reason
  FROM daily_quotes) WHERE reason IS NOT NULL
"""

_NORMALIZED = f"""
SELECT seq, ticker, CAST(ts AS DATE) AS date,
  {_price('open')} AS open, {_price('high')} AS high, {_price('low')} AS low, {_price('close')} AS close,
  {_VOLUME} AS volume, {_price(_ADJ_FALLBACK)} AS adj_close
FROM daily_quotes WHERE {_ALL_PRICES} AND close > 0 AND open > 0
"""

DAILY_NORMALIZE = _NORMALIZED

DAILY_DEDUP_FIRST = f"""
SELECT ticker, date, seq, open, high, low, close, volume, adj_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq) AS rn FROM ({_NORMALIZED}))
WHERE rn = 1
"""

_FETCHED = f"SELECT * FROM ({DAILY_DEDUP_FIRST}) WHERE date BETWEEN {_WINDOW_START} AND {_WINDOW_END}"

WATCHLIST_SCAN = f"""
SELECT line_no, ticker FROM (
  SELECT line_no, t, regexp_extract(t, '^([^{_WS}#]+)', 1) AS ticker FROM (
    SELECT line_no, regexp_replace(regexp_replace(line, '^[{_WS}]+', ''), '[{_WS}]+$', '') AS t
    FROM watchlist_lines))
WHERE t <> '' AND NOT starts_with(t, '#') AND ticker <> ''
"""

_LISTED = f"SELECT DISTINCT ticker FROM ({WATCHLIST_SCAN})"

WATCHLIST_RESTRICT = f"SELECT * FROM daily_quotes WHERE ticker IN ({_LISTED})"

# ---------------------------------------------------------------------------
# Stored history and merges
# ---------------------------------------------------------------------------

HISTORY_FILTER = f"""
SELECT ticker, date, {_nn('open')} AS open, {_nn('high')} AS high, {_nn('low')} AS low, close,
  volume, {_nn('adj_close')} AS adj_close
FROM daily_history WHERE {_present('close')} AND close > 0
"""


def _merge(stored_rank: int, fetched_rank: int, stored: str = HISTORY_FILTER) -> str:
    return f"""
SELECT ticker, date, open, high, low, close, volume, adj_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY side, seq NULLS FIRST) AS rn FROM (
    SELECT ticker, date, open, high, low, close, volume, adj_close, {stored_rank} AS side, NULL::BIGINT AS seq
    FROM ({stored})
    UNION ALL
    SELECT ticker, date, open, high, low, close, volume, adj_close, {fetched_rank} AS side, seq
    FROM ({_FETCHED})))
WHERE rn = 1
"""


HISTORY_MERGE = _merge(0, 1)
HISTORY_UPSERT = _merge(1, 0)

ADJUSTMENT_DRIFT = f"""
SELECT s.ticker, count(*) AS common_dates,
  count(*) FILTER (WHERE s.close IS DISTINCT FROM f.close) AS close_mismatches,
  count(*) FILTER (WHERE s.adj_close IS NULL OR s.adj_close IS DISTINCT FROM f.adj_close) AS adj_mismatches
FROM ({HISTORY_FILTER}) s JOIN ({_FETCHED}) f ON s.ticker = f.ticker AND s.date = f.date
GROUP BY s.ticker
"""

DAILY_LOAD_COVERAGE = f"""
WITH l AS ({_LISTED}),
s AS (SELECT ticker, date FROM ({HISTORY_FILTER}) WHERE ticker IN (SELECT ticker FROM l)),
f AS (SELECT ticker, date FROM ({_FETCHED}) WHERE ticker IN (SELECT ticker FROM l)),
c AS (
  SELECT l.ticker,
    (SELECT count(*) FROM s WHERE s.ticker = l.ticker) AS stored_rows,
    (SELECT count(*) FROM f WHERE f.ticker = l.ticker) AS fetched_rows,
    (SELECT count(*) FROM f WHERE f.ticker = l.ticker
       AND NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = f.ticker AND s.date = f.date)) AS new_rows
  FROM l)
SELECT ticker, stored_rows::BIGINT AS stored_rows, fetched_rows::BIGINT AS fetched_rows,
  new_rows::BIGINT AS new_rows, (stored_rows + new_rows)::BIGINT AS total_rows,
  (stored_rows + new_rows) > 0 AS loaded
FROM c
"""

_FETCHED_ADJUSTMENTS = f"""
SELECT ticker, date, fetched FROM (
  SELECT ticker, CAST(ts AS DATE) AS date, {_price('adj_close')} AS fetched,
    row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY seq) AS rn
  FROM daily_quotes WHERE {_ALL_PRICES} AND close > 0 AND open > 0)
WHERE rn = 1 AND fetched > 0 AND date BETWEEN {_WINDOW_START} AND {_WINDOW_END}
"""

_RATED = f"""
SELECT s.*, f.fetched, CASE WHEN s.adj_close > 0 THEN f.fetched / s.adj_close END AS ratio
FROM ({HISTORY_FILTER}) s LEFT JOIN ({_FETCHED_ADJUSTMENTS}) f ON s.ticker = f.ticker AND s.date = f.date
"""

ADJUSTMENT_RESTATE = f"""
WITH r AS MATERIALIZED ({_RATED})
SELECT ticker, date, open, high, low, close, volume, coalesce(fetched, {_price('adj_close * k')}) AS adj_close FROM (
  SELECT *, coalesce((SELECT arg_min(l.ratio, l.date) FROM r l
    WHERE l.ticker = r.ticker AND l.date > r.date AND l.ratio IS NOT NULL), 1.0) AS k FROM r)
"""


def _closest(source: str, value: str, basis: str, name: str) -> str:
    """Adds the `value` of the row itself, or of the closest earlier or later row that has one, by the ratio of `basis`."""
    near = lambda side: f"greatest(x.{basis} / {side}.{basis}, {side}.{basis} / x.{basis})"
    return f"""
SELECT x.* EXCLUDE (before, after), coalesce(x.{value},
    CASE WHEN b.{value} IS NOT NULL AND (a.{value} IS NULL OR coalesce({near('b')} < {near('a')}, false)) THEN b.{value} ELSE a.{value} END,
    1.0) AS {name}
FROM (
  SELECT *, max(CASE WHEN {value} IS NOT NULL THEN date END) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
    min(CASE WHEN {value} IS NOT NULL THEN date END) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after
  FROM {source}) x
LEFT JOIN {source} b ON b.ticker = x.ticker AND b.date = x.before
LEFT JOIN {source} a ON a.ticker = x.ticker AND a.date = x.after
"""


SPLIT_ADJUSTED_BARS = f"""
WITH rated AS MATERIALIZED ({_RATED}),
scaled AS (SELECT *, coalesce(fetched, {_price('adj_close * k')}) AS adj FROM ({_closest('rated', 'ratio', 'adj_close', 'k')})),
own AS MATERIALIZED (SELECT *, CASE WHEN adj > 0 THEN adj / close END AS own FROM scaled)
SELECT ticker, date, {_price('open * f')} AS open, {_price('high * f')} AS high, {_price('low * f')} AS low,
  CASE WHEN adj > 0 THEN {_price('adj')} ELSE {_price('close * f')} END AS close, volume, NULL::DOUBLE AS adj_close
FROM ({_closest('own', 'own', 'close', 'f')})
"""

# ---------------------------------------------------------------------------
# Window indicators over a bars relation
# ---------------------------------------------------------------------------


def _basis(bars: str) -> str:
    return f"""
SELECT *, CASE WHEN count(adj_close) OVER (PARTITION BY ticker) > 0 THEN adj_close ELSE close END AS px
FROM ({bars})
"""


def _frames(bars: str) -> str:
    """Window parts; means come from exact sums of prices in whole micro-units."""
    w = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"

    def mean_h(n: int) -> str:
        frame = w.format(n=n - 1)
        return (
            f"(CASE WHEN count(px) OVER {frame} > 0 THEN "
            f"CAST(sum(k) OVER {frame} AS DOUBLE) / (count(px) OVER {frame} * 10000.0) END)"
        )

    def rounded(h: str) -> str:
        return f"(round_even({h}, 0) / 100.0 + 0.0)"

    return f"""
SELECT *,
  {rounded(mean_h(5))} AS ma5,
  {rounded(mean_h(25))} AS ma25,
  {rounded(mean_h(75))} AS ma75,
  {rounded(mean_h(200))} AS ma200,
  {mean_h(20)} AS bb_mh,
  stddev_pop(px) OVER {w.format(n=19)} AS bb_s,
  max(high) OVER {w.format(n=251)} AS w52,
  count(high) OVER {w.format(n=251)} AS w52_n,
  lag(px) OVER (PARTITION BY ticker ORDER BY date) AS prev_px,
  lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
  row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
  count(*) OVER (PARTITION BY ticker) AS nrows
FROM (SELECT *, CAST(round_even(px * 1000000.0, 0) AS BIGINT) AS k FROM ({_basis(bars)}))
"""


def _bands(prefix: str = "") -> str:
    m, sd = f"{prefix}bb_mh", f"{prefix}bb_s"
    return (
        f"round_even({m} + 200.0 * {sd}, 0) / 100.0 + 0.0 AS bb_upper, "
        f"round_even({m}, 0) / 100.0 + 0.0 AS bb_mid, "
        f"round_even({m} - 200.0 * {sd}, 0) / 100.0 + 0.0 AS bb_lower"
    )


def _step(x: str, y: str, gap: str, alpha: str) -> str:
    """One step of the smoothing recursion for input ``x`` and previous output ``y``."""
    k = f"pow(1.0 - {alpha}, {gap} + 1)"
    return (
        f"(CASE WHEN {x} IS NULL THEN {y} WHEN {y} IS NULL THEN {x} WHEN {x} = {y} THEN {y} "
        f"ELSE ({k} * {y} + {alpha} * {x}) / ({k} + {alpha}) END)"
    )


def _gap(x: str, y: str, gap: str) -> str:
    return f"(CASE WHEN {x} IS NOT NULL THEN 0 WHEN {y} IS NULL THEN 0 ELSE {gap} + 1 END)"


_A12, _A26, _A9, _A14 = "(2.0 / 13.0)", "(2.0 / 27.0)", "(2.0 / 10.0)", "(1.0 / 14.0)"


def indicators_sql(bars: str) -> str:
    """Base columns, the 14 indicators and helpers (prev_close, rn, nrows) for a bars relation."""
    return f"""
WITH RECURSIVE
f AS ({_frames(bars)}),
d AS (
  SELECT *,
    CASE WHEN px - prev_px IS NULL THEN NULL WHEN px - prev_px > 0 THEN px - prev_px ELSE 0.0 END AS gain,
    CASE WHEN px - prev_px IS NULL THEN NULL WHEN px - prev_px < 0 THEN prev_px - px ELSE 0.0 END AS loss,
    greatest(high - low, abs(high - prev_px), abs(low - prev_px)) AS tr
  FROM f),
r AS (
  SELECT ticker, rn, px AS e12, 0 AS g12, px AS e26, 0 AS g26,
    CASE WHEN px IS NULL THEN NULL ELSE CAST(0.0 AS DOUBLE) END AS sig, 0 AS gsig,
    gain AS ag, 0 AS gag, loss AS al, 0 AS gal, CASE WHEN gain IS NULL THEN 0 ELSE 1 END AS ngl,
    tr AS atr, 0 AS gtr, CASE WHEN tr IS NULL THEN 0 ELSE 1 END AS ntr
  FROM d WHERE rn = 1
  UNION ALL
  SELECT ticker, rn, e12, g12, e26, g26,
    {_step('line', 'psig', 'pgsig', _A9)} AS sig, {_gap('line', 'psig', 'pgsig')} AS gsig,
    ag, gag, al, gal, ngl, atr, gtr, ntr
  FROM (
    SELECT n.ticker, n.rn,
      {_step('n.px', 'p.e12', 'p.g12', _A12)} AS e12, {_gap('n.px', 'p.e12', 'p.g12')} AS g12,
      {_step('n.px', 'p.e26', 'p.g26', _A26)} AS e26, {_gap('n.px', 'p.e26', 'p.g26')} AS g26,
      {_step('n.px', 'p.e12', 'p.g12', _A12)} - {_step('n.px', 'p.e26', 'p.g26', _A26)} AS line,
      p.sig AS psig, p.gsig AS pgsig,
      {_step('n.gain', 'p.ag', 'p.gag', _A14)} AS ag, {_gap('n.gain', 'p.ag', 'p.gag')} AS gag,
      {_step('n.loss', 'p.al', 'p.gal', _A14)} AS al, {_gap('n.loss', 'p.al', 'p.gal')} AS gal,
      p.ngl + CASE WHEN n.gain IS NULL THEN 0 ELSE 1 END AS ngl,
      {_step('n.tr', 'p.atr', 'p.gtr', _A14)} AS atr, {_gap('n.tr', 'p.atr', 'p.gtr')} AS gtr,
      p.ntr + CASE WHEN n.tr IS NULL THEN 0 ELSE 1 END AS ntr
    FROM r p JOIN d n ON n.ticker = p.ticker AND n.rn = p.rn + 1) s
)
SELECT d.ticker, d.date, d.open, d.high, d.low, d.close, d.volume, d.adj_close,
  d.ma5, d.ma25, d.ma75, d.ma200,
  CASE WHEN r.ngl >= 14 AND r.al IS NOT NULL AND r.al <> 0 AND r.ag IS NOT NULL
       THEN {_ind('100.0 - 100.0 / (1.0 + r.ag / r.al)')} ELSE 50.0 END AS rsi14,
  {_ind('r.e12 - r.e26')} AS macd,
  {_ind('r.sig')} AS macd_signal,
  {_ind('(r.e12 - r.e26) - r.sig')} AS macd_hist,
  {_bands('d.')},
  CASE WHEN r.ntr >= 14 THEN {_ind('r.atr')} END AS atr14,
  {_ind('d.w52')} AS week52_high,
  CASE WHEN d.w52_n >= 252 THEN 'full' ELSE 'partial' END AS week52_high_confidence,
  r.e12 AS ema12, d.gain, d.loss, d.tr, d.px, d.prev_close, d.rn, d.nrows
FROM d JOIN r ON d.ticker = r.ticker AND d.rn = r.rn
"""


_BASE = "ticker, date, open, high, low, close, volume, adj_close"
_IND = (
    "ma5, ma25, ma75, ma200, rsi14, macd, macd_signal, macd_hist, bb_upper, bb_mid, bb_lower, "
    "atr14, week52_high, week52_high_confidence"
)

_STORED_IND = indicators_sql(HISTORY_FILTER)

PRICE_BASIS = f"SELECT ticker, date, px FROM ({_basis(HISTORY_FILTER)})"
SMA = f"SELECT ticker, date, ma5, ma25, ma75, ma200 FROM ({_frames(HISTORY_FILTER)})"
BOLLINGER = f"SELECT ticker, date, {_bands()} FROM ({_frames(HISTORY_FILTER)})"
WEEK52_HIGH = (
    f"SELECT ticker, date, {_ind('w52')} AS week52_high, "
    f"CASE WHEN w52_n >= 252 THEN 'full' ELSE 'partial' END AS week52_high_confidence "
    f"FROM ({_frames(HISTORY_FILTER)})"
)
GAIN_LOSS = f"SELECT ticker, date, gain, loss FROM ({_STORED_IND})"
TRUE_RANGE = f"SELECT ticker, date, tr FROM ({_STORED_IND})"
EWM = f"SELECT ticker, date, ema12 FROM ({_STORED_IND})"
RSI = f"SELECT ticker, date, rsi14 FROM ({_STORED_IND})"
MACD = f"SELECT ticker, date, macd, macd_signal, macd_hist FROM ({_STORED_IND})"
ATR = f"SELECT ticker, date, atr14 FROM ({_STORED_IND})"
TECHNICAL_INDICATORS = f"SELECT {_BASE}, {_IND} FROM ({_STORED_IND})"

_CHANGE = (
    f"{_price('close - coalesce(prev_close, close)')} AS change, "
    f"CASE WHEN coalesce(prev_close, close) > 0 THEN "
    f"{_price('(close - coalesce(prev_close, close)) / coalesce(prev_close, close) * 100.0')} "
    f"ELSE 0.0 END AS change_pct"
)
_DIVERGENCE = f"CASE WHEN ma25 > 0 THEN {_price('(close - ma25) / ma25 * 100.0')} ELSE 0.0 END"

DAILY_CHANGE = f"SELECT ticker, date, {_CHANGE} FROM ({_frames(HISTORY_FILTER)})"
MA_DIVERGENCE = f"SELECT ticker, date, {_DIVERGENCE} AS ma25_div_pct FROM ({_frames(HISTORY_FILTER)})"
TREND_STATUS = f"SELECT ticker, date, {TREND_SQL} AS trend_status FROM ({_frames(HISTORY_FILTER)})"
PERFECT_ORDER = (
    "SELECT ticker, date, coalesce(close > ma25 AND ma25 > ma75 AND ma75 > ma200, false) AS perfect_order "
    f"FROM ({_frames(HISTORY_FILTER)})"
)
DIVERGENCE_ZONES = f"""
SELECT ticker, date, ma25_div_pct,
  CASE WHEN ma25_div_pct >= 5 THEN 'overheated' WHEN ma25_div_pct <= -5 THEN 'oversold' ELSE 'neutral' END AS zone
FROM ({MA_DIVERGENCE})
"""
RSI_ZONES = f"""
SELECT ticker, date, rsi14,
  CASE WHEN rsi14 >= 70 THEN 'overbought' WHEN rsi14 <= 30 THEN 'oversold' ELSE 'neutral' END AS zone
FROM ({_STORED_IND})
"""
MARKET_BREADTH = f"""
SELECT date, count(*) AS tickers,
  count(*) FILTER (change > 0) AS advancing, count(*) FILTER (change < 0) AS declining,
  count(*) FILTER (trend_status LIKE 'Bullish%') AS bullish, count(*) FILTER (trend_status LIKE 'Bearish%') AS bearish,
  count(*) FILTER (close > ma200) AS above_ma200,
  count(*) FILTER ({_ind("high")} = week52_high AND week52_high_confidence = 'full') AS new_highs
FROM ({TECHNICAL_INDICATORS}) JOIN ({DAILY_CHANGE}) USING (ticker, date) JOIN ({TREND_STATUS}) USING (ticker, date)
GROUP BY date
"""

SIGNAL_BACKTEST = f"""
WITH bars AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
    lag(macd_hist) OVER (PARTITION BY ticker ORDER BY date) AS prev_hist
  FROM ({TECHNICAL_INDICATORS})),
signals AS (
  SELECT ticker, date, rn, close AS entry_price, close - 2 * atr14 AS stop_price, close + 3 * atr14 AS target_price
  FROM bars WHERE macd_hist > 0 AND prev_hist < 0 AND atr14 IS NOT NULL),
exits AS (
  SELECT s.ticker, s.rn, min(b.rn) AS exit_rn
  FROM signals s JOIN bars b ON b.ticker = s.ticker AND b.rn > s.rn
    AND (coalesce({_nn("b.low")} <= s.stop_price, false) OR coalesce({_nn("b.high")} >= s.target_price, false))
  GROUP BY ALL)
SELECT s.ticker, s.date, s.entry_price, s.stop_price, s.target_price,
  CASE WHEN e.exit_rn IS NULL THEN 'open' WHEN {_nn("b.low")} <= s.stop_price THEN 'stop' ELSE 'target' END AS outcome,
  b.date AS exit_date, e.exit_rn - s.rn AS bars_held
FROM signals s LEFT JOIN exits e USING (ticker, rn) LEFT JOIN bars b ON b.ticker = s.ticker AND b.rn = e.exit_rn
"""

_ADJUSTED_IND = indicators_sql(SPLIT_ADJUSTED_BARS)
SPLIT_ADJUSTED_HISTORY = f"SELECT {_BASE.replace(', adj_close', '')}, {_IND} FROM ({_ADJUSTED_IND})"

SIGNAL_SCORECARD = f"""
WITH bars AS MATERIALIZED (SELECT * FROM ({SPLIT_ADJUSTED_HISTORY})),
marked AS (
  SELECT *, row_number() OVER w AS rn, lag(macd_hist) OVER w AS before, {_DIVERGENCE} AS gap
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)),
signals AS (
  SELECT ticker, rn, 'any' AS signal FROM marked
  UNION ALL SELECT ticker, rn, 'golden_cross' FROM marked WHERE macd_hist > 0 AND before < 0
  UNION ALL SELECT ticker, rn, 'perfect_order' FROM marked WHERE close > ma25 AND ma25 > ma75 AND ma75 > ma200
  UNION ALL SELECT ticker, rn, 'rsi_overbought' FROM marked WHERE rsi14 >= 70
  UNION ALL SELECT ticker, rn, 'rsi_oversold' FROM marked WHERE rsi14 <= 30
  UNION ALL SELECT ticker, rn, 'div_overheated' FROM marked WHERE gap >= 5
  UNION ALL SELECT ticker, rn, 'div_oversold' FROM marked WHERE gap <= -5),
moves AS (
  SELECT a.ticker, a.rn, h.horizon, (b.close / a.close - 1) * 100 AS pct
  FROM marked a, (VALUES (5), (25), (75)) h(horizon) JOIN marked b ON b.ticker = a.ticker AND b.rn = a.rn + h.horizon
  WHERE a.close <> 0)
SELECT s.signal, h.horizon, count(m.pct) AS signals, avg(m.pct) AS mean_return_pct,
  avg(CASE WHEN m.pct > 0 THEN 100.0 WHEN m.pct IS NOT NULL THEN 0.0 END) AS win_pct
FROM (VALUES ('any'), ('golden_cross'), ('perfect_order'), ('rsi_overbought'), ('rsi_oversold'), ('div_overheated'), ('div_oversold')) s(signal)
CROSS JOIN (VALUES (5), (25), (75)) h(horizon)
LEFT JOIN signals g ON g.signal = s.signal LEFT JOIN moves m ON m.ticker = g.ticker AND m.rn = g.rn AND m.horizon = h.horizon
GROUP BY ALL
"""

GOLDEN_CROSS = f"""
SELECT ticker, date, macd_hist, prev_macd_hist FROM (
  SELECT ticker, date, macd_hist, lag(macd_hist) OVER (PARTITION BY ticker ORDER BY date) AS prev_macd_hist
  FROM ({_STORED_IND}))
WHERE macd_hist > 0 AND prev_macd_hist < 0
"""
LAST_N_BARS = f"""
SELECT {_BASE} FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM ({HISTORY_FILTER}))
WHERE k <= 3
"""


def latest_summary_sql(indicators: str) -> str:
    return f"""
SELECT ticker, date, {_price('close')} AS close, {_CHANGE}, volume, ma5, ma25, ma75, ma200,
  {_DIVERGENCE} AS ma25_div_pct, rsi14, macd, macd_signal, macd_hist, bb_upper, bb_mid, bb_lower,
  atr14, {TREND_SQL} AS trend_status, week52_high, week52_high_confidence
FROM ({indicators}) WHERE rn > nrows - 3
"""


LATEST_SUMMARY = latest_summary_sql(_STORED_IND)
RECENT_BARS = f"SELECT {_BASE}, {_IND} FROM ({_STORED_IND}) WHERE rn > nrows - 30"
TICKER_STATUS = f"""
SELECT ticker, nrows::BIGINT AS bars, date, close, week52_high, rsi14, ma200
FROM ({_STORED_IND}) WHERE rn = nrows
"""
RISK_LEVELS = f"""
SELECT ticker, date, close, atr14, close - 2.0 * atr14 AS stop_price, close + 3.0 * atr14 AS target_price
FROM ({_STORED_IND}) WHERE rn = nrows
"""
LATEST_SCREEN = f"""
SELECT ticker, date, close, rsi14,
  CASE WHEN rsi14 >= 70 THEN 'overbought' WHEN rsi14 <= 30 THEN 'oversold' ELSE 'neutral' END AS rsi_zone,
  {_DIVERGENCE} AS ma25_div_pct,
  CASE WHEN {_DIVERGENCE} >= 5 THEN 'overheated' WHEN {_DIVERGENCE} <= -5 THEN 'oversold' ELSE 'neutral' END AS div_zone,
  {TREND_SQL} AS trend_status,
  coalesce(close > ma25 AND ma25 > ma75 AND ma75 > ma200, false) AS perfect_order,
  coalesce(macd_hist > 0 AND prev_hist < 0, false) AS golden_cross,
  close - 2.0 * atr14 AS stop_price, close + 3.0 * atr14 AS target_price
FROM (
  SELECT *, lag(macd_hist) OVER (PARTITION BY ticker ORDER BY date) AS prev_hist FROM ({_STORED_IND}))
WHERE rn = nrows
"""
WEEK52_BREAKOUT_WATCH = f"""
SELECT ticker, date, close, week52_high, week52_high_confidence, gap_pct,
  CAST(row_number() OVER (ORDER BY gap_pct ASC NULLS LAST, ticker) AS INTEGER) AS rank
FROM (
  SELECT ticker, date, close, {_ind('w52')} AS week52_high,
    CASE WHEN w52_n >= 252 THEN 'full' ELSE 'partial' END AS week52_high_confidence,
    CASE WHEN {_ind('w52')} > 0 THEN ({_ind('w52')} - close) / {_ind('w52')} * 100.0 END AS gap_pct
  FROM ({_frames(HISTORY_FILTER)}) WHERE rn = nrows)
"""

# ---------------------------------------------------------------------------
# Refresh jobs (their returned rows)
# ---------------------------------------------------------------------------

_LISTED_MERGE = f"SELECT * FROM ({HISTORY_MERGE}) WHERE ticker IN ({_LISTED})"
_MERGED_IND = indicators_sql(_LISTED_MERGE)

HISTORY_BACKFILL = f"SELECT {_BASE}, {_IND} FROM ({_MERGED_IND})"
DAILY_REFRESH = latest_summary_sql(_MERGED_IND)

# ---------------------------------------------------------------------------
# 15-minute quotes
# ---------------------------------------------------------------------------

_BAR_TIME = (
    r"'^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d+)?\s*(Z|z|[+-]\d{2}:?\d{2})?\s*$'"
)


def _exchange_time(col: str) -> str:
    day = f"regexp_extract({col}, {_BAR_TIME}, 1)"
    clock = f"regexp_extract({col}, {_BAR_TIME}, 2)"
    zone = f"regexp_extract({col}, {_BAR_TIME}, 3)"
    digits = f"replace({zone}, ':', '')"
    offset = (
        f"(CASE WHEN {zone} = '' THEN 540 WHEN upper({zone}) = 'Z' THEN 0 "
        f"ELSE (CASE WHEN substr({digits}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({digits}, 2, 2) AS INTEGER) * 60 + CAST(substr({digits}, 4, 2) AS INTEGER)) END)"
    )
    wall = f"TRY_CAST(CASE WHEN {day} <> '' THEN {day} || ' ' || {clock} END AS TIMESTAMP)"
    return f"({wall} + to_minutes(540 - {offset}))"


TO_EXCHANGE_TIME = f"SELECT seq, {_exchange_time('bar_time')} AS datetime FROM intraday_quotes"


def _positive(c: str) -> str:
    return f"(CASE WHEN {_present(c)} AND {c} > 0 THEN {_price(c)} END)"


def _sanitized(source: str) -> str:
    return f"""
SELECT seq, ticker, {_exchange_time('bar_time')} AS datetime,
  {_positive('open')} AS open, {_positive('high')} AS high, {_positive('low')} AS low,
  {_positive('close')} AS close, {_VOLUME} AS volume
FROM ({source})
"""


INTRADAY_SANITIZE = _sanitized("SELECT * FROM intraday_quotes")
INTRADAY_FILTER = f"SELECT * FROM ({INTRADAY_SANITIZE}) WHERE datetime IS NOT NULL AND close > 0"


def _dedup_last(valid: str) -> str:
    return f"""
SELECT ticker, datetime, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, datetime ORDER BY seq DESC) AS k FROM ({valid}))
WHERE k = 1
"""


INTRADAY_DEDUP_LAST = _dedup_last(INTRADAY_FILTER)

INTRADAY_QUOTE_REJECTS = f"""
SELECT seq, ticker, reason FROM (
  SELECT seq, ticker,
    CASE WHEN {_exchange_time('bar_time')} IS NULL THEN 'bad_time'
         WHEN NOT {_present('close')} THEN 'missing_close'
         WHEN NOT ({_price('close')} > 0) THEN 'close_not_positive' END AS reason
  FROM intraday_quotes) WHERE reason IS NOT NULL
"""

INTRADAY_QUOTE_WINDOW = f"""
SELECT seq, ticker, bar_time, open, high, low, close, volume FROM (
  SELECT q.*, dense_rank() OVER (PARTITION BY ticker ORDER BY d DESC) AS k FROM (
    SELECT *, CAST({_exchange_time('bar_time')} AS DATE) AS d FROM intraday_quotes) q
  WHERE d IS NOT NULL)
WHERE k <= 5
"""

_NEW_BARS = _dedup_last(
    f"SELECT * FROM ({_sanitized(INTRADAY_QUOTE_WINDOW)}) WHERE datetime IS NOT NULL AND close > 0 "
    f"AND ticker IN ({_LISTED})"
)

INTRADAY_LOAD_COVERAGE = f"""
SELECT l.ticker, coalesce(n.c, 0)::BIGINT AS new_bars, coalesce(n.c, 0) > 0 AS succeeded
FROM ({_LISTED}) l LEFT JOIN (SELECT ticker, count(*) AS c FROM ({_NEW_BARS}) GROUP BY ticker) n
ON l.ticker = n.ticker
"""

INTRADAY_REFRESH = f"""
WITH n AS ({_NEW_BARS}),
s AS (SELECT DISTINCT ticker, datetime, open, high, low, close, volume FROM intraday_snapshot)
SELECT * FROM n
UNION ALL
SELECT * FROM s WHERE ticker NOT IN (SELECT DISTINCT ticker FROM n)
"""

INTRADAY_DAILY_ROLLUP = f"""
SELECT ticker, CAST(datetime AS DATE) AS date,
  first(open ORDER BY datetime) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY datetime) AS close, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS bars
FROM ({INTRADAY_REFRESH}) GROUP BY 1, 2
"""

INTRADAY_DAILY_RECONCILE = f"""
SELECT d.ticker, d.date, d.close AS daily_close, i.intraday_close,
  i.intraday_close - d.close AS close_diff, d.volume AS daily_volume, i.intraday_volume,
  CASE WHEN d.volume <> 0 THEN i.intraday_volume / d.volume END AS volume_ratio
FROM ({DAILY_DEDUP_FIRST}) d JOIN (
  SELECT ticker, CAST(datetime AS DATE) AS date, last(close ORDER BY datetime) AS intraday_close,
    sum(volume)::BIGINT AS intraday_volume
  FROM ({INTRADAY_DEDUP_LAST}) GROUP BY 1, 2) i
ON d.ticker = i.ticker AND d.date = i.date
"""

# ---------------------------------------------------------------------------
# Bars from trades
# ---------------------------------------------------------------------------


def trade_bars_sql(trades: str, minutes: int = 15) -> str:
    """Bars of ``trades`` (ticker, t = exchange wall time, k = order key, price, size)."""
    return f"""
SELECT ticker, time_bucket(INTERVAL '{minutes} minutes', t) AS datetime,
  first(price ORDER BY t, k, price) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY t, k, price) AS close, sum(size)::BIGINT AS volume, count(*)::BIGINT AS trades
FROM ({trades}) GROUP BY 1, 2
"""


_TRADES = """
SELECT ticker, make_timestamp(epoch_us(ts) + 32400000000) AS t, trade_id AS k, price, size
FROM (SELECT DISTINCT ON (trade_id) * FROM trade_ticks)
WHERE price IS NOT NULL AND size IS NOT NULL
"""

OHLCV_BARS = trade_bars_sql(_TRADES)

DAILY_BARS_FROM_TRADES = f"""
SELECT ticker, CAST(t AS DATE) AS date,
  first(price ORDER BY t, k, price) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY t, k, price) AS close, sum(size)::BIGINT AS volume, count(*)::BIGINT AS trades
FROM ({_TRADES}) GROUP BY 1, 2
"""

PRICE_ALERTS = f"""
WITH bars AS ({TECHNICAL_INDICATORS}),
levels AS (SELECT ticker, date AS after, close - 2 * atr14 AS stop, close + 3 * atr14 AS target, week52_high FROM bars),
trades AS (SELECT *, CAST(t AS DATE) AS date FROM ({_TRADES})),
priced AS (SELECT t.*, l.stop, l.target, l.week52_high FROM trades t ASOF JOIN levels l ON t.ticker = l.ticker AND t.date > l.after),
reached AS (
  SELECT *, 'stop' AS level, stop AS level_price FROM priced WHERE price <= stop
  UNION ALL SELECT *, 'target', target FROM priced WHERE price >= target
  UNION ALL SELECT *, 'week52_high', week52_high FROM priced WHERE price > week52_high
)
SELECT ticker, date, level, level_price, t AS datetime, price, k AS trade_id
FROM reached QUALIFY row_number() OVER (PARTITION BY ticker, date, level ORDER BY t, k) = 1
"""

REFERENCE_SQL = {
    "round_prices": ROUND_PRICES,
    "round_indicators": ROUND_INDICATORS,
    "trade_date": TRADE_DATE,
    "adj_close_fallback": ADJ_CLOSE_FALLBACK,
    "volume_default": VOLUME_DEFAULT,
    "daily_quote_window": DAILY_QUOTE_WINDOW,
    "daily_quote_filter": DAILY_QUOTE_FILTER,
    "daily_quote_rejects": DAILY_QUOTE_REJECTS,
    "daily_normalize": DAILY_NORMALIZE,
    "daily_dedup_first": DAILY_DEDUP_FIRST,
    "history_filter": HISTORY_FILTER,
    "history_merge": HISTORY_MERGE,
    "history_upsert": HISTORY_UPSERT,
    "adjustment_drift": ADJUSTMENT_DRIFT,
    "price_basis": PRICE_BASIS,
    "sma": SMA,
    "gain_loss": GAIN_LOSS,
    "ewm": EWM,
    "rsi": RSI,
    "macd": MACD,
    "bollinger": BOLLINGER,
    "true_range": TRUE_RANGE,
    "atr": ATR,
    "week52_high": WEEK52_HIGH,
    "technical_indicators": TECHNICAL_INDICATORS,
    "daily_change": DAILY_CHANGE,
    "ma_divergence": MA_DIVERGENCE,
    "trend_status": TREND_STATUS,
    "perfect_order": PERFECT_ORDER,
    "divergence_zones": DIVERGENCE_ZONES,
    "rsi_zones": RSI_ZONES,
    "golden_cross": GOLDEN_CROSS,
    "adjustment_restate": ADJUSTMENT_RESTATE,
    "split_adjusted_history": SPLIT_ADJUSTED_HISTORY,
    "last_n_bars": LAST_N_BARS,
    "latest_summary": LATEST_SUMMARY,
    "recent_bars": RECENT_BARS,
    "ticker_status": TICKER_STATUS,
    "risk_levels": RISK_LEVELS,
    "latest_screen": LATEST_SCREEN,
    "week52_breakout_watch": WEEK52_BREAKOUT_WATCH,
    "history_backfill": HISTORY_BACKFILL,
    "daily_refresh": DAILY_REFRESH,
    "to_exchange_time": TO_EXCHANGE_TIME,
    "intraday_sanitize": INTRADAY_SANITIZE,
    "intraday_filter": INTRADAY_FILTER,
    "intraday_dedup_last": INTRADAY_DEDUP_LAST,
    "intraday_quote_rejects": INTRADAY_QUOTE_REJECTS,
    "intraday_quote_window": INTRADAY_QUOTE_WINDOW,
    "intraday_refresh": INTRADAY_REFRESH,
    "intraday_daily_reconcile": INTRADAY_DAILY_RECONCILE,
}


def load_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return {name: sql.strip() for name, sql in REFERENCE_SQL.items()}
