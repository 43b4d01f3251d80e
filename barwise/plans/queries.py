"""One function per query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the landed and stored tables as ``<name>.parquet``.
Each function reads what it needs with declared schemas and returns a lazy
DataFrame; nothing is collected.  Jobs that write (the refresh jobs) write
under a fresh folder of the session's checkpoint directory and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.functions.rounding import round_indicators as _round_indicators
from barwise.functions.rounding import round_prices as _round_prices
from barwise.functions.timeconv import to_exchange_time as _to_exchange_time
from barwise.functions.timeconv import trade_date as _trade_date
from barwise.operators import adjustment, cleaning, indicators, merge, screens, summary
from barwise.operators import coverage
from barwise.plans import jobs, storage
from barwise.sources.tables import BASE_COLUMNS, read_table
from barwise.streaming import refresh, trade_bars

BACKLOG = 1 << 30  # bytes that a stream takes at once while it catches up
PRICE_AND_ADJ = ["open", "high", "low", "close", "adj_close"]


# ---------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------


def stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily history with bad closes dropped."""
    return cleaning.history_filter(read_table(spark, tables_dir, "daily_history"))


def normalized_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = read_table(spark, tables_dir, "daily_quotes")
    return cleaning.daily_normalize(cleaning.daily_quote_filter(quotes))


def fetched_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated valid daily quotes of the trailing two-year window."""
    quotes = read_table(spark, tables_dir, "daily_quotes")
    return merge.daily_dedup_first(cleaning.fetched_daily_bars(quotes))


def indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.technical_indicators(stored_bars(spark, tables_dir))


def intraday_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = read_table(spark, tables_dir, "intraday_quotes")
    return cleaning.intraday_filter(cleaning.intraday_sanitize(quotes))


# ---------------------------------------------------------------------------
# Scalar functions over landed daily quotes
# ---------------------------------------------------------------------------


def round_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "daily_quotes")
    return q.select("seq", *[_round_prices(c).alias(c) for c in PRICE_AND_ADJ])


def round_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "daily_quotes")
    return q.select("seq", *[_round_indicators(c).alias(c) for c in PRICE_AND_ADJ])


def trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "daily_quotes")
    return q.select("seq", _trade_date("ts").alias("date"))


def adj_close_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "daily_quotes")
    return q.select("seq", cleaning.adj_close_fallback().alias("adj_close"))


def volume_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "daily_quotes")
    return q.select("seq", cleaning.volume_default().alias("volume"))


# ---------------------------------------------------------------------------
# Daily quotes: window, validation, normalisation, dedup
# ---------------------------------------------------------------------------


def daily_quote_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.daily_quote_window(read_table(spark, tables_dir, "daily_quotes"))


def daily_quote_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.daily_quote_filter(read_table(spark, tables_dir, "daily_quotes"))


def daily_quote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.daily_quote_rejects(read_table(spark, tables_dir, "daily_quotes"))


def daily_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_quotes(spark, tables_dir)


def daily_dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.daily_dedup_first(normalized_quotes(spark, tables_dir))


# ---------------------------------------------------------------------------
# Stored history and merges
# ---------------------------------------------------------------------------


def history_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_bars(spark, tables_dir)


def history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.history_merge(stored_bars(spark, tables_dir), fetched_bars(spark, tables_dir))


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.history_upsert(stored_bars(spark, tables_dir), fetched_bars(spark, tables_dir), cleaning.window_start())


def adjustment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.adjustment_drift(stored_bars(spark, tables_dir), fetched_bars(spark, tables_dir))


# ---------------------------------------------------------------------------
# Indicators over stored history
# ---------------------------------------------------------------------------


def price_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.price_basis_table(stored_bars(spark, tables_dir))


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.sma(stored_bars(spark, tables_dir))


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.gain_loss(stored_bars(spark, tables_dir))


def ewm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.ewm_price(stored_bars(spark, tables_dir))


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.rsi(stored_bars(spark, tables_dir))


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.macd(stored_bars(spark, tables_dir))


def bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.bollinger(stored_bars(spark, tables_dir))


def true_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.true_range(stored_bars(spark, tables_dir))


def atr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.atr(stored_bars(spark, tables_dir))


def week52_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.week52_high(stored_bars(spark, tables_dir))


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_table(spark, tables_dir)


def daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.daily_change(stored_bars(spark, tables_dir))


def ma_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.ma_divergence_table(stored_bars(spark, tables_dir))


def trend_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.trend_table(stored_bars(spark, tables_dir))


def perfect_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.perfect_order_table(stored_bars(spark, tables_dir))


def divergence_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.divergence_zones(stored_bars(spark, tables_dir))


def last_n_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.last_n_bars(stored_bars(spark, tables_dir))


def latest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.latest_summary(stored_bars(spark, tables_dir))


def recent_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.recent_bars(stored_bars(spark, tables_dir))


def ticker_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.ticker_status(stored_bars(spark, tables_dir))


def rsi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.rsi_zones(indicator_table(spark, tables_dir))


def golden_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.golden_cross(stored_bars(spark, tables_dir))


def risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.risk_levels(stored_bars(spark, tables_dir))


def week52_breakout_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.week52_breakout_watch(stored_bars(spark, tables_dir))


def momentum_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.momentum_top(summary.latest_summary(stored_bars(spark, tables_dir)))


def volume_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.volume_surge(stored_bars(spark, tables_dir))


def latest_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.latest_screen(stored_bars(spark, tables_dir))


# ---------------------------------------------------------------------------
# 15-minute quotes
# ---------------------------------------------------------------------------


def to_exchange_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "intraday_quotes")
    return q.select("seq", _to_exchange_time("bar_time").alias("datetime"))


def intraday_quote_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.intraday_quote_window(read_table(spark, tables_dir, "intraday_quotes"))


def intraday_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.intraday_sanitize(read_table(spark, tables_dir, "intraday_quotes"))


def intraday_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intraday_valid(spark, tables_dir)


def intraday_dedup_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.intraday_dedup_last(intraday_valid(spark, tables_dir))


def intraday_quote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.intraday_quote_rejects(read_table(spark, tables_dir, "intraday_quotes"))


def intraday_daily_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = merge.daily_dedup_first(normalized_quotes(spark, tables_dir))
    intraday = merge.intraday_dedup_last(intraday_valid(spark, tables_dir))
    return coverage.intraday_daily_reconcile(daily, intraday)


# ---------------------------------------------------------------------------
# Bars from trades
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.daily_refresh_from_tables(spark, tables_dir).summary


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.daily_refresh_from_tables(spark, tables_dir).history


def adjustment_restate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after its adjusted closes were brought up to date."""
    run = storage.new_run_dir(spark, "adjustment-restate")
    history_path = storage.sub_path(run, "history")
    jobs.seed_store(read_table(spark, tables_dir, "daily_history"), history_path, "date")
    quotes = read_table(spark, tables_dir, "daily_quotes")
    result = jobs.run_adjustment_restate(spark, quotes, history_path, storage.sub_path(run, "summary"), cleaning.DEFAULT_AS_OF)
    return result.history.select(*BASE_COLUMNS)


def split_adjusted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history on today's share basis, kept as a table of its own."""
    path = storage.sub_path(storage.new_run_dir(spark, "split-adjusted"), "history")
    stored, quotes = (read_table(spark, tables_dir, name) for name in ("daily_history", "daily_quotes"))
    return jobs.run_split_adjustment(spark, stored, quotes, path, cleaning.DEFAULT_AS_OF)


def summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.daily_summaries_from_tables(spark, tables_dir)


def intraday_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.intraday_refresh_from_tables(spark, tables_dir).snapshot


# ---------------------------------------------------------------------------
# Stream-driven jobs: run over the landed tables until every file is applied
# ---------------------------------------------------------------------------
