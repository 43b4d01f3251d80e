"""Declared schemas of the landed and stored tables, and their readers.

Every table is read with an explicit schema (types are never inferred; a
ticker code such as ``1605.T`` must stay a string).  Readers only declare the
scan: Catalyst prunes unused columns and pushes filters into the Parquet
reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WATCHLIST_LINES = "line_no BIGINT, line STRING"

DAILY_BARS = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, adj_close DOUBLE"
)

DAILY_QUOTES = (
    "seq BIGINT, ticker STRING, ts TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, adj_close DOUBLE, volume DOUBLE"
)

INTRADAY_QUOTES = (
    "seq BIGINT, ticker STRING, bar_time STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume DOUBLE"
)

INTRADAY_BARS = (
    "ticker STRING, datetime TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT"
)

TRADE_TICKS = "trade_id BIGINT, ticker STRING, ts TIMESTAMP, price DOUBLE, size BIGINT"

SCHEMAS = {
    "watchlist_lines": WATCHLIST_LINES,
    "daily_history": DAILY_BARS,
    "daily_quotes": DAILY_QUOTES,
    "intraday_quotes": INTRADAY_QUOTES,
    "intraday_snapshot": INTRADAY_BARS,
    "trade_ticks": TRADE_TICKS,
}

INDICATOR_COLUMNS = [
    "ma5", "ma25", "ma75", "ma200", "rsi14", "macd", "macd_signal", "macd_hist",
    "bb_upper", "bb_mid", "bb_lower", "atr14", "week52_high", "week52_high_confidence",
]

BASE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "adj_close"]

SUMMARY_COLUMNS = [
    "ticker", "date", "close", "change", "change_pct", "volume", "ma5", "ma25", "ma75",
    "ma200", "ma25_div_pct", "rsi14", "macd", "macd_signal", "macd_hist", "bb_upper",
    "bb_mid", "bb_lower", "atr14", "trend_status", "week52_high", "week52_high_confidence",
]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of ``tables_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
