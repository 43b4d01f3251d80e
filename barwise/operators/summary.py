"""Per-ticker views of the indicator table: latest bars, summary and status.

"Latest" is per ticker: a ticker whose history ended weeks ago still gives
its own last rows.  Latest rows are found from a row number and the
ticker's row count computed on the *ascending* date order the indicators
already use, so selecting them needs neither another shuffle nor a
descending sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.labels import ma_divergence, trend_status
from barwise.functions.rounding import round_prices
from barwise.operators.indicators import change_columns, indicator_frame
from barwise.sources.tables import BASE_COLUMNS, INDICATOR_COLUMNS, SUMMARY_COLUMNS

SUMMARY_BARS = 3
RECENT_BARS = 30


def last_n_bars(bars: DataFrame, n: int = SUMMARY_BARS) -> DataFrame:
    """Each ticker's ``n`` rows with the latest dates (all of them if it has fewer).

    Planned as a window group limit: each task keeps only its ``n`` best
    rows per ticker before the shuffle.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return bars.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def _latest(frame: DataFrame, n: int) -> DataFrame:
    return frame.filter(F.col("_rn") > F.col("_rows") - F.lit(n))


def summary_columns() -> list:
    close = F.col("close")
    return [
        "ticker",
        "date",
        round_prices(close).alias("close"),
        *change_columns(close, F.col("_prev_close")),
        "volume",
        "ma5", "ma25", "ma75", "ma200",
        ma_divergence(close, F.col("ma25")).alias("ma25_div_pct"),
        "rsi14", "macd", "macd_signal", "macd_hist", "bb_upper", "bb_mid", "bb_lower", "atr14",
        trend_status(close, F.col("ma25"), F.col("ma75")).alias("trend_status"),
        "week52_high", "week52_high_confidence",
    ]


def latest_summary(bars: DataFrame, n: int = SUMMARY_BARS) -> DataFrame:
    """Each ticker's last ``n`` bars with change, averages, oscillators, bands and trend (22 columns).

    Indicators and the day-over-day change are computed over the whole
    series first, so the oldest summary row still compares with the bar
    before it.
    """
    frame = indicator_frame(bars, keep=("_prev_close", "_rn", "_rows"))
    return _latest(frame, n).select(*summary_columns()).select(*SUMMARY_COLUMNS)


def recent_bars(bars: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """The last ``n`` bars of every ticker with all 22 indicator-table columns."""
    frame = indicator_frame(bars, keep=("_rn", "_rows"))
    return _latest(frame, n).select(*BASE_COLUMNS, *INDICATOR_COLUMNS)


def ticker_status(bars: DataFrame) -> DataFrame:
    """One row per ticker: bar count and the latest date, close, 52-week high, RSI and ma200.

    The latest row and the count come from the date-ordered window the
    indicators already use, so no aggregate (and no further shuffle) runs.
    """
    frame = indicator_frame(bars, keep=("_rn", "_rows"))
    latest = frame.filter(F.col("_rn") == F.col("_rows"))
    return latest.select(
        "ticker", F.col("_rows").alias("bars"), "date", "close", "week52_high", "rsi14", "ma200"
    )
