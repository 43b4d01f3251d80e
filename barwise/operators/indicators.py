"""Technical indicators over daily bars, for any number of tickers at once.

Frames count rows, not calendar days (``rowsBetween``), and gaps in the
calendar are never filled.  Every window is partitioned by ticker and
ordered by date, so a whole indicator table needs one shuffle (by ticker)
and one sort; the window nodes and the smoothing sweep for the recursive
averages all reuse that partitioning.

Cost and precision notes:

* Moving averages are exact: prices are summed as whole micro-units
  (``rint(px * 1e6)`` as a decimal, so that no price overflows a running
  sum), and each mean is a running sum minus its
  value ``n`` rows back (``lag``), O(1) per row whatever ``n`` is.  A mean
  that falls exactly on a half-hundredth therefore rounds half to even
  every time, instead of by floating-point noise; a sliding ``avg`` frame
  would also re-aggregate up to 200 rows for every row.
* Bollinger bands keep a 20-row sliding frame for ``stddev_pop`` only: the
  running-sum form of a variance cancels catastrophically on flat series.
* The 52-week high has no subtractive form.  In the indicator table the
  smoothing sweep, which holds each ticker's rows in order anyway, keeps the
  largest of the last 252 highs as it goes.  On its own it is built by doubling,
  without Python: the maximum over 2k rows is the larger of two overlapping
  k-row maxima (a lag apart), so 252 rows take eight lags.  Its count of
  non-null highs is then a running count minus its lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.rounding import round_indicators, round_prices
from barwise.operators.smoothing import Previous, Smoothing, Trailing, smooth_per_ticker, span_alpha
from barwise.sources.tables import BASE_COLUMNS, INDICATOR_COLUMNS

SMA_PERIODS = (5, 25, 75, 200)
RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BOLLINGER_ROWS, BOLLINGER_WIDTH = 20, 2.0
ATR_PERIOD = 14
WEEK52_ROWS = 252

# Prices are summed in whole micro-units; the sum of a 200-row frame is exact
# as a double too (below 2**53) for prices up to about 4.5e7.
MICRO = 1_000_000.0


def by_date():
    """Each ticker's rows in date order: the one window layout every indicator uses."""
    return Window.partitionBy("ticker").orderBy("date")


def _running():
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole():
    return by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _trailing(rows: int):
    return by_date().rowsBetween(1 - rows, Window.currentRow)


def with_trailing_max(rows: DataFrame, col: str, length: int, output: str) -> DataFrame:
    """Add ``output``: the largest non-null ``col`` among the last ``length`` rows of each ticker.

    Built by doubling with lags (see the module notes); nulls are skipped, and
    rows before a ticker's first row simply do not exist, as in a sliding frame.
    """
    span, current, helpers = 1, col, []
    while span * 2 <= length:
        nxt = f"{output}_{span * 2}"
        rows = rows.withColumn(nxt, F.greatest(F.col(current), F.lag(current, span).over(by_date())))
        helpers.append(nxt)
        span, current = span * 2, nxt
    if length > span:
        rows = rows.withColumn(output, F.greatest(F.col(current), F.lag(current, length - span).over(by_date())))
    else:
        rows = rows.withColumn(output, F.col(current))
    return rows.drop(*helpers)


def with_trailing_count(rows: DataFrame, col: str, length: int, output: str) -> DataFrame:
    """Add ``output``: how many non-null ``col`` values the last ``length`` rows of each ticker hold."""
    running = f"{output}_running"
    rows = rows.withColumn(running, F.count(col).over(_running()))
    back = F.coalesce(F.lag(running, length).over(by_date()), F.lit(0).cast("bigint"))
    return rows.withColumn(output, F.col(running) - back).drop(running)


def price_basis() -> Column:
    """Per ticker: adj_close on every row if any row has one, else close.

    Rows without adj_close get a null basis (no per-row fallback).  The
    whole-partition frame shares the date ordering of the other windows, so
    it needs no sort of its own.
    """
    has_adjusted = F.count("adj_close").over(_whole()) > 0
    return F.when(has_adjusted, F.col("adj_close")).otherwise(F.col("close"))


def with_price_basis(bars: DataFrame) -> DataFrame:
    return bars.withColumn("px", price_basis())


def window_parts(bars: DataFrame, periods=SMA_PERIODS) -> DataFrame:
    """Add ``px`` and every window-derived part of the indicators (helper columns start with '_')."""
    b = with_price_basis(bars).withColumn("_k", F.rint(F.col("px") * F.lit(MICRO)).try_cast("decimal(28,0)"))
    b = b.select(
        "*",
        F.coalesce(F.sum("_k").over(_running()), F.lit(0)).alias("_cs"),
        F.count("_k").over(_running()).alias("_cn"),
        F.lag("px").over(by_date()).alias("_prev_px"),
        F.lag("close").over(by_date()).alias("_prev_close"),
        F.stddev_pop("px").over(_trailing(BOLLINGER_ROWS)).alias("_bb_std"),
        F.row_number().over(by_date()).alias("_rn"),
        F.count(F.lit(1)).over(_whole()).alias("_rows"),
    )
    means = [_exact_mean_hundredths(n).alias(f"_mean{n}") for n in sorted(set(periods) | {BOLLINGER_ROWS})]
    b = b.select("*", *means)
    b = b.select("*", *[_round_hundredths(F.col(f"_mean{n}")).alias(f"ma{n}") for n in periods])
    d = F.col("px") - F.col("_prev_px")
    p = F.col("_prev_px")
    return b.select(
        "*",
        F.when(d.isNotNull(), F.when(d > 0, d).otherwise(F.lit(0.0))).alias("_gain"),
        F.when(d.isNotNull(), F.when(d < 0, -d).otherwise(F.lit(0.0))).alias("_loss"),
        F.greatest(
            F.col("high") - F.col("low"), F.abs(F.col("high") - p), F.abs(F.col("low") - p)
        ).alias("_tr"),
    )


def _exact_mean_hundredths(n: int) -> Column:
    """Mean of the non-null px among the last ``n`` rows, in hundredths, from exact integer sums."""
    s = F.col("_cs") - F.coalesce(F.lag("_cs", n).over(by_date()), F.lit(0))
    c = F.col("_cn") - F.coalesce(F.lag("_cn", n).over(by_date()), F.lit(0).cast("bigint"))
    return F.when(c > 0, F.try_divide(s.cast("double"), c.cast("double") * F.lit(MICRO / 100.0)))


def _round_hundredths(hundredths: Column) -> Column:
    """A value given in hundredths, rounded half to even and returned in units."""
    return F.rint(hundredths) / F.lit(100.0) + F.lit(0.0)


SMOOTHING_STEPS = (
    Smoothing("_ema_fast", "px", span_alpha(MACD_FAST)),
    Smoothing("_ema_slow", "px", span_alpha(MACD_SLOW)),
    Smoothing("_macd_signal", ("_ema_fast", "_ema_slow"), span_alpha(MACD_SIGNAL)),
    Smoothing("_avg_gain", "_gain", 1.0 / RSI_PERIOD, RSI_PERIOD),
    Smoothing("_avg_loss", "_loss", 1.0 / RSI_PERIOD, RSI_PERIOD),
    Smoothing("_atr", "_tr", 1.0 / ATR_PERIOD, ATR_PERIOD),
    Previous("_line_prev", ("_ema_fast", "_ema_slow")),
    Previous("_signal_prev", "_macd_signal"),
)


WEEK52_STEPS = (Trailing("_w52_max", "high", WEEK52_ROWS, "max"), Trailing("_w52_n", "high", WEEK52_ROWS, "count"))


def rsi_value(avg_gain: Column, avg_loss: Column) -> Column:
    """``100 - 100 / (1 + G / L)``, rounded; 50 in warm-up, when L is 0 or when undefined."""
    rs = F.try_divide(avg_gain, avg_loss)
    raw = F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + rs)
    return F.when(avg_loss > 0, F.coalesce(round_indicators(raw), F.lit(50.0))).otherwise(F.lit(50.0))


def _indicator_columns() -> list[Column]:
    line = F.col("_ema_fast") - F.col("_ema_slow")
    mean, spread = F.col(f"_mean{BOLLINGER_ROWS}"), F.lit(BOLLINGER_WIDTH * 100.0) * F.col("_bb_std")
    return [
        F.col("ma5"), F.col("ma25"), F.col("ma75"), F.col("ma200"),
        rsi_value(F.col("_avg_gain"), F.col("_avg_loss")).alias("rsi14"),
        round_indicators(line).alias("macd"),
        round_indicators(F.col("_macd_signal")).alias("macd_signal"),
        round_indicators(line - F.col("_macd_signal")).alias("macd_hist"),
        _round_hundredths(mean + spread).alias("bb_upper"),
        _round_hundredths(mean).alias("bb_mid"),
        _round_hundredths(mean - spread).alias("bb_lower"),
        round_indicators(F.col("_atr")).alias("atr14"),
        round_indicators(F.col("_w52_max")).alias("week52_high"),
        F.when(F.col("_w52_n") >= WEEK52_ROWS, F.lit("full")).otherwise(F.lit("partial")).alias(
            "week52_high_confidence"
        ),
    ]


def prev_macd_hist() -> Column:
    """The previous row's rounded MACD histogram (null on a ticker's first row)."""
    return round_indicators(F.col("_line_prev") - F.col("_signal_prev"))


def indicator_frame(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Base columns, the 14 indicators and any requested helper columns.

    Helpers available in ``keep``: ``_prev_close`` (previous raw close),
    ``_rn`` (row number in date order), ``_rows`` (the ticker's row count)
    and ``_prev_hist`` (the previous row's rounded MACD histogram).
    """
    parts = window_parts(bars.select(*BASE_COLUMNS))
    needed = set(BASE_COLUMNS) | {
        "ma5", "ma25", "ma75", "ma200", "px", "_gain", "_loss", "_tr", f"_mean{BOLLINGER_ROWS}", "_bb_std",
        "_rn",
    } | (set(keep) - {"_prev_hist"})
    parts = parts.select(*[c for c in parts.columns if c in needed])
    smoothed = smooth_per_ticker(parts, (*SMOOTHING_STEPS, *WEEK52_STEPS), order_col="date")
    helpers = [prev_macd_hist().alias(c) if c == "_prev_hist" else F.col(c) for c in keep]
    return smoothed.select(*BASE_COLUMNS, *_indicator_columns(), *helpers)


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Eight base columns followed by the 14 indicator columns, one row per input row."""
    return indicator_frame(bars).select(*BASE_COLUMNS, *INDICATOR_COLUMNS)


# ---------------------------------------------------------------------------
# Single-indicator operators (each one window pass over the same layout)
# ---------------------------------------------------------------------------


def price_basis_table(bars: DataFrame) -> DataFrame:
    return with_price_basis(bars).select("ticker", "date", "px")


def sma(bars: DataFrame, periods=SMA_PERIODS) -> DataFrame:
    out = window_parts(bars.select(*BASE_COLUMNS), periods)
    return out.select("ticker", "date", *[f"ma{n}" for n in periods])


def gain_loss(bars: DataFrame) -> DataFrame:
    out = window_parts(bars.select(*BASE_COLUMNS))
    return out.select("ticker", "date", F.col("_gain").alias("gain"), F.col("_loss").alias("loss"))


def true_range(bars: DataFrame) -> DataFrame:
    out = window_parts(bars.select(*BASE_COLUMNS))
    return out.select("ticker", "date", F.col("_tr").alias("tr"))


def bollinger(bars: DataFrame) -> DataFrame:
    out = window_parts(bars.select(*BASE_COLUMNS), periods=())
    mean = F.col(f"_mean{BOLLINGER_ROWS}")
    spread = F.lit(BOLLINGER_WIDTH * 100.0) * F.col("_bb_std")
    return out.select(
        "ticker",
        "date",
        _round_hundredths(mean + spread).alias("bb_upper"),
        _round_hundredths(mean).alias("bb_mid"),
        _round_hundredths(mean - spread).alias("bb_lower"),
    )


def week52_high(bars: DataFrame) -> DataFrame:
    w = with_trailing_count(
        with_trailing_max(bars.select("ticker", "date", "high"), "high", WEEK52_ROWS, "_max"),
        "high", WEEK52_ROWS, "_n",
    )
    return w.select(
        "ticker",
        "date",
        round_indicators(F.col("_max")).alias("week52_high"),
        F.when(F.col("_n") >= WEEK52_ROWS, F.lit("full")).otherwise(F.lit("partial")).alias("week52_high_confidence"),
    )


def ewm_price(bars: DataFrame, span: int = MACD_FAST, output: str = "ema12") -> DataFrame:
    """Exponential average of the price basis (unrounded), one row per bar."""
    b = with_price_basis(bars.select(*BASE_COLUMNS)).select(
        "ticker", "date", "px", F.row_number().over(by_date()).alias("_rn")
    )
    out = smooth_per_ticker(b, [Smoothing(output, "px", span_alpha(span))], order_col="date")
    return out.select("ticker", "date", output)


def _smoothed(bars: DataFrame) -> DataFrame:
    parts = window_parts(bars.select(*BASE_COLUMNS))
    parts = parts.select("ticker", "date", "px", "_gain", "_loss", "_tr", "_rn")
    return smooth_per_ticker(parts, SMOOTHING_STEPS, order_col="date")


def rsi(bars: DataFrame) -> DataFrame:
    s = _smoothed(bars)
    return s.select("ticker", "date", rsi_value(F.col("_avg_gain"), F.col("_avg_loss")).alias("rsi14"))


def macd(bars: DataFrame) -> DataFrame:
    s = _smoothed(bars)
    line = F.col("_ema_fast") - F.col("_ema_slow")
    return s.select(
        "ticker",
        "date",
        round_indicators(line).alias("macd"),
        round_indicators(F.col("_macd_signal")).alias("macd_signal"),
        round_indicators(line - F.col("_macd_signal")).alias("macd_hist"),
    )


def atr(bars: DataFrame) -> DataFrame:
    s = _smoothed(bars)
    return s.select("ticker", "date", round_indicators(F.col("_atr")).alias("atr14"))


# ---------------------------------------------------------------------------
# Day-over-day change of the raw close
# ---------------------------------------------------------------------------


def change_columns(close: Column, prev_close: Column) -> list[Column]:
    """``change`` and ``change_pct`` of the raw close; 0 on a ticker's first row."""
    prev = F.coalesce(prev_close, close)
    diff = close - prev
    pct = F.when(prev > 0, round_prices(F.try_divide(diff, prev) * F.lit(100.0))).otherwise(F.lit(0.0))
    return [round_prices(diff).alias("change"), pct.alias("change_pct")]


def daily_change(bars: DataFrame) -> DataFrame:
    b = bars.select("ticker", "date", "close", F.lag("close").over(by_date()).alias("_prev"))
    return b.select("ticker", "date", *change_columns(F.col("close"), F.col("_prev")))
