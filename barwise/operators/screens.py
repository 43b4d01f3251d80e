"""Screens over the indicator table: zones, trend, crossings, risk levels, rankings.

Each screen is a projection of the per-ticker window layout the indicators
already use, so it adds no shuffle beyond the indicator table's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.labels import (
    divergence_zone,
    ma_divergence,
    perfect_order,
    rsi_zone,
    trend_status,
)
from barwise.functions.rounding import round_indicators
from barwise.operators.indicators import (
    WEEK52_ROWS,
    window_parts,
    by_date,
    with_trailing_count,
    with_trailing_max,
    indicator_frame,
)
from barwise.operators.ranking import global_row_number
from barwise.sources.tables import BASE_COLUMNS

# Stop-loss and profit-target distances, in average true ranges from the close.
STOP_ATR_MULTIPLE = 2.0
TARGET_ATR_MULTIPLE = 3.0

# Volume surge: the latest volume against the mean of the previous 20 bars.
SURGE_LOOKBACK = 20
SURGE_RATIO = 2.0

MOMENTUM_TOP = 3


def _averages(bars: DataFrame) -> DataFrame:
    return window_parts(bars.select(*BASE_COLUMNS))


def ma_divergence_table(bars: DataFrame) -> DataFrame:
    a = _averages(bars)
    return a.select("ticker", "date", ma_divergence("close", "ma25").alias("ma25_div_pct"))


def trend_table(bars: DataFrame) -> DataFrame:
    a = _averages(bars)
    return a.select("ticker", "date", trend_status("close", "ma25", "ma75").alias("trend_status"))


def perfect_order_table(bars: DataFrame) -> DataFrame:
    a = _averages(bars)
    return a.select(
        "ticker", "date", perfect_order("close", "ma25", "ma75", "ma200").alias("perfect_order")
    )


def divergence_zones(bars: DataFrame) -> DataFrame:
    d = ma_divergence_table(bars)
    return d.select("ticker", "date", "ma25_div_pct", divergence_zone("ma25_div_pct").alias("zone"))


def rsi_zones(indicators: DataFrame) -> DataFrame:
    return indicators.select("ticker", "date", "rsi14", rsi_zone("rsi14").alias("zone"))


def golden_cross(bars: DataFrame) -> DataFrame:
    """Bars whose rounded MACD histogram turns from negative to positive.

    The previous row's histogram comes from the same per-ticker pass that
    computes the histogram, so no second window (and no second shuffle) is
    needed.
    """
    frame = indicator_frame(bars, keep=("_prev_hist",))
    g = frame.select("ticker", "date", "macd_hist", F.col("_prev_hist").alias("prev_macd_hist"))
    return g.filter((F.col("macd_hist") > 0) & (F.col("prev_macd_hist") < 0))


def risk_columns(close: str = "close", atr: str = "atr14") -> list:
    return [
        (F.col(close) - F.lit(STOP_ATR_MULTIPLE) * F.col(atr)).alias("stop_price"),
        (F.col(close) + F.lit(TARGET_ATR_MULTIPLE) * F.col(atr)).alias("target_price"),
    ]


def latest_flag() -> Column:
    """True on each ticker's latest row, from the date-ordered window the indicators already use."""
    return F.row_number().over(by_date()) == F.count(F.lit(1)).over(
        by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def latest_indicator_rows(bars: DataFrame) -> DataFrame:
    """Each ticker's latest row of the indicator table (plus ``bars``, its row count)."""
    frame = indicator_frame(bars, keep=("_rn", "_rows", "_prev_hist"))
    return frame.filter(F.col("_rn") == F.col("_rows")).withColumnRenamed("_rows", "bars")


def risk_levels(bars: DataFrame) -> DataFrame:
    """Latest bar per ticker with stops 2 ATR below and targets 3 ATR above the raw close."""
    latest = latest_indicator_rows(bars)
    return latest.select("ticker", "date", "close", "atr14", *risk_columns())


def week52_breakout_watch(bars: DataFrame) -> DataFrame:
    """Tickers ranked by how far their latest close stands below the 52-week high."""
    base = bars.select("ticker", "date", "close", "high")
    w = with_trailing_count(with_trailing_max(base, "high", WEEK52_ROWS, "_max"), "high", WEEK52_ROWS, "_n")
    w = w.select(
        "ticker",
        "date",
        "close",
        round_indicators(F.col("_max")).alias("week52_high"),
        F.when(F.col("_n") >= WEEK52_ROWS, F.lit("full")).otherwise(F.lit("partial")).alias("week52_high_confidence"),
        latest_flag().alias("_latest"),
    )
    latest = w.filter("_latest").drop("_latest")
    high = F.col("week52_high")
    gap = F.when(high > 0, F.try_divide(high - F.col("close"), high) * F.lit(100.0))
    scored = latest.withColumn("gap_pct", gap)
    ranked = global_row_number(scored, [F.col("gap_pct").asc_nulls_last(), F.col("ticker").asc()])
    return ranked.select(
        "ticker", "date", "close", "week52_high", "week52_high_confidence", "gap_pct", "rank"
    )


def momentum_top(summary: DataFrame, n: int = MOMENTUM_TOP) -> DataFrame:
    """The ``n`` tickers with the largest gain over their summary window.

    Momentum is the percentage change from the close before the oldest
    summary bar (its close minus its change) to the latest close; the
    latest bar's RSI and trend are shown alongside.  Ties go to the smaller
    ticker.  A distributed top-k: each task keeps its best ``n``.
    """
    first = F.min_by(F.struct("close", "change"), "date")
    last = F.max_by(F.struct("date", "close", "rsi14", "trend_status"), "date")
    per = summary.groupBy("ticker").agg(first.alias("_f"), last.alias("_l"), F.count(F.lit(1)).alias("bars"))
    base = F.col("_f.close") - F.col("_f.change")
    momentum = F.when(base > 0, F.try_divide(F.col("_l.close") - base, base) * F.lit(100.0))
    scored = per.select(
        "ticker",
        F.col("_l.date").alias("date"),
        F.col("_l.close").alias("close"),
        momentum.alias("momentum_pct"),
        F.col("bars"),
        F.col("_l.rsi14").alias("rsi14"),
        F.col("_l.trend_status").alias("trend_status"),
    ).filter(F.col("momentum_pct").isNotNull())
    top = scored.orderBy(F.col("momentum_pct").desc(), F.col("ticker").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("momentum_pct").desc(), F.col("ticker").asc()))
    return top.select(rank.alias("rank"), *scored.columns)


def volume_surge(bars: DataFrame, lookback: int = SURGE_LOOKBACK, ratio: float = SURGE_RATIO) -> DataFrame:
    """Latest bar per ticker with its volume against the mean of the previous ``lookback`` bars.

    ``surge`` is true when the ratio reaches ``ratio``; null volumes are
    skipped in the mean, and the ratio is null without a positive mean.
    """
    prior = by_date().rowsBetween(-lookback, -1)
    w = bars.select(
        "ticker",
        "date",
        "volume",
        F.avg("volume").over(prior).alias("avg_volume"),
        F.count("volume").over(prior).alias("prior_bars"),
        latest_flag().alias("_latest"),
    )
    latest = w.filter("_latest").drop("_latest")
    r = F.when(F.col("avg_volume") > 0, F.try_divide(F.col("volume"), F.col("avg_volume")))
    return latest.select(
        "ticker",
        "date",
        "volume",
        "avg_volume",
        "prior_bars",
        r.alias("volume_ratio"),
        F.coalesce(r >= F.lit(ratio), F.lit(False)).alias("surge"),
    )


def latest_screen(bars: DataFrame) -> DataFrame:
    """One screening row per ticker from its latest bar."""
    f = latest_indicator_rows(bars)
    div = ma_divergence("close", "ma25")
    return f.select(
        "ticker",
        "date",
        "close",
        "rsi14",
        rsi_zone("rsi14").alias("rsi_zone"),
        div.alias("ma25_div_pct"),
        divergence_zone(div).alias("div_zone"),
        trend_status("close", "ma25", "ma75").alias("trend_status"),
        perfect_order("close", "ma25", "ma75", "ma200").alias("perfect_order"),
        F.coalesce((F.col("macd_hist") > 0) & (F.col("_prev_hist") < 0), F.lit(False)).alias("golden_cross"),
        *risk_columns(),
    )
