"""Labels and derived ratios computed per row from indicator columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.rounding import round_prices

# Trend labels: an English word, one ASCII space, then Japanese text in ASCII
# parentheses ("rising", "falling", "holding").  Published verbatim.
TREND_BULLISH = "Bullish (上昇基調)"
TREND_BEARISH = "Bearish (下降基調)"
TREND_RANGE = "Range (保ち合い)"

# RSI zones: 70 or more is overbought, 30 or less is oversold.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0

# Divergence zones: +5 % or more above the 25-row average is overheated,
# -5 % or less is oversold.
DIVERGENCE_OVERHEATED = 5.0
DIVERGENCE_OVERSOLD = -5.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trend_status(close: Column | str, ma25: Column | str, ma75: Column | str) -> Column:
    """Bullish when close > ma25 > ma75, bearish when close < ma25 < ma75, else range.

    Ties and nulls fall through to the range label.
    """
    c, m25, m75 = _col(close), _col(ma25), _col(ma75)
    return (
        F.when((c > m25) & (m25 > m75), F.lit(TREND_BULLISH))
        .when((c < m25) & (m25 < m75), F.lit(TREND_BEARISH))
        .otherwise(F.lit(TREND_RANGE))
    )


def ma_divergence(close: Column | str, ma25: Column | str) -> Column:
    """Percentage gap of the raw close from the rounded 25-row average.

    0.0 when the average is missing or not positive.
    """
    c, m = _col(close), _col(ma25)
    pct = F.try_divide(c - m, m) * F.lit(100.0)
    return F.when(m > F.lit(0.0), round_prices(pct)).otherwise(F.lit(0.0))


def rsi_zone(rsi14: Column | str) -> Column:
    r = _col(rsi14)
    return (
        F.when(r >= F.lit(RSI_OVERBOUGHT), F.lit("overbought"))
        .when(r <= F.lit(RSI_OVERSOLD), F.lit("oversold"))
        .otherwise(F.lit("neutral"))
    )


def divergence_zone(pct: Column | str) -> Column:
    p = _col(pct)
    return (
        F.when(p >= F.lit(DIVERGENCE_OVERHEATED), F.lit("overheated"))
        .when(p <= F.lit(DIVERGENCE_OVERSOLD), F.lit("oversold"))
        .otherwise(F.lit("neutral"))
    )


def perfect_order(
    close: Column | str, ma25: Column | str, ma75: Column | str, ma200: Column | str
) -> Column:
    """True when close > ma25 > ma75 > ma200; false on ties and nulls."""
    c, a, b, d = _col(close), _col(ma25), _col(ma75), _col(ma200)
    return F.coalesce((c > a) & (a > b) & (b > d), F.lit(False))
