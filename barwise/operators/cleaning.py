"""Validation and normalisation of landed quotes.

Daily quotes become 7-column daily bars; 15-minute quotes become intraday
bars in Tokyo wall time.  Each filter has a matching ``*_rejects`` operator
that keeps the dropped rows, with the first check they fail, in a quarantine
table, so the kept and rejected outputs split the input exactly.

Apart from ``intraday_quote_window`` (which ranks each ticker's distinct
dates, a small aggregate, and semi-joins the quotes back), every operator is
a row-local projection or filter: no shuffle, inside whole-stage code
generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.rounding import clean_double, round_prices
from barwise.functions.timeconv import day_start, to_exchange_time, trade_date

CHECKED = "week52_high_confidence"  # every bar that a refresh has written has this indicator
PRICE_COLUMNS = ["open", "high", "low", "close"]

# Run date of the reference data set and the length of the daily fetch window.
DEFAULT_AS_OF = _dt.date(2026, 7, 17)
DEFAULT_WINDOW_MONTHS = 24
DEFAULT_INTRADAY_DAYS = 5


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


# --------------------------------------------------------------------------
# Daily quotes
# --------------------------------------------------------------------------


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _minus_months(day: _dt.date, months: int) -> _dt.date:
    """``add_months`` semantics: same day of month, clamped to the month's end."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (nxt - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(day.day, last_day))


def window_start(as_of=DEFAULT_AS_OF, months: int = DEFAULT_WINDOW_MONTHS) -> _dt.date:
    """The first trading date of the window of :func:`daily_quote_window`."""
    return _minus_months(_as_date(as_of), months)


def daily_quote_window(
    quotes: DataFrame, as_of=DEFAULT_AS_OF, months: int = DEFAULT_WINDOW_MONTHS
) -> DataFrame:
    """Quotes whose trading date lies in ``[as_of - months, as_of]``, both inclusive.

    The bounds are written on ``ts`` itself (exchange-local midnight to the
    next midnight) so the range reaches the Parquet scan as pushed filters.
    """
    end = _as_date(as_of)
    start = window_start(end, months)
    ts = F.col("ts")
    return quotes.filter((ts >= day_start(start)) & (ts < day_start(end + _dt.timedelta(days=1))))


def daily_quote_filter(quotes: DataFrame) -> DataFrame:
    """Keep quotes with all four prices present, close > 0 and open > 0 (raw values)."""
    ok = _present("open") & _present("high") & _present("low") & _present("close")
    return quotes.filter(ok & (F.col("close") > 0) & (F.col("open") > 0))


def daily_reject_reason() -> Column:
    """First failing validation check of a daily quote, or null when it passes."""
    missing = ~(_present("open") & _present("high") & _present("low") & _present("close"))
    return (
        F.when(missing, F.lit("missing_price"))
        .when(F.col("close") <= 0, F.lit("close_not_positive"))
        .when(F.col("open") <= 0, F.lit("open_not_positive"))
    )


def daily_quote_rejects(quotes: DataFrame) -> DataFrame:
    """Quarantine: ``(seq, ticker, reason)`` for every quote the validation drops."""
    return (
        quotes.select("seq", "ticker", daily_reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def adj_close_fallback() -> Column:
    """The adjusted close when present and positive, else the raw close (unrounded)."""
    adj = clean_double("adj_close")
    return F.when(adj > 0, adj).otherwise(clean_double("close"))


def volume_default(c: str = "volume") -> Column:
    """Volume truncated toward zero to a whole number; null or NaN gives 0, one too large for a bigint null."""
    return F.coalesce(clean_double(c), F.lit(0.0)).try_cast("bigint")


def daily_normalize(valid_quotes: DataFrame) -> DataFrame:
    """Valid quotes -> ``seq`` plus the seven base columns of a daily bar."""
    return valid_quotes.select(
        "seq",
        "ticker",
        trade_date("ts").alias("date"),
        *[round_prices(c).alias(c) for c in PRICE_COLUMNS],
        volume_default().alias("volume"),
        round_prices(adj_close_fallback()).alias("adj_close"),
    )


def fetched_daily_bars(quotes: DataFrame, as_of=DEFAULT_AS_OF, months: int = DEFAULT_WINDOW_MONTHS) -> DataFrame:
    """Windowed, validated and normalised daily quotes (not yet deduplicated)."""
    return daily_normalize(daily_quote_filter(daily_quote_window(quotes, as_of, months)))


# --------------------------------------------------------------------------
# Stored history
# --------------------------------------------------------------------------


def history_filter(history: DataFrame) -> DataFrame:
    """Stored bars whose close is present and positive; NaN elsewhere becomes null.

    Values are not rounded and nothing else is checked.  Rows with indicators
    were written by a refresh, which had checked them: a quote of 0.004 is
    valid and stored as 0.00.
    """
    close = clean_double("close")
    if CHECKED in history.columns:
        known = F.col(CHECKED).isNotNull()
        return history.filter(known | (close > 0)).select(
            "ticker", "date", *[clean_double(c).alias(c) for c in PRICE_COLUMNS],
            F.col("volume").cast("bigint").alias("volume"), clean_double("adj_close").alias("adj_close"),
        )
    return history.filter(F.col("close") > 0).select(  # in this plain form the scan can use it; NaN passes here
        "ticker",
        "date",
        *[clean_double(c).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
        clean_double("adj_close").alias("adj_close"),
    ).filter(close > 0)


def base_projection(history: DataFrame) -> DataFrame:
    """The eight base columns of stored history; absent columns become typed nulls.

    Old indicator columns are discarded, since they are always recomputed.
    """
    types = {
        "ticker": "string", "date": "date", "open": "double", "high": "double",
        "low": "double", "close": "double", "volume": "bigint", "adj_close": "double",
    }
    present = set(history.columns)
    return history.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
            for c, t in types.items()
        ]
    )


# --------------------------------------------------------------------------
# 15-minute quotes
# --------------------------------------------------------------------------


def with_exchange_time(quotes: DataFrame) -> DataFrame:
    """Add ``datetime``: the bar start as Tokyo wall time (null when unreadable)."""
    return quotes.withColumn("datetime", to_exchange_time("bar_time"))


def _positive_price(c: str) -> Column:
    x = clean_double(c)
    return F.when(x > 0, round_prices(x))


def intraday_sanitize(quotes: DataFrame) -> DataFrame:
    """Prices: null when missing or not positive, else rounded; volume: whole number."""
    return quotes.select(
        "seq",
        "ticker",
        to_exchange_time("bar_time").alias("datetime"),
        *[_positive_price(c).alias(c) for c in PRICE_COLUMNS],
        volume_default().alias("volume"),
    )


def intraday_filter(clean: DataFrame) -> DataFrame:
    """Keep sanitised quotes with a readable time and a positive rounded close."""
    return clean.filter(F.col("datetime").isNotNull() & (F.col("close") > 0))


def intraday_reject_reason() -> Column:
    """First failing check of a raw 15-minute quote, or null when it passes."""
    close = clean_double("close")
    return (
        F.when(to_exchange_time("bar_time").isNull(), F.lit("bad_time"))
        .when(close.isNull(), F.lit("missing_close"))
        .when(~(round_prices(close) > 0), F.lit("close_not_positive"))
    )


def intraday_quote_rejects(quotes: DataFrame) -> DataFrame:
    """Quarantine: ``(seq, ticker, reason)`` for every quote the cleaning drops."""
    return (
        quotes.select("seq", "ticker", intraday_reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def intraday_quote_window(quotes: DataFrame, days: int = DEFAULT_INTRADAY_DAYS) -> DataFrame:
    """Each ticker's quotes on its own ``days`` latest Tokyo dates.

    The dates come from every readable row, valid or not.  The ranking runs
    over the distinct ``(ticker, date)`` pairs only (a partial aggregate, a
    few rows per ticker and day), and the quotes are then kept by a semi
    join on those pairs, so no task ever sorts a ticker's raw quotes.
    """
    dated = quotes.withColumn("_date", F.to_date(to_exchange_time("bar_time"))).filter(
        F.col("_date").isNotNull()
    )
    latest = (
        dated.select("ticker", "_date")
        .distinct()
        .withColumn("_rank", F.dense_rank().over(Window.partitionBy("ticker").orderBy(F.col("_date").desc())))
        .filter(F.col("_rank") <= days)
        .drop("_rank")
    )
    return dated.join(latest, ["ticker", "_date"], "left_semi").select(*quotes.columns)
