"""Adjusted closes after splits and dividends: bring stored ones up to date, and put whole bars on today's share basis.

A provider restates all adjusted closes whenever a share splits or pays a dividend,
but only sends the last two years.  What was stored before keeps the old basis.  Where a
date has both a stored and a fetched adjusted close, their ratio tells by how much the
basis has moved since; other dates take over the ratio of such a date.

All windows lie in one ticker's dates, so a table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.rounding import clean_double, round_prices
from barwise.functions.timeconv import trade_date
from barwise.operators import cleaning
from barwise.operators.indicators import technical_indicators
from barwise.sources.tables import BASE_COLUMNS, INDICATOR_COLUMNS


def fetched_adjustments(quotes: DataFrame, as_of=cleaning.DEFAULT_AS_OF) -> DataFrame:
    """The adjusted close (column ``fetched``) of each ticker and date whose first valid quote has one of its own."""
    valid = cleaning.daily_quote_filter(cleaning.daily_quote_window(quotes, as_of))
    own = valid.select("ticker", trade_date("ts").alias("date"), "seq", round_prices(clean_double("adj_close")).alias("adj"))
    return own.groupBy("ticker", "date").agg(F.min_by("adj", "seq").alias("fetched")).where("fetched > 0")


def _nearer(value: Column, one: Column, other: Column) -> Column:
    """Whether `one` is strictly nearer to the value than `other`, as a ratio."""
    apart = lambda x: F.greatest(F.try_divide(value, x), F.try_divide(x, value))
    return other.isNull() | F.coalesce(apart(one) < apart(other), F.lit(False))


def _taken_over(value: str, basis: str) -> Column:
    """For rows without `value`: that of the closest earlier or later row that has one, whichever's `basis` is nearer; 1 if neither has."""
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col(basis).alias("b")))
    earlier = F.last(known, ignorenulls=True).over(Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    later = F.last(known, ignorenulls=True).over(Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1))
    chosen = F.when(earlier.isNotNull() & _nearer(F.col(basis), earlier["b"], later["b"]), earlier["v"]).otherwise(later["v"])
    return F.coalesce(F.col(value), chosen, F.lit(1.0))


def _with_ratio(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    both = stored.join(fetched, ["ticker", "date"], "left")
    return both.withColumn("ratio", F.when(F.col("adj_close") > 0, F.col("fetched") / F.col("adj_close")))


def restated_adjustments(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored bars with today's adjusted closes.

    A fetched one counts as it is.  Other dates are scaled by the ratio of the ticker's next later
    date that has one; after the last such date they stay.
    """
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    scaled = round_prices(F.col("adj_close") * F.coalesce(F.last("ratio", ignorenulls=True).over(later), F.lit(1.0)))
    return _with_ratio(stored, fetched).withColumn("adj_close", F.coalesce("fetched", scaled)).select(*BASE_COLUMNS)


def split_adjusted_bars(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Bars on today's share basis: all four prices scaled as the adjusted close is, which becomes the close.

    A date without a fetched adjusted close takes its ratio from the closest earlier or later date
    that has one, whichever's stored adjusted close is nearer: prices that jumped between two dates
    lie on different sides of a split.  Bars without an adjusted close are scaled like their
    neighbours, compared by close.  ``adj_close`` is null, so indicators follow the new close.
    """
    rated = _with_ratio(stored, fetched).withColumn("_k", _taken_over("ratio", "adj_close"))
    adjusted = rated.withColumn("_adj", F.coalesce("fetched", round_prices(F.col("adj_close") * F.col("_k"))))
    adjusted = adjusted.withColumn("_own", F.when(F.col("_adj") > 0, F.col("_adj") / F.col("close")))
    scaled = adjusted.withColumn("_f", _taken_over("_own", "close"))
    close = F.when(F.col("_adj") > 0, F.col("_adj")).otherwise(F.col("close") * F.col("_f"))
    prices = [round_prices(F.col(c) * F.col("_f")).alias(c) for c in ("open", "high", "low")]
    return scaled.select("ticker", "date", *prices, round_prices(close).alias("close"), "volume", F.lit(None).cast("double").alias("adj_close"))


def split_adjusted_history(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Bars on today's share basis with their indicators, none of which breaks at a split."""
    bars = technical_indicators(split_adjusted_bars(stored, fetched))
    return bars.select(*[c for c in [*BASE_COLUMNS, *INDICATOR_COLUMNS] if c != "adj_close"])
