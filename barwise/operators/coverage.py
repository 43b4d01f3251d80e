"""Load reports and cross-checks between stored, fetched and intraday data.

All counts are aggregates by key (partial per task, then merged), and the
per-ticker reports are joined to the listed tickers so a ticker without
data still gets a row with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_sides(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)`` with flags for the sides that hold it."""
    s = stored.select("ticker", "date", F.lit(1).alias("_s"), F.lit(0).alias("_f"))
    f = fetched.select("ticker", "date", F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    return s.unionByName(f).groupBy("ticker", "date").agg(
        F.max("_s").alias("in_stored"), F.max("_f").alias("in_fetched")
    )


def daily_load_coverage(listed: DataFrame, stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per listed ticker: stored, fetched and new daily rows, their total, and whether any exist."""
    tickers = listed.select("ticker").distinct()
    keys = _key_sides(
        stored.join(tickers, "ticker", "left_semi"), fetched.join(tickers, "ticker", "left_semi")
    )
    per = keys.groupBy("ticker").agg(
        F.sum("in_stored").alias("stored_rows"),
        F.sum("in_fetched").alias("fetched_rows"),
        F.sum(F.when((F.col("in_fetched") == 1) & (F.col("in_stored") == 0), 1).otherwise(0)).alias("new_rows"),
    )
    out = tickers.join(per, "ticker", "left")
    zero = F.lit(0).cast("bigint")
    stored_rows = F.coalesce(F.col("stored_rows").cast("bigint"), zero)
    new_rows = F.coalesce(F.col("new_rows").cast("bigint"), zero)
    return out.select(
        "ticker",
        stored_rows.alias("stored_rows"),
        F.coalesce(F.col("fetched_rows").cast("bigint"), zero).alias("fetched_rows"),
        new_rows.alias("new_rows"),
        (stored_rows + new_rows).alias("total_rows"),
        ((stored_rows + new_rows) > 0).alias("loaded"),
    )


def intraday_load_coverage(listed: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Per listed ticker: how many new 15-minute bars the refresh loads, and whether it succeeded."""
    tickers = listed.select("ticker").distinct()
    counts = new_bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("new_bars"))
    out = tickers.join(counts, "ticker", "left")
    n = F.coalesce(F.col("new_bars").cast("bigint"), F.lit(0).cast("bigint"))
    return out.select("ticker", n.alias("new_bars"), (n > 0).alias("succeeded"))


def adjustment_drift(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per ticker, dates where stored close or adj_close differ from the provider's current values."""
    s = stored.select("ticker", "date", F.col("close").alias("s_close"), F.col("adj_close").alias("s_adj"))
    f = fetched.select("ticker", "date", F.col("close").alias("f_close"), F.col("adj_close").alias("f_adj"))
    j = s.join(f, ["ticker", "date"])
    close_diff = ~F.col("s_close").eqNullSafe(F.col("f_close"))
    adj_diff = F.col("s_adj").isNull() | ~F.col("s_adj").eqNullSafe(F.col("f_adj"))
    return j.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("common_dates"),
        F.count_if(close_diff).alias("close_mismatches"),
        F.count_if(adj_diff).alias("adj_mismatches"),
    )


def intraday_daily_reconcile(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Per ticker-day on both sides: last 15-minute close and summed volume against the daily quote."""
    days = intraday.groupBy("ticker", F.to_date("datetime").alias("date")).agg(
        F.max_by("close", "datetime").alias("intraday_close"),
        F.sum("volume").cast("bigint").alias("intraday_volume"),
    )
    d = daily.select(
        "ticker", "date", F.col("close").alias("daily_close"), F.col("volume").alias("daily_volume")
    )
    j = d.join(days, ["ticker", "date"])
    ratio = F.when(F.col("daily_volume") != 0, F.try_divide(F.col("intraday_volume"), F.col("daily_volume")))
    return j.select(
        "ticker",
        "date",
        "daily_close",
        "intraday_close",
        (F.col("intraday_close") - F.col("daily_close")).alias("close_diff"),
        "daily_volume",
        "intraday_volume",
        ratio.cast("double").alias("volume_ratio"),
    )
