"""Deduplication and merges of daily and intraday bars.

Keys are ``(ticker, date)`` for daily bars and ``(ticker, datetime)`` for
15-minute bars.  Which row wins depends on arrival order (``seq``) and on
the side of a merge, never on chance: ``dropDuplicates`` is not used where a
specific row must win.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.sources.tables import BASE_COLUMNS

INTRADAY_COLUMNS = ["ticker", "datetime", "open", "high", "low", "close", "volume"]


def _pick(rows: DataFrame, keys: list[str], order_col: str, keep: str) -> DataFrame:
    """One row per key: the one with the smallest (``first``) or largest (``last``) order value.

    ``order_col`` must be unique within a key (an arrival number), so a
    ``min_by``/``max_by`` per column picks every column from the same row.
    Each aggregate buffer is then fixed-width, so Spark hash-aggregates and
    combines map-side before the shuffle; a key with many arrivals is never
    gathered in one place.
    """
    others = [c for c in rows.columns if c not in keys]
    pick = F.min_by if keep == "first" else F.max_by
    values = [
        (F.min(order_col) if keep == "first" else F.max(order_col)).alias(c) if c == order_col
        else pick(F.col(c), F.col(order_col)).alias(c)
        for c in others
    ]
    return rows.groupBy(*keys).agg(*values)


def daily_dedup_first(normalized: DataFrame) -> DataFrame:
    """One normalised daily quote per ``(ticker, date)``: the smallest ``seq``."""
    out = _pick(normalized, ["ticker", "date"], "seq", "first")
    return out.select("ticker", "date", "seq", "open", "high", "low", "close", "volume", "adj_close")


def intraday_dedup_last(valid: DataFrame) -> DataFrame:
    """One 15-minute bar per ``(ticker, datetime)``: the largest ``seq`` among valid rows."""
    out = _pick(valid, ["ticker", "datetime"], "seq", "last")
    return out.select(*INTRADAY_COLUMNS)


def watchlist_restrict(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ticker equals a listed ticker exactly.

    A left semi join: each row is kept once however often its ticker is
    listed.  The watchlist grows with the number of tickers, so no broadcast
    is forced; adaptive execution turns the join into a broadcast at run
    time when the measured watchlist is under the broadcast threshold.
    """
    return rows.join(tickers.select("ticker").distinct(), "ticker", "left_semi").select(*rows.columns)


def _merge_by_ticker(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Union both sides and keep one row per ``(ticker, date)``: the stored one, else the first arrival.

    The union is hash-partitioned by ticker first: the
    per-key window is then satisfied locally, and so is every later window
    or grouping by ticker, so the whole refresh shuffles once.
    """
    s = stored.select(*BASE_COLUMNS).withColumn("_side", F.lit(0)).withColumn(
        "_seq", F.lit(None).cast("bigint")
    )
    f_cols = [F.col(c) for c in BASE_COLUMNS]
    f = fetched.select(
        *f_cols,
        F.lit(1).alias("_side"),
        (F.col("seq") if "seq" in fetched.columns else F.lit(None).cast("bigint")).alias("_seq"),
    )
    both = s.unionByName(f).repartition("ticker")
    w = Window.partitionBy("ticker", "date").orderBy(F.col("_side"), F.col("_seq").asc_nulls_first())
    return (
        both.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*BASE_COLUMNS)
    )


def history_merge(stored: DataFrame, fetched: DataFrame, partitioned: bool = False) -> DataFrame:
    """Insert-only merge: every stored row unchanged, plus fetched rows of new dates.

    Both sides hold a date of a ticker once.  Unless the result is to be ``partitioned`` by ticker,
    stored rows stay where they are and only their keys are shuffled.
    """
    if partitioned:
        return _merge_by_ticker(stored, fetched)
    new = fetched.join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return stored.select(*BASE_COLUMNS).unionByName(new.select(*BASE_COLUMNS))


def history_upsert(stored: DataFrame, fetched: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Restating merge: a fetched row replaces the stored row of the same date.

    Both sides hold a date of a ticker once.  With ``since``, the first date that ``fetched`` may
    hold, older stored rows stay where they are and only newer ones are joined.
    """
    recent = F.lit(True) if since is None else F.coalesce(F.col("date") >= F.lit(since), F.lit(True))
    kept = stored.where(recent).join(fetched.select("ticker", "date"), ["ticker", "date"], "left_anti")
    rows = kept.select(*BASE_COLUMNS).unionByName(fetched.select(*BASE_COLUMNS))
    return rows if since is None else rows.unionByName(stored.where(~recent).select(*BASE_COLUMNS))
