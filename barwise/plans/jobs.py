"""The refresh jobs: daily (merge, recompute, rewrite, publish) and intraday (replace snapshots).

Daily refresh, as one plan:

    watchlist -> listed tickers
    stored history (declared schema) -> base columns -> drop bad closes -> listed only
    landed quotes -> listed only -> 2-year window -> validate -> normalise -> first arrival
    union, one shuffle by ticker -> stored row wins per date -> 14 indicators
    checkpoint (the store is about to be replaced; both outputs reuse the result)
    -> replace each listed ticker's rows in the store
    -> publish the last 3 bars per ticker as one table sorted by ticker and date

Unlisted tickers' rows are never touched.  A rerun with the same
inputs rewrites the same rows: the merge is insert-only and indicators are
recomputed over whole series.  Backfilling older dates is the same job fed
with quotes that precede the stored range.

Intraday refresh replaces a listed ticker's snapshot only when the ticker has
new bars; every other ticker keeps its stored rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import adjustment, cleaning, merge
from barwise.operators.coverage import intraday_load_coverage
from barwise.operators.indicators import indicator_frame
from barwise.operators.summary import SUMMARY_BARS, summary_columns
from barwise.plans.storage import (
    ensure_checkpoint_dir,
    new_run_dir,
    replace_partitions,
    replace_table,
    sub_path,
)
from barwise.plans.versioned import current_index, publish_table, read_published, read_versioned, replace_tickers
from barwise.sources.tables import (
    BASE_COLUMNS,
    DAILY_BARS,
    INDICATOR_COLUMNS,
    INTRADAY_BARS,
    SUMMARY_COLUMNS,
    read_table,
)
from barwise.sources.watchlist import listed_tickers

# Schema of the daily history store: base bars plus indicators.
HISTORY_STORE = (
    "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, adj_close DOUBLE, "
    "ma5 DOUBLE, ma25 DOUBLE, ma75 DOUBLE, ma200 DOUBLE, rsi14 DOUBLE, macd DOUBLE, "
    "macd_signal DOUBLE, macd_hist DOUBLE, bb_upper DOUBLE, bb_mid DOUBLE, bb_lower DOUBLE, "
    "atr14 DOUBLE, week52_high DOUBLE, week52_high_confidence STRING, ticker STRING"
)

SNAPSHOT_STORE = (
    "datetime TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "ticker STRING"
)


def exchange_today() -> dt.date:
    """Today's date at the exchange, in Tokyo."""
    return dt.datetime.now(dt.timezone(dt.timedelta(hours=9))).date()


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_history_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily history (base columns only); an absent store is empty history.

    Read with a declared schema, so a ticker partition value that looks
    numeric stays a string.  Old indicator columns are dropped.
    """
    stored = read_versioned(spark, path, HISTORY_STORE)
    return cleaning.base_projection(_empty(spark, DAILY_BARS) if stored is None else stored)


def listed_history(spark: SparkSession, path: str, listed: DataFrame) -> DataFrame:
    """The stored bars and indicators of listed tickers; a row that no refresh has checked needs a positive close."""
    stored = read_versioned(spark, path, HISTORY_STORE)
    stored = _empty(spark, HISTORY_STORE) if stored is None else stored
    usable = (F.nanvl("close", F.lit(0.0)) > 0) | F.col(cleaning.CHECKED).isNotNull()
    return stored.where(usable).join(listed, "ticker", "left_semi").select(*BASE_COLUMNS, *INDICATOR_COLUMNS)


def read_snapshot_store(spark: SparkSession, path: str) -> DataFrame:
    snap = read_versioned(spark, path, SNAPSHOT_STORE)
    return (_empty(spark, INTRADAY_BARS) if snap is None else snap).select(*merge.INTRADAY_COLUMNS)


def seed_store(rows: DataFrame, path: str, sort_col: str) -> None:
    """Write an initial store from a table; an existing store is never replaced."""
    if current_index(rows.sparkSession, path)[1] is not None:
        raise FileExistsError(f"{path} already holds a store; seed only new ones")
    replace_tickers(rows.sparkSession, rows, path, [sort_col])


@dataclass
class DailyRefresh:
    history: DataFrame
    summary: DataFrame
    history_path: str
    summary_path: str


def merged_history(
    stored: DataFrame, quotes: DataFrame, tickers: DataFrame, as_of=cleaning.DEFAULT_AS_OF
) -> DataFrame:
    """Listed tickers' stored bars plus fetched bars of new dates, one shuffle of bars by ticker.

    Repeated arrivals are collapsed first by a hash aggregate that combines
    within each task before its shuffle, so even a quote delivered millions
    of times reaches the merge as one row; stored rows are unique per date.
    """
    stored_ok = merge.watchlist_restrict(cleaning.history_filter(stored), tickers)
    fetched = merge.daily_dedup_first(
        cleaning.fetched_daily_bars(merge.watchlist_restrict(quotes, tickers), as_of)
    )
    return merge.history_merge(stored_ok, fetched, partitioned=True)


def run_daily_refresh(
    spark: SparkSession,
    watchlist_lines: DataFrame,
    quotes: DataFrame,
    history_path: str,
    summary_path: str,
    as_of: dt.date | None = None,
    quoted_tickers_only: bool = False,
    quarantine_path: str | None = None,
    summaries_path: str | None = None,
) -> DailyRefresh:
    """Apply the daily refresh, as :func:`apply_daily_refresh` does, and read back what the stores then hold."""
    summary = apply_daily_refresh(
        spark, watchlist_lines, quotes, history_path, summary_path, as_of, quoted_tickers_only, quarantine_path, summaries_path
    )
    rewritten = listed_history(spark, history_path, listed_tickers(watchlist_lines))
    published = read_summary(spark, summary_path)
    if published is None:
        published = summary.limit(0)
    return DailyRefresh(rewritten, published, history_path, summary_path)


def apply_daily_refresh(
    spark: SparkSession,
    watchlist_lines: DataFrame,
    quotes: DataFrame,
    history_path: str,
    summary_path: str,
    as_of: dt.date | None = None,
    quoted_tickers_only: bool = False,
    quarantine_path: str | None = None,
    summaries_path: str | None = None,
) -> DataFrame:
    """Merge new quotes into the history store, recompute indicators, rewrite and publish; returns the summary.

    Quotes count up to ``as_of``, by default the exchange's date when the run starts.
    With ``quoted_tickers_only`` only listed tickers present in ``quotes`` are
    recomputed and rewritten, and their rows replace theirs in the published
    summary; that is how a stream applies one micro-batch.  With
    ``quarantine_path`` the listed tickers' quotes of the window that fail
    validation are written there with the first check they fail, once the
    stored history has been read and before any store is touched.  With
    ``summaries_path`` the summary is also kept there under its run date, where
    it replaces that date's rows only.
    """
    ensure_checkpoint_dir(spark)
    as_of = as_of or exchange_today()
    listed = listed_tickers(watchlist_lines)
    scope = listed
    if quoted_tickers_only:
        scope = listed.join(quotes.select("ticker").distinct(), "ticker", "left_semi")
    stored = read_versioned(spark, history_path, HISTORY_STORE)
    merged = merged_history(_empty(spark, DAILY_BARS) if stored is None else stored, quotes, scope, as_of)
    frame = indicator_frame(merged, keep=("_prev_close", "_rn", "_rows")).checkpoint(eager=True)

    if quarantine_path is not None:
        window = cleaning.daily_quote_window(merge.watchlist_restrict(quotes, listed), as_of)
        replace_table(cleaning.daily_quote_rejects(window), quarantine_path)

    # The indicator pass already holds each ticker's rows in one task, so the
    # store is written with each ticker in one file without another shuffle.
    history = frame.select(*BASE_COLUMNS, *INDICATOR_COLUMNS)
    replace_tickers(spark, history, history_path, ["date"], clustered=True)

    latest = frame.filter(F.col("_rn") > F.col("_rows") - F.lit(SUMMARY_BARS))
    summary = latest.select(*summary_columns()).select(*SUMMARY_COLUMNS)
    if quoted_tickers_only:
        previous = read_summary(spark, summary_path)
        if previous is not None:
            kept = previous.join(scope, "ticker", "left_anti")
            summary = kept.unionByName(summary).checkpoint(eager=True)
    if not summary.isEmpty():
        publish_table(summary.orderBy("ticker", "date"), summary_path)
    if summaries_path is not None:
        replace_partitions(summary.withColumn("run_date", F.lit(as_of)), summaries_path, "run_date", ["ticker", "date"])
    return summary


def read_summary(spark: SparkSession, path: str) -> DataFrame | None:
    """The published summary, or None when nothing has been published yet."""
    published = read_published(spark, path)
    return None if published is None else published.select(*SUMMARY_COLUMNS)


def daily_refresh_from_tables(spark: SparkSession, tables_dir: str, as_of=cleaning.DEFAULT_AS_OF) -> DailyRefresh:
    """Run the daily refresh on a new store seeded from the ``daily_history`` table.

    Everything is written below a fresh run folder of the checkpoint directory.
    """
    run = new_run_dir(spark, "daily-refresh")
    history_path = sub_path(run, "history")
    summary_path = sub_path(run, "summary")
    seed_store(read_table(spark, tables_dir, "daily_history"), history_path, "date")
    return run_daily_refresh(
        spark,
        read_table(spark, tables_dir, "watchlist_lines"),
        read_table(spark, tables_dir, "daily_quotes"),
        history_path,
        summary_path,
        as_of,
        quarantine_path=sub_path(run, "quarantine"),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Every published summary with its run date."""
    return spark.read.parquet(path).select("run_date", *SUMMARY_COLUMNS)


def daily_summaries_from_tables(spark: SparkSession, tables_dir: str, last_run: dt.date = cleaning.DEFAULT_AS_OF, runs: int = 5) -> DataFrame:
    """The summaries of several daily refreshes in a row, each on the history that the one before left."""
    run = new_run_dir(spark, "daily-summaries")
    history_path, summaries_path = sub_path(run, "history"), sub_path(run, "summaries")
    seed_store(read_table(spark, tables_dir, "daily_history"), history_path, "date")
    for back in reversed(range(runs)):
        apply_daily_refresh(
            spark, read_table(spark, tables_dir, "watchlist_lines"), read_table(spark, tables_dir, "daily_quotes"),
            history_path, sub_path(run, "summary"), last_run - dt.timedelta(days=back), summaries_path=summaries_path,
        )
    return read_summaries(spark, summaries_path)


def run_adjustment_restate(
    spark: SparkSession, quotes: DataFrame, history_path: str, summary_path: str, as_of: dt.date | None = None
) -> DailyRefresh:
    """Bring the store's adjusted closes up to date, with all indicators and the published summary.

    A repair for all tickers, listed or not: no dates are added, and nothing but adjusted closes and
    what follows from them changes.  A second run changes nothing.
    """
    ensure_checkpoint_dir(spark)
    stored = read_versioned(spark, history_path, HISTORY_STORE)
    known = cleaning.history_filter(_empty(spark, HISTORY_STORE) if stored is None else stored)
    fetched = adjustment.fetched_adjustments(quotes, as_of or exchange_today())
    bars = adjustment.restated_adjustments(known, fetched)
    frame = indicator_frame(bars, keep=("_prev_close", "_rn", "_rows")).checkpoint(eager=True)
    replace_tickers(spark, frame.select(*BASE_COLUMNS, *INDICATOR_COLUMNS), history_path, ["date"], clustered=True)
    latest = frame.filter(F.col("_rn") > F.col("_rows") - F.lit(SUMMARY_BARS)).select(*summary_columns()).select(*SUMMARY_COLUMNS)
    if not latest.isEmpty():
        publish_table(latest.orderBy("ticker", "date"), summary_path)
    rewritten = read_versioned(spark, history_path, HISTORY_STORE)
    rewritten = (_empty(spark, HISTORY_STORE) if rewritten is None else rewritten).where(F.col(cleaning.CHECKED).isNotNull())
    return DailyRefresh(rewritten.select(*BASE_COLUMNS, *INDICATOR_COLUMNS), latest, history_path, summary_path)


def run_split_adjustment(spark: SparkSession, stored: DataFrame, quotes: DataFrame, adjusted_path: str, as_of: dt.date | None = None) -> DataFrame:
    """Keep the stored history on today's share basis in a table of its own; the stored one is only read."""
    ensure_checkpoint_dir(spark)
    fetched = adjustment.fetched_adjustments(quotes, as_of or exchange_today())
    restated = adjustment.split_adjusted_history(cleaning.history_filter(stored), fetched).checkpoint(eager=True)
    replace_tickers(spark, restated, adjusted_path, ["date"])
    adjusted = read_versioned(spark, adjusted_path, HISTORY_STORE)
    return adjusted.select(*[c for c in [*BASE_COLUMNS, *INDICATOR_COLUMNS] if c != "adj_close"])


# ---------------------------------------------------------------------------
# Intraday
# ---------------------------------------------------------------------------


@dataclass
class IntradayRefresh:
    snapshot: DataFrame
    coverage: DataFrame
    snapshot_path: str


def intraday_new_bars(quotes: DataFrame, tickers: DataFrame, days: int = cleaning.DEFAULT_INTRADAY_DAYS) -> DataFrame:
    """Listed tickers' deduplicated valid bars on each ticker's own last ``days`` dates.

    Each ticker's kept dates come from its distinct dates, a small
    aggregate.  Quotes of other dates go first, in a semi join that adaptive
    execution broadcasts when the date list is small; then the last valid
    arrival per bar is picked by a hash aggregate that combines within each
    task before its shuffle.
    """
    listed = merge.watchlist_restrict(quotes, tickers)
    valid = cleaning.intraday_filter(cleaning.intraday_sanitize(listed))
    dated = listed.select("ticker", F.to_date(cleaning.to_exchange_time("bar_time")).alias("_date"))
    kept_dates = (
        dated.filter(F.col("_date").isNotNull())
        .distinct()
        .withColumn("_rank", F.dense_rank().over(Window.partitionBy("ticker").orderBy(F.col("_date").desc())))
        .filter(F.col("_rank") <= days)
        .drop("_rank")
    )
    kept = valid.withColumn("_date", F.to_date("datetime")).join(kept_dates, ["ticker", "_date"], "left_semi")
    return merge.intraday_dedup_last(kept.drop("_date"))


def run_intraday_refresh(
    spark: SparkSession,
    watchlist_lines: DataFrame,
    quotes: DataFrame,
    snapshot_path: str,
    days: int = cleaning.DEFAULT_INTRADAY_DAYS,
    quarantine_path: str | None = None,
) -> IntradayRefresh:
    """Replace each listed ticker's snapshot that has new bars; keep all others.

    With ``quarantine_path`` the listed tickers' quotes that cleaning rejects
    are written there with the first check they fail.
    """
    ensure_checkpoint_dir(spark)
    tickers = listed_tickers(watchlist_lines)
    if quarantine_path is not None:
        listed_quotes = merge.watchlist_restrict(quotes, tickers)
        replace_table(cleaning.intraday_quote_rejects(listed_quotes), quarantine_path)
    new = intraday_new_bars(quotes, tickers, days).checkpoint(eager=True)
    replace_tickers(spark, new, snapshot_path, ["datetime"])
    snapshot = read_snapshot_store(spark, snapshot_path)
    return IntradayRefresh(snapshot, intraday_load_coverage(tickers, new), snapshot_path)


def intraday_refresh_from_tables(
    spark: SparkSession, tables_dir: str, days: int = cleaning.DEFAULT_INTRADAY_DAYS
) -> IntradayRefresh:
    """Run the intraday refresh on a new snapshot store seeded from ``intraday_snapshot``."""
    run = new_run_dir(spark, "intraday-refresh")
    snapshot_path = sub_path(run, "snapshot")
    seed_store(read_table(spark, tables_dir, "intraday_snapshot"), snapshot_path, "datetime")
    return run_intraday_refresh(
        spark,
        read_table(spark, tables_dir, "watchlist_lines"),
        read_table(spark, tables_dir, "intraday_quotes"),
        snapshot_path,
        days,
        quarantine_path=sub_path(run, "quarantine"),
    )
