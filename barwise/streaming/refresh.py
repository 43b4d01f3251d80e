"""The refresh jobs driven by streams of landed quotes.

Both use ``foreachBatch``: each micro-batch runs the batch job on the
tickers it touches.  Recursive indicators depend on a ticker's whole series
(an old bar inserted late changes every later value), so per-key running
state would go stale; recomputing the touched tickers' series from the
store is exact.  Every batch step is idempotent (insert-only merges and
partition replacements computed from stored inputs), so a micro-batch
replayed after a failure leaves the same result, and the stream checkpoint
records which landed files were applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.timeconv import to_exchange_time
from barwise.operators import cleaning, merge
from barwise.plans import jobs
from barwise.plans.storage import sub_path
from barwise.plans.versioned import read_versioned, replace_tickers
from barwise.sources.tables import INTRADAY_QUOTES
from barwise.sources.watchlist import listed_tickers


def _start(stream: DataFrame, handler, checkpoint_path: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_daily_refresh_stream(
    spark: SparkSession,
    quotes: DataFrame,
    watchlist_lines: DataFrame,
    history_path: str,
    summary_path: str,
    checkpoint_path: str,
    as_of: dt.date | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Merge each micro-batch of daily quotes into the history store and republish the summary.

    Before streaming, one pass computes indicators for every listed ticker
    from the stored history, so tickers that never receive a quote are
    summarised too.  Then each batch recomputes only the tickers it quotes.
    Without ``as_of`` each batch takes quotes up to the exchange's date at that time.
    """
    jobs.apply_daily_refresh(
        spark, watchlist_lines, quotes.sparkSession.createDataFrame([], quotes.schema),
        history_path, summary_path, as_of,
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.apply_daily_refresh(
            spark, watchlist_lines, batch, history_path, summary_path, as_of, quoted_tickers_only=True
        )

    return _start(quotes, apply_batch, checkpoint_path, available_now, processing_time)


def last_quotes(quotes: DataFrame, days: int = cleaning.DEFAULT_INTRADAY_DAYS) -> DataFrame:
    """One quote for each bar of a ticker's last ``days`` dates: the last valid arrival, or the last one if none is valid."""
    window = cleaning.intraday_quote_window(quotes, days).withColumn("_bar", to_exchange_time("bar_time"))
    place = F.struct(cleaning.intraday_reject_reason().isNull(), "seq")
    return window.groupBy("ticker", "_bar").agg(F.max_by(F.struct(*quotes.columns), place).alias("quote")).select("quote.*")


def start_intraday_refresh_stream(
    spark: SparkSession,
    quotes: DataFrame,
    watchlist_lines: DataFrame,
    previous_snapshot: DataFrame,
    work_path: str,
    checkpoint_path: str,
    days: int = cleaning.DEFAULT_INTRADAY_DAYS,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep each listed ticker's 15-minute snapshot current as quotes stream in.

    Of the quotes received so far, only those that can still matter are kept, in a store by ticker:
    for each bar of a ticker's own last ``days`` dates its last valid quote, or its last one.  A
    date that has left these days never comes back, since later quotes only add dates.  A batch
    joins what is kept of the tickers it touches, and the batch job's rules are applied to that:
    new bars replace a ticker's snapshot, and a ticker without new bars gets its rows from
    ``previous_snapshot`` back (or none, if it had none there).  So the work of a batch depends on
    its tickers, not on how many batches came before, and repeating one changes nothing.
    """
    kept_path, snapshot_path = sub_path(work_path, "kept"), sub_path(work_path, "snapshot")
    listed = listed_tickers(watchlist_lines)
    columns = [c.split(" ")[0] for c in INTRADAY_QUOTES.split(", ")]

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        touched = listed.join(batch.select("ticker").distinct(), "ticker", "left_semi")
        known, received = read_versioned(spark, kept_path, INTRADAY_QUOTES), batch.select(*columns)
        if known is not None:
            received = received.unionByName(known.select(*columns))
        received = last_quotes(received.join(touched, "ticker", "left_semi").select(*columns), days).checkpoint(eager=True)
        new = jobs.intraday_new_bars(received, touched, days)
        restored = previous_snapshot.join(touched, "ticker", "left_semi").join(
            new.select("ticker").distinct(), "ticker", "left_anti"
        )
        rows = new.unionByName(restored.select(*merge.INTRADAY_COLUMNS)).checkpoint(eager=True)
        stored = jobs.read_snapshot_store(spark, snapshot_path)
        emptied = touched.join(rows.select("ticker").distinct(), "ticker", "left_anti").join(
            stored.select("ticker").distinct(), "ticker", "left_semi"
        )
        replace_tickers(spark, received, kept_path, ["seq"])
        replace_tickers(spark, rows, snapshot_path, ["datetime"], emptied=emptied)

    return _start(quotes, apply_batch, checkpoint_path, available_now, processing_time)
