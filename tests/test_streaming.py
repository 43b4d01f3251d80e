"""Stream-driven jobs: final state equals the batch result, also across a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pyarrow.parquet as pq
from barwise.operators.cleaning import DEFAULT_AS_OF
from barwise.plans import jobs
from barwise.sources.tables import TRADE_TICKS, read_table
from barwise.streaming import refresh


def _same(a, b):
    """Equal as multisets of rows (collected: exceptAll trips over deduplicated inputs in Spark 4.1)."""
    cols = sorted(a.columns)
    assert cols == sorted(b.columns)

    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    return rows(a) == rows(b)


def land(spark, df, order_col, landing, name, chunks, start=0, stop=None):
    """Write ``df`` in ``order_col`` order as numbered files ``name-<i>.parquet`` (one per delivery)."""
    os.makedirs(landing, exist_ok=True)
    table = df.orderBy(order_col).toArrow()
    size = -(-table.num_rows // chunks)
    for i in range(start, stop if stop is not None else chunks):
        part = table.slice(i * size, size)
        pq.write_table(part, os.path.join(landing, f"{name}-{i:04d}.parquet"))
        time.sleep(0.05)  # keep modification times in delivery order


def test_quotes_that_no_longer_matter_are_not_kept(spark, sf001):
    quotes = read_table(spark, sf001, "intraday_quotes")
    kept = refresh.last_quotes(quotes)
    listed = quotes.select("ticker").distinct()
    assert kept.count() == kept.selectExpr("ticker", "bar_time").distinct().count() < quotes.count()
    assert _same(jobs.intraday_new_bars(kept, listed), jobs.intraday_new_bars(quotes, listed))
    assert refresh.last_quotes(kept).count() == kept.count()


def trades_in_a_folder(spark, scratch):
    """A table that is a folder of several files, with trades made up for the tests."""
    at = lambda minute: dt.datetime(2026, 7, 13, 1, minute, tzinfo=dt.timezone.utc)
    trades = [(1, "AA1.T", at(0), 10.0, 100), (2, "AA1.T", at(5), 12.0, 100), (3, "AA1.T", at(20), 11.0, 100)]
    spark.createDataFrame(trades, TRADE_TICKS).repartition(3).write.parquet(os.path.join(scratch, "trade_ticks.parquet"))
