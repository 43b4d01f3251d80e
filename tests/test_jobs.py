"""Refresh jobs: what they write, what they leave alone, and reruns."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from barwise.operators.cleaning import DEFAULT_AS_OF
from barwise.plans import jobs
from barwise.sources.tables import read_table


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "runs", "**", "*.parquet"), recursive=True)}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_refresh_fails_before_writing_on_unreadable_history(spark, sf001, scratch):
    history_path = os.path.join(scratch, "history")
    summary_path = os.path.join(scratch, "summary")
    jobs.seed_store(read_table(spark, sf001, "daily_history"), history_path, "date")
    victim = sorted(_files(history_path))[0]
    with open(victim, "wb") as fh:
        fh.write(b"this is not parquet")  # deliberately corrupted file, made up for the test
    before = _files(history_path)
    with pytest.raises(Exception):
        jobs.run_daily_refresh(
            spark, read_table(spark, sf001, "watchlist_lines"), read_table(spark, sf001, "daily_quotes"),
            history_path, summary_path, DEFAULT_AS_OF,
        )
    assert _files(history_path) == before
    assert not os.path.exists(summary_path)


def test_intraday_refresh_keeps_failed_and_unlisted_snapshots(spark, sf001, scratch):
    snapshot_path = os.path.join(scratch, "snapshot")
    snapshot = read_table(spark, sf001, "intraday_snapshot")
    jobs.seed_store(snapshot, snapshot_path, "datetime")
    lines = read_table(spark, sf001, "watchlist_lines")
    quotes = read_table(spark, sf001, "intraday_quotes")
    result = jobs.run_intraday_refresh(spark, lines, quotes, snapshot_path)
    final = result.snapshot.cache()
    refreshed = {r.ticker for r in result.coverage.filter("succeeded").collect()}
    kept = final.filter(~F.col("ticker").isin(list(refreshed)))
    original = snapshot.filter(~F.col("ticker").isin(list(refreshed)))
    assert _same(kept, original)
    assert final.groupBy("ticker", "datetime").count().filter("count > 1").count() == 0
    again = jobs.run_intraday_refresh(spark, lines, quotes, snapshot_path)
    assert _same(final, again.snapshot)


BARS = "ticker string, date date, open double, high double, low double, close double, volume bigint, adj_close double"


def _history(spark, *rows):
    return spark.createDataFrame([(t, dt.date.fromisoformat(d), c, c, c, c, 100, c) for t, d, c in rows], BARS)


def _quotes(spark, *rows):
    schema = "seq bigint, ticker string, ts timestamp_ntz, open double, high double, low double, close double, adj_close double, volume double"
    # Prices made up for the tests.
    return spark.createDataFrame([(k, t, dt.datetime.fromisoformat(d), c, c, c, c, c, 100.0) for k, (t, d, c) in enumerate(rows)], schema)


def _watchlist(spark, *tickers):
    return spark.createDataFrame(list(enumerate(tickers)), "line_no bigint, line string")


def test_quotes_count_up_to_the_day_of_the_run(spark, scratch):
    today = jobs.exchange_today()
    path = os.path.join(scratch, "history")
    result = jobs.run_daily_refresh(spark, _watchlist(spark, "AA1.T"), _quotes(spark, ("AA1.T", today.isoformat(), 10.0)), path, os.path.join(scratch, "summary"))
    assert [r.date for r in result.history.collect()] == [today]


def test_an_existing_store_is_not_seeded_again(spark, scratch):
    path = os.path.join(scratch, "history")
    jobs.seed_store(_history(spark, ("AA1.T", "2020-01-06", 5.0)), path, "date")
    with pytest.raises(FileExistsError):
        jobs.seed_store(_history(spark, ("AA1.T", "2020-01-06", 6.0)), path, "date")


def test_stored_rows_without_a_positive_close_are_not_returned(spark, scratch):
    path = os.path.join(scratch, "history")
    jobs.seed_store(_history(spark, ("AA1.T", "2020-01-06", 0.0), ("BB2.T", "2020-01-06", 7.0)), path, "date")
    result = jobs.run_daily_refresh(spark, _watchlist(spark, "AA1.T", "BB2.T"), _quotes(spark), path, os.path.join(scratch, "summary"), DEFAULT_AS_OF)
    assert [r.ticker for r in result.history.collect()] == ["BB2.T"]
