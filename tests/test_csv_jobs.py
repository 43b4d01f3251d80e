"""Jobs over CSV stores, restated adjustments and summaries that are replaced whole."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barwise.operators.adjustment import restated_adjustments, split_adjusted_bars
from barwise.plans import jobs
from test_jobs import BARS, _history, _quotes, _watchlist

DAY = dt.date(2026, 7, 17)


@pytest.fixture()
def store(scratch):
    """Made-up files: a current one, one without adjusted closes, and one of a ticker that nobody lists."""
    folder = os.path.join(scratch, "daily")
    os.makedirs(folder)
    texts = {
        "AA1.T": "date,open,high,low,close,volume,adj_close\n2026-07-14,0.1,0.3,0.1,0.30000000000000004,9007199254740993,0.1\n",
        "BB2.T": "date,close,open,high,low,volume\n2026-07-14,7,7,7,7,\n",
        "CC3.T": "date,close\n2026-07-14,9\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(text)
    return folder


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_a_checked_price_of_nearly_nothing_stays_through_later_runs(spark, scratch):
    path, summary = os.path.join(scratch, "history"), os.path.join(scratch, "summary")
    jobs.run_daily_refresh(spark, _watchlist(spark, "AA1.T"), _quotes(spark, ("AA1.T", "2026-07-14", 0.004)), path, summary, DAY)
    later = jobs.run_daily_refresh(spark, _watchlist(spark, "AA1.T"), _quotes(spark, ("AA1.T", "2026-07-15", 3.0)), path, summary, DAY)
    assert [(r.date.day, r.close) for r in later.history.orderBy("date").collect()] == [(14, 0.0), (15, 3.0)]


def test_adjusted_closes_follow_a_split(spark, scratch):
    stored = _history(spark, ("AA1.T", "2026-07-13", 200.0), ("AA1.T", "2026-07-14", 202.0), ("AA1.T", "2026-07-15", 101.0), ("AA1.T", "2026-07-16", 103.0))
    fetched = spark.createDataFrame([("AA1.T", dt.date(2026, 7, 13), 100.0), ("AA1.T", dt.date(2026, 7, 15), 101.0)], "ticker string, date date, fetched double")
    restated = restated_adjustments(stored, fetched)
    assert [r.adj_close for r in restated.orderBy("date").collect()] == [100.0, 202.0, 101.0, 103.0]
    assert rows(restated_adjustments(restated, fetched)) == rows(restated)
    assert [r.close for r in split_adjusted_bars(stored, fetched).orderBy("date").collect()] == [100.0, 101.0, 101.0, 103.0]
    bare = spark.createDataFrame([("BB2.T", dt.date(2026, 7, 13), 8.0, None, 6.0, 7.0, None, None)], BARS)
    (only,) = split_adjusted_bars(bare, fetched).collect()
    assert (only.open, only.high, only.close, only.volume) == (8.0, None, 7.0, None)


def test_restating_the_store_twice_changes_nothing(spark, scratch):
    path, summary = os.path.join(scratch, "history"), os.path.join(scratch, "summary")
    jobs.seed_store(_history(spark, ("AA1.T", "2020-01-06", 200.0), ("AA1.T", "2026-07-14", 200.0)), path, "date")
    quotes = _quotes(spark, ("AA1.T", "2026-07-14", 100.0))
    once = jobs.run_adjustment_restate(spark, quotes, path, summary, DAY)
    assert [(r.close, r.adj_close, r.ma5) for r in once.history.orderBy("date").collect()] == [(200.0, 100.0, 100.0)] * 2
    first = rows(once.history)
    assert rows(jobs.run_adjustment_restate(spark, quotes, path, summary, DAY).history) == first
    assert jobs.read_summary(spark, summary).count() == 2
