"""Summaries kept by run date, and the trend labels that change between them."""

from __future__ import annotations

import datetime as dt
import os
from barwise.plans import jobs
from barwise.sources.tables import DAILY_BARS, read_table


def test_each_run_replaces_only_its_own_date_in_the_summary_history(spark, sf001, scratch):
    history, summaries = os.path.join(scratch, "history"), os.path.join(scratch, "summaries")
    lines, quotes = read_table(spark, sf001, "watchlist_lines"), read_table(spark, sf001, "daily_quotes")
    jobs.seed_store(spark.createDataFrame([], DAILY_BARS), history, "date")
    run = lambda day: jobs.run_daily_refresh(
        spark, lines, quotes, history, os.path.join(scratch, "summary"), dt.date(2026, 7, day), summaries_path=summaries
    )
    run(15)
    first = {tuple(r) for r in jobs.read_summaries(spark, summaries).collect()}
    run(16)
    run(16)
    both = jobs.read_summaries(spark, summaries).collect()
    assert first and {tuple(r) for r in both if r.run_date.day == 15} == first
    later = [tuple(r)[1:] for r in both if r.run_date.day == 16]
    assert sorted(later) == sorted(tuple(r) for r in jobs.read_summary(spark, os.path.join(scratch, "summary")).collect())
    assert max(r.date for r in both if r.run_date.day == 15) <= dt.date(2026, 7, 15)
