"""Quote validation, quarantine, normalisation, deduplication, merges and the watchlist."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwise.operators import cleaning, merge
from barwise.sources.tables import DAILY_BARS, DAILY_QUOTES, INTRADAY_QUOTES, read_table

NAN = float("nan")
DAY = dt.datetime(2026, 7, 16)


def quotes(spark, rows):
    """rows: (seq, ticker, ts, open, high, low, close, adj_close, volume)."""
    return spark.createDataFrame(rows, DAILY_QUOTES)


def test_daily_filter_and_rejects_split_the_input(spark, odd):
    q = read_table(spark, odd, "daily_quotes")
    kept = cleaning.daily_quote_filter(q).select("seq")
    rejected = cleaning.daily_quote_rejects(q).select("seq")
    assert kept.join(rejected, "seq").count() == 0
    assert kept.count() + rejected.count() == q.count()


def test_daily_reject_reasons_in_order(spark):
    rows = [
        (1, "A", DAY, 10.0, None, 9.0, 10.0, 10.0, 5.0),   # missing high
        (2, "A", DAY, 0.0, 11.0, 9.0, -1.0, 10.0, 5.0),    # close checked before open
        (3, "A", DAY, 0.0, 11.0, 9.0, 10.0, 10.0, 5.0),
        (4, "A", DAY, 10.0, 11.0, 9.0, NAN, 10.0, 5.0),
        (5, "A", DAY, 10.0, -1.0, 0.0, 0.004, None, None),  # passes: high/low unchecked, tiny close
    ]
    out = {r.seq: r.reason for r in cleaning.daily_quote_rejects(quotes(spark, rows)).collect()}
    assert out == {1: "missing_price", 2: "close_not_positive", 3: "open_not_positive", 4: "missing_price"}


def test_normalize_rounds_and_defaults(spark):
    rows = [
        (1, "A", DAY, 2.675, 3.0, 2.0, 0.004, 0.0, NAN),
        (2, "A", DAY, 10.0, 11.0, 9.0, 10.015, 9.123456, 12345.9),
        (3, "A", DAY, 10.0, 11.0, 9.0, 10.0, NAN, None),
    ]
    out = {r.seq: r for r in cleaning.daily_normalize(cleaning.daily_quote_filter(quotes(spark, rows))).collect()}
    assert out[1].open == 2.67 and out[1].close == 0.0 and out[1].adj_close == 0.0 and out[1].volume == 0
    assert out[2].close == 10.02 or out[2].close == 10.01
    assert out[2].close == round(10.015, 2) and out[2].adj_close == 9.12 and out[2].volume == 12345
    assert out[3].adj_close == 10.0 and out[3].volume == 0
    assert out[1].date == dt.date(2026, 7, 16)


def test_quote_window_bounds(spark):
    rows = [
        (1, "A", dt.datetime(2024, 7, 16, 23, 59), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (2, "A", dt.datetime(2024, 7, 17), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (3, "A", dt.datetime(2026, 7, 17, 23, 0), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (4, "A", dt.datetime(2026, 7, 18), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    kept = sorted(r.seq for r in cleaning.daily_quote_window(quotes(spark, rows)).collect())
    assert kept == [2, 3]


def test_dedup_first_prefers_earliest_valid_arrival(spark):
    rows = [
        (1, "A", DAY, 10.0, 11.0, 9.0, -5.0, 10.0, 1.0),   # invalid first arrival
        (2, "A", DAY, 10.0, 11.0, 9.0, 10.5, 10.5, 1.0),
        (3, "A", DAY, 10.0, 11.0, 9.0, 10.6, 10.6, 1.0),
    ]
    n = cleaning.daily_normalize(cleaning.daily_quote_filter(quotes(spark, rows)))
    out = merge.daily_dedup_first(n).collect()
    assert len(out) == 1 and out[0].seq == 2 and out[0].close == 10.5


def _bars(spark, rows):
    return spark.createDataFrame(rows, DAILY_BARS)


def test_merge_stored_wins_and_only_adds_dates(spark):
    d1, d2 = dt.date(2026, 7, 15), dt.date(2026, 7, 16)
    stored = _bars(spark, [("A", d1, 1.0, 1.0, 1.0, 100.0, None, None)])
    fetched = spark.createDataFrame(
        [("A", d1, 5, 2.0, 2.0, 2.0, 101.0, 7, 101.0), ("A", d2, 6, 2.0, 2.0, 2.0, 102.0, 7, 102.0),
         ("B", d2, 7, 3.0, 3.0, 3.0, 50.0, 1, 50.0)],
        "ticker string, date date, seq bigint, open double, high double, low double, close double, "
        "volume bigint, adj_close double",
    )
    out = {(r.ticker, r.date): r for r in merge.history_merge(stored, fetched).collect()}
    assert out[("A", d1)].close == 100.0 and out[("A", d1)].volume is None
    assert out[("A", d2)].close == 102.0 and out[("B", d2)].close == 50.0
    up = {(r.ticker, r.date): r for r in merge.history_upsert(stored, fetched).collect()}
    since = fetched.agg(F.min("date")).first()[0]
    parted = merge.history_upsert(stored, fetched, since).collect()
    assert len(parted) == len(up) and {(r.ticker, r.date): r for r in parted} == up
    assert up[("A", d1)].close == 101.0
    again = merge.history_merge(merge.history_merge(stored, fetched), fetched)
    assert again.exceptAll(merge.history_merge(stored, fetched)).count() == 0


def test_bad_stored_row_is_replaced(spark):
    d1 = dt.date(2026, 7, 15)
    stored = cleaning.history_filter(_bars(spark, [("A", d1, 1.0, 1.0, 1.0, 0.0, 1, 1.0)]))
    fetched = spark.createDataFrame(
        [("A", d1, 5, 2.0, 2.0, 2.0, 101.0, 7, 101.0)],
        "ticker string, date date, seq bigint, open double, high double, low double, close double, "
        "volume bigint, adj_close double",
    )
    assert merge.history_merge(stored, fetched).first().close == 101.0


def test_history_filter_keeps_values_and_nulls_nan(spark):
    d = dt.date(2026, 7, 15)
    rows = [("A", d, NAN, 1.0, 1.0, 10.123, None, None), ("A", d + dt.timedelta(1), 1.0, 1.0, 1.0, NAN, 1, 1.0),
            ("A", d + dt.timedelta(2), 1.0, 1.0, 1.0, -3.0, 1, 1.0)]
    out = cleaning.history_filter(_bars(spark, rows)).collect()
    assert len(out) == 1 and out[0].open is None and out[0].close == 10.123


def test_intraday_filter_and_rejects_split_the_input(spark, odd):
    q = read_table(spark, odd, "intraday_quotes")
    kept = cleaning.intraday_filter(cleaning.intraday_sanitize(q)).select("seq")
    rejected = cleaning.intraday_quote_rejects(q).select("seq")
    assert kept.join(rejected, "seq").count() == 0
    assert kept.count() + rejected.count() == q.count()


def test_intraday_repeats_last_valid_wins(spark):
    rows = [
        (1, "A", "2026-07-14 09:15:00", 99.0, 101.0, 98.0, 100.0, 10.0),
        (2, "A", "2026-07-14T00:15:00Z", 0.0, 101.0, 98.0, 101.0, 11.0),
        (3, "A", "2026-07-14 09:15:00+09:00", 99.0, 101.0, 98.0, 0.0, 12.0),
    ]
    q = spark.createDataFrame(rows, INTRADAY_QUOTES)
    out = merge.intraday_dedup_last(cleaning.intraday_filter(cleaning.intraday_sanitize(q))).collect()
    assert len(out) == 1 and out[0].close == 101.0 and out[0].open is None and out[0].volume == 11


def test_intraday_window_is_per_ticker(spark):
    rows = []
    seq = 0
    for ticker, days in (("A", range(7, 18)), ("B", range(7, 15))):
        for d in days:
            seq += 1
            rows.append((seq, ticker, f"2026-07-{d:02d} 09:00:00", 1.0, 1.0, 1.0, 1.0, 1.0))
    q = spark.createDataFrame(rows, INTRADAY_QUOTES)
    kept = cleaning.intraday_quote_window(q).collect()
    days = {t: sorted(int(r.bar_time[8:10]) for r in kept if r.ticker == t) for t in ("A", "B")}
    assert days == {"A": [13, 14, 15, 16, 17], "B": [10, 11, 12, 13, 14]}
