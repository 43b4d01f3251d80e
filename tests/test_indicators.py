"""Indicators: hand-worked edge cases, a brute-force model over real tables, and properties."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import model
from barwise.operators.indicators import technical_indicators
from barwise.operators import indicators, summary
from barwise.operators.cleaning import history_filter
from barwise.sources.tables import DAILY_BARS, read_table

D0 = dt.date(2024, 1, 1)


def bars(spark, closes, ticker="T1", highs=None, lows=None, adj=None, start=D0):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else (c + 1 if c is not None else None)
        lo = lows[i] if lows else (c - 1 if c is not None else None)
        a = adj[i] if adj is not None else None
        rows.append((ticker, start + dt.timedelta(days=i), c, h, lo, c, 1000, a))
    return spark.createDataFrame(rows, DAILY_BARS)


def by_date(df):
    return sorted(df.collect(), key=lambda r: r.date)


def test_one_bar(spark):
    df = bars(spark, [105.0], highs=[110.0], lows=[90.0])
    r = by_date(indicators.technical_indicators(df))[0]
    assert (r.ma5, r.ma25, r.ma75, r.ma200) == (105.0, 105.0, 105.0, 105.0)
    assert (r.bb_upper, r.bb_mid, r.bb_lower) == (105.0, 105.0, 105.0)
    assert r.rsi14 == 50.0 and (r.macd, r.macd_signal, r.macd_hist) == (0.0, 0.0, 0.0)
    assert r.atr14 is None and r.week52_high == 110.0 and r.week52_high_confidence == "partial"
    s = summary.latest_summary(df).first()
    assert s.change == 0.0 and s.change_pct == 0.0 and s.trend_status == "Range (保ち合い)"


def test_two_bars(spark):
    r = by_date(indicators.technical_indicators(bars(spark, [100.0, 113.0])))[1]
    assert r.ma5 == 106.5
    assert (r.macd, r.macd_signal, r.macd_hist) == (1.04, 0.21, 0.83)
    assert (r.bb_upper, r.bb_mid, r.bb_lower) == (119.5, 106.5, 93.5)
    s = by_date(summary.latest_summary(bars(spark, [100.0, 113.0])))[1]
    assert s.change == 13.0 and s.change_pct == 13.0


def test_rsi_only_rising_and_only_falling(spark):
    up = by_date(indicators.rsi(bars(spark, [100.0 + i for i in range(20)])))
    assert all(r.rsi14 == 50.0 for r in up)
    down = by_date(indicators.rsi(bars(spark, [200.0 - i for i in range(20)])))
    assert all(r.rsi14 == 50.0 for r in down[:14])
    assert all(r.rsi14 == 0.0 for r in down[14:])


def test_flat_series_atr(spark):
    df = bars(spark, [100.0] * 20, highs=[101.0] * 20, lows=[99.0] * 20)
    rows = by_date(indicators.technical_indicators(df))
    assert all(r.atr14 is None for r in rows[:13])
    assert all(r.atr14 == 2.0 for r in rows[13:])
    assert all((r.bb_upper, r.bb_lower) == (100.0, 100.0) for r in rows)


def test_true_range_mixes_bases(spark):
    rows = [
        ("T1", D0, 100.0, 100.0, 100.0, 100.0, 1, 50.0),
        ("T1", D0 + dt.timedelta(days=1), 100.0, 101.0, 99.0, 100.0, 1, 50.0),
    ]
    out = by_date(indicators.true_range(spark.createDataFrame(rows, DAILY_BARS)))
    assert out[1].tr == 51.0


def test_smoothing_gap_rule(spark):
    from barwise.operators.smoothing import Smoothing, smooth_per_ticker

    df = spark.createDataFrame([("T", 1, 10.0), ("T", 2, None), ("T", 3, 20.0)], "ticker string, n int, x double")
    out = smooth_per_ticker(df, [Smoothing("y", "x", 1.0 / 14.0)], order_col="n").orderBy("n").collect()
    assert [round(r.y, 6) for r in out] == [10.0, 10.0, 10.765027]
    assert out[2].y == pytest.approx(model.ewm([10.0, None, 20.0], 1.0 / 14.0)[2], rel=1e-12)


def test_partial_and_missing_adjusted_close(spark):
    partial = bars(spark, [10.0, 20.0], adj=[None, 18.0])
    rows = by_date(indicators.sma(partial))
    assert [r.ma5 for r in rows] == [None, 18.0]
    basis = by_date(indicators.price_basis_table(partial))
    assert [r.px for r in basis] == [None, 18.0]
    none = by_date(indicators.sma(bars(spark, [10.0, 20.0])))
    assert [r.ma5 for r in none] == [10.0, 15.0]


def test_week52_frame_edge(spark):
    highs = [500.0] + [100.0] * 252
    df = bars(spark, [50.0] * 253, highs=highs, lows=[40.0] * 253)
    rows = by_date(indicators.week52_high(df))
    assert rows[250].week52_high_confidence == "partial"
    assert rows[251].week52_high_confidence == "full" and rows[251].week52_high == 500.0
    assert rows[252].week52_high == 100.0


def test_summary_lookback_compares_with_bar_before(spark):
    rows = by_date(summary.latest_summary(bars(spark, [100.0, 110.0, 121.0, 121.0])))
    assert len(rows) == 3
    assert [r.change for r in rows] == [10.0, 11.0, 0.0]


def test_empty_input_gives_empty_output(spark):
    empty = spark.createDataFrame([], DAILY_BARS)
    assert indicators.technical_indicators(empty).count() == 0
    assert summary.latest_summary(empty).count() == 0


def _model_expectations(rows):
    by = collections.defaultdict(list)
    for r in rows:
        by[r["ticker"]].append(r)
    out = {}
    for t, rs in by.items():
        for rec in model.indicators(rs):
            out[(t, rec["date"])] = rec
    return out


ROUNDED = ["ma5", "ma25", "ma75", "ma200", "macd", "macd_signal", "macd_hist", "bb_upper", "bb_mid",
           "bb_lower", "atr14", "week52_high"]


def test_matches_brute_force_model_on_odd_tables(spark, odd):
    stored = history_filter(read_table(spark, odd, "daily_history"))
    expected = _model_expectations([r.asDict() for r in stored.collect()])
    got = indicators.technical_indicators(stored).collect()
    assert len(got) == len(expected)
    bad = []
    for r in got:
        e = expected[(r.ticker, r.date)]
        for c in ROUNDED:
            if not model.rounded_matches(getattr(r, c), e[c]):
                bad.append((r.ticker, r.date, c, getattr(r, c), e[c]))
        rsi = 50.0 if e["rsi14"] is None else e["rsi14"]
        if not model.rounded_matches(r.rsi14, rsi):
            bad.append((r.ticker, r.date, "rsi14", r.rsi14, e["rsi14"]))
        assert r.week52_high_confidence == e["week52_high_confidence"]
        assert 0.0 <= r.rsi14 <= 100.0
        if r.bb_mid is not None:
            assert r.bb_lower <= r.bb_mid <= r.bb_upper
    assert not bad, bad[:10]


def test_unrounded_ema_matches_model(spark, odd):
    stored = history_filter(read_table(spark, odd, "daily_history"))
    expected = _model_expectations([r.asDict() for r in stored.collect()])
    for r in indicators.ewm_price(stored).collect():
        e = expected[(r.ticker, r.date)]["ema12"]
        if e is None:
            assert r.ema12 is None
        else:
            assert math.isclose(r.ema12, e, rel_tol=1e-9)


def test_order_and_partitioning_change_nothing(spark, sf001):
    stored = history_filter(read_table(spark, sf001, "daily_history"))
    a = indicators.technical_indicators(stored)
    shuffled = stored.repartition(7, F.rand(3)).orderBy(F.rand(5))
    b = indicators.technical_indicators(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tickers_do_not_affect_each_other(spark, sf001):
    stored = history_filter(read_table(spark, sf001, "daily_history"))
    one = stored.select("ticker").distinct().orderBy("ticker").first().ticker
    alone = indicators.technical_indicators(stored.filter(F.col("ticker") == one))
    together = indicators.technical_indicators(stored).filter(F.col("ticker") == one)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_appending_bars_leaves_earlier_indicators(spark):
    closes = [100.0 + (i * 7) % 13 for i in range(60)]
    base = indicators.technical_indicators(bars(spark, closes))
    longer = indicators.technical_indicators(bars(spark, closes + [120.0, 90.0]))
    head = longer.filter(F.col("date") < D0 + dt.timedelta(days=60))
    assert base.exceptAll(head).count() == 0


def test_smoothing_is_exact_across_arrow_batch_boundaries(spark, odd):
    stored = history_filter(read_table(spark, odd, "daily_history"))
    expected = _model_expectations([r.asDict() for r in stored.collect()])
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = indicators.ewm_price(stored).collect()
        full = indicators.technical_indicators(stored).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.ticker, r.date)]["ema12"]
        assert (r.ema12 is None and e is None) or math.isclose(r.ema12, e, rel_tol=1e-9)
    for r in full:
        e = expected[(r.ticker, r.date)]
        for c in ("macd", "macd_signal", "atr14"):
            assert model.rounded_matches(getattr(r, c), e[c]), (r.ticker, r.date, c)


def test_moving_averages_agree_with_pandas_rolling(spark, odd):
    import pandas as pd

    stored = history_filter(read_table(spark, odd, "daily_history"))
    pdf = indicators.price_basis_table(stored).toPandas().sort_values(["ticker", "date"])
    got = {(r.ticker, r.date): r for r in indicators.sma(stored).collect()}
    for n in (5, 25, 75, 200):
        rolled = pdf.groupby("ticker")["px"].rolling(n, min_periods=1).mean().reset_index(level=0, drop=True)
        for idx, value in rolled.items():
            key = (pdf.at[idx, "ticker"], pdf.at[idx, "date"])
            expected = None if pd.isna(value) else float(value)
            assert model.rounded_matches(getattr(got[key], f"ma{n}"), expected), (key, n)


def test_extreme_values_of_one_ticker_leave_the_others_alone(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=k) for k in range(30)]
    normal = [("A", d, 10.0, 11.0, 9.0, 10.0 + k % 3, 2**53 + 1 if k else None, None) for k, d in enumerate(days)]
    huge = [("B", d, 1e13, 1e13, 1e13, 1e13, 1, None) for d in days]
    beside = technical_indicators(spark.createDataFrame(normal + huge, DAILY_BARS)).orderBy("ticker", "date").collect()
    alone = technical_indicators(spark.createDataFrame(normal, DAILY_BARS)).orderBy("date").collect()
    assert beside[:30] == alone
    assert [r.volume for r in alone] == [None] + [2**53 + 1] * 29
    assert {r.ma25 for r in beside[30:]} == {1e13}
