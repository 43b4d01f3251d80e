"""Scalar column functions: the two rounding rules, exchange time, labels."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.functions.labels import (
    TREND_BEARISH,
    TREND_BULLISH,
    TREND_RANGE,
    divergence_zone,
    ma_divergence,
    perfect_order,
    rsi_zone,
    trend_status,
)
from barwise.functions.rounding import round_indicators, round_prices
from barwise.functions.timeconv import to_exchange_time, trade_date


def _values():
    rng = random.Random(7)
    vals = [0.125, 2.675, 0.015, 0.025, -2.675, 0.004, -0.0, 0.0, 1e17, 123.455, 1.005, 8466.0]
    for _ in range(20000):
        k = rng.randint(-10**7, 10**7)
        vals.append(k / 1000 + rng.choice([0.0, 0.0005, -0.0005]))
        vals.append(rng.uniform(-1e5, 1e5))
    return vals


def test_rounding_documented_ties(spark):
    df = spark.createDataFrame([(v,) for v in [0.125, 2.675, 0.015, 0.025]], "x double")
    rows = df.select(round_prices("x").alias("p"), round_indicators("x").alias("i")).collect()
    assert [r.p for r in rows] == [0.12, 2.67, 0.01, 0.03]
    assert [r.i for r in rows] == [0.12, 2.68, 0.02, 0.02]


def test_rounding_matches_python_and_numpy(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", round_prices("x").alias("p"), round_indicators("x").alias("i")).collect()
    for r in rows:
        assert repr(r.p) == repr(round(r.x, 2) + 0.0), r
        assert repr(r.i) == repr(float(np.round(r.x, 2)) + 0.0), r


def test_rounding_null_nan_and_negative_zero(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-0.0,), (-0.004,)], "x double")
    rows = df.select(round_prices("x").alias("p"), round_indicators("x").alias("i")).collect()
    assert rows[0].p is None and rows[0].i is None
    assert rows[1].p is None and rows[1].i is None
    for r in rows[2:]:
        assert repr(r.p) == "0.0" and repr(r.i) == "0.0"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-07-14T00:15:00Z", dt.datetime(2026, 7, 14, 9, 15)),
        ("2026-07-14 09:15:00+09:00", dt.datetime(2026, 7, 14, 9, 15)),
        ("2026-07-14 09:15:00.5", dt.datetime(2026, 7, 14, 9, 15)),
        ("2026-07-14 09:15:00.999999+09:00", dt.datetime(2026, 7, 14, 9, 15)),
        ("2026-07-13T23:45:00.25Z", dt.datetime(2026, 7, 14, 8, 45)),
        ("2026-07-14 09:15:00-05:00", dt.datetime(2026, 7, 14, 23, 15)),
        ("2026-07-14 09:15:00+0530", dt.datetime(2026, 7, 14, 12, 45)),
        ("not a time", None),
        ("2026-13-14 09:15:00", None),
        ("", None),
        (None, None),
    ],
)
def test_exchange_time_forms(spark, text, expected):
    # The session zone is America/New_York: the result must not depend on it.
    row = spark.createDataFrame([(text,)], "s string").select(to_exchange_time("s").alias("t")).first()
    assert row.t == expected


def test_exchange_time_type_is_wall_clock(spark):
    df = spark.createDataFrame([("2026-07-14T00:15:00Z",)], "s string").select(to_exchange_time("s").alias("t"))
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_trade_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 17, 0, 0),)], "ts timestamp_ntz")
    assert df.select(trade_date("ts").alias("d")).first().d == dt.date(2026, 7, 17)


def test_trend_labels_and_ties(spark):
    rows = [(105.0, 100.0, 95.0), (90.0, 95.0, 100.0), (100.0, 100.0, 95.0), (None, 1.0, 2.0), (1.0, None, 2.0)]
    df = spark.createDataFrame(rows, "c double, m25 double, m75 double")
    out = [r.t for r in df.select(trend_status("c", "m25", "m75").alias("t")).collect()]
    assert out == [TREND_BULLISH, TREND_BEARISH, TREND_RANGE, TREND_RANGE, TREND_RANGE]
    assert TREND_BULLISH == "Bullish (上昇基調)"


def test_divergence_and_zones(spark):
    rows = [(110.0, 100.0), (94.99, 100.0), (100.0, None), (100.0, 0.0), (105.0, 100.0)]
    df = spark.createDataFrame(rows, "c double, m double")
    out = df.select(ma_divergence("c", "m").alias("d")).collect()
    assert [r.d for r in out] == [10.0, -5.01, 0.0, 0.0, 5.0]
    zones = spark.createDataFrame([(5.0,), (-5.0,), (4.99,), (70.0,), (30.0,)], "x double").select(
        divergence_zone("x").alias("dz"), rsi_zone("x").alias("rz")
    ).collect()
    assert [z.dz for z in zones] == ["overheated", "oversold", "neutral", "overheated", "overheated"]
    assert [z.rz for z in zones] == ["oversold", "oversold", "oversold", "overbought", "oversold"]


def test_perfect_order_is_strict(spark):
    rows = [(4.0, 3.0, 2.0, 1.0), (4.0, 3.0, 3.0, 1.0), (4.0, 3.0, 2.0, None)]
    df = spark.createDataFrame(rows, "c double, a double, b double, d double")
    assert [r.p for r in df.select(perfect_order("c", "a", "b", "d").alias("p")).collect()] == [True, False, False]


def test_rounding_stays_in_codegen(spark):
    from planinfo import plan_text

    df = spark.range(10).select(round_prices(F.col("id") / 7).alias("p"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "* Project" in plan and "codegen id" in plan


def test_rounding_properties_over_generated_prices(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    values = st.one_of(
        st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
        st.integers(min_value=-10**9, max_value=10**9).map(lambda k: k / 200.0),  # exact half-hundredths
        st.integers(min_value=-10**9, max_value=10**9).map(lambda k: k / 1000.0),
    )

    @settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(values, min_size=1, max_size=200))
    def check(batch):
        df = spark.createDataFrame([(v,) for v in batch], "x double")
        for r in df.select("x", round_prices("x").alias("p"), round_indicators("x").alias("i")).collect():
            assert repr(r.p) == repr(round(r.x, 2) + 0.0), r
            assert repr(r.i) == repr(float(np.round(r.x, 2)) + 0.0), r

    check()
