"""Screens without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import math

from barwise.operators import screens, summary
from barwise.operators.cleaning import history_filter
from barwise.sources.tables import read_table


def _by_ticker(rows):
    out = collections.defaultdict(list)
    for r in rows:
        out[r["ticker"]].append(r)
    for v in out.values():
        v.sort(key=lambda r: r["date"])
    return out


def test_volume_surge_matches_brute_force(spark, odd):
    stored = history_filter(read_table(spark, odd, "daily_history"))
    series = _by_ticker([r.asDict() for r in stored.collect()])
    got = {r.ticker: r for r in screens.volume_surge(stored).collect()}
    assert set(got) == set(series)
    for ticker, rows in series.items():
        last = rows[-1]
        prior = [r["volume"] for r in rows[-21:-1] if r["volume"] is not None]
        mean = sum(prior) / len(prior) if prior else None
        g = got[ticker]
        assert g.date == last["date"] and g.volume == last["volume"] and g.prior_bars == len(prior)
        if mean is None:
            assert g.avg_volume is None
        else:
            assert math.isclose(g.avg_volume, mean, rel_tol=1e-12)
        ratio = last["volume"] / mean if (mean and mean > 0 and last["volume"] is not None) else None
        if ratio is None:
            assert g.volume_ratio is None and g.surge is False
        else:
            assert math.isclose(g.volume_ratio, ratio, rel_tol=1e-12) and g.surge == (ratio >= 2.0)


def test_momentum_top3_matches_brute_force(spark, sf001):
    stored = history_filter(read_table(spark, sf001, "daily_history"))
    summ = summary.latest_summary(stored)
    per = _by_ticker([r.asDict() for r in summ.collect()])
    scored = []
    for ticker, rows in per.items():
        base = rows[0]["close"] - rows[0]["change"]
        if base > 0:
            scored.append(((rows[-1]["close"] - base) / base * 100.0, ticker))
    scored.sort(key=lambda t: (-t[0], t[1]))
    got = screens.momentum_top(summ).orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2, 3][: len(scored)]
    assert [r.ticker for r in got] == [t for _, t in scored[:3]]
    for r, (m, _) in zip(got, scored):
        assert math.isclose(r.momentum_pct, m, rel_tol=1e-12)
