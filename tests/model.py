"""A plain-Python model of the indicator rules, used as a brute-force oracle.

Written directly from the rules (row frames, seeds, gap handling, warm-up),
one ticker at a time, with no pandas and no Spark.  Values are unrounded
unless a function says otherwise.
"""

from __future__ import annotations

import math


def round_half_even_2(x):
    """Scale by 100 in doubles, round half to even, unscale."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return round(x * 100.0) / 100.0 + 0.0


def round_exact_2(x):
    """The hundredth nearest to the exact binary value (ties to even)."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return round(x, 2) + 0.0


def near_tie(x, rel=1e-9):
    """True when ``x`` lies within ``rel`` (relative) of a half-hundredth."""
    if x is None:
        return False
    scaled = x * 100.0
    frac = scaled - math.floor(scaled)
    return abs(frac - 0.5) * 0.01 <= rel * max(abs(x), 1e-300)


def ewm(xs, alpha, min_periods=0):
    """Recursive smoothing: seed on the first value, repeat on gaps, re-weight after gaps."""
    out = []
    y = None
    nobs = 0
    gap = 0
    for x in xs:
        if x is None:
            if y is not None:
                gap += 1
            out.append(y if (y is not None and nobs >= min_periods) else None)
            continue
        nobs += 1
        if y is None:
            y = x
        else:
            k = (1.0 - alpha) ** (gap + 1)
            if x != y:
                y = (k * y + alpha * x) / (k + alpha)
        gap = 0
        out.append(y if nobs >= min_periods else None)
    return out


def _window(values, i, n):
    return [v for v in values[max(0, i - n + 1): i + 1] if v is not None]


def indicators(rows):
    """``rows``: dicts with date, open, high, low, close, volume, adj_close for ONE ticker.

    Returns one dict per row (date order) with unrounded indicator parts.
    """
    rows = sorted(rows, key=lambda r: r["date"])
    has_adj = any(r["adj_close"] is not None for r in rows)
    px = [r["adj_close"] if has_adj else r["close"] for r in rows]
    high = [r["high"] for r in rows]
    low = [r["low"] for r in rows]
    n = len(rows)
    gain, loss, tr = [], [], []
    for i in range(n):
        prev = px[i - 1] if i > 0 else None
        d = px[i] - prev if (px[i] is not None and prev is not None) else None
        gain.append(None if d is None else (d if d > 0 else 0.0))
        loss.append(None if d is None else (-d if d < 0 else 0.0))
        terms = []
        if high[i] is not None and low[i] is not None:
            terms.append(high[i] - low[i])
        if high[i] is not None and prev is not None:
            terms.append(abs(high[i] - prev))
        if low[i] is not None and prev is not None:
            terms.append(abs(low[i] - prev))
        tr.append(max(terms) if terms else None)
    e12 = ewm(px, 2.0 / 13.0)
    e26 = ewm(px, 2.0 / 27.0)
    line = [None if a is None or b is None else a - b for a, b in zip(e12, e26)]
    signal = ewm(line, 2.0 / 10.0)
    g = ewm(gain, 1.0 / 14.0, 14)
    lo = ewm(loss, 1.0 / 14.0, 14)
    atr = ewm(tr, 1.0 / 14.0, 14)
    out = []
    for i in range(n):
        rec = {"date": rows[i]["date"], "px": px[i], "ema12": e12[i], "gain": gain[i], "loss": loss[i], "tr": tr[i]}
        for w in (5, 25, 75, 200):
            vals = _window(px, i, w)
            rec[f"ma{w}"] = sum(vals) / len(vals) if vals else None
        vals = _window(px, i, 20)
        if vals:
            m = sum(vals) / len(vals)
            s = math.sqrt(sum((v - m) ** 2 for v in vals) / len(vals))
            rec.update(bb_mid=m, bb_upper=m + 2 * s, bb_lower=m - 2 * s)
        else:
            rec.update(bb_mid=None, bb_upper=None, bb_lower=None)
        if g[i] is None or lo[i] is None or lo[i] == 0:
            rec["rsi14"] = None
        else:
            rec["rsi14"] = 100.0 - 100.0 / (1.0 + g[i] / lo[i])
        rec["macd"] = line[i]
        rec["macd_signal"] = signal[i]
        rec["macd_hist"] = None if line[i] is None or signal[i] is None else line[i] - signal[i]
        rec["atr14"] = atr[i]
        hv = _window(high, i, 252)
        rec["week52_high"] = max(hv) if hv else None
        rec["week52_high_confidence"] = "full" if len(hv) >= 252 else "partial"
        out.append(rec)
    return out


def rounded_matches(actual, unrounded):
    """Does a rounded output agree with the exact value, allowing 0.01 at a near-tie?"""
    expected = round_half_even_2(unrounded)
    if actual is None or expected is None:
        return actual is None and expected is None
    if actual == expected:
        return True
    return near_tie(unrounded) and abs(actual - expected) <= 0.0100001
