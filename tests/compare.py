"""Row-set comparison of query results, keyed, with float tolerances."""

from __future__ import annotations

import datetime as dt
import math

# Columns holding values rounded to hundredths, where a value at a rounding
# tie may legitimately differ by 0.01 between engines.
ROUNDED = {
    "ma5", "ma25", "ma75", "ma200", "rsi14", "macd", "macd_signal", "macd_hist", "bb_upper", "bb_mid",
    "bb_lower", "atr14", "week52_high", "change", "change_pct", "ma25_div_pct", "stop_price",
    "target_price",
}

# Labels derived from a rounded value follow it across a tie.
DERIVED = {"zone", "rsi_zone", "div_zone", "trend_status", "perfect_order", "golden_cross", "rank", "gap_pct"}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, col):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return _norm(a) == _norm(b)


def compare(actual: list[dict], expected: list[dict], key: list[str]) -> dict:
    """Differences between two row sets: missing/extra keys, exact and tie-level value mismatches."""
    def index(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[c]) for c in key)
            out.setdefault(k, []).append(r)
        return out

    a, e = index(actual), index(expected)
    report = {"rows": len(actual), "expected_rows": len(expected), "missing": [], "extra": [],
              "duplicates": [], "mismatch": [], "tie_level": 0}
    report["duplicates"] = [k for k, v in a.items() if len(v) > 1][:5]
    for k in e:
        if k not in a:
            report["missing"].append(k)
    for k in a:
        if k not in e:
            report["extra"].append(k)
    for k, rows in a.items():
        if k not in e:
            continue
        ra, re_ = rows[0], e[k][0]
        tie = False
        for col in re_:
            va, ve = ra.get(col), re_[col]
            if _close(va, ve, col):
                continue
            if col in ROUNDED and va is not None and ve is not None and abs(float(va) - float(ve)) <= 0.0100001:
                tie = True
                continue
            report["mismatch"].append((k, col, va, ve))
        report["tie_level"] += int(tie)
    report["missing"] = report["missing"][:5] + ([f"... {len(report['missing'])}"] if len(report["missing"]) > 5 else [])
    report["extra"] = report["extra"][:5] + ([f"... {len(report['extra'])}"] if len(report["extra"]) > 5 else [])
    report["mismatch_count"] = len(report["mismatch"])
    report["mismatch"] = report["mismatch"][:5]
    return report


def run_duckdb(tables_dir: str, sql: str) -> list[dict]:
    import duckdb
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]
