"""Physical plan shape: shuffles, pushdown, pruning, and where Python runs."""

from __future__ import annotations

from barwise.plans import queries
from planinfo import count_nodes, plan_text


def _tree(df):
    return plan_text(df).split("\n\n")[0]


def test_indicator_table_shuffles_once_and_sorts_once(spark, sf001):
    tree = _tree(queries.technical_indicators(spark, sf001))
    assert count_nodes(tree, "Exchange") == 1
    assert count_nodes(tree, "Sort (") == 1
    assert count_nodes(tree, "MapInArrow") == 1
    assert "FlatMapGroupsInPandas" not in tree and "BatchEvalPython" not in tree


def test_screens_add_no_shuffle_after_the_indicators(spark, sf001):
    for name in ("latest_summary", "latest_screen", "golden_cross", "risk_levels", "ticker_status", "recent_bars"):
        tree = _tree(getattr(queries, name)(spark, sf001))
        assert count_nodes(tree, "Exchange") == 1, name
        assert "Aggregate" not in tree, name


def test_windows_are_partitioned(spark, sf001):
    for name in ("technical_indicators", "history_merge", "volume_surge", "intraday_quote_window"):
        plan = plan_text(getattr(queries, name)(spark, sf001))
        for line in plan.splitlines():
            if line.startswith("Arguments:") and "windowspecdefinition" in line:
                assert "windowspecdefinition(ticker" in line, (name, line)


def test_quote_window_is_pushed_to_the_scan(spark, sf001):
    plan = plan_text(queries.daily_quote_window(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(ts" in pushed[0] and "LessThan(ts" in pushed[0]


def test_single_indicator_reads_only_its_columns(spark, sf001):
    plan = plan_text(queries.sma(spark, sf001))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("open:", "high:", "low:", "volume:"):
        assert unused not in schema
