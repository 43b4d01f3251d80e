"""Readers of stored files: per-ticker CSV history and the watchlist text file."""

from __future__ import annotations

import datetime as dt
import os


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_cli_query_writes_csv(spark, sf001, scratch):
    from barwise.plans.cli import main

    out = os.path.join(scratch, "summary")
    main(["query", "latest_summary", "--tables", sf001, "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() > 0 and back.columns[:3] == ["ticker", "date", "close"]
