"""Command-line runner for the jobs and queries.

    python -m barwise.plans.cli daily-refresh --tables DIR --history PATH --summary PATH
    python -m barwise.plans.cli csv-refresh --tables DIR --history FOLDER --summary FILE
    python -m barwise.plans.cli intraday-refresh --tables DIR --snapshot PATH
    python -m barwise.plans.cli query latest_summary --tables DIR --out PATH [--format csv]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
cluster defaults set.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from barwise.operators.cleaning import DEFAULT_INTRADAY_DAYS
from barwise.plans import jobs, queries
from barwise.plans.csv_jobs import run_csv_refresh
from barwise.plans.storage import replace_table
from barwise.sources.tables import read_table
from barwise.sources.watchlist import DEFAULT_TICKERS, read_watchlist_text


def _watchlist(spark: SparkSession, args):
    if args.watchlist_file:
        return read_watchlist_text(spark, args.watchlist_file, DEFAULT_TICKERS)
    return read_table(spark, args.tables, "watchlist_lines")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barwise")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-refresh", help="merge new daily quotes, recompute indicators, publish the summary")
    daily.add_argument("--tables", required=True, help="folder with daily_quotes (and watchlist_lines) tables")
    daily.add_argument("--history", required=True, help="the daily history store, partitioned by ticker")
    daily.add_argument("--summary", required=True, help="where the latest summary is published")
    daily.add_argument("--watchlist-file", help="a watchlist text file instead of the watchlist_lines table")
    daily.add_argument("--as-of", type=dt.date.fromisoformat, help="run date, YYYY-MM-DD; by default today in Tokyo")
    daily.add_argument("--seed-from-tables", action="store_true", help="first load the store from daily_history")
    daily.add_argument("--quarantine", help="where rejected quotes are kept, with the check they fail")
    daily.add_argument("--summaries", help="where each run's summary is kept under its run date")

    in_csv = sub.add_parser("csv-refresh", help="the same for history kept as one CSV file per ticker")
    in_csv.add_argument("--tables", required=True, help="folder with daily_quotes (and watchlist_lines) tables")
    in_csv.add_argument("--history", required=True, help="folder of <ticker>.csv files")
    in_csv.add_argument("--summary", required=True, help="the CSV file of the latest summary")
    in_csv.add_argument("--watchlist-file", help="a watchlist text file; ten large companies if it does not exist")
    in_csv.add_argument("--as-of", type=dt.date.fromisoformat, help="run date, YYYY-MM-DD; by default today in Tokyo")

    intraday = sub.add_parser("intraday-refresh", help="replace each listed ticker's 15-minute snapshot")
    intraday.add_argument("--tables", required=True, help="folder with intraday_quotes (and watchlist_lines)")
    intraday.add_argument("--snapshot", required=True, help="the snapshot store, partitioned by ticker")
    intraday.add_argument("--watchlist-file")
    intraday.add_argument("--days", type=int, default=DEFAULT_INTRADAY_DAYS)
    intraday.add_argument("--seed-from-tables", action="store_true", help="first load the store from intraday_snapshot")
    intraday.add_argument("--quarantine", help="where rejected quotes are kept, with the check they fail")

    query = sub.add_parser("query", help="run one query over a tables folder and write its rows")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"barwise-{args.command}").getOrCreate()

    if args.command == "daily-refresh":
        if args.seed_from_tables:
            jobs.seed_store(read_table(spark, args.tables, "daily_history"), args.history, "date")
        jobs.run_daily_refresh(
            spark, _watchlist(spark, args), read_table(spark, args.tables, "daily_quotes"),
            args.history, args.summary, args.as_of, quarantine_path=args.quarantine, summaries_path=args.summaries,
        )
    elif args.command == "csv-refresh":
        run_csv_refresh(spark, _watchlist(spark, args), read_table(spark, args.tables, "daily_quotes"), args.history, args.summary, args.as_of)
    elif args.command == "intraday-refresh":
        if args.seed_from_tables:
            jobs.seed_store(read_table(spark, args.tables, "intraday_snapshot"), args.snapshot, "datetime")
        result = jobs.run_intraday_refresh(
            spark, _watchlist(spark, args), read_table(spark, args.tables, "intraday_quotes"), args.snapshot, args.days,
            quarantine_path=args.quarantine,
        )
        result.coverage.orderBy("ticker").show(truncate=False)
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or not callable(fn):
            parser.error(f"unknown query {args.name!r}")
        replace_table(fn(spark, args.tables), args.out, args.format)


if __name__ == "__main__":
    main()
