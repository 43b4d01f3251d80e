"""barwise: price-bar analytics on Spark.

Cleans landed daily and 15-minute quotes, merges them into stored history,
computes technical indicators (moving averages, RSI, MACD, Bollinger bands,
ATR, 52-week highs) and publishes per-ticker summaries and screens.

Every operator is a ``DataFrame -> DataFrame`` function over one long table
that holds any number of tickers; nothing loops over tickers or collects rows
to the driver.

Packages:

* ``barwise.functions``  column expressions (rounding, time conversion, labels)
* ``barwise.sources``    table readers, the watchlist parser and the writers
* ``barwise.operators``  cleaning, deduplication, merges, indicators, bars, screens
* ``barwise.plans``      the refresh jobs and one ``(spark, tables_dir)`` entry per query
* ``barwise.streaming``  stream-driven versions of the refresh jobs and trade bars
"""

__version__ = "0.1.0"
