"""15-minute bars maintained from a stream of trades.

Each micro-batch of trades is appended to a log with one folder for each bar
interval.  The intervals it touches, and no others, are then computed anew from
their part of the log, as the batch job would, and replace that part of the bars.

So no state is kept in memory or grows with the trades seen.  A trade that arrives
days late goes to its own interval and changes that bar.  A re-delivered trade is an
exact copy, so it lies in the same interval and counts once, whenever it comes.

A batch that is repeated after a failure replaces its own part of the log and gives
the same bars, so a restart neither loses nor double-counts a trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.operators.bars import BAR_COLUMNS, BAR_MINUTES, bar_start, distinct_trades, ohlcv_bars
from barwise.plans.storage import replace_partitions, sub_path
from barwise.plans.versioned import read_if_present

BARS = "ticker STRING, datetime TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, trades BIGINT"


def _interval(start: str) -> Column:
    return F.date_format(start, "yyyyMMdd-HHmm").alias("interval")


def start_trade_bars(
    ticks: DataFrame,
    output_path: str,
    checkpoint_path: str,
    minutes: int = BAR_MINUTES,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start maintaining bars from a streaming DataFrame of trades."""
    log_path, bars_path, schema = sub_path(output_path, "trades"), sub_path(output_path, "bars"), ticks.schema

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        placed = batch.where("ts is not null").withColumn("_start", bar_start("ts", schema["ts"].dataType, minutes))
        rows = placed.select(*batch.columns, _interval("_start"), F.lit(batch_id).alias("batch_id"))
        # An interval's trades stay spread over the batch's tasks; only its own folder is replaced.
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("interval", "batch_id").parquet(log_path)
        # As many as there are bar intervals in the time that the batch spans.
        touched = [r["interval"] for r in rows.select("interval").distinct().collect()]
        if touched:
            session = batch.sparkSession
            trades = session.read.schema(schema).parquet(*[sub_path(log_path, f"interval={i}", "batch_id=*") for i in touched])
            bars = ohlcv_bars(distinct_trades(trades), minutes)
            replace_partitions(bars.withColumn("interval", _interval("datetime")), bars_path, "interval", ["ticker"])

    writer = ticks.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_bars(spark: SparkSession, output_path: str) -> DataFrame:
    """All bars as of the last batch applied by :func:`start_trade_bars`."""
    bars = read_if_present(spark, BARS, sub_path(output_path, "bars"))
    return (spark.createDataFrame([], BARS) if bars is None else bars).select(*BAR_COLUMNS)  # none before the first trade
