"""Gap-free global numbering of rows in a sort order, without a single-task window.

A window with no ``partitionBy`` sends every row to one task.  Here the rows
are range-partitioned and sorted by Spark, the sorted result is checkpointed
(so partition contents and order are fixed even if a task is retried), each
partition's row count is computed (one row per partition), and the running
total of those counts gives each partition its offset.  The offsets table has
one row per partition, a proven bound, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.plans.storage import ensure_checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id(): partition index << 33, plus row index


def global_row_number(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Append ``name``: 1, 2, 3, ... following ``order`` over all rows (ties broken by ``order`` only)."""
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + F.lit(1)).cast("int"))
        .drop("_part", "_mid", "_offset")
    )
