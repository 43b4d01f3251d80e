"""Totals within groups of any size, without gathering a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_count(rows: int) -> int:
    """About the square root: as many buckets as rows in a bucket, so neither level grows large."""
    return max(1, math.isqrt(rows))


def running_total(rows: DataFrame, group: str, spread: Column, value: str, out: str, order: list[str], buckets: int) -> DataFrame:
    """Adds `out`: the sum of `value` over the rows before this one in its group.

    `spread` is a 64-bit hash; rows are taken in its order, and rows of equal hash in the given
    order.  A group is cut into ranges of the hash.  Each range adds up on its own and starts at
    the total of the ranges before it.  Groups may be null.
    """
    place = F.pmod(F.shiftrightunsigned("_hash", 1), F.lit(1 << 40))
    cut = rows.withColumn("_hash", spread).withColumn("_place", place)
    # One key that is never null: rows are dealt by it once, for the sums within a range and for its start.
    cut = cut.withColumn("_range", F.struct(F.col(group).alias("group"), F.floor(F.col("_place") * F.lit(buckets) / F.lit(1 << 40)).alias("bucket")))
    before = Window.partitionBy("_in.group").orderBy("_in.bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(F.col("_range").alias("_in")).agg(F.sum(value).alias("_sum")).select("_in", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy("_place", *order).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = summed.join(starts, F.col("_range") == F.col("_in"))
    return joined.withColumn(out, F.col("_start") + F.col("_within")).drop("_hash", "_range", "_place", "_within", "_in", "_start")


def group_total(rows: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Adds `out`: the sum of `value` over the rows of the same group; rows without one are a group too.

    Groups with over a thousandth of all rows are at most a thousand.  Their totals go to every task,
    so that none has to take in a whole group; the other groups are joined by their name.  Rows are
    read twice, so they should come from a stored or checkpointed table.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(out), F.count(F.lit(1)).alias("_n")).checkpoint()
    large = totals.agg(F.sum("_n")).first()[0] or 0
    often = F.broadcast(totals.where(F.col("_n") * 1000 > large))
    same = F.col(group).eqNullSafe(F.col("_group"))
    rest = rows.join(often, same, "left_anti").join(totals, same)
    return rows.join(often, same).unionByName(rest).drop("_group", "_n")
