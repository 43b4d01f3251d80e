"""Exact copies: which document of each group of equal texts stays.

Each document's digest falls into one of many runs; within a run every digest
stands once, with the identifier that stays and the number of copies.  Runs then
merge in rounds, several into one, until one run holds every digest.  Merging
keeps a text's copies spread: however many there are, a merge sees at most one
entry from each run.  The winners go back the same way, to each run that holds
the digest, so no task meets all the copies of a text.

Everything is built from column functions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNS = 64
FAN_IN = 4


def _merge(runs: DataFrame, fan_in: int) -> DataFrame:
    """Joins groups of runs.  Entries of one digest must agree on the text's length and second hash."""
    merged = runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest").agg(
        F.max("keep").alias("keep"), F.sum("copies").alias("copies"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    agree = F.assert_true(F.col("low") == F.col("high"), F.lit("two texts share a digest"))
    return merged.where(agree.isNull())


def mark_exact_copies(docs: DataFrame, carry: list[str], id_column: str = "doc_id", text_column: str = "text", runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: struct `row` of the carried columns, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; a null text counts as empty.  Of equal texts the row with the
    largest identifier stays; a null identifier stays only where all are null.  Of rows repeated
    with the same identifier and text, one stays.  Columns that are not carried are not shuffled.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(
        F.struct(*[docs[c] for c in carry]).alias("row"), docs[id_column].alias("id"), F.sha2(text, 256).alias("digest"),
        F.xxhash64(text, F.octet_length(text)).alias("check"),
    ).withColumn("run", F.pmod(F.xxhash64("id"), F.lit(runs))).repartition("run", "digest")
    first = rows.groupBy("run", "digest").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("copies"), F.min("check").alias("low"), F.max("check").alias("high"))
    merged, left = first, runs
    while left > 1:
        merged, left = _merge(merged, fan_in), -(-left // fan_in)
    winners = merged.select(F.col("digest").alias("_digest"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"))
    back = first.select("run", "digest").join(winners, F.col("digest") == F.col("_digest")).select(F.col("run").alias("_run"), "_digest", "keep_id", "group_size")
    repeats = Window.partitionBy("run", "digest").orderBy(F.col("id").desc_nulls_last())
    return (
        rows.withColumn("place", F.row_number().over(repeats))
        .join(back, (F.col("run") == F.col("_run")) & (F.col("digest") == F.col("_digest")))
        .select("row", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"), F.col("digest").alias("text_sha256"))
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    return mark_exact_copies(docs, docs.columns, id_column, text_column).where("kept").select("row.*")
