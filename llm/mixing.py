"""Mixing sources to target weights along a curriculum.

Each source gets a share of the training words by its weight, but no more than a
few passes over its own words; what it can't fill goes to the others.  Its weight
may rise or fall during training.  A document's place in the training order
follows from that: the words of its source before it are a demand, and the time
at which the source's integrated weight meets that demand is its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.running import bucket_count, running_total

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
# Weight at the start and the end of training, relative to the source's mean: steady, rising, falling.
RAMPS = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5))
MOST_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS, most_passes: int = MOST_PASSES) -> DataFrame:
    """One row per source: its size, target, and weight ramp; sizes has columns source and size.

    Sources in code point order, null last, take the weights (and ramps) in turn.  Targets add up
    to all sizes.  Sorted by how soon they fill up, sources that can't use their share are capped,
    and the level of the rest is what is left, by weight.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod("turn", F.lit(len(values))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("turn", turn)
    sources = sources.withColumn("weight", pick(weights)).withColumn("ramp_from", pick([a for a, _ in ramps])).withColumn("ramp_to", pick([b for _, b in ramps]))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most_passes)))
    by_fill = everything.orderBy(F.col("cap") / F.col("weight"), "turn")
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - filled) / F.sum("weight").over(rest)
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.withColumn("target", F.least("cap", F.col("weight") * F.col("level"))).select("source", "source_size", "target", "ramp_from", "ramp_to")


def mix_sources(
    docs: DataFrame, carry: list[str], id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: Sequence[float] = WEIGHTS, ramps: Sequence[tuple[float, float]] = RAMPS, most_passes: int = MOST_PASSES, whole: bool = False,
) -> DataFrame:
    """One row per document: struct `row` of the carried columns, size, source_size, target, taken, positions.

    size is the number of words; a null text has none.  taken is the number of words that the mix
    uses, repeats counted, and positions (from 0 to 1, ascending) are its places in training, one
    for each use; a document that isn't used has none.  Words taken from a source equal its
    target, for which the last use of one document may be cut short.  With `whole`, documents are
    used whole or not, and each source ends within half a document of its target.  Documents of a
    source are taken in the order of a hash of their identifier, so reruns agree; repeated rows
    count each.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in carry]).alias("row"), docs[id_column].alias("id"), docs[source_column].alias("source"),
        F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    buckets = bucket_count(docs.count())
    placed = running_total(rows, "source", F.xxhash64("id"), "size", "start", ["id", "size"], buckets)
    sources = source_targets(rows, weights, ramps, most_passes).withColumnRenamed("source", "_source")
    # One row a source; without the hint, whole documents may be dealt by source for this.
    placed = placed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    uses = F.transform(F.sequence(F.lit(0), F.lit(most_passes)), lambda k: F.col("start") + k * F.col("source_size"))
    total = F.round("target").cast("bigint")
    if whole:
        uses = F.filter(uses, lambda at: at + F.col("size") / 2 <= F.col("target"))
        taken = F.size(uses) * F.col("size")
    else:
        uses = F.filter(uses, lambda at: at < total)
        taken = F.aggregate(uses, F.lit(0).cast("bigint"), lambda sum_, at: sum_ + F.least(F.col("size"), total - at))

    def position(at: F.Column) -> F.Column:
        """When the source's weight, growing or shrinking in a line, has integrated to this demand."""
        share = F.least(at / F.greatest("target", F.lit(1e-9)), F.lit(1.0)) * (F.col("ramp_from") + F.col("ramp_to")) / 2
        slope = F.col("ramp_to") - F.col("ramp_from")
        return F.coalesce(F.try_divide(2 * share, F.col("ramp_from") + F.sqrt(F.greatest(F.lit(0.0), F.pow("ramp_from", F.lit(2)) + 2 * slope * share))), F.lit(0.0))

    return placed.withColumn("taken", taken.cast("bigint")).withColumn("positions", F.transform(uses, position)).select("row", "size", "source_size", "target", "taken", "positions")


def training_order(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the mix uses it, in training order, with all its columns."""
    uses = mix_sources(docs, docs.columns, id_column, text_column, source_column, whole=True).select("row", F.explode("positions").alias("position"))
    return uses.orderBy("position").select("row.*")
