"""Connected components of links, by rounds of contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.storage import new_run_dir, sub_path


FEW_LINKS = 16_384  # a task can take in so many whatever the table's size


def local_groups(rows: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """The smallest index connected to each of `size` points by the links (rows[k], columns[k])."""
    group = np.arange(size)
    while True:
        before = group.copy()
        least = np.minimum(group[rows], group[columns])
        np.minimum.at(group, rows, least)
        np.minimum.at(group, columns, least)
        group = group[group]
        if (group == before).all():
            return group


def _joined_at_once(links: DataFrame) -> DataFrame:
    """Columns old, new: the component of each node of a few links, found in one task."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.concatenate([np.zeros((2, 0), np.int64), *(np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches)], axis=1)
        nodes, places = np.unique(ends, return_inverse=True)
        rows, columns = places.reshape(ends.shape)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[local_groups(rows, columns, len(nodes))])], ["old", "new"])

    return links.coalesce(1).mapInArrow(join, "old bigint, new bigint")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Columns node, component for every node that occurs in links (columns a, b; bigint).

    `component` names the component by one of its nodes.  In each round every node joins the first
    of its neighbours and itself, and links between nodes that joined the same one vanish.  "First"
    is by number in odd rounds, which ends stars around a low number at once, and by a hash drawn
    anew in even ones, which halves long chains.  The last few links are joined in one task.  Links
    and labels stay in tables; the driver sees only how many links are left.
    """
    folder, written = new_run_dir(spark, "components"), itertools.count()

    def stored(rows: DataFrame) -> DataFrame:
        """Written and read again.  A checkpoint would keep the optimizer's guess of its size, which a join multiplies in every round."""
        path = sub_path(folder, f"table-{next(written)}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    left = stored(links.where("a <> b").select("a", "b").distinct())
    labels = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    turn = 0
    while number := left.count():
        if number <= FEW_LINKS:
            joined = _joined_at_once(left)
            return stored(labels.join(joined, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component")))
        turn += 1
        both = left.union(left.select("b", "a")).union(left.select("a", "a")).union(left.select("b", "b"))
        place = F.when(F.lit(str(turn)).rlike("[02468]$"), F.xxhash64("b", F.lit(str(turn)))).otherwise(F.col("b"))
        first = F.min(F.struct(place.alias("place"), "b"))
        joined = stored(both.groupBy(F.col("a").alias("old")).agg(first.alias("first")).select("old", F.col("first.b").alias("new")))
        labels = stored(labels.join(joined, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component")))
        ends = joined.withColumnsRenamed({"old": "old_b", "new": "new_b"})
        left = left.join(joined, F.col("a") == F.col("old")).join(ends, F.col("b") == F.col("old_b"))
        left = stored(left.where("new <> new_b").select(F.least("new", "new_b").alias("a"), F.greatest("new", "new_b").alias("b")).distinct())
    return labels
