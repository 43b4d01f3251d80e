"""Near-duplicate vectors: exactly those pairs with a cosine above a threshold.

Vectors of one label are dealt to cells around a sample of centres and cells are
cut into blocks of bounded size.  Two cells whose centres are further apart than
their radii and the threshold allow hold no links, so their blocks never meet.
Two blocks that do meet are each arranged as a cover tree: nested groups of
points, with half the radius at each level.  Both trees are walked together, and
a pair of groups is dropped as soon as their centres and radii rule out a link.

A block pair reports the number of links of each vector and one link to each
locally connected group, so a thousand equal vectors give a thousand rows, not a
million pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.storage import ensure_checkpoint_dir
from llm.components import connected_components, local_groups

COSINE = 0.98
BLOCK = 2048
MOST_CENTRES = 4096
SMALL = 24


@dataclass
class Node:
    centre: int
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> Node:
    """Nested groups of unit vectors; a child's points lie within half the parent's reach of its centre."""
    distance = np.sqrt(np.maximum(0.0, 2 - 2 * (points @ points.T)))

    def grow(members: np.ndarray, reach: float) -> Node:
        node = Node(int(members[0]), float(distance[members[0], members].max()), members)
        if len(members) > SMALL and reach > 0.01:
            rest = members
            while len(rest):
                near = distance[rest[0], rest] <= reach / 2
                node.children.append(grow(rest[near], reach / 2))
                rest = rest[~near]
        return node

    return grow(np.arange(len(points)), 2.0)


def linked_points(a: np.ndarray, b: np.ndarray, cosine: float = COSINE) -> np.ndarray:
    """Matrix of links between two sets of unit vectors, by walking both cover trees."""
    links = np.zeros((len(a), len(b)), bool)
    reach = math.sqrt(2 - 2 * cosine) + 1e-6
    pairs = [(cover_tree(a), cover_tree(b))]
    while pairs:
        x, y = pairs.pop()
        if not x.children and not y.children:
            links[np.ix_(x.members, y.members)] = a[x.members] @ b[y.members].T >= cosine
            continue
        xs, ys = x.children or [x], y.children or [y]
        between = np.sqrt(np.maximum(0.0, 2 - 2 * (a[[n.centre for n in xs]] @ b[[n.centre for n in ys]].T)))
        bound = np.array([n.radius for n in xs])[:, None] + np.array([n.radius for n in ys])[None, :] + reach
        pairs += [(xs[i], ys[j]) for i, j in zip(*(k.tolist() for k in np.nonzero(between <= bound)), strict=True)]
    return links


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalises in double precision; null, zero, or not finite vectors become null."""
    for batch in batches:
        out = []
        for vector in batch.column(2).to_pylist():
            ok = vector and None not in vector and np.isfinite(vector).all()
            x = np.array(vector if ok else [0.0], np.float64)
            x = x / (np.abs(x).max() or 1.0)
            norm = np.linalg.norm(x)
            out.append((x / norm).tobytes() if norm > 0 else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["row", "label", "unit"])


def _assign(vectors: DataFrame, centres: pd.DataFrame) -> DataFrame:
    """Adds cell (a number within the label) and distance from the cell's centre; without centres, 0 and 1 (from the origin)."""
    by_label = {(label, size): np.stack([np.frombuffer(u) for u in own["unit"]]) for (label, size), own in centres.groupby(["label", "size"])}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            frame["size"] = frame["unit"].str.len()
            frame["cell"], frame["distance"] = 0, 1.0
            for key, own in frame.groupby(["label", "size"]):
                if key in by_label:
                    cosines = np.stack([np.frombuffer(u) for u in own["unit"]]) @ by_label[key].T
                    frame.loc[own.index, "cell"] = cosines.argmax(axis=1)
                    frame.loc[own.index, "distance"] = np.sqrt(np.maximum(0, 2 - 2 * cosines.max(axis=1)))
            yield pa.RecordBatch.from_pandas(frame[["row", "label", "size", "unit", "cell", "distance"]], preserve_index=False)

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(nearest, f"row bigint, label {kind}, size bigint, unit binary, cell bigint, distance double")


def vector_links(spark: SparkSession, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Only vectors of the same label (not null) and length are compared.  A vector that is null or
    zero or has a null or non-finite component links with nothing.  Repeated rows are vectors of
    their own and link with each other.
    """
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), vectors[id_column].alias("id"), vectors[label_column].alias("label"), vectors[vector_column].cast("array<double>").alias("vector")).checkpoint()
    kind = rows.schema["label"].dataType.simpleString()
    units = rows.where("label is not null").select("row", "label", "vector").mapInArrow(_unit_vectors, f"row bigint, label {kind}, unit binary").where("unit is not null")
    total = rows.count()
    one_in = max(BLOCK, -(-total // MOST_CENTRES))
    centres = units.where(F.pmod(F.xxhash64("row"), F.lit(one_in)) == 0).toPandas()  # about MOST_CENTRES at most
    centres["size"] = centres["unit"].str.len()
    placed = _assign(units, centres).checkpoint()

    cells = placed.groupBy("label", "size", "cell").agg(F.max("distance").alias("radius"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    centres["cell"] = centres.groupby(["label", "size"]).cumcount()
    middle = {(r.label, r.size_, r.cell): np.frombuffer(r.unit) for r in centres.rename(columns={"size": "size_"}).itertuples()}
    reach, met = math.sqrt(2 - 2 * cosine) + 1e-6, []
    for _, own in cells.toPandas().groupby(["label", "size"]):
        found = list(own.itertuples(index=False, name=None))
        for k, (label, size, cell, radius, blocks) in enumerate(found):
            for _, _, other, other_radius, other_blocks in found[k:]:
                x, y = middle.get((label, size, cell)), middle.get((label, size, other))
                if x is None or y is None or math.sqrt(max(0.0, 2 - 2 * float(x @ y))) <= radius + other_radius + reach:
                    met.append((label, int(size), int(cell), int(other), int(blocks), int(other_blocks)))
    if not met:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    meetings = spark.createDataFrame(met, f"label {kind}, size bigint, cell bigint, other bigint, blocks bigint, other_blocks bigint")
    # A row for each side of each pair of blocks; a block meets itself once.
    sides = meetings.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    sides = sides.where("cell <> other or i <= j").withColumn("pair", F.xxhash64("label", "size", "cell", "other", "i", "j"))
    first = sides.select("label", "size", "cell", F.col("i").alias("block"), "blocks", "pair", F.lit(0).alias("side"))
    second = sides.where("cell <> other or i <> j").select("label", "size", F.col("other").alias("cell"), F.col("j").alias("block"), F.col("other_blocks").alias("blocks"), "pair", F.lit(1).alias("side"))
    to = first.union(second)
    blocks_of = cells.select("label", "size", "cell", "blocks")
    sent = placed.join(blocks_of, ["label", "size", "cell"]).withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.col("blocks"))).drop("blocks")
    sent = sent.join(to, ["label", "size", "cell", "block"]).select("pair", "side", "row", "unit")

    def compare(pair: pa.Table) -> pa.Table:
        frame = pair.to_pandas()
        a, b = frame[frame["side"] == 0], frame[frame["side"] == 1]
        alone = len(b) == 0
        x = np.stack([np.frombuffer(u) for u in a["unit"]]) if len(a) else np.zeros((0, 1))
        if not len(a) or alone and len(a) < 2:
            return pa.table({"row": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        if alone:
            links, ids = linked_points(x, x, cosine), a["row"].to_numpy()
            links |= links.T
            np.fill_diagonal(links, False)
            i, j = np.nonzero(links)
            counts = links.sum(axis=1)
        else:
            links = linked_points(x, np.stack([np.frombuffer(u) for u in b["unit"]]), cosine)
            ids = np.concatenate([a["row"], b["row"]])
            i, j = np.nonzero(links)
            j = j + len(a)
            counts = np.concatenate([links.sum(axis=1), links.sum(axis=0)])
        group = local_groups(i, j, len(ids))
        some = counts > 0
        return pa.table({"row": ids[some], "links": counts[some].astype(np.int64), "to": ids[group][some]})

    found = sent.groupBy("pair").applyInArrow(compare, "row bigint, links bigint, to bigint").checkpoint()
    parts = connected_components(spark, found.select(F.col("row").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    out = rows.select("row", "id").join(counts, "row", "left").join(parts, F.col("row") == F.col("node"), "left").withColumn("part", F.coalesce("component", "row"))
    names = out.groupBy(F.col("part").alias("_part")).agg(F.min("id").alias("component_id"))
    out = out.join(names, F.col("part") == F.col("_part"))
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
