"""Vectors as short codes: each is cut into parts, and each part names the nearest entry of a codebook.

The codebooks are fitted by Lloyd's rounds: assign every part to its nearest entry,
then move each entry to the mean of its parts.  Components are whole numbers, so
every run gives the same codes.

Most assignments need no distances between points.  Blocks of vectors are kept with
a tree over each part's points, and a codebook's entries form a tree too.  Both are
walked down together: a pair of nodes goes as soon as their boxes show that another
entry is nearer for all points.  A node that has one entry left is assigned as a
whole, and its stored sum moves that entry.  Only in leaves that keep several entries
are distances computed, in integers.

Blocks are built once and read in each round.  A round sends the driver one sum for
each component of each entry.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from barwise.plans.storage import ensure_checkpoint_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 1 << 26  # of a whole-number component, so that sums of squares stay within 64 bits
BLOCK = 4096
LEAF = 32


@dataclass
class Tree:
    """A binary tree over points; the children of node k are 2k + 1 and 2k + 2, and each node is a range of `order`."""

    order: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    levels: int

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halves each node across its widest side until nodes have at most `leaf` points."""
        levels = max(0, (max(1, len(points)) - 1) // leaf).bit_length()
        nodes = (2 << levels) - 1
        order, begins, ends = np.arange(len(points)), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        low, high, sums = (np.zeros((nodes, points.shape[1]), np.int64) for _ in range(3))
        ends[0] = len(points)
        for node in range(nodes):
            a, b = begins[node], ends[node]
            own = points[order[a:b]]
            if len(own):
                low[node], high[node], sums[node] = own.min(axis=0), own.max(axis=0), own.sum(axis=0)
            if 2 * node + 2 < nodes:
                middle = (a + b) // 2
                if b - a > 1:
                    side = own[:, np.argmax(high[node] - low[node])]
                    order[a:b] = order[a:b][np.argpartition(side, middle - a)]
                begins[2 * node + 1 : 2 * node + 3] = a, middle
                ends[2 * node + 1 : 2 * node + 3] = middle, b
        return cls(order, begins, ends, low, high, sums, levels)


def _children(nodes: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """Two columns: a node's children, or the node itself and -1 where it has none."""
    return np.stack([np.where(inner, 2 * nodes + 1, nodes), np.where(inner, 2 * nodes + 2, -1)], axis=1)


def remaining_pairs(points: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a node of points and an entry that may be the nearest for some of its points.

    A node appears alone with its entry as soon as no other can be nearer or as near; all others
    are leaves.
    """
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    first_leaf, first_entry = (1 << points.levels) - 1, (1 << entries.levels) - 1
    while len(a):
        gap = np.maximum(0, np.maximum(entries.low[b] - points.high[a], points.low[a] - entries.high[b]))
        reach = np.maximum(np.abs(points.high[a] - entries.low[b]), np.abs(entries.high[b] - points.low[a]))
        nearest, farthest = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        least = np.full(len(points.begins), np.iinfo(np.int64).max)
        np.minimum.at(least, a, farthest)
        keep = nearest <= least[a]
        a, b = a[keep], b[keep]
        alone = np.bincount(a, minlength=len(least))[a] == 1
        ready = (b >= first_entry) & (alone | (a >= first_leaf))
        # A leaf is ready when all its entries are single ones.
        waits = np.zeros(len(least), bool)
        waits[a[~ready]] = True
        ready &= ~waits[a]
        done.append((a[ready], b[ready]))
        a, b = a[~ready], b[~ready]
        below_a, below_b = _children(a, a < first_leaf), _children(b, b < first_entry)
        a = np.repeat(below_a, 2, axis=1).ravel()
        b = np.tile(below_b, (1, 2)).ravel()
        real = (a >= 0) & (b >= 0)
        a, b = a[real], b[real]
        real = (points.ends[a] > points.begins[a]) & (entries.ends[b] > entries.begins[b])
        a, b = a[real], b[real]
    return np.concatenate([x for x, _ in done]), np.concatenate([x for _, x in done])


def nearest_entries(points: np.ndarray, tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lower one of equally near; and the sum and number of each entry's points."""
    over_entries = Tree.over(entries, 1)
    nodes, found = remaining_pairs(tree, over_entries)
    found = over_entries.order[over_entries.begins[found]]
    code = np.zeros(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    alone = np.bincount(nodes, minlength=len(tree.begins))[nodes] == 1
    whole, entry = nodes[alone], found[alone]
    np.add.at(sums, entry, tree.sums[whole])
    np.add.at(counts, entry, tree.ends[whole] - tree.begins[whole])
    for a, b, own in zip(tree.begins[whole].tolist(), tree.ends[whole].tolist(), entry.tolist(), strict=True):
        code[tree.order[a:b]] = own

    best = np.full(len(points), np.iinfo(np.int64).max)
    open_nodes, open_entries = nodes[~alone], found[~alone]
    for k in range(len(entries)):
        mine = open_nodes[open_entries == k]
        if len(mine):
            members = np.concatenate([tree.order[a:b] for a, b in zip(tree.begins[mine].tolist(), tree.ends[mine].tolist(), strict=True)])
            distance = ((points[members] - entries[k]) ** 2).sum(axis=1)
            nearer = distance < best[members]
            best[members[nearer]], code[members[nearer]] = distance[nearer], k
    compared = np.flatnonzero(best < np.iinfo(np.int64).max)
    np.add.at(sums, code[compared], points[compared])
    return code, sums, counts + np.bincount(code[compared], minlength=len(entries))


def _whole_numbers(vector: Column) -> Column:
    """Components times 4096, rounded down; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-LARGEST / SCALE), F.least(F.lit(LARGEST / SCALE), x)) * SCALE))
    return F.when(finite, scaled)


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Up to 4096 vectors a row: their rows, and for each part its points and their tree."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                own = batch.slice(start, BLOCK)
                lists = own.column(1)
                sizes = lists.value_lengths().to_numpy()
                points = np.zeros((own.num_rows, width), np.int64)  # a shorter vector ends in zeros
                points[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                parts = [np.ascontiguousarray(p) for p in np.split(points, PARTS, axis=1)]
                trees = pickle.dumps([(p, Tree.over(p, LEAF)) for p in parts])
                rows = pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), own.column(0))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.binary())], ["rows", "parts"])

    return vectors.mapInArrow(build, StructType([StructField("rows", ArrayType(vectors.schema["row"].dataType)), StructField("parts", BinaryType())]))


def _moved(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: each entry at the mean of its nearest parts, rounded down; entries without parts stay."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            for packed in batch.column(0):
                for total, book, (points, tree) in zip(totals, codebooks, pickle.loads(packed.as_buffer()), strict=True):
                    _, sums, counts = nearest_entries(points, tree, book)
                    total += np.column_stack([sums, counts])
        part, entry, place = (x.ravel() for x in np.indices((len(codebooks), *totals[0].shape)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, np.stack(totals).ravel())], ["part", "entry", "place", "total"])

    sums = blocks.select("parts").mapInArrow(assign, "part bigint, entry bigint, place bigint, total bigint")
    table = np.zeros((len(codebooks), codebooks[0].shape[0], codebooks[0].shape[1] + 1), object)
    for r in sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        table[r["part"], r["entry"], r["place"]] = int(r["total"])
    return [np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), book).astype(np.int64) for own, book in zip(table, codebooks, strict=True)]


def compress_vectors(spark: SparkSession, vectors: DataFrame, carry: list[Column | str], id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes and codebooks: one row per vector (struct `row` of the carried columns, code, error), and an array for each part.

    `code` has a byte for each part, the index of its entry; `error` is the sum of the parts' squared
    distances from their entries, in whole-number components.  A vector that is null or has a null
    or non-finite component has no row.  The codebooks start as the vectors with the smallest
    identifiers, fewer than 16 if there are no more.  Vectors shorter than the longest, or of a
    length that is no multiple of 8, count as ending in zeros; components beyond 16384 as 16384.
    """
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.struct(*carry).alias("row"), vectors[id_column].alias("id"), _whole_numbers(vectors[vector_column].cast("array<double>")).alias("vector")).where("vector is not null")
    firsts = rows.select("id", "vector").orderBy("id", "vector").limit(ENTRIES).collect()
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS) * PARTS
    seeds = np.zeros((len(firsts), max(width, PARTS)), np.int64)
    for seed, first in zip(seeds, firsts, strict=True):
        seed[: len(first["vector"])] = first["vector"]
    codebooks = [np.ascontiguousarray(p) for p in np.split(seeds, PARTS, axis=1)]
    blocks = _blocks(rows.select("row", "vector"), seeds.shape[1]).checkpoint()
    if firsts:
        for _ in range(ROUNDS):
            codebooks = _moved(blocks, codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, packed in zip(batch.column(0), batch.column(1), strict=True):
                codes, error = [], np.zeros(len(own), np.int64)
                for book, (points, tree) in zip(codebooks, pickle.loads(packed.as_buffer()), strict=True):
                    codes.append(nearest_entries(points, tree, book)[0])
                    error += ((points - book[codes[-1]]) ** 2).sum(axis=1)
                names = pa.array([bytes(c) for c in np.stack(codes, axis=1).astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([own.values, names, pa.array(error)], ["row", "code", "error"])

    coded = blocks.mapInArrow(code, StructType([rows.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())]))
    return coded, codebooks


def restored(code: bytes, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[k] for k, book in zip(code, codebooks, strict=True)]) / SCALE
