"""A manifest of a table: one hash for all rows, and a short proof for each row.

Rows are the leaves of one tree for each value of a column, such as the language.
Eight consecutive nodes make a parent, whose digest is that of theirs in a row;
the tops of all trees are the leaves of a last tree, and its top is the root.

A parent keeps a copy of the hash's state before each of its children.  To see
what the root becomes if a child is replaced, the copy takes in the replacement
and the children to the right; what is to the left is never read again.

Runs of 4096 nodes, four levels of a tree, are built in one task.  Their tops are
the leaves of the next round, so three rounds do for 68 billion rows of one tree,
and a task holds one run whatever the tree's size.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barwise.plans.storage import ensure_checkpoint_dir

CHILDREN = 8
LEVELS = 4
RUN = CHILDREN**LEVELS
OWN, NEXT = "*", "/"  # in a proof: the node's own place among its siblings, and the next level


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two different rows are written alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """The hash of up to eight digests, with a copy of its state before each of them."""

    __slots__ = ("digest", "states", "left", "right")

    def __init__(self, children: list[bytes]) -> None:
        state, self.states = hashlib.sha256(), []
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.left = [b"".join(children[:k]) for k in range(len(children))]
        self.right = [b"".join(children[k + 1 :]) for k in range(len(children))]

    def replaced(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in this slot."""
        state = self.states[slot].copy()
        state.update(child + self.right[slot])
        return state.hexdigest().encode()


def levels_of(nodes: int) -> int:
    """How many levels stand above so many nodes."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def grow(nodes: list[bytes], levels: int) -> list[list[Parent]]:
    """The parents above a run of nodes, level by level."""
    above: list[list[Parent]] = []
    for _ in range(levels):
        above.append([Parent(nodes[k : k + CHILDREN]) for k in range(0, len(nodes), CHILDREN)])
        nodes = [p.digest for p in above[-1]]
    return above


def fold(digest: str, proof: str) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for level in proof.split(NEXT) if proof else []:
        digest = hashlib.sha256(level.replace(OWN, digest).encode()).hexdigest()
    return digest


def _ordered_run(table: pa.Table) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    table = table.sort_by("place")
    nodes = [d.encode() for d in table["digest"].to_pylist()]
    return table, nodes, grow(nodes, min(LEVELS, levels_of(table["total"][0].as_py())))


def _proofs(above: list[list[Parent]], nodes: int, rest: str) -> list[str]:
    """The way from each node of a run to the root: its siblings on each level, its own place marked."""
    out = []
    for k in range(nodes):
        steps = []
        for parents in above:
            k, slot = divmod(k, CHILDREN)
            steps.append((parents[k].left[slot] + OWN.encode() + parents[k].right[slot]).decode())
        out.append(NEXT.join([*steps, rest] if rest else steps))
    return out


def _run() -> Column:
    return F.floor(F.col("place") / RUN).alias("run")


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for each run: its place among the tree's runs, their number and the run's digest."""

    def top(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, own, above = _ordered_run(table)
        digest = above[-1][0].digest if above else own[0]
        total = -(-table["total"][0].as_py() // RUN)
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "place": pa.array([key[1].as_py()], pa.int64()), "total": pa.array([total], pa.int64()), "digest": [digest.decode()]})

    return nodes.select("tree", "place", "total", "digest").groupBy("tree", _run()).applyInArrow(top, "tree string, place bigint, total bigint, digest string")


def _above_runs(nodes: DataFrame) -> DataFrame:
    """For each run of nodes (tree, run): the top of its tree, and the proof of the run's own top."""
    tops = _tops(nodes).checkpoint()
    if (tops.agg(F.max("total")).first()[0] or 0) > 1:
        tops = _with_proofs(tops, _above_runs(tops))
    else:
        tops = tops.withColumns({"top": F.col("digest"), "proof": F.lit("")})
    return tops.select("tree", F.col("place").alias("run"), "top", "proof")


def _with_proofs(nodes: DataFrame, above_runs: DataFrame) -> DataFrame:
    """Adds the top of each node's tree and the node's proof."""

    def prove(table: pa.Table, above: pa.Table) -> pa.Table:
        table, own, parents = _ordered_run(table)
        proofs = _proofs(parents, len(own), above["proof"][0].as_py())
        return table.append_column("top", pa.array([above["top"][0].as_py()] * len(own), pa.string())).append_column("proof", pa.array(proofs, pa.string()))

    schema = StructType([*nodes.schema.fields, StructField("top", StringType()), StructField("proof", StringType())])
    return nodes.groupBy("tree", _run()).cogroup(above_runs.groupBy("tree", "run")).applyInArrow(prove, schema)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place in its tree and the tree's size; no tree is gathered in one task."""
    sorted_rows = rows.orderBy("tree", *order).checkpoint()
    at = sorted_rows.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    # One row for each tree in each partition.
    counts = at.groupBy(F.col("tree").alias("_tree"), F.col("_part").alias("_of")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("_tree")
    before = tree.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumns({"_start": F.coalesce(F.sum("_n").over(before), F.lit(0)), "total": F.sum("_n").over(tree)}).drop("_n")
    placed = at.join(starts, (F.col("tree") == F.col("_tree")) & (F.col("_part") == F.col("_of")))
    return placed.withColumn("place", F.col("_start") + F.col("_at") - F.col("_first")).drop("_part", "_at", "_tree", "_of", "_first", "_start")


def hash_manifest(spark: SparkSession, rows: DataFrame, carry: list[Column | str], digest: Column, tree: Column, order: Column, replacement: Column | None = None) -> DataFrame:
    """One row per row: struct `row` of the carried columns, digest, subroot, root, proof, folded_root.

    Rows of one `tree` (text; null is a tree of its own and comes first) lie in `order`, and rows
    equal in that by digest.  `proof` holds the siblings of each level, up to the root; `fold` reads
    it.  folded_root is the root that follows if `replacement`, where it is not null, takes the place
    of the row's digest, all else being as it was; so it equals root where nothing was replaced.
    """
    ensure_checkpoint_dir(spark)
    replaced = F.lit(None).cast("string") if replacement is None else replacement
    # A mark before each name keeps the null tree apart from the one with an empty name.
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*carry).alias("row"), named.alias("tree"), order.alias("order"), digest.alias("digest"), replaced.alias("replacement"), F.monotonically_increasing_id().alias("number"))
    leaves = _placed(leaves.checkpoint(), ["order", "digest", "number"]).select("row", "tree", "place", "total", "digest", "replacement")

    runs = _above_runs(leaves).checkpoint()
    subroots = runs.where("run = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    subroots = _placed(subroots, ["name"])
    trees = _with_proofs(subroots, _above_runs(subroots)).select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    above = runs.join(trees, "tree").select("tree", "run", "top", "root", "proof", "rest")

    def replace(table: pa.Table, above: pa.Table) -> pa.Table:
        table, nodes, parents = _ordered_run(table)
        up = above.to_pylist()[0]
        rest = NEXT.join(x for x in (up["proof"], up["rest"]) if x)
        further = []
        for level in rest.encode().split(NEXT.encode()) if rest else []:
            left, right = level.split(OWN.encode())
            further.append((hashlib.sha256(left), right))
        folded = []
        for k, (own, new) in enumerate(zip(nodes, table["replacement"].to_pylist(), strict=True)):
            node = own if new is None else new.encode()
            for level in parents:
                k, slot = divmod(k, CHILDREN)
                node = level[k].replaced(slot, node)
            for state, right in further:
                state = state.copy()
                state.update(node + right)
                node = state.hexdigest().encode()
            folded.append(node.decode())
        columns = [table["row"], table["digest"], [up["top"]] * len(nodes), [up["root"]] * len(nodes), _proofs(parents, len(nodes), rest), folded]
        return pa.table(columns, names=["row", "digest", "subroot", "root", "proof", "folded_root"])

    texts = [StructField(name, StringType()) for name in ("digest", "subroot", "root", "proof", "folded_root")]
    return leaves.groupBy("tree", _run()).cogroup(above.groupBy("tree", "run")).applyInArrow(replace, StructType([leaves.schema["row"], *texts]))
