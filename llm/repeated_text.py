"""Removing passages that occur more than once: every byte of a repeated 400-byte string.

Sorting the suffixes of a whole corpus would move each byte hundreds of times.
Only a few places matter: each 400-byte string has an anchor, the 128-byte
stretch in it with the smallest hash, and equal strings have equal anchors at the
same distance.  So the job is:

1. find each text's anchors (one in about 140 bytes), each with the run of
   strings that it stands for, and bring equal anchors together;
2. where whole runs are equal, all their strings are repeated;
3. where only the anchors are equal, sort what follows and what precedes them
   (deep-shallow suffix sorting); neighbours' common prefixes then tell which
   strings of a run occur elsewhere;
4. anchors that a sample finds very often, such as those of licences, would bring
   rows together that grow with the corpus; their runs are counted by hash instead,
   which combines equal ones before they meet: first whole runs, then blocks of
   neighbouring strings, and single strings only where a passage begins or ends;
5. cut the union of all repeated strings out of each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.storage import ensure_checkpoint_dir
from llm.pieces import chunks, mix, ragged, span_hashes
from llm.suffix_order import deep_shallow_sort

REPEATED = 400
ANCHOR = 128
ANCHORS_PER_PARTITION = 500_000
SAMPLED = 1 / 16  # of the texts, to find common anchors
COMMON = 60  # times in the sample
BLOCK = 16  # neighbouring strings that are counted as one; about the square root of the longest run
SPOT = np.dtype([("anchor", "<u8"), ("run", "<u8"), ("text", "<i8"), ("at", "<i8"), ("left", "<i4"), ("count", "<i4")])


def text_anchors(texts: list[bytes], keys: np.ndarray, repeated: int = REPEATED, anchor: int = ANCHOR) -> np.ndarray:
    """The anchors of texts: hash, hash of the run, text key, position, strings before it and in all."""
    long = [k for k, t in enumerate(texts) if len(t) >= repeated]
    if not long:
        return np.zeros(0, SPOT)
    data = np.frombuffer(b"".join(texts[k] for k in long), np.uint8)
    ends = np.cumsum([len(texts[k]) for k in long])
    begins = np.concatenate([[0], ends[:-1]])
    n, width = len(data), repeated - anchor + 1
    position = np.arange(n - anchor + 1)
    hashes = span_hashes(data, position, position + anchor)
    # The smallest hash, and of equal ones the leftmost.
    bits = np.uint64(max(20, n.bit_length()))
    ranked = (hashes >> bits << bits) | position.astype(np.uint64)
    padded = np.full(-(-len(ranked) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - repeated + 1
    least = np.minimum(backward[:starts], forward[width - 1 :][:starts])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(long)), ends - begins)[:starts]
    valid = position[:starts] + repeated <= ends[text]
    x, place, text = position[:starts][valid], place[valid], text[valid]
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(x)) - 1
    out = np.zeros(len(first), SPOT)
    out["anchor"], out["at"] = hashes[place[first]], place[first] - begins[text[first]]
    out["left"], out["count"] = place[first] - x[first], x[last] - x[first] + 1
    out["run"] = mix(span_hashes(data, x[first], x[last] + repeated) + out["left"].astype(np.uint64))
    out["text"] = keys[np.array(long)[text[first]]]
    return out


def repeated_strings(groups: np.ndarray, before: list[bytes], after: list[bytes], reach: int) -> np.ndarray:
    """For each anchor and each distance d up to reach: does the string that begins d bytes before it occur at another?

    Such a string has d bytes before the anchor and reach - d after it.  Sorted neighbours that
    share so much are in one class on that side; a string is repeated if another anchor is in the
    same class on both sides.
    """
    sides = []
    for strings in ([s[::-1] for s in before], after):
        order, shared = deep_shallow_sort(groups, strings)
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        sides.append((back, shared))
    (left_at, left_shared), (right_at, right_shared) = sides
    left_size, right_size = np.fromiter(map(len, before), np.int64), np.fromiter(map(len, after), np.int64)
    out = np.zeros((len(groups), reach + 1), bool)
    for d in range(reach + 1):
        own = np.flatnonzero((left_size >= d) & (right_size >= reach - d))
        left, right = np.cumsum(left_shared < d)[left_at[own]], np.cumsum(right_shared < reach - d)[right_at[own]]
        both = left * (len(groups) + 1) + right
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        hit = np.zeros(len(own) + 1, bool)
        hit[:-1][1:] |= same
        hit[: len(same)] |= same
        out[own[order[hit[: len(own)]]], d] = True
    return out


def _common_anchors(texts: DataFrame) -> np.ndarray:
    """The anchors that a sample of the texts has many times, sorted.  They only decide how strings are compared."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, own = batch.column(0).to_numpy(), [t or b"" for t in batch.column(1).to_pylist()]
            for a, b in chunks(own, 1 << 20):
                anchors, n = np.unique(text_anchors(own[a:b], keys[a:b])["anchor"], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.astype(np.int64)), pa.array(n.astype(np.int64))], ["anchor", "n"])

    counts = texts.sample(SAMPLED, seed=1).mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= COMMON).select("anchor").toPandas()["anchor"].to_numpy(np.int64).astype(np.uint64))


def _anchor_spots(texts: DataFrame, partitions: int) -> DataFrame:
    """Equal anchors of the corpus: text key, position, run; whole runs that are repeated, runs to compare, and all of common anchors."""
    often = _common_anchors(texts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, own = batch.column(0).to_numpy(), [t or b"" for t in batch.column(1).to_pylist()]
            for a, b in chunks(own, 8_000_000):
                spots = np.concatenate([text_anchors(own[a + c : a + d], keys[a + c : a + d]) for c, d in chunks(own[a:b], 1 << 20)])
                # Common anchors need not meet, so they are spread by text.
                by = np.where(np.isin(spots["anchor"], often), spots["text"].astype(np.uint64), spots["anchor"])
                target = (mix(by, 5) % np.uint64(partitions)).astype(np.int64)
                order = np.argsort(target, kind="stable")
                targets, first = np.unique(target[order], return_index=True)
                cuts = [*first.tolist(), len(order)]
                yield pa.RecordBatch.from_arrays([pa.array(targets), pa.array([spots[order[x:y]].tobytes() for x, y in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], ["target", "spots"])

    def rows(spots: np.ndarray, *flags: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(spots), 20_000):
            columns = [pa.array(spots[n][k : k + 20_000].astype(np.int64)) for n in ("text", "anchor", "run", "at", "left", "count")]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x[k : k + 20_000]) for x in flags)], ["key", "anchor", "run", "at", "left", "count", "whole", "compare", "common"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spots = np.concatenate([np.zeros(0, SPOT), *(np.frombuffer(x, SPOT) for batch in batches for x in batch.column(1).to_pylist())])
        spots = spots[np.lexsort([spots["run"], spots["anchor"]])]
        new_anchor = np.append(True, spots["anchor"][1:] != spots["anchor"][:-1])
        new_run = new_anchor | np.append(True, spots["run"][1:] != spots["run"][:-1])
        run_sizes = np.diff(np.append(np.flatnonzero(new_run), len(spots)))
        whole = run_sizes[np.cumsum(new_run) - 1] > 1
        runs = np.add.reduceat(new_run.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        compare = new_run & (runs > 1)  # one of each kind of run is enough
        # What a run shares with another kind of run it shares in all its copies, so only lone runs need the answer.
        # Of a common anchor this task has only some spots: one of each kind of run goes on to meet the others.
        common = np.isin(spots["anchor"], often)
        compare, common = compare & ~common, new_run & common
        found = whole | compare | common
        yield from rows(spots[found], whole[found], compare[found], common[found])

    sent = texts.mapInArrow(find, "target bigint, spots binary").repartition(partitions, "target")
    return sent.mapInArrow(meet, "key bigint, anchor bigint, run bigint, at bigint, left bigint, count bigint, whole boolean, compare boolean, common boolean")


def _span(spots: DataFrame) -> DataFrame:
    """The bytes (key, start, end) of whole runs."""
    start = F.col("at") - F.col("left")
    return spots.select("key", start.alias("start"), (start + F.col("count") - 1 + REPEATED).alias("end"))


def _runs_to_compare(texts: DataFrame, spots: DataFrame, kinds: DataFrame) -> DataFrame:
    """One of each kind of run whose anchor has several: key, anchor, at, left, count, common, and the bytes it covers."""
    columns = ["key", "anchor", "at", "left", "count"]
    runs = spots.where("compare").select(*columns, F.lit(False).alias("common")).union(kinds.select(*columns, F.lit(True)))
    wanted = runs.groupBy("key").agg(F.collect_list(F.struct(*columns[1:], "common")).alias("spots"))
    found = texts.join(wanted.hint("shuffle_hash"), "key").select("key", "text", F.explode("spots").alias("spot"))
    return found.select("key", "spot.*", F.expr(f"substring(text, spot.at - spot.left + 1, spot.count - 1 + {REPEATED})").alias("body"))


def _kinds_of_common_runs(spots: DataFrame) -> DataFrame:
    """The different runs of each common anchor: how many there are (2 stands for more), and where the first one is."""
    firsts = [F.first(name).alias(name) for name in ("key", "at", "left", "count")]
    return spots.where("common").groupBy("anchor", "run").agg((F.count(F.lit(1)) + F.max(F.col("whole").cast("int"))).alias("n"), *firsts)


def _blocks(runs: DataFrame) -> DataFrame:
    """The strings of runs, up to BLOCK neighbours at a time: their distances before the anchor (low to high), core and hull.

    The hull hashes all bytes of these strings; where it occurs again, all of them do.  The core hashes what
    any string of the block has in common with the others; where it does not occur again, none of them does.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(5).to_pylist()
            for a, b in chunks(bodies, 1 << 20):
                key, anchor, at, left, count = (batch.column(k).to_numpy()[a:b] for k in range(5))
                sizes = np.fromiter(map(len, bodies[a:b]), np.int64, b - a)
                least = left - count + 1
                n = left // BLOCK - least // BLOCK + 1
                row, begin = np.repeat(np.arange(b - a), n), ragged(least // BLOCK, n) * BLOCK
                end = np.minimum(begin + BLOCK - 1, REPEATED - ANCHOR)
                low, high = np.maximum(begin, least[row]), np.minimum(end, left[row])
                data, place = np.frombuffer(b"".join(bodies[a:b]), np.uint8), (np.cumsum(sizes) - sizes + left)[row]
                core = span_hashes(data, place - begin, place + REPEATED - end)
                hull = span_hashes(data, place - high, place + REPEATED - low)
                columns = [key[row], anchor[row], at[row], low, high, core.astype(np.int64), hull.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "anchor", "at", "low", "high", "core", "hull"])

    columns = runs.select("key", "anchor", "at", F.col("left").cast("bigint"), F.col("count").cast("bigint"), "body")
    return columns.mapInArrow(cut, "key bigint, anchor bigint, at bigint, low bigint, high bigint, core bigint, hull bigint")


def _different_blocks(blocks: DataFrame) -> DataFrame:
    """One of each kind of block, and how many there are."""
    return blocks.groupBy("anchor", "low", "high", "hull").agg(F.count(F.lit(1)).alias("n"), *[F.first(name).alias(name) for name in ("key", "at", "core")])


def _undecided_strings(runs: DataFrame, hulls: DataFrame) -> DataFrame:
    """The strings (key, anchor, start, string) of the blocks that have a core in common but differ."""
    hulls = hulls.withColumn("block", F.floor(F.col("low") / BLOCK))
    # Blocks that occur again are only needed where others may share a part of them.
    cores = hulls.groupBy("anchor", "block", "core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    parts = hulls.join(cores, ["anchor", "block", "core"], "left_semi").select("key", "at", "anchor", "low", "high")
    bodies = parts.join(runs.select("key", "at", "left", "body"), ["key", "at"]).select(
        "key", "anchor", (F.col("at") - F.col("high")).alias("start"),
        F.expr(f"substring(body, cast(left - high + 1 AS int), cast(high - low + {REPEATED} AS int))").alias("body"),
    )

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(3).to_pylist()
            for a, b in chunks(bodies, 1 << 20):
                sizes = np.fromiter(map(len, bodies[a:b]), np.int64, b - a)
                counts, begins = sizes - REPEATED + 1, np.cumsum(sizes) - sizes
                at = ragged(begins, counts)
                hashes = span_hashes(np.frombuffer(b"".join(bodies[a:b]), np.uint8), at, at + REPEATED)
                keys, anchors, starts = (np.repeat(batch.column(k).to_numpy()[a:b], counts) for k in range(3))
                starts = starts + at - np.repeat(begins, counts)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(anchors), pa.array(starts), pa.array(hashes.astype(np.int64))], ["key", "anchor", "start", "string"])

    return bodies.mapInArrow(strings, "key bigint, anchor bigint, start bigint, string bigint")


def _commonly_repeated(runs: DataFrame, spots: DataFrame, kinds: DataFrame) -> DataFrame:
    """Spans (key, start, end) of what the runs of common anchors share, however many have an anchor in common."""
    whole = spots.where("common and not whole").join(kinds.where("n > 1").select("anchor", "run"), ["anchor", "run"], "left_semi")
    blocks, same = _blocks(runs), ["anchor", "low", "high", "hull"]
    hulls = _different_blocks(blocks)
    again = blocks.join(hulls.where("n > 1").select(*same), same, "left_semi")
    each = _undecided_strings(runs, hulls)
    repeated = each.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "string")
    shared = each.join(repeated, ["anchor", "string"], "left_semi")
    return (
        _span(whole).union(again.select("key", F.col("at") - F.col("high"), F.col("at") - F.col("low") + REPEATED))
        .union(shared.select("key", "start", F.col("start") + REPEATED))
    )


def _partly_repeated(runs: DataFrame, partitions: int) -> DataFrame:
    """Spans (key, start, end) of the strings that runs with equal anchors share."""
    reach = REPEATED - ANCHOR
    near = runs.select(
        "key", "anchor", "at", "left", F.expr("substring(body, 1, cast(left AS int))").alias("before"),
        F.expr(f"substring(body, cast(left + {ANCHOR + 1} AS int))").alias("after"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        anchors = table["anchor"].to_numpy()
        table = table.take(pa.array(np.argsort(anchors, kind="stable")))
        anchors = table["anchor"].to_numpy()
        groups = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
        at = 0
        while at < len(anchors):  # several whole groups at a time
            later = groups[groups > at]
            fits = later[later <= at + 30_000]
            end = int(fits[-1]) if len(fits) else int(later[0]) if len(later) else len(anchors)
            if len(anchors) - at <= 30_000:
                end = len(anchors)
            part = table.slice(at, end - at)
            hits = repeated_strings(anchors[at:end], part["before"].to_pylist(), part["after"].to_pylist(), reach)
            edges = np.diff(np.pad(hits, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            keys, places = part["key"].to_numpy()[row], part["at"].to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(places - far + 1), pa.array(places - near + REPEATED)], ["key", "start", "end"])
            at = end

    return near.repartition(partitions, "anchor").mapInArrow(compare, "key bigint, start bigint, end bigint")


def remove_repeated_text(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, spans (removed runs: start, end in bytes), kept (remaining bytes).

    A null text counts as empty.  Repeated rows are documents of their own, so each removes the
    other's text.  Strings are judged on the texts as given and never cross documents.
    """
    ensure_checkpoint_dir(spark)
    text = F.coalesce(docs[text_column], F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64(docs[id_column], text).alias("key"), text.alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(partitions, size // (ANCHORS_PER_PARTITION * 100) + 1)
    spots = _anchor_spots(texts, partitions).checkpoint()
    kinds = _kinds_of_common_runs(spots)
    runs = _runs_to_compare(texts, spots, kinds).checkpoint()
    found = _span(spots.where("whole")).union(_partly_repeated(runs.where("not common"), partitions))
    if spots.where("common").take(1):
        found = found.union(_commonly_repeated(runs.where("common"), spots, kinds))
    spans = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for body, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                merged: list[dict[str, int]] = []
                for span in found or []:
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                stops = [0, *(x for span in merged for x in (span["start"], span["end"])), len(body)]
                runs.append(merged)
                kept.append(b"".join(body[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True)))
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(b) for b in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(runs, span_type), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    rows = docs.select(docs[id_column].alias("id"), text.alias("text"), F.xxhash64(docs[id_column], text).alias("key"))
    kind = rows.schema["id"].dataType.simpleString()
    joined = rows.join(spans.hint("shuffle_hash"), "key", "left").select("id", "text", "found")
    return joined.mapInArrow(cut, f"id {kind}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
