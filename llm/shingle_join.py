"""Near-duplicate documents by their word shingles, exactly.

Two documents link when at least 80 % of their distinct five-word shingles are
common.  Then their sets differ in few shingles, and this finds all such pairs
without comparing all pairs:

* Bands of set sizes fix how many shingles a linked pair may differ in, H.
* A hash deals all possible shingles into m > H segments.  H differences touch at
  most H segments, so a linked pair has at least m - H segments in common.
* Each document therefore publishes hashes of its segments.  It leaves out its
  smallest ones, which many unrelated documents share: all up to a size, and at
  most half of m - H in number.  A linked pair still has the other half in common.
* Very short documents publish their whole set and the set less each one
  shingle instead: linked pairs differ in one shingle at most.
* Shingles that a sample finds in many documents, such as those of common
  passages, are left out of the segments.  Without them two sets differ in no more
  shingles than before, so this costs no pair.
* Hashes that many documents publish are costly and say little.  Each document drops
  its most common ones, one fewer than a linked pair has in common at least: the rarest
  hash of such a pair then still brings it together.

In each list of documents with a hash in common, all are compared with the first
one; after that only those that are not yet connected to the others are compared
with all, as a rule in one of the lists that a pair shares.  Most such pairs have little else in common.  So each set has a sketch, a
row of bits in which every shingle turns one over: two sets differ in at least as many
shingles as their sketches in bits.  Pairs whose sketches differ too much never leave
the join.  Of the others, the sets decide.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.plans.storage import ensure_checkpoint_dir
from llm.components import connected_components
from llm.pieces import chunks, mix, small_batches, span_hashes

WORDS = 5
COMMON, OF = 80, 100  # links: OF * intersection >= COMMON * union
HASHES_PER_PARTITION = 1_000_000
SKETCH = 16  # numbers of 64 bits in a sketch
PLACES = 16  # lists that a node names, so that others meet it in one of them only
FILTER_BITS = 1 << 23
ENOUGH = 1 << 20  # what a hash counts that linked pairs may share alone
SAMPLE_DOCS = 4000
COMMON_IN = 8  # a shingle in so many documents of the sample is common


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles."""
    data = np.frombuffer(b"\n".join([*(t.encode("utf-8", "surrogatepass") for t in texts), b""]), np.uint8)
    lengths = np.fromiter((len(t.encode("utf-8", "surrogatepass")) if not t.isascii() else len(t) for t in texts), np.int64, len(texts)) + 1
    data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 0x20) & ~((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    rolled = words.copy()
    for k in range(1, WORDS):
        rolled[: len(words) - k] = rolled[: len(words) - k] * np.uint64(0x9E3779B97F4A7C15) + words[k:]
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= WORDS:
            out.append(np.unique(rolled[a : b - WORDS + 1]))
        elif b > a:
            whole = functools.reduce(lambda h, w: (h * 0x9E3779B97F4A7C15 + int(w)) % (1 << 64), words[a:b], b - a)
            out.append(mix(np.array([whole], np.uint64), salt=b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


@functools.cache
def bands() -> np.ndarray:
    """Set sizes where bands begin; a linked document is in the same band or the next."""
    begins = [1]
    while begins[-1] < 1 << 40:
        begins.append(max(begins[-1] + 1, -(-begins[-1] * OF // COMMON)))
    return np.array(begins)


def band_of(size: int) -> int:
    return int(np.searchsorted(bands(), size, "right"))


def differences(space: int) -> int:
    """The most shingles in which a linked pair differs whose larger set is in this band."""
    return int((OF - COMMON) * 2 * (bands()[space] - 1) // (OF + COMMON))


def spare_segments(space: int) -> int:
    """How many more segments there are than differences."""
    return 1 + differences(space) // 2


def least_common(band: int) -> int:
    """How many hashes a linked pair shares at least if its smaller set is in this band."""
    spare = spare_segments(band)
    return spare - spare // 2


def set_key(shingles: np.ndarray) -> int:
    """One number for the set, with its band in the last byte: documents with equal sets are one node."""
    key = int(mix(np.array([mix(shingles, 1).sum(dtype=np.uint64)]), 2).view(np.int64)[0])
    return key & ~0xFF | band_of(len(shingles))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each class of shingles: whether the set has an odd number of them."""
    odd = np.bincount((mix(shingles, 9) & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def published(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hashes of the set's segments, of which every linked document publishes enough too."""
    band = band_of(len(shingles))
    rest = shingles
    if len(common):
        rest = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]
    out, alone = [], []
    for space in (band, band + 1):  # pairs meet in the band of the larger set
        differ, spare = differences(space), spare_segments(space)
        if differ == 0:
            continue
        if differ == 1:
            content = mix(shingles, 3)
            whole = content.sum(dtype=np.uint64)
            out.append(mix(np.append(whole - content, whole), space))
            continue
        sizes, hashes = segment_hashes(rest, differ + spare)
        up_to = np.cumsum(np.bincount(sizes))
        if up_to[0] <= spare // 2:
            keep = sizes >= np.searchsorted(up_to, spare // 2, "right")
        else:
            # Mostly common shingles.  The rest is cut into segments of one shingle, the first of which
            # a linked pair shares; and if it is so small that it may differ throughout, the whole set counts.
            keep = sizes > 0
            alone.append(mix(rest[: differ + 1], -space))
            if len(rest) <= differ:
                alone.append(mix(segment_hashes(shingles, differ + spare)[1], 1000 + space))
        out.append(mix(hashes[keep], space))
    # The last bit tells hashes that linked pairs may share alone.
    return np.concatenate([np.zeros(0, np.uint64), *(x & ~np.uint64(1) for x in out), *(x | np.uint64(1) for x in alone)])


def segment_hashes(shingles: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each segment of a set; the hash does not depend on order."""
    content, segment = mix(shingles, 3), (shingles % np.uint64(segments)).astype(np.int64)
    low = np.bincount(segment, (content & np.uint64(0xFFFFFFFF)).astype(np.float64), segments).astype(np.uint64)
    high = np.bincount(segment, (content >> np.uint64(32)).astype(np.float64), segments).astype(np.uint64)
    return np.bincount(segment, minlength=segments), low + (high << np.uint64(32)) + np.arange(segments, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)


def pack_hashes(hashes: np.ndarray, nodes: np.ndarray) -> bytes:
    """The first 32 and last 16 bits of each hash, and each node once for its run of hashes."""
    first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    counts = np.diff(np.append(first, len(nodes)))
    sizes = np.array([len(hashes), len(first)], np.uint32)
    return b"".join([sizes.tobytes(), (hashes >> np.uint64(32)).astype(np.uint32).tobytes(), nodes[first].tobytes(), counts.astype(np.uint32).tobytes(), hashes.astype(np.uint16).tobytes()])


def unpack_hashes(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n, runs = np.frombuffer(packed, np.uint32, 2).tolist()
    high = np.frombuffer(packed, np.uint32, n, 8).astype(np.uint64)
    nodes, counts = np.frombuffer(packed, np.int64, runs, 8 + 4 * n), np.frombuffer(packed, np.uint32, runs, 8 + 4 * n + 8 * runs)
    return high << np.uint64(16) | np.frombuffer(packed, np.uint16, n, 8 + 4 * n + 12 * runs).astype(np.uint64), np.repeat(nodes, counts)


def _document_sets(texts: DataFrame) -> DataFrame:
    """Columns id, n_shingles, node, sketch; node is null for documents without words."""
    bits = [f"s{k}" for k in range(SKETCH)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = [t or "" for t in batch.column(1).to_pylist()]
            sets = [s for a, b in chunks(own) for s in shingle_sets(own[a:b])]
            keys = [set_key(s) if len(s) else None for s in sets]
            sketches = np.array([sketch(s) for s in sets], np.int64).reshape(len(sets), SKETCH)
            packed = pa.StructArray.from_arrays([pa.array(column) for column in sketches.T], bits)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), packed], ["id", "n_shingles", "node", "sketch"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(measure, f"id {kind}, n_shingles bigint, node bigint, sketch struct<{', '.join(f'{b}: bigint' for b in bits)}>")


def _common_shingles(texts: DataFrame, total: int) -> np.ndarray:
    """Sorted shingles that occur in many of about SAMPLE_DOCS documents; how many is bounded by the sample.

    The sample only decides how fast the join is, never which pairs it finds.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in chunks(own):
                values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(own[a:b])]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["shingle", "n"])

    limit = min(1 << 30, SAMPLE_DOCS * (1 << 30) // max(1, total))
    counted = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < limit).select("text").mapInArrow(spread, "shingle bigint, n bigint")
    common = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_IN).select("shingle").toPandas()
    return np.sort(common["shingle"].to_numpy(np.int64).view(np.uint64))


def _candidate_groups(texts: DataFrame, common: np.ndarray, partitions: int) -> DataFrame:
    """Lists of nodes that publish the same hash, and for how many hashes (columns nodes, n)."""

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = [t or "" for t in batch.column(1).to_pylist()]
            seen: set[int] = set()
            for a, b in chunks(own, 4_000_000):
                hashes, nodes = [], []
                for c, d in chunks(own[a:b]):
                    for shingles in shingle_sets(own[a + c : a + d]):
                        if len(shingles) and (key := set_key(shingles)) not in seen:
                            seen.add(key)
                            hashes.append(published(shingles, common))
                            nodes.append(np.full(len(hashes[-1]), key, np.int64))
                if not hashes:
                    continue
                all_hashes, all_nodes = np.concatenate(hashes), np.concatenate(nodes)
                target = (mix(all_hashes, 5) % np.uint64(partitions)).astype(np.int64)
                order = np.argsort(target, kind="stable")
                targets, first = np.unique(target[order], return_index=True)
                cuts = [*first.tolist(), len(order)]
                parts = [order[x:y] for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(targets), pa.array([pack_hashes(all_hashes[p], all_nodes[p]) for p in parts], pa.binary())], ["target", "packed"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for packed in batch.column(1).to_pylist():
                some_hashes, some_nodes = unpack_hashes(packed)
                hashes.append(some_hashes)
                nodes.append(some_nodes)
        all_hashes, all_nodes = np.concatenate(hashes), np.concatenate(nodes)
        del hashes, nodes
        order = np.argsort(all_hashes, kind="stable")
        ordered = all_hashes[order]
        same = ordered[1:] == ordered[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False) if len(ordered) else np.zeros(0, bool)
        ordered, members = ordered[shared], all_nodes[order[shared]]
        changes = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
        bounds = [0, *changes.tolist(), len(ordered)]
        known: dict[bytes, int] = {}
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = np.unique(members[a:b])
            if len(own) > 1:
                key = own.tobytes()
                known[key] = known.get(key, 0) + (ENOUGH if ordered[a] & np.uint64(1) else 1)
        lists = list(known.items())
        for k in range(0, len(lists), 10_000):
            part = lists[k : k + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array([np.frombuffer(x, np.int64) for x, _ in part], pa.list_(pa.int64())), pa.array([n for _, n in part], pa.int64())], ["nodes", "n"])

    sent = texts.mapInArrow(publish, "target bigint, packed binary")
    return sent.repartitionById(partitions, F.col("target").cast("int")).mapInArrow(meet, "nodes array<bigint>, n bigint").groupBy("nodes").agg(F.sum("n").alias("n"))


def _sets_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Columns node, shingles for the wanted nodes, and a few others that a filter of fixed size lets pass."""
    place = F.pmod(F.col("node"), F.lit(FILTER_BITS))
    maps = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    passes = np.zeros(FILTER_BITS + 2 * 32768, bool)
    for row in maps.collect():  # a megabyte at most
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        passes[(row["bucket"] - 1) * 32768 + 1 :][: len(bits)] |= bits.astype(bool)
    packed = np.packbits(passes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = np.unpackbits(packed).astype(bool)
        for batch in small_batches(batches):
            own = [t or "" for t in batch.column(1).to_pylist()]
            seen: set[int] = set()
            for a, b in chunks(own, 4_000_000):
                keys, sets = [], []
                for c, d in chunks(own[a:b]):
                    for shingles in shingle_sets(own[a + c : a + d]):
                        if len(shingles) and (key := set_key(shingles)) not in seen and allowed[key % FILTER_BITS]:
                            seen.add(key)
                            keys.append(key)
                            sets.append(shingles.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    return texts.mapInArrow(gather, "node bigint, shingles binary").dropDuplicates(["node"])


def _rarest(members: DataFrame) -> DataFrame:
    """Each node's lists without the longest ones, as long as those stand for fewer hashes than linked nodes share.

    Of the lists that two linked nodes have in common, the shortest stays for both.
    """
    longer = Window.partitionBy("node").orderBy(F.desc("length"), F.desc("list")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.greatest(F.lit(1), F.col("node").bitwiseAND(0xFF).cast("int") - 1)  # the smaller set may be in the band before
    least = F.element_at(F.array(*[F.lit(least_common(k)) for k in range(1, len(bands()) - 1)]), before)
    return members.withColumn("_so_far", F.sum("n").over(longer)).where(F.col("_so_far") >= least)


def _may_link(size: str, drawn: str, other_size: str, other_drawn: str) -> Column:
    """Whether two sets may differ in few enough shingles, by their sizes and sketches."""
    most = (F.col(size) + F.col(other_size)) * (OF - COMMON)  # times OF + COMMON
    bits = functools.reduce(Column.__add__, [F.bit_count(F.col(f"{drawn}.s{k}").bitwiseXOR(F.col(f"{other_drawn}.s{k}"))) for k in range(SKETCH)])
    return (bits * (OF + COMMON) <= most) & (F.abs(F.col(size) - F.col(other_size)) * (OF + COMMON) <= most)


def _linked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (columns a, b) whose sets have enough in common."""
    sets = _sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                one, other = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(one) > len(other):
                    one, other = other, one
                common = 0
                if OF * len(one) >= COMMON * len(other):
                    common = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
                keep.append(OF * common >= COMMON * (len(one) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of_a, of_b = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def _across_parts(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (columns a, b) of nodes that share a list and may link, but are not connected yet.

    Near copies share hundreds of lists.  So each node names the first of its lists in each of
    PLACES classes, and two nodes meet only in the first one that both name.  Those that name
    none in common, which are few, meet in each list that they share.
    """
    first = [F.min(F.when(F.pmod("list", F.lit(PLACES)) == k, F.col("list"))).alias(f"p{k}") for k in range(PLACES)]
    places = members.groupBy("node").agg(F.struct(*first).alias("places"))
    placed = members.join(parts, "node", "left").join(places, "node").withColumn("part", F.coalesce("component", "node"))
    by_part = placed.groupBy("list", "part").agg(F.count(F.lit(1)).alias("n_nodes"))
    main = by_part.groupBy("list").agg(F.max(F.struct("n_nodes", "part")).alias("most"), F.count(F.lit(1)).alias("parts"))
    columns = ["node", "size", "sketch", "part", "places"]
    split = placed.select("list", *columns).join(main.where("parts > 1").select("list", F.col("most.part").alias("main")), "list")
    outside = split.where("part <> main").select("list", *[F.col(c).alias(f"x_{c}") for c in (*columns, "main")])
    # Two nodes outside the main part meet once in a list, in order.
    once = F.expr("part <> x_part and (part = x_main or x_node < node)")
    both = [F.when(F.col(f"places.p{k}") == F.col(f"x_places.p{k}"), F.col(f"places.p{k}")) for k in range(PLACES)]
    here = F.coalesce(*both, outside["list"]) == outside["list"]
    pairs = outside.join(split.select("list", *columns).alias("y"), (outside["list"] == F.col("y.list")) & once & here & _may_link("size", "sketch", "x_size", "x_sketch"))
    return pairs.select(F.least("x_node", "node").alias("a"), F.greatest("x_node", "node").alias("b"))


def near_copies(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id.

    component_id is the smallest identifier reachable by links, the document's own included.  A
    document without words, or with null text, has no shingles and links with nothing.  With
    fewer than five words the whole sequence is the one shingle.  Rows repeated with an
    identifier are linked through their equal sets; a null identifier never names a component
    unless it is alone in it, where component_id is null.
    """
    ensure_checkpoint_dir(spark)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    documents = _document_sets(texts).checkpoint()
    total = documents.agg(F.sum("n_shingles")).first()[0] or 0
    lists = _candidate_groups(texts, _common_shingles(texts, documents.count()), max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // HASHES_PER_PARTITION + 1)).checkpoint()
    every = lists.select(F.xxhash64("nodes").alias("list"), "n", F.size("nodes").alias("length"), F.explode("nodes").alias("node"))
    sketches = documents.where("node is not null").select("node", F.col("n_shingles").alias("size"), "sketch").dropDuplicates(["node"])
    members = _rarest(every).join(sketches, "node").select("list", "node", "size", "sketch").checkpoint()
    firsts = members.groupBy("list").agg(F.min_by(F.struct("node", "size", "sketch"), "node").alias("first"))
    with_first = members.join(firsts, "list").where((F.col("node") != F.col("first.node")) & _may_link("size", "sketch", "first.size", "first.sketch"))
    compared = with_first.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct().checkpoint()
    links = _linked(texts, compared).checkpoint()
    parts = connected_components(spark, links)

    # A list may hold nodes that don't link with its first one but with another.
    remaining = _across_parts(members, parts).distinct().join(compared, ["a", "b"], "left_anti").checkpoint()
    if not remaining.isEmpty():
        parts = connected_components(spark, links.union(_linked(texts, remaining)))

    named = documents.select("id", "n_shingles", "node").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    names = named.where("part is not null").groupBy(F.col("part").alias("_part")).agg(F.min("id").alias("smallest"))
    return named.join(names, F.col("part") == F.col("_part"), "left").select("id", "n_shingles", F.when(F.col("part").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that name their component, with all their columns; those without words stay."""
    ensure_checkpoint_dir(spark)
    others = near_copies(spark, docs, id_column, text_column).where("not (id <=> component_id)").select(F.col("id").alias("_other")).distinct()
    return docs.join(others.hint("shuffle_hash"), docs[id_column] == F.col("_other"), "left_anti")
