"""Packing documents into fixed-length training sequences.

A document longer than a sequence is cut into full sequences and a rest; shorter
ones stay whole.  Which lengths share a sequence is planned on the histogram of
lengths alone, whose size is that of the sequence, not of the corpus:

1. enumerate the combinations of up to three lengths that fill a sequence;
2. solve, by non-negative least squares, how often to repeat each of them so
   that together they use up the histogram, and round down;
3. pack what is left of the histogram greedily, the longest first, each time
   with the longest that still fits.

Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.encode import shared_encoder
from llm.pieces import chunks
from llm.running import bucket_count, running_total

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
STEP = 8
BATCH_CHARS = 4_000_000


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", most: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """Columns doc_id, start, length, doc_tokens, ids: each document's tokens in pieces of at most `most`.

    ids is binary, little-endian 32-bit; end_id closes each document.  A null text counts as
    empty.  Repeated rows give their pieces each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts, BATCH_CHARS):
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, tokens in enumerate(encoder.encode(texts[a:b]), a):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(tokens), most):
                        part = tokens[start : start + most]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(part))
                        totals.append(len(tokens))
                        ids.append(part.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * max(1.0, float(np.abs(b).max())):
            break
        free[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (trial[free] > 0).all():
                x = trial
                break
            down = free & (trial <= 0)
            ratio = np.min(x[down] / np.maximum(x[down] - trial[down], 1e-300))
            x = np.maximum(x + ratio * (trial - x), 0)
            free &= x > 1e-12
            x[~free] = 0
            if not free.any():
                break
    return x


def plan_sequences(histogram: dict[int, int], most: int = SEQUENCE_TOKENS, step: int = STEP) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences; uses each length exactly as often as it occurs."""
    left = np.zeros(most + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((most,), int(left[most]))] if left[most] else []
    left[most] = 0
    width = most // step
    classes = -(-np.arange(most + 1) // step)  # lengths in steps, rounded up
    counts = np.bincount(classes, weights=left, minlength=width + 1)[: width + 1]
    mixes = [(i, width - i) for i in range(1, width // 2 + 1)]
    mixes += [(i, j, width - i - j) for i in range(1, width // 3 + 1) for j in range(i, (width - i) // 2 + 1)]
    mixes = [m for m in mixes if all(counts[i] for i in m)]
    if mixes:
        a = np.zeros((width + 1, len(mixes)))
        for k, mix in enumerate(mixes):
            np.add.at(a[:, k], list(mix), 1)
        repeats = np.floor(non_negative_least_squares(a, counts)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            again = int(repeats[k])
            while again > 0:  # a class holds several exact lengths; take each as long as it lasts
                lengths = []
                for c in mixes[k]:
                    own = np.arange((c - 1) * step + 1, c * step + 1)
                    free = left[own] - np.array([lengths.count(x) for x in own.tolist()])
                    if free.max() <= 0:
                        break
                    lengths.append(int(own[np.argmax(free)]))
                if len(lengths) < len(mixes[k]):
                    break
                times = min(again, *(int(left[x]) // lengths.count(x) for x in lengths))
                for x in lengths:
                    left[x] -= times
                plan.append((tuple(lengths), times))
                again -= times
    while left.any():
        lengths, room = [], most
        while room > 0:
            fits = np.flatnonzero(left[: room + 1] > np.bincount(lengths, minlength=room + 1)[: room + 1])
            if not len(fits):
                break
            lengths.append(int(fits[-1]))
            room -= lengths[-1]
        times = min(int(left[x]) // lengths.count(x) for x in lengths)
        for x in lengths:
            left[x] -= times
        plan.append((tuple(lengths), times))
    return plan


def pack(spark: SparkSession, pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to pieces (columns doc_id, start, length and any others).

    Sequences are filled from offset 0 without gaps and padded at the end.  Pieces should be
    stored or checkpointed before: they are read for the histogram and again for their places.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most `most` rows
    places, first_sequence, rank = [], 0, dict.fromkeys(histogram, 0)
    for lengths, times in plan_sequences(histogram, most):
        offset = 0
        for length in lengths:
            places.append((length, rank[length], rank[length] + times, first_sequence - rank[length], offset))
            rank[length] += times
            offset += length
        first_sequence += times
    slots = spark.createDataFrame(places, "_length bigint, _from bigint, _to bigint, _shift bigint, offset bigint")
    ranked = running_total(pieces.withColumn("_one", F.lit(1)), "length", F.xxhash64("doc_id", "start"), "_one", "_rank", ["doc_id", "start"], bucket_count(sum(histogram.values())))
    found = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    # The plan has a few rows for each possible length, whatever the size of the corpus.
    return ranked.join(F.broadcast(slots), found).withColumn("sequence_id", F.col("_rank") + F.col("_shift")).drop("_one", "_rank", "_length", "_from", "_to", "_shift")
