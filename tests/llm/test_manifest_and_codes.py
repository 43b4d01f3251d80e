"""Hash manifests, vector codes and rank-file tokens against plain restatements, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.byte_tokens import decode_ids, encode, encode_texts, parts, rank_encoding
from llm.hash_tree import fold, hash_manifest, row_digest
from llm.running import group_total
from llm.vector_codes import compress_vectors, restored

ROWS = "doc_id bigint, text string, lang string, row string, tree string, digest string, place int"


def sha(texts: list[str]) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(out[-1][k : k + 8]) for k in range(0, len(out[-1]), 8)])
    return out


def manifest(spark, table):
    leaf = lambda text: row_digest(F.col("doc_id"), text)
    new = F.when(F.col("doc_id") % 3 == 0, leaf(F.lit("replaced")))
    return hash_manifest(spark, table, ["doc_id", "text", "lang"], leaf(F.col("text")), F.col("lang"), F.col("doc_id"), new)


def test_roots_and_proofs_of_a_table(spark):
    """One tree of more than one run, small ones, one of a single row, and one without a name."""
    rng = random.Random(1)
    langs = ["big"] * 4400 + ["", None, "é"] * 20 + ["lone"]
    rows = [(k, rng.choice(["same", None, "", str(k)]), lang, "r", "t", "d", 1) for k, lang in enumerate(langs)]
    rows += [rows[7], rows[7], (None, "no number", "big", None, None, None, None)]
    found = manifest(spark, spark.createDataFrame(rows, ROWS).repartition(5)).collect()
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for r in rows:
        trees[r[2]].append((-1 if r[0] is None else r[0], sha([write(r[0]), write(r[1])])))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    subroots = {name: levels([d for _, d in sorted(trees[name])])[-1][0] for name in names}
    root = levels([subroots[name] for name in names])[-1][0]
    assert len(found) == len(rows)
    for r in found:
        assert (r.root, r.subroot) == (root, subroots[r.row.lang])
        assert r.digest == sha([write(r.row.doc_id), write(r.row.text)])
        assert fold(r.digest, r.proof) == root
        replaced = r.row.doc_id is not None and r.row.doc_id % 3 == 0
        assert r.folded_root == (fold(sha([write(r.row.doc_id), write("replaced")]), r.proof) if replaced else root)
        assert (r.folded_root == root) != replaced
    assert len({r.proof for r in found}) == len(rows)


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(3, "x", "aa", None, None, None, None)], ROWS)
    (only,) = manifest(spark, table).collect()
    assert only.digest == only.subroot == only.root != only.folded_root and only.proof == ""
    assert manifest(spark, table.limit(0)).count() == 0


def lloyd(points: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = points.reshape(len(points), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    distances = lambda: ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=-1)
    for _ in range(rounds):
        nearest = distances().argmin(axis=-1)
        for part in range(8):
            for entry in range(books.shape[1]):
                own = parts[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    return distances().argmin(axis=-1), distances().min(axis=-1).sum(axis=-1), books


@pytest.mark.parametrize("kind", ["clusters", "ties", "few"])
def test_codes_equal_plain_lloyd(spark, kind):
    rng = np.random.default_rng(3)
    if kind == "clusters":  # tight groups, which whole nodes can take
        points = np.repeat(rng.normal(size=(25, 32)), 200, axis=0) + rng.normal(size=(5000, 32)) * 0.001
        points = points[rng.permutation(5000)]
    elif kind == "ties":
        points = rng.integers(0, 2, (900, 16)) / 2048
    else:
        points = rng.normal(size=(5, 8))
    rows = [(k, p.tolist(), k % 3, "r", 0) for k, p in enumerate(points)]
    odd = [(-1, None, 0, "r", 0), (-2, [float("nan")] * points.shape[1], 0, "r", 0), (-3, [None] * points.shape[1], 0, "r", 0), (-4, [float("inf")] * points.shape[1], 0, "r", 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, row string, error int").repartition(4)
    coded, books = compress_vectors(spark, table, ["vec_id"])
    codes, errors, expected = lloyd(np.floor(4096 * points).astype(np.int64))
    assert (np.stack(books) == expected).all()
    assert {r.row.vec_id: (tuple(r.code), r.error) for r in coded.collect()} == {k: (tuple(c), e) for k, (c, e) in enumerate(zip(codes.tolist(), errors.tolist(), strict=True))}
    near = restored(bytes(codes[0].tolist()), books) - np.floor(4096 * points[0]) / 4096
    assert (near**2).sum() == pytest.approx(errors[0] / 4096**2)


def test_codes_of_uneven_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, []), (3, [0.5] * 9), (3, [0.5] * 9)], "vec_id bigint, embedding array<double>")
    coded, books = compress_vectors(spark, table, ["vec_id"])
    assert [(r.row.vec_id, r.error) for r in coded.orderBy("row.vec_id").collect()] == [(1, 0), (2, 0), (3, 0), (3, 0)]
    assert {b.shape for b in books} == {(4, 2)}
    assert compress_vectors(spark, table.limit(0), ["vec_id"])[0].count() == 0


def test_totals_of_groups_large_and_small(spark):
    rows = [(k, "hot" if k % 3 else None if k % 2 else str(k), k) for k in range(3000)]
    found = group_total(spark.createDataFrame(rows, "id int, name string, n int"), "name", "n", "total").collect()
    wanted = defaultdict(int)
    for _, name, n in rows:
        wanted[name] += n
    assert len(found) == len(rows) and all(r.total == wanted[r.name] for r in found)


def test_ids_and_bytes_of_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, rng = rank_encoding(path), random.Random(2)
    texts = ["", None, "<|endoftext|> we'll", "日本　語 🙂\x1c x y", "a" * 70_000, " " * 70_000 + "x"]
    texts += ["".join(rng.choice("ab sS'te  \n\t19.,é 　\x1d") for _ in range(400)) for _ in range(60)]
    for text in texts:
        assert "".join(parts(text or "", 20)) == (text or "")
        ids = [k for part in parts(text or "", 20) for k in encoding.encode_ordinary(part)]
        assert ids == encode(encoding, text or "").tolist() == encoding.encode_ordinary(text or "")
    long = " ".join(texts[6:]) * 20
    assert len(list(parts(long))) > 1 and encode(encoding, long).tolist() == encoding.encode_ordinary(long)
    table = spark.createDataFrame([*enumerate(texts), (None, "x"), (3, texts[3])], "doc_id bigint, text string").withColumn("id", F.lit("clash"))
    found = decode_ids(encode_texts(table, path), path).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "x" if r.id is None else texts[r.id] or ""
        assert r.token_ids == encoding.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert decode_ids(encode_texts(table.limit(0), path), path).count() == 0
