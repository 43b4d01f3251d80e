"""Token ids of whole texts by a file of ranks, and the bytes that ids stand for.

A byte-level vocabulary is a list of byte strings in the order in which they are
merged.  The tiktoken library does the merging; this reads its rank file, cuts
long texts so that no call takes very long or much memory, and turns ids back
into bytes.  Ids may end within a character, so what comes back is bytes.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from llm.pieces import chunks

# What is merged on its own: English endings, words, numbers and marks with the blank before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 16
BATCH_CHARS = 4_000_000
# No piece goes on from anything else to white space, so a text may be cut there.
SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


@functools.lru_cache(maxsize=2)
def rank_encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The vocabulary in a file of lines "token in base64, rank"; read once by each Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """The text in parts whose ids, one after the other, are those of the whole; a part ends at the first safe place after `most` characters."""
    start = 0
    while len(text) - start > most and (cut := SAFE_CUT.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text; strings that look like special tokens are ordinary text."""
    ids = [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(text)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, token_ids.

    A null text counts as empty and has no ids.  Repeated rows and null identifiers stay as they
    are; other columns are not read.  `ranks_path` must exist on every executor.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts, BATCH_CHARS):
                ids = [encode(encoding, t) for t in texts[a:b]]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends), flat)], ["id", "token_ids"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(read, StructType([rows.schema["id"], StructField("token_ids", ArrayType(IntegerType()))]))


def decode_ids(rows: DataFrame, ranks_path: str, ids_column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Adds the bytes that each row's ids stand for; null where there are no ids but a null."""

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        encoding = rank_encoding(ranks_path)
        return pa.array((None if own is None else encoding.decode_bytes(own.values.to_pylist()) for own in (x if x.is_valid else None for x in ids)), pa.binary())

    return rows.withColumn(output, decode(F.col(ids_column)))
