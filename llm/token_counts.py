"""Exact token counts at every prefix of a text.

Counting tokens by encoding answers one question: how long is the whole text?
Truncation and budgets ask about every prefix: how many tokens are in the first
k characters, how many characters fit n tokens?  Here one pass stores the count
of every prefix, and such questions need no further encoding.

A byte-pair vocabulary merges characters within pieces (words, numbers,
punctuation), so the count of a prefix is the count of its whole pieces plus the
count of the piece that it cuts.  Within a piece, dynamic programming finds the
encoding of each prefix from shorter ones: a prefix ends in the one token that
fits its characters and stays apart from the last token of what is before it.

Positions are characters of the text as the vocabulary reads it: in composed
form (NFC) and lower case.  For most texts these are the text's own characters.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from llm.encode import spell
from llm.pieces import UNKNOWN, PieceCache, chunks, class_table, code_points, ragged, split_runs

END = "</w>"
BATCH_CHARS = 8_000_000


class PrefixCounter:
    """steps(texts) gives, for each text, how much each character changes the token count."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.plain = {t for t in model["vocab"] if not t.endswith(END)}
        self.ending = {t.removesuffix(END) for t in model["vocab"] if t.endswith(END)}
        self.longest = max(map(len, self.parts))
        self.special = re.compile("(" + "|".join(re.escape(str(t.content)) for t in self.tokenizer.get_added_tokens_decoder().values()) + ")")
        self.right_edges = functools.cache(functools.partial(self._edges, side=1))
        self.left_edges = functools.cache(functools.partial(self._edges, side=0))
        self.stays_apart = functools.lru_cache(maxsize=1 << 20)(self._stays_apart)
        self.cache = PieceCache(self._piece_steps, np.int16)

    def _edges(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge while the token is merged, each with the rank of the merge that ends it."""
        edges, ended = [], math.inf
        while True:
            edges.append((token, ended))
            if token not in self.parts:
                return edges[::-1]
            pair = self.parts[token]
            token, ended = pair[side], self.rank[pair]

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether the characters of both tokens, encoded together, give these two tokens.

        Merges go by rank, the leftmost first, so the tokens only join if a pair across the
        border merges before either of its sides has been merged into its own token.
        """
        a, b = self.right_edges(left), self.left_edges(right)
        i = j = 0
        while True:
            (x, x_ended), (y, y_ended) = a[i], b[j]
            across = self.rank.get((x, y), math.inf)
            if across < x_ended and across <= y_ended and across < math.inf:
                return False
            if x_ended == y_ended == math.inf:
                return True
            if x_ended <= y_ended:
                i += 1
            else:
                j += 1

    def _last_start(self, spelled: str, end: int, last: list[str], vocabulary: set[str], suffix: str) -> int:
        """Where the last token of a prefix starts; only one token fits."""
        for start in range(max(0, end - self.longest), end):
            token = spelled[start:end]
            if token in vocabulary and (start == 0 or self.stays_apart(last[start], token + suffix)):
                return start
        raise ValueError(f"the vocabulary cannot spell {spelled[:end]!r}")

    def _piece_steps(self, pieces: list[str]) -> list[Sequence[int]]:
        """For each piece, the change of the token count at each of its characters."""
        out: list[Sequence[int]] = [()] * len(pieces)
        spelled = spell(pieces)
        plain_tokens, ending_tokens, apart = self.plain, self.ending, self.stays_apart
        # For each prefix of the word at hand: its last token, where that starts, its count, and its count as a whole piece.
        last, begins, plain, counts, before = [""], [0], [0], [0], ""
        for k in sorted(range(len(pieces)), key=spelled.__getitem__):  # neighbours share prefixes
            word = spelled[k]
            shared = len(os.path.commonprefix((before, word)))
            for known in (last, begins, plain, counts):
                del known[shared + 1 :]
            start = begins[-1]
            for end in range(shared + 1, len(word) + 1):
                # Mostly the last token of the shorter prefix grows, and a whole piece ends in the same characters.
                token = word[start:end]
                if token not in plain_tokens or start and not apart(last[start], token):
                    start = self._last_start(word, end, last, plain_tokens, "")
                    token = word[start:end]
                last.append(token)
                begins.append(start)
                plain.append(plain[start] + 1)
                if token in ending_tokens and (not start or apart(last[start], token + END)):
                    counts.append(plain[end])
                else:
                    counts.append(plain[self._last_start(word, end, last, ending_tokens, END)] + 1)
            before, piece = word, pieces[k]
            if len(word) == len(piece):
                at = counts[1:]
            else:
                ends = np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in piece])
                at = [counts[e] for e in ends]
            if piece in ("'re", "'ve", "'ll"):  # cut short, the mark and the letter are pieces of their own
                at[1] = 2
            out[k] = [b - a for a, b in zip([0, *at[:-1]], at, strict=True)]
        return out

    @staticmethod
    def normal(text: str) -> str:
        """Composed and lower case, each character on its own: a final sigma is one like any other."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def steps(self, texts: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        for a, b in chunks(texts):
            out += self._chunk_steps([self.normal(t) for t in texts[a:b]])
        for i, text in enumerate(texts):
            if self.special.search(text):
                out[i] = self._with_special(text)
            elif not text.isascii() and (class_table()[code_points(text)] == UNKNOWN).any():
                whole = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
                out[i] = np.append(out[i][:-1], np.int16(whole - out[i][:-1].sum(dtype=np.int64)))
        return out

    def _with_special(self, text: str) -> np.ndarray:
        """A special string is one token once it is whole, and ordinary text while it is not."""
        parts = [p for p in self.special.split(text) if p]
        steps = self._chunk_steps([self.normal(p) for p in parts])
        for part, own in zip(parts, steps, strict=True):
            if self.special.fullmatch(part):
                own[-1] = 1 - own[:-1].sum()
        return np.concatenate(steps)

    def _chunk_steps(self, texts: list[str]) -> list[np.ndarray]:
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        symbols = code_points("".join(texts))
        starts, ends = split_runs(symbols, class_table()[symbols], bounds, join_blank=False)
        offsets, lengths = self.cache.look_up(symbols, starts, ends)
        steps = np.zeros(len(symbols), np.int16)
        steps[ragged(starts, lengths)] = self.cache.flat[ragged(offsets, lengths)]
        return [steps[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@functools.lru_cache(maxsize=1)
def shared_counter(path: str) -> PrefixCounter:
    """One counter, and so one cache of pieces, for each Python worker."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts of every prefix of every text: columns id, text, n_tokens, prefix_steps.

    prefix_steps holds a little-endian 16-bit integer for each character: the count of the
    prefix that ends there, less the count of the one before.  `tokens_in_first` and
    `characters_within` read it.  n_tokens is its sum, the count of the whole text.  A null
    text counts as empty.  Repeated rows and null ids stay as they are; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts, BATCH_CHARS):
                steps = counter.steps(texts[a:b])
                totals = [int(s.sum(dtype=np.int64)) for s in steps]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(totals, pa.int64()), pa.array([s.tobytes() for s in steps], pa.binary())], ["id", "text", "n_tokens", "prefix_steps"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, text string, n_tokens bigint, prefix_steps binary")


@F.pandas_udf(LongType())
def _tokens_in_first(steps: pd.Series, characters: pd.Series) -> pd.Series:
    return pd.Series([None if s is None or k is None else int(np.frombuffer(s, "<i2")[: max(0, int(k))].sum(dtype=np.int64)) for s, k in zip(steps, characters, strict=True)], dtype="Int64")


@F.pandas_udf(LongType())
def _characters_within(steps: pd.Series, budget: pd.Series) -> pd.Series:
    def most(step: bytes, tokens: int) -> int:
        fits = np.flatnonzero(np.cumsum(np.frombuffer(step, "<i2"), dtype=np.int64) <= tokens)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pd.Series([None if s is None or k is None else most(s, int(k)) for s, k in zip(steps, budget, strict=True)], dtype="Int64")


def tokens_in_first(characters: int | Column, steps: str = "prefix_steps") -> Column:
    """Token count of a text's first characters."""
    return _tokens_in_first(F.col(steps), characters if isinstance(characters, Column) else F.lit(characters))


def characters_within(budget: int | Column, steps: str = "prefix_steps") -> Column:
    """Length of a text's longest prefix of at most so many tokens."""
    return _characters_within(F.col(steps), budget if isinstance(budget, Column) else F.lit(budget))
