"""Token ids of whole texts under a byte-level vocabulary, equal to the tokenizers library's own."""

from __future__ import annotations

import functools
import os

import numpy as np

from llm.pieces import UNKNOWN, PieceCache, chunks, class_table, code_points, ragged, split_runs


@functools.cache
def byte_spelling() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as U+0100 and on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(0x100) if b not in plain)
    return {b: 0x100 + k for k, b in enumerate(others)}


def spell(pieces: list[str]) -> list[str]:
    """The pieces as byte-level vocabularies write them, one character for each byte."""
    gap = "\u2028"  # no spelling has it
    return gap.join(p.encode("utf-8", "surrogatepass").decode("latin-1") for p in pieces).translate(byte_spelling()).split(gap)


class BatchEncoder:
    """encode(texts) gives the ids that the library gives for each text, special tokens not added.

    Texts holding one of the vocabulary's special strings, or characters whose class is not
    known here, go to the library whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = PieceCache(self._merge, np.uint32)

    def _merge(self, pieces: list[str]) -> list[list[int]]:
        """Ids of single pieces: the vocabulary spells bytes as characters, then its model merges them."""
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(p)] for p in spell(pieces)]

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        for a, b in chunks(texts):
            out += self._encode_chunk(texts[a:b])
        return out

    def _encode_chunk(self, texts: list[str]) -> list[np.ndarray]:
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        symbols = code_points("".join(texts))
        classes = class_table()[symbols]
        starts, ends = split_runs(symbols, classes, bounds, join_blank=True)
        offsets, lengths = self.cache.look_up(symbols, starts, ends)
        ids = self.cache.flat[ragged(offsets, lengths)]
        total = np.concatenate([[0], np.cumsum(lengths)])
        cuts = total[np.searchsorted(starts, bounds)]
        out = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        odd = set((np.searchsorted(bounds, np.flatnonzero(classes == UNKNOWN), "right") - 1).tolist())
        odd |= {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        for i in sorted(odd):
            out[i] = np.array(self._library([texts[i]])[0], np.uint32)
        return out


@functools.lru_cache(maxsize=2)
def shared_encoder(path: str) -> BatchEncoder:
    """One encoder, and so one cache of pieces, for each Python worker."""
    return BatchEncoder(path)
