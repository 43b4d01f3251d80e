"""Whole batches of texts as numpy arrays: character classes, pieces and piece hashes.

Tokenizers first split a text into pieces (words with their leading blank,
numbers, punctuation) and then merge the characters of each piece.  Most pieces
recur, so it pays to split with array operations and to run the tokenizer only
on pieces that have not been seen yet.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
CHUNK_CHARS = 1 << 18
CACHE_PIECES = 300_000

_BASE = 0x9E3779B97F4A7C15 | 1
_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_372_180_283


@functools.cache
def class_table() -> np.ndarray:
    """Class of every code point; UNKNOWN for those this Python has no category for."""
    table = np.full(0x110000, OTHER, np.uint8)
    by_category = {"L": LETTER, "N": NUMBER}
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category == "Cn":
            table[code] = UNKNOWN
        elif category[0] in by_category:
            table[code] = by_category[category[0]]
    white_space = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[white_space] = SPACE
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def chunks(texts: Sequence[str], most: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `most` characters; a longer text stays whole in a range of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > most:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@functools.lru_cache(maxsize=2)
def _powers(bits: int, base: int, modulus: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a number and of its inverse."""
    out = []
    for factor in (base, pow(base, -1, modulus)):
        powers = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            powers[1 << k : 2 << k] = powers[: 1 << k] * np.uint64(pow(factor, 1 << k, modulus))
            if modulus == _PRIME:
                powers[1 << k : 2 << k] = _rest(powers[1 << k : 2 << k])
        out.append(powers)
    return out[0], out[1]


def _rest(values: np.ndarray) -> np.ndarray:
    """Remainders by the prime; numpy divides faster than it takes remainders."""
    return values - values // np.uint64(_PRIME) * np.uint64(_PRIME)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = values.astype(np.uint64) + np.uint64((salt * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.cache
def _symbol_values() -> np.ndarray:
    return mix(np.arange(0x110000, dtype=np.uint64), 7)


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the symbols in each [start, end), whatever its position.

    It joins two sums over powers: modulo 2**64, where some long texts of two letters agree, and modulo a prime.
    """
    bits, values = max(18, int(len(symbols)).bit_length()), _symbol_values()[symbols]
    sums = np.zeros(len(symbols) + 1, np.uint64)
    up, down = _powers(bits, _PRIME_BASE, _PRIME)
    np.cumsum(_rest((values >> np.uint64(33)) * up[: len(symbols)]), out=sums[1:])
    by_prime = _rest(_rest(sums[ends] - sums[starts]) * down[starts])
    up, down = _powers(bits, _BASE, 1 << 64)
    np.cumsum(values * up[: len(symbols)], out=sums[1:])
    return mix(((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)) ^ mix(by_prime))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def split_runs(symbols: np.ndarray, classes: np.ndarray, text_starts: np.ndarray, join_blank: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of texts laid end to end; text_starts ends with the total length.

    With join_blank, a single blank belongs to the piece after it, and white space is kept: the
    rule of byte-level vocabularies.  Without, white space is dropped and each number character
    stands alone.  Both cut the English endings 's 't 're 've 'm 'll 'd off a word.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    cut[text_starts] = True
    begins = cut[:n].copy()
    begins[1:] |= classes[1:] != classes[:-1]
    is_space = classes == SPACE
    after_blank = np.zeros(n, bool)
    if join_blank:
        last_space = is_space[:-1] & ~is_space[1:] & ~cut[1:n]
        after_blank[1:] = last_space & (symbols[:-1] == 0x20)
        begins[:-1] |= last_space
        begins &= ~after_blank
    else:
        begins |= classes == NUMBER
    marks = np.flatnonzero((symbols[:-1] == 0x27) & (classes[1:] == LETTER) & begins[:-1] & ~cut[1:n])
    if len(marks):
        first = symbols[marks + 1]
        third = np.minimum(marks + 2, n - 1)
        second = np.where(cut[marks + 2], 0, symbols[third])
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.isin(first, [ord("r"), ord("v")]) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
        hit = marks[one | two]
        begins[hit + 1] = False
        after = hit + np.where(one[one | two], 2, 3)
        begins[after[after < n]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], n)
    if not join_blank:
        keep = ~is_space[starts]
        starts, ends = starts[keep], ends[keep]
    return starts, ends


class PieceCache:
    """Values (arrays of integers) of the pieces seen so far, looked up for whole batches.

    Pieces are found by a hash and then compared, so two pieces never share a value by chance.
    """

    def __init__(self, make: Callable[[list[str]], list[Sequence[int]]], dtype: type, most: int = CACHE_PIECES) -> None:
        self.make, self.dtype, self.most = make, dtype, most
        self.clear()

    def clear(self) -> None:
        self.keys, self.where, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        self.flat, self.used = np.zeros(1 << 16, self.dtype), 0
        self.text, self.text_used = np.zeros(1 << 16, np.uint32), 0
        # Of each piece: where its value starts and how long it is, and the same of its text.
        self.places = np.zeros((4, 1 << 14), np.int64)

    def _store(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Makes and keeps the values of these pieces; returns their numbers."""
        text = symbols.tobytes().decode("utf-32-le", "surrogatepass")
        values = self.make([text[i:j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)])
        sizes, lengths = np.fromiter(map(len, values), np.int64, len(values)), ends - starts
        total, symbols_total = int(sizes.sum()), int(lengths.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while self.text_used + symbols_total > len(self.text):
            self.text = np.concatenate([self.text, np.zeros_like(self.text)])
        numbers = np.arange(self.count, self.count + len(values))
        while self.count + len(values) > self.places.shape[1]:
            self.places = np.concatenate([self.places, np.zeros_like(self.places)], axis=1)
        self.flat[self.used : self.used + total] = np.fromiter(chain.from_iterable(values), self.dtype, total)
        self.text[self.text_used : self.text_used + symbols_total] = symbols[ragged(starts, lengths)]
        self.places[:, numbers] = self.used + np.cumsum(sizes) - sizes, sizes, self.text_used + np.cumsum(lengths) - lengths, lengths
        self.used, self.text_used, self.count = self.used + total, self.text_used + symbols_total, self.count + len(values)
        return numbers

    def look_up(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset (into `flat`) and length of the value of each piece."""
        if self.count > self.most:
            self.clear()
        if not len(starts):
            return starts, starts
        hashes, first, inverse = np.unique(span_hashes(symbols, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            new = np.flatnonzero(self.keys[at] != hashes)
        else:
            new = np.arange(len(hashes))
        if len(new):
            numbers, at = self._store(symbols, starts[first[new]], ends[first[new]]), np.searchsorted(self.keys, hashes[new])
            self.keys, self.where = np.insert(self.keys, at, hashes[new]), np.insert(self.where, at, numbers)
        found = self.where[np.searchsorted(self.keys, hashes)][inverse]
        lengths = ends - starts
        others = self.places[3, found] != lengths
        same = np.where(others, 0, lengths)
        differ = symbols[ragged(starts, same)] != self.text[ragged(self.places[2, found], same)]
        if differ.any():
            others[np.repeat(np.arange(len(same)), same)[differ]] = True
        if others.any():  # other pieces with the same hash
            found[others] = self._store(symbols, starts[others], ends[others])
        return self.places[0, found], self.places[1, found]
