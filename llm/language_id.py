"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model of letters and blanks.  All
models share sorted arrays of character sequences with a column of probabilities
for each language, so a text is read once for all of them.  The language of a
text is the one whose model needs the fewest bits per character; texts that need
many more than labelled texts of that language do are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.pieces import LETTER, chunks, class_table, code_points

ORDER = 4
TRAINING_DOCS = 4000  # at most about so many labelled documents of each language
UNDETERMINED = "und"
BITS = 12
BLANK = 0x20
TYPICAL = 0.95  # of a language's texts; the rest may be junk
ENOUGH = 50  # texts to tell what is typical of a language
FEWEST = 50  # labelled texts of a language of which some are kept for calibration
MARGIN = 1.25
SHORT = 5.0  # bits a character that chance may add to a text of one letter; less by the root of its length


def letter_sequences(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each character, the sequence of `order` characters that ends there, packed in an integer.

    Texts are lower-cased; each stretch of anything but letters is one blank, and a text begins
    and ends with one.  Returns the sequences of all texts and where each text starts (one more
    entry than texts).  Characters share 4096 classes.
    """
    symbols = code_points("".join(t.lower() + "\n" for t in texts))
    letters = class_table()[symbols] == LETTER
    folded = np.where(letters, symbols & np.uint32((1 << BITS) - 1), np.uint32(BLANK))
    text_ends = np.flatnonzero(symbols == 0x0A)[np.cumsum([t.lower().count("\n") + 1 for t in texts]) - 1] + 1
    keep = letters.copy()
    keep[1:] |= letters[:-1]  # the blank after a word
    kept = folded[keep].astype(np.uint64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))[keep]
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    packed, at = kept.copy(), np.arange(len(kept)) - bounds[text_of]
    for back in range(1, order):
        before = np.full(len(kept), BLANK, np.uint64)
        before[back:] = kept[:-back]
        before[at < back] = BLANK
        packed |= before << np.uint64(BITS * back)
    return packed, bounds


@dataclass
class LanguageModels:
    languages: list[str]
    sequences: list[np.ndarray]  # by order, sorted
    probabilities: list[np.ndarray]  # a row for each sequence, a column for each language
    contexts: list[np.ndarray]
    weights: list[np.ndarray]  # what a known context leaves for shorter sequences
    sharpness: float = 8.0
    most_bits: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: pd.DataFrame, order: int) -> LanguageModels:
        """counts: columns lang, sequence, n, for sequences of `order` characters."""
        languages = sorted(counts["lang"].unique())
        by_order: list[list[tuple[np.ndarray, np.ndarray]]] = [[]]
        for lang in languages:
            own = counts[counts["lang"] == lang].sort_values("sequence")
            by_order[0].append((own["sequence"].to_numpy().astype(np.uint64), own["n"].to_numpy(np.float64)))
        for k in range(order - 1, 0, -1):  # shorter sequences count once for each character seen before them
            mask = np.uint64((1 << (BITS * k)) - 1)
            by_order.append([tuple(x.astype(t) for x, t in zip(np.unique(keys & mask, return_counts=True), (np.uint64, np.float64), strict=True)) for keys, _ in by_order[-1]])
        models = cls(languages, [], [], [], [])
        for k, own_counts in enumerate(reversed(by_order), 1):
            union = np.unique(np.concatenate([keys for keys, _ in own_counts]))
            known = np.unique(union >> np.uint64(BITS))
            shorter = models._look_up(union & np.uint64((1 << (BITS * (k - 1))) - 1), k - 1)
            table, weights = np.empty((len(union), len(languages))), np.ones((len(known), len(languages)))
            for j, (keys, n) in enumerate(own_counts):
                ones, twos = (n == 1).sum(), (n == 2).sum()
                discount = min(0.95, max(0.1, ones / max(1, ones + 2 * twos)))
                context = np.searchsorted(known, keys >> np.uint64(BITS))
                total, kinds = np.bincount(context, n, len(known)), np.bincount(context, minlength=len(known))
                seen = total > 0
                weights[seen, j] = discount * kinds[seen] / total[seen]
                at = np.searchsorted(known, union >> np.uint64(BITS))
                direct = np.zeros(len(union))
                direct[np.searchsorted(union, keys)] = (n - discount) / total[context]
                table[:, j] = np.maximum(direct, 0) + weights[at, j] * shorter[:, j]
            models.sequences.append(union)
            models.probabilities.append(table)
            models.contexts.append(known)
            models.weights.append(weights)
        models.probabilities = [np.log2(p).astype(np.float32) for p in models.probabilities]
        models.weights = [np.log2(w).astype(np.float32) for w in models.weights]
        return models

    def _look_up(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Probabilities of sequences while the models are being fitted."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), 1.0 / (1 << BITS))
        return self.probabilities[order - 1][np.searchsorted(self.sequences[order - 1], keys)]

    def log_probabilities(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Of each sequence's last character after the others, under each language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), -float(BITS), np.float32)
        known = self.sequences[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out = self.probabilities[order - 1][at]
        missing = np.flatnonzero(known[at] != keys)
        if len(missing):
            rest = keys[missing]
            out[missing] = self.log_probabilities(rest & np.uint64((1 << (BITS * (order - 1))) - 1), order - 1)
            context, wanted = self.contexts[order - 1], rest >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(context, wanted), len(context) - 1)
            seen = context[at] == wanted
            out[missing[seen]] += self.weights[order - 1][at[seen]]
        return out

    def bits_per_character(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row for each text, a column for each language, infinite for a text without letters; and the texts' lengths."""
        sizes = np.zeros(len(texts), np.int64)
        out = np.full((len(texts), len(self.languages)), np.inf)
        for a, b in chunks(texts):
            keys, bounds = letter_sequences(texts[a:b], len(self.sequences))
            sums = np.zeros((len(keys) + 1, len(self.languages)))
            np.cumsum(self.log_probabilities(keys, len(self.sequences)), axis=0, out=sums[1:])
            lengths = sizes[a:b] = np.diff(bounds)
            full = lengths > 0
            out[a:b][full] = -(sums[bounds[1:]] - sums[bounds[:-1]])[full] / lengths[full, None]
        return out, sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of each text."""
        bits, lengths = self.bits_per_character(texts)
        best = np.argmin(bits, axis=1)
        least = bits[np.arange(len(texts)), best]
        none = ~np.isfinite(least)
        with np.errstate(invalid="ignore"):
            score = 1 / np.exp(-self.sharpness * (bits - least[:, None])).sum(axis=1)
        score[none] = 0
        rejected = none if self.most_bits is None else none | (least > self.most_bits[best] + SHORT / np.sqrt(np.maximum(lengths, 1)))
        return [UNDETERMINED if gone else self.languages[k] for k, gone in zip(best.tolist(), none.tolist(), strict=True)], score, rejected

    def calibrate(self, labels: np.ndarray, bits: np.ndarray) -> None:
        """Fits scores and rejection to labelled texts that were not used for counting.

        Scores are as sharp as makes the labels most likely.  A text is rejected if it needs over a
        quarter more bits than a typical text of its language, and short texts somewhat more.  Texts
        that another language's model fits better say nothing about their label's language.  Where a
        language has few texts here, what is typical of all counts too; where it has none, nothing is
        rejected.
        """
        margin = bits - bits.min(axis=1, keepdims=True)
        own = np.array([self.languages.index(x) for x in labels])
        loss = {s: np.mean(s * margin[np.arange(len(own)), own] + np.log(np.exp(-s * margin).sum(axis=1))) for s in np.geomspace(0.5, 64, 15).tolist()}
        self.sharpness = min(loss, key=loss.__getitem__)
        agreed = margin[np.arange(len(own)), own] == 0
        everywhere = np.quantile(bits[agreed].min(axis=1) if agreed.any() else bits.min(axis=1), TYPICAL)
        self.most_bits = np.full(len(self.languages), np.inf)
        for j in np.unique(own).tolist():
            mine = bits[agreed & (own == j), j]
            typical = np.quantile(mine, TYPICAL) if len(mine) else everywhere
            self.most_bits[j] = MARGIN * (typical if len(mine) >= ENOUGH else max(typical, everywhere))


def fit_language_models(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", docs_per_language: int = TRAINING_DOCS, order: int = ORDER) -> LanguageModels | None:
    """Models of the languages in the labels; None where no labelled text has a letter.

    Of each language about `docs_per_language` documents are used, picked by a hash of their
    identifier: four fifths are counted, the rest calibrates scores and rejection.  A language with
    fewer than 50 texts needs all of them for counting.  What reaches the driver is bounded by that
    parameter.
    """
    rows = labelled.select(F.xxhash64(labelled[id_column]).alias("spread"), labelled[label_column].alias("lang"), labelled[text_column].alias("text"))
    rows = rows.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    limit = F.lit(None).cast("bigint")
    for lang, n in sizes.items():
        limit = F.when(F.col("lang") == lang, F.lit(math.ceil(min(1.0, docs_per_language / n) * (1 << 30)))).otherwise(limit)
    rows = rows.where(F.pmod("spread", F.lit(1 << 30)) < limit).withColumn("part", F.pmod(F.shiftright("spread", 32), F.lit(5)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                for a, b in chunks(own := texts.tolist()):
                    keys, n = np.unique(letter_sequences(own[a:b], order)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "sequence", "n"])

    held_out = (F.col("part") == 0) & F.col("lang").isin([lang for lang, n in sizes.items() if n >= FEWEST])
    counts = rows.where(~held_out).select("lang", "text").mapInArrow(count, "lang string, sequence bigint, n bigint")
    models = LanguageModels.fit(counts.groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toPandas(), order)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, _ = models.bits_per_character(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.tolist(), pa.list_(pa.float64()))], ["lang", "bits"])

    held = rows.where(held_out).select("lang", "text").mapInArrow(measure, "lang string, bits array<double>").toPandas()
    held = held[held["lang"].isin(models.languages)]
    if len(held):
        models.calibrate(held["lang"].to_numpy(), np.array(held["bits"].tolist()))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, carry: list[Column | str], text_column: str = "text") -> DataFrame:
    """One row per document: struct `row` of the carried columns, lang_pred, score, rejected.

    A text that is null or has no letter is "und", with score 0, and rejected; without models all
    texts are.  Only the text decides.
    """
    rows = docs.select(F.struct(*carry).alias("row"), docs[text_column].alias("text"))
    carried = text_column in [c for c in carry if isinstance(c, str)]
    if models is None:
        return rows.select("row", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text_column) if carried else batch.column(1)
            languages, scores, rejected = models.predict([t or "" for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)], ["row", "lang_pred", "score", "rejected"])

    kind = rows.schema["row"].dataType.simpleString()
    rows = rows.select("row") if carried else rows  # a text need not be sent twice
    return rows.mapInArrow(predict, f"row {kind}, lang_pred string, score double, rejected boolean")
