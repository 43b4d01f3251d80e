"""Text quality from a document's own evidence and that of its site.

A classifier scores each document by itself.  Pages of one site resemble each
other, so the scores of the rest of its host, and of the same part of that host,
are evidence too.  How much they count is estimated from the corpus: each host's
mean is drawn towards the mean of all hosts, each path's mean towards its host's,
the more so the fewer documents there are and the more alike all hosts (or paths)
turn out to be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 20_000  # at most about so many labelled documents
KEEP = 0.5
PENALTY = 1e-3
MARKS = tuple("!?.,;:|#$%&*/\\<>{}[]()=_+-\"'")


def text_features(text: str) -> list[float]:
    """Shares of kinds of characters, and how words and lines repeat."""
    data = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size = max(1, int(data.sum()))
    words, lines = text.split(), text.splitlines()
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    return [
        *(data[[ord(m) for m in MARKS]] / size * 10).tolist(),
        float(data[65:91].sum()) / size * 5, float(data[48:58].sum()) / size * 5, float(data[128:].sum()) / size, float(data[10]) / size * 10,
        math.log1p(len(words)) / 10, float(lengths.mean()) / 10, float(lengths.max()) / 100 if lengths.max() < 100 else 1.0,
        len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
    ]


@dataclass
class Classifier:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Classifier:
        mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = np.column_stack([np.clip((features - mean) / scale, -8, 8), np.ones(len(features))])
        weights, penalty = np.zeros(x.shape[1]), PENALTY * len(x) * np.append(np.ones(x.shape[1] - 1), 1e-6)
        for _ in range(25):  # Newton's method
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (chance - labels) + penalty * weights
            curve = (x * (chance * (1 - chance) + 1e-9)[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            weights -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.clip((features - self.mean) / self.scale, -8, 8), np.ones(len(features))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -12, 12)))


def fit_classifier(labelled: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text", most: int = TRAINING_DOCS) -> Classifier | None:
    """A classifier of good (1) and bad (0) texts; None unless both occur.  Null labels and texts don't count."""
    rows = labelled.select(F.xxhash64(labelled[id_column]).alias("spread"), labelled[label_column].cast("double").alias("label"), labelled[text_column].alias("text")).where("label is not null and text is not null")
    total = rows.count()
    if not total:
        return None
    chosen = rows.where(F.pmod("spread", F.lit(1 << 30)) < math.ceil(min(1.0, most / total) * (1 << 30))).select("label", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text_features(t) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))], ["label", "features"])

    sample = chosen.mapInArrow(measure, "label double, features array<double>").toPandas()
    if sample["label"].nunique() < 2:
        return None
    return Classifier.fit(np.array(sample["features"].tolist()), sample["label"].to_numpy())


def _strength(groups: DataFrame) -> tuple[float, float]:
    """Mean of the groups' scores, and how many documents' worth of evidence it is for a single group.

    Groups (columns n, total) differ by chance and in truth; the less in truth, the stronger the
    common mean.  This is the method of moments for a beta prior.
    """
    row = groups.agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("k"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("total") * F.col("total") / F.col("n")).alias("tt")).first()
    if not row["n"]:
        return 0.5, 1.0
    mean = min(1 - 1e-6, max(1e-6, row["total"] / row["n"]))
    between = row["tt"] - row["n"] * mean * mean - (row["k"] - 1) * mean * (1 - mean)
    spread = between / max(1e-9, row["n"] - row["nn"] / row["n"])
    return mean, min(1e4, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 0 else 1e4


def site_quality(docs: DataFrame, classifier: Classifier | None, id_column: str = "doc_id", text_column: str = "text", host_column: str = "host", path_column: str = "path") -> DataFrame:
    """One row per document: id, document_score, site_score, quality, kept (all scores from 0 to 1).

    A null text counts as empty.  Documents without a host are judged against the mean of all
    hosts; a null path is a path of its own.  Without a classifier every document scores 0.5.
    A document's own score is left out of its site's.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(3).to_pylist()]
            chance = classifier.probability(np.array([text_features(t) for t in texts])) if classifier and texts else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(chance)], ["id", "host", "path", "score"])

    rows = docs.select(docs[id_column].alias("id"), docs[host_column].cast("string").alias("host"), docs[path_column].cast("string").alias("path"), docs[text_column].alias("text"))
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, host string, path string, score double").checkpoint()
    paths = scored.where("host is not null").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    mean, host_strength = _strength(hosts)
    _, path_strength = _strength(paths)
    sites = paths.join(hosts.select(F.col("host").alias("_host"), F.col("n").alias("host_n"), F.col("total").alias("host_total")), F.col("host") == F.col("_host"))
    sites = sites.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "n", "total", "host_n", "host_total")
    joined = scored.join(sites, (F.col("host") == F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")), "left")

    def shrunk(total: str, n: str, prior: Column, strength: float) -> Column:
        return (F.col(total) - F.col("score") + strength * prior) / (F.col(n) - 1 + strength)

    host_score = shrunk("host_total", "host_n", F.lit(mean), host_strength)
    site_score = F.coalesce(shrunk("total", "n", host_score, path_strength), F.lit(mean))
    site_score = F.least(F.greatest(site_score, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = lambda p: F.log(p / (1 - p))
    quality = 1 / (1 + F.exp(-(odds(F.col("score")) + odds(F.col("site_score")) - math.log(mean / (1 - mean)))))
    return joined.withColumn("site_score", site_score).withColumn("quality", quality).select("id", F.col("score").alias("document_score"), "site_score", "quality", (F.col("quality") >= KEEP).alias("kept"))
