"""Document quality by a factorisation machine over words, structure and metadata.

A document's features are its words, hashed to a fixed number of buckets, and
statistics of its structure.  The model gives each feature a weight and a short
vector, and adds the product of every two features' vectors.  All pairs are summed
in linear time: half the square of the sum less the sum of the squares.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.labelled import held_out, training_sample

#: Labelled documents of each class to learn from, at most.
TRAINING_ROWS = 4000
#: Hashed words.
BUCKETS = 1024
#: Length of a feature's vector.
RANK = 8
THRESHOLD = 0.5
EPOCHS, BATCH, RATE, DECAY = 20, 64, 0.05, 1e-5

STATISTICS = ("length", "words", "word length", "distinct words", "commonest word", "repeated neighbours", "lines",
              "distinct lines", "capitals", "digits", "spaces", "full stops", "other marks", "other bytes", "recorded length")


def structure(text: str, words: list[str], counts: Counter, n_chars: float | None) -> list[float]:
    """The statistics named in ``STATISTICS``, most of them between 0 and 1."""
    data = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256) / max(1, len(text))
    lines = [line for line in text.split("\n") if line]
    n, ended = max(1, len(words)), data[[33, 44, 46, 63]].sum()
    return [
        np.log1p(len(text)) / 10, np.log1p(len(words)) / 10, min(3.0, len(text) / n / 10), len(counts) / n,
        max(counts.values(), default=0) / n, sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        np.log1p(len(lines)) / 10, len(set(lines)) / max(1, len(lines)), data[65:91].sum(), data[48:58].sum(),
        data[[9, 10, 13, 32]].sum(), ended, data[33:48].sum() + data[58:65].sum() + data[91:97].sum() + data[123:127].sum() - ended,
        data[128:].sum() / 2, np.log1p(0.0 if n_chars is None or n_chars != n_chars else max(0.0, n_chars)) / 10,
    ]


def features(text: str | None, n_chars: float | None) -> np.ndarray:
    """The hashed words, with unit length together, followed by the statistics."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    hashed = np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in counts], np.int64) % BUCKETS
    row = np.bincount(hashed, np.log1p(np.fromiter(counts.values(), float, len(counts))), BUCKETS)
    return np.concatenate([row / max(1e-9, np.sqrt((row**2).sum())), structure(text, words, counts, n_chars)]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights of single features, and vectors whose products weigh pairs of them."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        x = (x - self.mean) / self.scale
        sums = x @ self.vectors
        pairs = 0.5 * ((sums**2).sum(axis=1) - (x**2 @ self.vectors**2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, seed: int = 0) -> FactorisationMachine:
        """Learn from rows ``x`` and labels ``y`` (0 or 1), both classes counting alike, by adaptive gradient steps."""
        rng = np.random.default_rng(seed)
        dense = np.arange(x.shape[1]) >= BUCKETS  # only statistics are shifted, so that absent words stay 0
        mean = np.where(dense, x.mean(axis=0), 0).astype(np.float32)
        scale = np.where(dense, x.std(axis=0) * np.sqrt(len(STATISTICS)) + 1e-3, 1).astype(np.float32)
        model = cls(0.0, np.zeros(x.shape[1], np.float32), rng.normal(0, 0.05, (x.shape[1], RANK)).astype(np.float32), mean, scale)
        x, weight = (x - mean) / scale, np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
        past = [1e-6, np.full_like(model.weights, 1e-6), np.full_like(model.vectors, 1e-6)]
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // BATCH)):
                part = x[rows]
                error = ((model.score(part * scale + mean) - y[rows]) * weight[rows] / len(rows)).astype(np.float32)
                sums = part @ model.vectors
                steps = [error.sum(), part.T @ error + DECAY * model.weights,
                         part.T @ (error[:, None] * sums) - (part**2).T @ error[:, None] * model.vectors + DECAY * model.vectors]
                past = [p + g**2 for p, g in zip(past, steps, strict=True)]
                model.bias -= RATE * float(steps[0] / np.sqrt(past[0]))
                model.weights -= RATE * steps[1] / np.sqrt(past[1])
                model.vectors -= RATE * steps[2] / np.sqrt(past[2])
        return model


def train_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine | None:
    """The model of a bounded sample of labelled documents; None unless both labels occur."""

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"y": rows["y"], "x": [features(t, n).tobytes() for t, n in zip(rows["text"], rows["n_chars"], strict=True)]})

    sample = training_sample(docs, labels, "quality", TRAINING_ROWS).join(docs.select(docs["doc_id"], docs["n_chars"].cast("double")), "doc_id")
    rows = sample.select("doc_id", "text", "n_chars", "y").mapInPandas(prepare, "y int, x binary").toPandas().sort_values(["y", "x"])
    if rows["y"].nunique() < 2:
        return None
    return FactorisationMachine.fit(np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1), rows["y"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs`` (doc_id, text, n_chars).

    ``labels`` has doc_id and quality (0 or 1; NULL is ignored).  Unless both labels
    occur there is nothing to learn and every document scores 0.5.  NULL counts as
    empty text, which is scored by its statistics; repeated rows are scored alike.
    """
    model = train_quality(docs, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 500):
                part = rows.iloc[start : start + 500].copy()
                part["score"] = 0.5 if model is None else model.score(
                    np.array([features(t, n) for t, n in zip(part["text"], part["n_chars"], strict=True)])).astype(float)
                yield part[["doc_id", "held_out", "score"]]

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), held_out(docs["doc_id"]).alias("held_out"),
                       docs["text"].cast("string").alias("text"), docs["n_chars"].cast("double").alias("n_chars"))
    return (rows.mapInPandas(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the quality column of the labels table."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
