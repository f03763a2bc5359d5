"""Text quality by logistic regression over hashed word n-grams.

Words, runs of punctuation and pairs of neighbours are hashed to places in one weight vector.
Follow-the-regularised-leader updates keep most weights at zero. A text's score is the sparse dot
product of its n-gram shares with the weights, so its length does not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from orderflow.llm.word_pieces import slices, with_fields

#: Labelled texts learnt from at most; the driver holds no more than their n-gram counts.
TRAINING_TEXTS = 5_000
BITS = 18
PASSES = 4
_TOKENS = re.compile(r"\w+|[^\w\s]+")
_REMEMBERED = 1_000_000


class _Places(dict):
    """Place of each token in the weight vector, remembered."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        place = self[token] = crc32(token.encode())
        return place


def hashed_ngrams(text: str, places: _Places) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's words and word pairs, and the square roots of their shares.

    Place 0 always has the value 1 and carries the bias.
    """
    tokens = _TOKENS.findall(text)
    single = np.fromiter(map(places.__getitem__, tokens), np.uint64, len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B1) + single[1:] * np.uint64(0x85EBCA77) + np.uint64(1)
    every = np.concatenate([single, pairs]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    found, counts = np.unique(every.astype(np.int64), return_counts=True)
    found, counts = found[found > 0], counts[found > 0]
    return np.concatenate([[0], found]), np.concatenate([[1.0], np.sqrt(counts / max(1, len(tokens)))])


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7, alpha: float = 3.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights after PASSES passes over the examples in random order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    random = np.random.default_rng(seed)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(PASSES):
        for i in random.permutation(len(examples)):
            at, values, label = examples[i]
            w = weights(z[at], n[at])
            gradient = (_sigmoid(w @ values) - label) * values
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(z, n).astype(np.float32)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, label: str = "quality") -> np.ndarray:
    """Weights learnt from whole texts of labelled rows that `learn_from` (on doc_id) selects.

    At most TRAINING_TEXTS rows are used, picked by a hash of doc_id. Null labels are skipped.
    Without any labelled row every text scores 0.5.
    """
    usable = labels.where(learn_from & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    # At most TRAINING_TEXTS rows of two numbers, whatever the table's size.
    chosen = F.broadcast(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places()
        for batch in slices(batches):
            found = [hashed_ngrams(text or "", places) for text in batch["text"].to_pylist()]
            columns = [batch["doc_id"], batch["label"], pa.array([a.astype("<i4").tobytes() for a, _ in found], pa.binary()), pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "label", "places", "values"])

    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    rows = texts.mapInArrow(counted, with_fields(texts.drop("text"), places=BinaryType(), values=BinaryType())).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return follow_the_leader([(np.frombuffer(r["places"], "<i4"), np.frombuffer(r["values"], "<f4"), r["label"]) for r in rows])


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher for likelier label 1) of every whole text.

    A null text scores as an empty one, by the bias alone. Repeated rows stay repeated; other
    columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    places = _Places()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = (hashed_ngrams(text or "", places) for text in batch["text"].to_pylist())
            scores = [_sigmoid(float(shared.value[at] @ values)) for at, values in found]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, with_fields(documents.select("doc_id"), score=DoubleType()))
