"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes, the strongest response
of each filter is kept, and a softmax layer turns these into language probabilities. The network
is trained in numpy on a bounded sample of labelled text. A text's language is the one with the
highest mean probability over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from orderflow.llm.word_pieces import slices, with_fields

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
EPOCHS = 8
#: Training windows for each language at most; the driver holds no more text than these.
WINDOWS_PER_LANGUAGE = 1_500
UNDETERMINED = "und"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Windows scored at a time, few enough for the processor's cache.
_BLOCK = 64


@dataclass
class ByteNetwork:
    """Embedding, filters (the narrower ones padded with zeros) and output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], random: np.random.Generator) -> ByteNetwork:
        total, widest = FILTERS * len(WIDTHS), max(WIDTHS)
        made = [random.normal(0, size, shape).astype(np.float32) for size, shape in ((0.5, (256, EMBEDDING)), (0.2, (widest * EMBEDDING, total)), (0, total), (0.2, (total, len(languages))), (0, len(languages)))]
        made[1] *= _filter_mask()
        return cls(languages, *made)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each filter gives at each place, and the embedded bytes under the filters there."""
        count, widest = windows.shape[1] - max(WIDTHS) + 1, max(WIDTHS)
        embedded = self.embedding[windows]
        under = np.concatenate([embedded[:, i : i + count] for i in range(widest)], axis=2)
        response = (under.reshape(-1, widest * EMBEDDING) @ self.filters).reshape(len(windows), count, -1)
        return response, under

    def pooled(self, response: np.ndarray) -> np.ndarray:
        return np.maximum(response.max(1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.pooled(self.responses(windows[i : i + _BLOCK])[0]) for i in range(0, len(windows), _BLOCK)]
        return _softmax(np.concatenate(parts) @ self.output + self.output_bias)

    def train(self, windows: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> None:
        """Adam on the cross-entropy, a few passes over the windows."""
        weights = [self.embedding, self.filters, self.bias, self.output, self.output_bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(EPOCHS):
            order = random.permutation(len(windows))
            for start in range(0, len(order), _BLOCK):
                some = order[start : start + _BLOCK]
                step += 1
                for w, g, m, v in zip(weights, self._gradients(windows[some], labels[some]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        response, under = self.responses(windows)
        pooled, at = self.pooled(response), response.argmax(1)
        rows = np.arange(len(windows))
        error = _softmax(pooled @ self.output + self.output_bias)
        error[rows, labels] -= 1
        error /= len(windows)
        back = (error @ self.output.T) * (pooled > 0)
        best = under[rows[:, None], at]  # window, filter, embedded bytes
        of_filters = np.einsum("wf,wfe->ef", back, best) * _filter_mask()
        of_bytes = (back[:, :, None] * self.filters.T).reshape(*at.shape, max(WIDTHS), EMBEDDING)
        of_embedding = np.zeros_like(self.embedding)
        np.add.at(of_embedding, windows[rows[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))], of_bytes)
        return [of_embedding, of_filters, back.sum(0), pooled.T @ error, error.sum(0)]


def _filter_mask() -> np.ndarray:
    return np.repeat(np.array([[float(i < width) for width in WIDTHS] for i in range(max(WIDTHS))], np.float32).repeat(EMBEDDING, 0), FILTERS, 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, blank-padded at each end of text, and the number for each text."""
    encoded = [text.encode() or b" " for text in texts]
    counts = np.array([-(-len(e) // WINDOW_BYTES) for e in encoded])
    data = b"".join(e.ljust(n * WINDOW_BYTES) for e, n in zip(encoded, counts.tolist(), strict=True))
    return _LOWER[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW_BYTES), counts


def train_network(documents: DataFrame, learn_from: Column, seed: int = 7) -> ByteNetwork | None:
    """A network trained on `text` and non-null `lang` of the rows that `learn_from` selects.

    Each language gives at most about WINDOWS_PER_LANGUAGE windows, from texts picked by a hash and
    at places picked likewise. Copies of a text count as one, however many there are. Without any labelled row there is no network.
    """
    labelled = documents.where(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counted = labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    sizes = {row["lang"]: max(1, row["texts"]) for row in counted.collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, WINDOWS_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_003))
    place = F.pmod(draw * 31, F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(1))).cast("int") + 1
    sample = labelled.where(draw < share[F.col("lang")] * 1_000_003).select("lang", F.substring("text", place, F.lit(WINDOW_BYTES)).alias("text"))
    rows = sorted((r["lang"], r["text"]) for r in sample.distinct().collect())
    random = np.random.default_rng(seed)
    # Half of the windows are cut short, so that short texts are learnt too.
    texts = [text if random.random() < 0.5 else text[: random.integers(20, WINDOW_BYTES)] for _, text in rows]
    first = np.array([byte_windows([text])[0][0] for text in texts])
    languages = sorted(sizes)
    network = ByteNetwork.untrained(languages, random)
    network.train(first, np.array([languages.index(lang) for lang, _ in rows]), random)
    return network


def predict_language(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The documents with `lang_pred` and `score`, the mean probability of that language.

    A null text, one without a letter, and any text if there is no network get `und` and 0.0.
    Columns named lang_pred or score are replaced; repeated rows stay repeated.
    """
    documents = documents.drop("lang_pred", "score")
    if network is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            windows, counts = byte_windows([text or "" for text in texts])
            mean = np.add.reduceat(shared.value.probabilities(windows), np.cumsum(counts) - counts) / counts[:, None]
            known = np.array([text is not None and any(map(str.isalpha, text)) for text in texts])
            best = np.where(known, mean.argmax(1), len(names) - 1)
            score = np.where(known, mean.max(1), 0.0).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], [*batch.schema.names, "lang_pred", "score"])

    return documents.mapInArrow(predicted, with_fields(documents, lang_pred=StringType(), score=DoubleType()))
