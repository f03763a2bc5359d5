"""Token counts by merging many words at once in numpy arrays.

The words of a batch lie end to end in one array of symbols. Each step finds the lowest-ranked
pair of every word and merges all its occurrences, in all words together, until no pair is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from orderflow.llm.word_pieces import PIECE_PATTERN, WORD_END, WordVocabulary, load_vocabulary, slices, with_fields

#: Distinct stretches of text remembered by a task before it starts afresh.
REMEMBERED_WORDS = 1_000_000
_NONE = np.iinfo(np.int32).max


class RaggedMerger:
    """Numbers of tokens that BPE leaves of words."""

    def __init__(self, vocabulary: WordVocabulary):
        ids = vocabulary.ids
        self.vocabulary = vocabulary
        self.width = max(ids.values()) + 1
        symbol = vocabulary.byte_symbols
        self.inner = np.array([ids[chr(symbol[b])] for b in range(256)])
        self.last = np.array([ids[chr(symbol[b]) + WORD_END] for b in range(256)])
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in vocabulary.merges])
        merged = np.array([ids[a + b] for a, b in vocabulary.merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.merged = pairs[order], order.astype(np.int32), merged
        self._words: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text. A null text has none."""
        split = [list(self.vocabulary.spans(text or "")) for text in texts]
        new = {word for spans in split for _, words in spans for word in words}.difference(self._words)
        if len(self._words) + len(new) > REMEMBERED_WORDS:
            self._words.clear()
            new = {word for spans in split for _, words in spans for word in words}
        self._learn(list(new))
        return [sum(1 if special is not None else sum(map(self._words.__getitem__, words)) for special, words in spans) for spans in split]

    def _learn(self, words: list[str]) -> None:
        pieces = [PIECE_PATTERN.findall(word) for word in words]
        sizes = self.piece_sizes([piece for found in pieces for piece in found])
        ends = np.cumsum([len(found) for found in pieces], dtype=np.int64)
        totals = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.diff(totals[np.concatenate([[0], ends])])
        self._words.update(zip(words, counts.tolist(), strict=True))

    def piece_sizes(self, pieces: list[str]) -> np.ndarray:
        """Symbols left of each piece after all merges."""
        sizes = np.zeros(len(pieces), np.int64)
        if not pieces:
            return sizes
        encoded = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ranks = self._pair_ranks(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(ranks, starts)
            spans = np.diff(np.concatenate([starts, [len(symbols)]]))
            done = lowest == _NONE
            if done.any():
                sizes[owner[starts[done]]] = spans[done]
                going = np.repeat(~done, spans)
                symbols, owner, ranks, lowest, spans = symbols[going], owner[going], ranks[going], lowest[~done], spans[~done]
                if not len(symbols):
                    break
            hit = ranks == np.repeat(lowest, spans)
            hit = _every_other(hit)
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.concatenate([[True], ~hit[:-1]])
            touched = np.flatnonzero(hit[keep])
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            for at in (touched, touched[touched > 0] - 1):
                ranks[at] = self._ranks_at(symbols, owner, at)
        return sizes

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return self._ranks_at(symbols, owner, np.arange(len(symbols)))

    def _ranks_at(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each position; the largest number where there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        wanted = symbols[at] * self.width + symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        fits = (self.pairs[found] == wanted) & (owner[at] == owner[after]) & (after > at)
        return np.where(fits, self.ranks[found], _NONE)


def _every_other(hit: np.ndarray) -> np.ndarray:
    """The first, third, fifth ... of each run: overlapping pairs merge from the left."""
    if not (hit[1:] & hit[:-1]).any():
        return hit
    place = np.arange(len(hit))
    run_start = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), place, 0))
    return hit & ((place - run_start) % 2 == 0)


@lru_cache(maxsize=2)
def _merger(source: str) -> RaggedMerger:
    return RaggedMerger(load_vocabulary(source))


def count_tokens(documents: DataFrame, source: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text.

    `source` is the text of the tokenizer file. A null text counts as empty; repeated rows stay
    repeated; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(source)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(shared.value)
        for batch in slices(batches, 1024):
            texts = batch["text"].to_pylist()
            sizes = [len(text.encode()) if text else 0 for text in texts]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(merger.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    schema = with_fields(documents.select("doc_id"), n_bytes=LongType(), n_tokens=LongType())
    return documents.select("doc_id", "text").mapInArrow(counted, schema)
