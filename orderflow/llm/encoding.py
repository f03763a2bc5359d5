"""BPE encoding without replaying merges, and decoding through an offset table.

The encoder takes the longest token that an Aho-Corasick automaton finds at each position and
keeps it if merging could have left it next to the token before it. Otherwise it tries shorter
tokens, and steps back where none fits. The accepted sequence is the one that merging by rank
gives, in time linear in the length of the word. Words repeat, so each task remembers them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from orderflow.llm.word_pieces import PIECE_PATTERN, WORD_END, WordVocabulary, load_vocabulary, slices, with_fields

#: Distinct stretches of text remembered by a task before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Tokens decoded at a time.
DECODED_TOKENS = 65_536
#: Moves a word's last symbol to characters of its own, as it only matches tokens that end words.
_LAST = 0x1000


class BacktrackingEncoder:
    """Exact BPE token ids of words."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        spelled = {_spelling(token): i for token, i in vocabulary.ids.items()}
        self.length = {i: len(word) for word, i in spelled.items()}
        self.shorter = {i: next((spelled[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in spelled), None) for word, i in spelled.items()}
        ids = vocabulary.ids
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.parts = {ids[a + b]: (ids[a], ids[b], rank) for rank, (a, b) in enumerate(vocabulary.merges)}
        self.automaton = ahocorasick.Automaton()
        for word, i in spelled.items():
            self.automaton.add_word(word, i)
        self.automaton.make_automaton()
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        found: list[bytes] = []
        known = self._words
        for special, words in self.vocabulary.spans(text):
            if special is not None:
                found.append(special.to_bytes(4, "little"))
                continue
            for word in words:
                ids = known.get(word)
                if ids is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    for piece in (pieces := PIECE_PATTERN.findall(word)):
                        if piece not in known:
                            known[piece] = array("I", self.encode_piece(piece)).tobytes()
                    ids = known[word] = b"".join([known[piece] for piece in pieces])
                found.append(ids)
        return b"".join(found)

    def encode_piece(self, piece: str) -> list[int]:
        length, shorter, pairs = self.length, self.shorter, self._pairs
        symbols = self.vocabulary.symbols(piece)
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + _LAST)
        size = len(symbols)
        # Later matches from the same position are longer and replace the earlier ones.
        longest = {end - length[token]: token for end, token in self.automaton.iter(symbols)}
        tokens: list[int] = []
        closed = set()  # positions from which no continuation fits
        at, token, before = 0, longest[-1], None
        while at < size:
            while token is not None:
                if at + length[token] not in closed:
                    if before is None:
                        break
                    fits = pairs.get((before, token))
                    if fits or fits is None and self.stay_apart(before, token):
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(before := token)
                at += length[token]
                token = longest.get(at - 1)
            else:
                closed.add(at)
                token = tokens.pop()
                at -= length[token]
                before = tokens[-1] if tokens else None
        return tokens

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are."""
        if len(self._pairs) >= REMEMBERED_WORDS:
            self._pairs.clear()
        apart = self._pairs[left, right] = not any(
            rank < taken_left and rank <= taken_right
            for a, taken_left in self._border(left, 1)
            for b, taken_right in self._border(right, 0)
            if (rank := self.rank.get((a, b))) is not None
        )
        return apart

    def _border(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stood at this side while `token` was built, with the rank that took each in."""
        taken = float("inf")
        while True:
            yield token, taken
            if token not in self.parts:
                return
            taken, token = self.parts[token][2], self.parts[token][side]


class OffsetDecoder:
    """Token texts from one block of bytes, found by their offsets and joined by spaces."""

    def __init__(self, vocabulary: WordVocabulary):
        tokens = {i: token for token, i in (vocabulary.ids | vocabulary.specials).items()}
        texts = [f"{tokens.get(i, '')} ".encode() if i in tokens else b"" for i in range(max(tokens) + 1)]
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.block = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: bytes) -> str:
        every = np.frombuffer(ids, "<u4")
        return b"".join(self._texts(every[i : i + DECODED_TOKENS]) for i in range(0, len(every), DECODED_TOKENS))[:-1].decode()

    def _texts(self, ids: np.ndarray) -> bytes:
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = starts - (np.cumsum(lengths) - lengths)
        return self.block[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


def _spelling(token: str) -> str:
    if token.endswith(WORD_END) and token != WORD_END:
        token = token.removesuffix(WORD_END)
        return token[:-1] + chr(ord(token[-1]) + _LAST)
    return token


@lru_cache(maxsize=2)
def _encoder(source: str) -> BacktrackingEncoder:
    return BacktrackingEncoder(load_vocabulary(source))


@lru_cache(maxsize=2)
def _decoder(source: str) -> OffsetDecoder:
    return OffsetDecoder(load_vocabulary(source))


def encode_texts(documents: DataFrame, source: str) -> DataFrame:
    """doc_id, n_tokens and token_ids (little-endian unsigned 32-bit integers) of every text.

    `source` is the text of the tokenizer file. A null text counts as empty and has no tokens;
    repeated rows stay repeated; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(source)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    schema = with_fields(documents.select("doc_id"), token_ids=BinaryType())
    return documents.select("doc_id", "text").mapInArrow(encoded, schema).select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def decode_tokens(encoded: DataFrame, source: str) -> DataFrame:
    """The columns of `encode_texts` and `decoded`: token texts joined by spaces, special ones included."""
    shared = encoded.sparkSession.sparkContext.broadcast(source)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(shared.value)
        for batch in slices(batches):
            texts = [decoder.decode(ids) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    columns = encoded.select("doc_id", "n_tokens", "token_ids")
    return columns.mapInArrow(decoded, with_fields(columns, decoded=StringType()))
