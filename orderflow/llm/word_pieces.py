"""Word-level BPE vocabularies: the pieces a text splits into, before any merging.

The vocabulary is a tokenizer JSON file whose words end in a suffix and whose text is put in
composed form and lower case. The driver reads the file; tasks receive its text, so executors
need no copy of it. Every step here equals what the tokenizers library does with the file.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

WORD_END = "</w>"
#: Separators that str.split cuts at although they aren't white space to the tokenizer.
_INFORMATION_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Short endings, runs of letters, single digits and runs of anything else but white space.
PIECE_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordVocabulary:
    """Token ids, merges in order and special tokens of one tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.specials: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.byte_symbols = byte_symbols()
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def spans(self, text: str) -> Iterator[tuple[int | None, list[str]]]:
        """(special token id, []) or (None, unbroken stretches of normalised text), in order."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield self.specials[part], []
            elif part:
                yield None, stretches(part)

    def symbols(self, piece: str) -> str:
        """The piece with one character for each of its UTF-8 bytes."""
        return piece.encode().decode("latin-1").translate(self.byte_symbols)


def stretches(text: str) -> list[str]:
    """Normalised text cut at white space; a text with odd separators is cut into pieces at once."""
    # Lower-casing is by single letters: a final capital sigma becomes the ordinary small one.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return PIECE_PATTERN.findall(text) if _INFORMATION_SEPARATORS.search(text) else text.split()


def byte_symbols() -> dict[int, int]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_vocabulary(source: str) -> WordVocabulary:
    """The vocabulary of a tokenizer file's text, built once per process."""
    return WordVocabulary(source)


def read_source(path: str) -> str:
    """Text of a tokenizer file on the driver's disk. A few MB, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_fields(frame: DataFrame, **types: DataType) -> StructType:
    """The frame's schema with more fields at its end."""
    return StructType([*frame.schema, *(StructField(name, kind) for name, kind in types.items())])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that what is made of long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
