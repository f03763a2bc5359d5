"""Words of whole texts as arrays: ASCII letters in lower case, cut at ASCII white space."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Each byte with A-Z in lower case, and 0 for the white space between words.
_FOLD = np.array([0 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BLANK = np.array([b in b" \t\n\v\f\r" for b in range(256)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word codes of all texts end to end, the distinct words, and where each text's words begin.

    The last array has one entry more than there are texts. A null text has no words.
    """
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_binary()), b"")])
    if texts.offset:
        texts = texts.take(pa.array(np.arange(len(texts))))
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    letter = ~_BLANK[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = letter[first]
    starts = np.flatnonzero(begins)
    kept = np.cumsum(letter)
    offsets = np.append(kept[starts] - 1, kept[-1:] if len(kept) else 0).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_FOLD[data[letter]])]).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, bounds)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
