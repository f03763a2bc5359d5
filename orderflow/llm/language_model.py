"""Text likelihood by a weighted backoff automaton over words.

A state is the word just read. An arc reads a next word that was seen there and adds its smoothed log
probability. For any other word, the state adds its backoff weight and fails over to the start
state, which has an arc for every word. A pair's probability is (n + PRIOR * p) / (m + PRIOR) for n
occurrences of the pair, m of its first word, and p for the second word on its own.

The automaton grows with the corpus, and no task ever holds it whole. Texts are dealt into groups.
Each group asks for the words and pairs that it holds, as sorted hashes packed into a few bytes each;
the hashes are counted where they meet, and the counts go back in the same order. With them a group
has the states and arcs of its own texts, and traverses these from left to right. Since
the state after a word is that word, all steps are looked up at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.word_pieces import slices
from orderflow.llm.words import split_words, word_hashes

#: Occurrences of a word from which what follows it counts for more than the words' own frequencies.
PRIOR = 1_000
#: Bytes of text in a group, and tokens asked for in a bucket of hashes, on average.
GROUP_BYTES, BUCKET_TOKENS = 16_000_000, 4_000_000
#: Low bits that the hash of a pair does without.
_PAIR_CUT = 8
_MIX, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
_REPLY = "group long, bucket long, words binary, pairs binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest one takes, after a byte that tells how many."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    width = data[0]
    wide = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return wide.view("<u8")[:, 0]


class TextGroup:
    """The texts of a group as states: each token's word and pair, by place among the sorted distinct hashes."""

    def __init__(self, texts: pa.Array) -> None:
        codes, words, starts = split_words(texts)
        # The empty word ends each text, and is the state in which the next one starts.
        end = len(words)
        hashes = word_hashes(pa.concat_arrays([words.cast(pa.string()), pa.array([""])]))
        self.sizes = np.diff(starts) + 1
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        tokens = np.insert(codes.astype(np.int64), starts[1:], end)
        before = np.append(end, tokens[:-1])
        pairs = (hashes[before] * _MIX) ^ hashes[tokens]
        pairs = (pairs ^ (pairs >> _TURN)) * _MIX >> np.uint64(_PAIR_CUT)
        self.words, places = np.unique(hashes, return_inverse=True)
        self.word, self.before = places[tokens], places[before]
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)

    def questions(self, learnt: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        """For each bucket its hashes, as differences, and how often the learnt texts hold them."""
        used = learnt[self.owner]
        counts = [np.bincount(at[used], minlength=len(keys)) for at, keys in ((self.word, self.words), (self.pair, self.pairs))]
        bounds = [[bucket * 2**bits // buckets for bucket in range(1, buckets)] for bits in (64, 64 - _PAIR_CUT)]
        cuts = [[0, *np.searchsorted(keys, np.array(bound, np.uint64)).tolist(), len(keys)] for keys, bound in zip((self.words, self.pairs), bounds, strict=True)]
        for bucket in range(buckets):
            parts = [slice(cut[bucket], cut[bucket + 1]) for cut in cuts]
            if any(part.stop > part.start for part in parts):
                keys = [pack(np.diff(keys[part], prepend=np.uint64(0))) for keys, part in zip((self.words, self.pairs), parts, strict=True)]
                yield bucket, keys[0], pack(counts[0][parts[0]]), keys[1], pack(counts[1][parts[1]])

    def scores(self, words: np.ndarray, pairs: np.ndarray, outcomes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known tokens, add-one score and the automaton's log10 probability of each text."""
        seen = words[self.word].astype(float)
        alone = (seen + 1) / outcomes
        arcs, left = pairs[self.pair].astype(float), words[self.before].astype(float) + PRIOR
        steps = np.where(arcs > 0, np.log10((arcs + PRIOR * alone) / left), np.log10(PRIOR / left) + np.log10(alone))
        return tuple(np.bincount(self.owner, value, len(self.sizes)) for value in (seen > 0, np.log10(alone), steps))


def _counted(lists: list[bytes], counts: list[bytes]) -> list[bytes]:
    """The sum of the counts of each hash over all lists, in the order of each list."""
    keys = [np.cumsum(unpack(data), dtype=np.uint64) for data in lists]
    _, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, np.concatenate([unpack(data) for data in counts])).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    return [pack(totals[places[end - len(k) : end]]) for k, end in zip(keys, ends, strict=True)]


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Tokens and distinct words of all texts, with one end for each text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2_048):
            codes, words, _ = split_words(batch["text"])
            words = pa.concat_arrays([words.cast(pa.string()), pa.array([""])])
            amounts = np.append(np.bincount(codes, minlength=len(words) - 1), batch.num_rows).astype(np.int64)
            yield pa.record_batch([pa.array(word_hashes(words).view(np.int64)), pa.array(amounts)], ["word", "n"])

    row = texts.select("text").mapInArrow(counted, "word long, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count("*")).first()
    return row[0] or 0, row[1]


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every whole text.

    The model learns from the rows that `learn_from` selects (on doc_id; null means no). Tokens are
    words and one end for each text. `base_score` is the add-one score of single words, `score` that
    of the automaton; both are log10 probabilities. A null text counts as empty. Repeated rows and
    doc_ids each count and give a row. Other columns are not read.
    """
    learnt = F.coalesce(learn_from, F.lit(False))
    tokens, distinct = corpus_size(documents.where(learnt))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = ceil(size / GROUP_BYTES) + 1, ceil(size / 5 / BUCKET_TOKENS) + 1
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group")
    texts = documents.select("doc_id", "text", learnt.alias("learnt"), group)

    def ask(table: pa.Table) -> pa.Table:
        texts = table.combine_chunks()
        own = TextGroup(pa.concat_arrays(texts["text"].chunks))
        rows = zip(*own.questions(texts["learnt"].to_numpy(), buckets), strict=True)
        kinds = [pa.int64(), *[pa.binary()] * 4]
        columns = [pa.array(column, kind) for column, kind in zip(rows, kinds, strict=True)]
        return pa.table([pa.array([texts["group"][0].as_py()] * len(columns[0]), pa.int64()), *columns], ["group", "bucket", "words", "word_counts", "pairs", "pair_counts"])

    def count(table: pa.Table) -> pa.Table:
        parts = [_counted(table[kind].to_pylist(), table[f"{kind[:-1]}_counts"].to_pylist()) for kind in ("words", "pairs")]
        return pa.table([table["group"], table["bucket"], *(pa.array(part, pa.binary()) for part in parts)], ["group", "bucket", "words", "pairs"])

    def traverse(texts: pa.Table, replies: pa.Table) -> pa.Table:
        texts, replies = texts.combine_chunks(), replies.sort_by("bucket")
        own = TextGroup(pa.concat_arrays(texts["text"].chunks))
        words, pairs = (np.concatenate([unpack(data) for data in replies[kind].to_pylist()]) for kind in ("words", "pairs"))
        known, base, score = own.scores(words, pairs, tokens + distinct + 1)
        columns = [pa.array(own.sizes, pa.int64()), pa.array(known.astype(np.int64)), pa.array([tokens] * len(base), pa.int64()), pa.array(base), pa.array(score)]
        return pa.table([texts["doc_id"], *columns], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    questions = texts.groupBy("group").applyInArrow(ask, "group long, bucket long, words binary, word_counts binary, pairs binary, pair_counts binary")
    replies = questions.groupBy("bucket").applyInArrow(count, _REPLY)
    kind = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("group").cogroup(replies.groupBy("group")).applyInArrow(traverse, result)
