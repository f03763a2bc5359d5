"""Removes passages that occur more than once in a corpus, found in sorted suffixes of the texts.

Sorting a suffix of every byte would move hundreds of times the corpus. Each string of `length`
bytes therefore belongs to an anchor: of the ANCHOR_BYTES long strings within it, the one with the
least hash. Equal strings have equal anchors, so only strings around an anchor that occurs again
need a comparison. Neighbouring strings with one anchor are kept together as a stretch of text.

Anchors whose surroundings are all alike are settled by counting. The stretches around the others
are dealt into ranges by the text from the anchor on, at splitters that Spark samples. Every
bucket of a range sorts its suffixes by multikey quicksort, eight bytes at a time. An anchor at the
edge of a bucket may go on in the next one: its strings are compared across buckets by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.sources.tables import stage

#: Least length in bytes of a repeated passage.
LENGTH = 200
ANCHOR_BYTES = 32
#: Strings that are hashed, or suffixes that are sorted, at a time.
_BLOCK_BITS = 18
_BLOCK = 1 << _BLOCK_BITS
_PLACE = np.uint64(_BLOCK * 2 - 1)
_BASE = 0x9E3779B97F4A7C15
_KEY = ["doc_id", "text_hash"]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base % 2**64, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Stretches:
    """Cuts texts into stretches of strings that share an anchor."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.rise, self.fall = _powers(_BASE, _BLOCK + length), _powers(pow(_BASE, -1, 2**64), _BLOCK + length)
        self.codes = np.random.default_rng(1).integers(0, 2**64, (2, 256), dtype=np.uint64)

    def _sums(self, block: np.ndarray, codes: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * self.rise[: len(block)], out=sums[1:])
        return sums

    def cut(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each block of the texts that end at `ends`: first string, strings, anchor's place, its hash, the stretch's hash, times."""
        width = self.length - ANCHOR_BYTES + 1
        for low in range(0, len(data) - self.length + 1, _BLOCK):
            block = data[low : low + _BLOCK + self.length - 1]
            sums = self._sums(block, self.codes[0])
            anchors = _mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * self.fall[: len(sums) - ANCHOR_BYTES])
            # The leftmost of equal anchors wins.
            least, reach = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64), 1
            while reach * 2 <= width:
                least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
            count = len(block) - self.length + 1
            least = np.minimum(least[:count], least[width - reach : width - reach + count])
            held = np.searchsorted(ends, [low, low + count - 1], "right")
            own = ends[held[0] : held[1] + 1]
            within = np.repeat(own, np.diff(np.clip(own, low, low + count), prepend=low)) - np.arange(low, low + count) >= self.length
            strings = np.flatnonzero(within)
            if not len(strings):
                continue
            place = (least[strings] & _PLACE).astype(np.int64)
            cuts = np.flatnonzero(np.diff(place)) + 1
            first, last = strings[np.append(0, cuts)], strings[np.append(cuts, len(strings)) - 1]
            place = place[np.append(0, cuts)]
            sums = self._sums(block, self.codes[1])
            core, whole = anchors[place], _mixed((sums[last + self.length] - sums[first]) * self.fall[first])
            # In periodic text, stretches that repeat the one before count as one.
            again = (core[1:] == core[:-1]) & (whole[1:] == whole[:-1]) & (first[1:] == last[:-1] + 1)
            heads = np.flatnonzero(np.append(True, ~again))
            times = np.diff(heads, append=len(first))
            last = last[heads + times - 1]
            first, place = first[heads], place[heads]
            yield low + first, last - first + 1, place - first, core[heads].view(np.int64), whole[heads].view(np.int64), times


def _stretches(documents: DataFrame, length: int) -> DataFrame:
    """The stretches of all texts: where they start, how many strings they hold, and their hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _Stretches(length)
        for batch in batches:
            texts = batch["data"].to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            begins = np.append(0, ends[:-1])
            for first, *columns in cutter.cut(np.frombuffer(b"".join(texts), np.uint8), ends):
                row = np.searchsorted(ends, first, "right")
                keys = [batch[name].take(pa.array(row)) for name in _KEY]
                arrays = [first - begins[row], *columns]
                yield pa.record_batch([*keys, *(pa.array(a.astype(np.int64)) for a in arrays)], [*_KEY, "start", "strings", "place", "core", "whole", "times"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(cut, f"doc_id {kind}, text_hash long, start long, strings long, place long, core long, whole long, times long")


def equal_strings(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the strings at `starts` that equal another: their numbers, sorted by text, and whether each opens a group of equal ones.

    Multikey quicksort: groups that agree so far are sorted by their next eight bytes. Groups that
    agree there too aren't moved, and strings that are alone are finished.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    opens = np.zeros(0, bool)
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        word = words[starts[rows] + depth].astype(np.uint64)
        opens = np.diff(group, prepend=-1) != 0
        unlike = np.zeros(len(opens) and group[-1] + 1, bool)
        unlike[group[word != word[np.flatnonzero(opens)][group]]] = True
        moved = np.flatnonzero(unlike[group])
        order = moved[np.lexsort((word[moved], group[moved]))]
        rows[moved], word[moved] = rows[order], word[order]
        opens[1:] |= word[1:] != word[:-1]
        kept = ~(opens & np.append(opens[1:], True))
        rows, opens = rows[kept], opens[kept]
        group = np.cumsum(opens) - 1
        if not len(rows):
            break
    return rows, opens


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about a block of strings each."""
    for batch in batches:
        block = np.cumsum(batch["strings"].to_numpy()) // _BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def _compared(stretches: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings within each bucket, and digests of the strings at its edges."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            texts, count = bucket["stretch"].to_pylist(), bucket["strings"].to_numpy()
            data = b"".join(texts)
            begins = np.cumsum([0, *map(len, texts[:-1])])
            row = np.repeat(np.arange(len(texts)), count)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            starts = begins[row] + inner
            found, opens = equal_strings(data, starts, length)
            repeated, shown = np.zeros(len(row), bool), np.ones(len(row), bool)
            repeated[found] = True
            shown[found] = opens
            at = np.flatnonzero(repeated)
            cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0)) + 1
            first, last = (at[np.append(0, cuts)], at[np.append(cuts, len(at)) - 1]) if len(at) else (at, at)
            lead = bucket["lead"]
            edge = pc.or_(pc.equal(lead, lead[0]), pc.equal(lead, lead[-1])).to_numpy(zero_copy_only=False)
            single = np.flatnonzero(shown & edge[row])
            digests = [hashlib.blake2b(data[s : s + length], digest_size=16).digest() for s in starts[single].tolist()]
            first, last = np.append(first, single), np.append(last, single)
            keys = [bucket[name].take(pa.array(row[first])) for name in _KEY]
            start = bucket["start"].to_numpy()[row[first]] + inner[first]
            columns = [*keys, pa.array(start), pa.array(start + last - first + length), pa.array([None] * (len(first) - len(single)) + digests, pa.binary())]
            yield pa.record_batch(columns, [*_KEY, "start", "end", "string"])

    kind = stretches.schema["doc_id"].dataType.simpleString()
    return stretches.mapInArrow(compare, f"doc_id {kind}, text_hash long, start long, end long, string binary")


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, text_hash and the spans (start, end) of bytes whose strings of `length` bytes occur elsewhere too.

    `documents` has doc_id, text_hash and the bytes of the text as `data`. Spans may overlap.
    """
    stretches = _stretches(documents, length)
    cores = stretches.groupBy("core").agg(F.sum("times").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed")).where("times > 1")
    repeated = stage(stretches.drop("whole", "times").join(cores.drop("times"), "core").drop("core"), "repeated_anchors")
    # Where text differs around an anchor, its strings have to be compared. A repeated row is looked up once.
    mixed, texts = repeated.where("mixed"), documents.dropDuplicates(_KEY)
    text = F.substring(texts["data"], mixed["start"].cast("int") + 1, (mixed["strings"] + (length - 1)).cast("int"))
    around = mixed.join(texts, _same_row(mixed, texts)).select(*(mixed[c] for c in [*_KEY, "start", "strings", "place"]), text.alias("stretch"))
    around = around.withColumn("lead", F.substring("stretch", F.col("place").cast("int") + 1, F.lit(ANCHOR_BYTES))).drop("place")
    compared = stage(_compared(around.repartitionByRange("lead", *_KEY, "start").sortWithinPartitions("lead"), length), "repeated_strings")
    # A bucket names each string at its edges once, so these groups are no larger than the number of buckets.
    span = F.struct(*_KEY, "start", "end")
    across = compared.where("string IS NOT NULL").groupBy("string").agg(F.collect_list(span).alias("spans")).where(F.size("spans") > 1).select(F.inline("spans"))
    alike = repeated.where("NOT mixed").select(*_KEY, "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end"))
    every = alike.union(compared.where("string IS NULL").drop("string")).union(across)
    return every.groupBy(_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merged_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that overlap or touch joined into one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return start[opens], reach[np.append(opens[1:], len(start)) - 1]


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes of the text that are left.

    A byte is removed if a string of `length` bytes around it starts anywhere else too, in the same
    text or another; every copy goes. Strings are judged on the texts as they are given and never
    run from one into the next. Texts are taken as UTF-8, and the cut may fall inside a character.
    Null and empty texts give no bytes. Repeated rows are texts like any others: each gives a row and
    counts as a copy. Other columns are not read.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    spans = repeated_spans(texts, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for text, spans in zip(batch["data"].to_pylist(), batch["spans"], strict=True):
                start = end = np.zeros(0, np.int64)
                if spans.is_valid:
                    start, end = merged_spans(*(spans.values.field(i).to_numpy() for i in (0, 1)))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                count.append(len(start))
            size = pc.add(pa.array(removed, pa.int64()), pa.array([len(k) for k in kept], pa.int64()))
            yield pa.record_batch([batch["doc_id"], size, pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    both = texts.join(spans, _same_row(texts, spans), "left").select(texts["doc_id"], texts["data"], spans["spans"])
    return both.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
