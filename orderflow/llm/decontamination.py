"""Benchmark passages in documents, found by shared q-grams and confirmed by alignment.

Texts are compared by their letters and digits alone, in lower case. A copy of a passage of m
such bytes with at most e edits shares at least m + 1 - q - q*e q-grams with it, all on nearly
the same diagonal (place in the document minus place in the passage). Shared q-grams are counted
in overlapping bands of diagonals; bands that reach the bound are aligned within the edit budget.
No copy within the budget is missed.

Long passages are also searched for in parts of PART letters and digits, one from every PART_STEP
on. A quote of PART + PART_STEP of them holds a whole part, wherever it begins and ends.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.word_pieces import slices
from orderflow.sources.tables import stage

GRAM = 10
#: Edits allowed, as a share of a passage's letters and digits.
EDIT_SHARE = 0.06
#: Letters and digits of a part, and from one part's start to the next.
PART, PART_STEP = 160, 40
#: Characters of benchmark text held at once. A larger benchmark is searched for block by block.
BLOCK_CHARS = 4_000_000
#: Edits allowed in a part.
PART_BUDGET = int(PART * EDIT_SHARE)
#: Pairs of equal q-grams listed at once.
MOST_PAIRS = 1_000_000
#: Alignments of one text that are remembered: repetitive texts hold the same region many times.
REMEMBERED = 1_000
_TABLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_REST = np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes that count: digits, lower-case letters and all parts of non-ASCII characters; 0 for the others.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
LEAK_SCHEMA = "item_id long, start long, end long, edits int"


@dataclass
class Passages:
    """The q-grams of a block of benchmark items, sorted by hash."""

    item_ids: list[int]
    folded: list[np.ndarray]
    lengths: np.ndarray
    budgets: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @property
    def targets(self) -> int:
        """Targets kept apart for each item: the whole one, then its parts."""
        return int(self.lengths.max()) // PART_STEP + 2

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Passages:
        folded = [fold(text)[0] for _, text in rows]
        lengths = np.array([len(f) for f in folded])
        budgets = np.maximum(0, np.minimum((lengths * EDIT_SHARE).astype(int), (lengths - GRAM) // GRAM))
        hashes = [gram_hashes(f) for f in folded]
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        present = np.zeros(1 << _TABLE_BITS, bool)
        present[every >> np.uint64(64 - _TABLE_BITS)] = True
        items = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
        places = np.concatenate([np.arange(len(h)) for h in hashes])
        return cls([i for i, _ in rows], folded, lengths, budgets, lengths + 1 - GRAM - GRAM * budgets, every[order], items[order], places[order], present)


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that count, and where each stood in the text's UTF-8 form."""
    data = _FOLD[np.frombuffer(text.encode(), np.uint8)]
    at = np.flatnonzero(data)
    return data[at], at


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    count, data = len(data) - GRAM + 1, np.ascontiguousarray(data)
    head = np.ndarray(count, "<u8", data, strides=(1,))
    tail = np.ndarray(count, "<u8", data, GRAM - 8, strides=(1,))
    return head * _MIX + tail * _MIX_REST


def find_passages(text: str, passages: Passages) -> list[dict]:
    """Leaks in one text: item, span in code points and edits. The best of overlapping ones of an item.

    A part of an item counts where the whole one isn't found.
    """
    data, at = fold(text)
    hashes = gram_hashes(data)
    hits = np.flatnonzero(passages.present[hashes >> np.uint64(64 - _TABLE_BITS)])
    low = np.searchsorted(passages.hashes, hashes[hits])
    high = np.searchsorted(passages.hashes, hashes[hits], "right")
    found = high > low
    hits, low, high = hits[found], low[found], high[found]
    if not len(hits):
        return []
    targets, firsts = _likely_places(hits, low, high, passages, len(data))
    items, numbers = np.divmod(targets, passages.targets)
    aligned = lru_cache(REMEMBERED)(lambda item, place, size, region, budget, first: align(passages.folded[item][place : place + size], np.frombuffer(region, np.uint8), budget, first))
    leaks: dict[int, set[tuple[bool, int, int, int]]] = {}

    def compare(item: int, place: int, size: int, budget: int, first: int) -> None:
        start = max(0, first - budget)
        region = data[start : max(0, first + 2 * (budget + 1) + size + budget)]
        best = aligned(item, place, size, region.tobytes(), budget, first - start)
        if best:
            begin, end, edits = best
            leaks.setdefault(item, set()).add((size < passages.lengths[item], edits, int(at[start + begin]), int(at[start + end - 1])))

    whole = numbers == 0
    for item, first in zip(items[whole].tolist(), firsts[whole].tolist(), strict=True):
        compare(item, 0, int(passages.lengths[item]), int(passages.budgets[item]), first)
    middles = at[np.minimum(np.maximum(0, firsts) + PART // 2, len(at) - 1)]
    alone = ~whole
    for item, spans in leaks.items():
        begins, ends = np.sort([span[2:] for span in spans], axis=0).T
        # Outside of all spans, as many have ended as have begun.
        alone &= (items != item) | (np.searchsorted(begins, middles, "right") == np.searchsorted(ends, middles))
    for item, number, first in zip(items[alone].tolist(), numbers[alone].tolist(), firsts[alone].tolist(), strict=True):
        compare(item, (number - 1) * PART_STEP, PART, PART_BUDGET, first)
    if not leaks:
        return []
    characters = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # begun up to each byte
    found = []
    for item, spans in leaks.items():
        taken: list[tuple[int, int]] = []
        for _, edits, begin, end in sorted(spans):
            place = bisect(taken, (begin, end))
            if (place == 0 or taken[place - 1][1] < begin) and (place == len(taken) or end < taken[place][0]):
                taken.insert(place, (begin, end))
                found.append({"item_id": passages.item_ids[item], "start": int(characters[begin]) - 1, "end": int(characters[end]), "edits": edits})
    return sorted(found, key=lambda x: (x["start"], x["item_id"]))


def _likely_places(hits: np.ndarray, low: np.ndarray, high: np.ndarray, passages: Passages, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Targets that share enough q-grams with a text of `size`, and the first diagonal of each place.

    The q-gram at a hit stands at low to high among those of the passages. Equal q-grams are listed
    pair by pair, MOST_PAIRS at a time. One that recurs all over a long text would give too many
    pairs: its places are summed up once, and the sum is read at the edges of each band.
    """
    span = 4 * size + 4
    grams, which, repeats = np.unique(low, return_inverse=True, return_counts=True)
    entries = np.zeros(len(grams), int)
    entries[which] = high - low
    everywhere = (repeats * entries > MOST_PAIRS) & (repeats * 100 > size)
    keys, shared = np.zeros(0, int), np.zeros(0, int)
    for gram in np.flatnonzero(everywhere).tolist():
        before = np.zeros(size + 1, np.int32)
        before[hits[which == gram] + 1] = 1
        np.cumsum(before, out=before)
        rows = slice(int(grams[gram]), int(grams[gram] + entries[gram]))
        places = passages.places[rows]
        own, targets, starts, widths = _targets(passages.items[rows], places, passages, size)
        shifts = size + starts - places[own]
        for target in np.unique(targets).tolist():
            mine = shifts[targets == target]
            width = int(widths[targets == target][0])
            bands = np.arange(max(0, int(mine.min())) // width, (int(mine.max()) + size) // width + 1)
            sums = np.zeros(len(bands), int)
            for shift in mine.tolist():
                edges = np.clip(np.append(bands, bands[-1] + 1) * width - shift, 0, size)
                sums += np.diff(before[edges])
            keys, shared = _sum_by_key([keys, target * span + bands[sums > 0]], [shared, sums[sums > 0]])
    rare = ~everywhere[which]
    hits, low, counts = hits[rare], low[rare], (high - low)[rare]
    slots = np.cumsum(counts) // MOST_PAIRS
    for part in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(slots)) + 1):
        n = counts[part]
        entry = np.repeat(low[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        places = passages.places[entry]
        own, targets, starts, widths = _targets(passages.items[entry], places, passages, size)
        shifted = (np.repeat(hits[part], n) - places)[own] + starts + size
        # Further before the text than it is long, no copy can begin.
        inside = shifted >= 0
        new, times = np.unique((targets * span + shifted // widths)[inside], return_counts=True)
        keys, shared = _sum_by_key([keys, new], [shared, times])
    # Bands are twice as wide as their distance, so that any run of shifted diagonals lies within one.
    keys, shared = _sum_by_key([keys, keys + 1], [shared, shared])
    targets, bands = np.divmod(keys, span)
    items, whole = targets // passages.targets, targets % passages.targets == 0
    likely = shared >= np.where(whole, np.maximum(1, passages.bounds[items]), PART + 1 - GRAM - GRAM * PART_BUDGET)
    widths = np.where(whole, passages.budgets[items], PART_BUDGET) + 1
    return targets[likely], ((bands - 1) * widths - size)[likely]


def _targets(items: np.ndarray, places: np.ndarray, passages: Passages, size: int) -> tuple[np.ndarray, ...]:
    """What q-grams at these places of items belong to: the whole item and up to four parts of it.

    Gives the number of the q-gram, the target, its start in the item and the width of its bands.
    """
    found = [(np.arange(len(items)), items * passages.targets, np.zeros(len(items), int), passages.budgets[items] + 1)]
    if size >= PART - PART_BUDGET:
        for back in range((PART - GRAM) // PART_STEP + 1):
            part = places // PART_STEP - back
            start = part * PART_STEP
            # A part as long as its item adds nothing.
            own = np.flatnonzero((part >= 0) & (places + GRAM <= start + PART) & (start + PART <= passages.lengths[items]) & (passages.lengths[items] > PART))
            found.append((own, items[own] * passages.targets + 1 + part[own], start[own], np.full(len(own), PART_BUDGET + 1)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(where, np.concatenate(counts), len(distinct)).astype(int)


def align(passage: np.ndarray, region: np.ndarray, budget: int, first: int) -> tuple[int, int, int] | None:
    """Begin, end and edits of the passage's best place in a region, or None beyond the budget.

    Only diagonals within the budget of the band that starts at `first` are followed.
    """
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0:
        return exact, exact + len(passage), 0
    if not budget or not len(region):
        return None
    low, width = first - budget, 4 * budget + 2
    far = len(passage) + 1
    columns = np.arange(width)
    inside = (low + columns >= 0) & (low + columns <= len(region))
    cost, begin = np.where(inside, 0, far), low + columns
    for i, byte in enumerate(passage.tolist()):
        at = low + i + columns  # the region's byte matched on each diagonal
        within = (at >= 0) & (at < len(region))
        differs = np.where(within, region[np.clip(at, 0, len(region) - 1)] != byte, far)
        change, skip = cost + differs, np.append(cost[1:] + 1, far)
        origin = np.where(change <= skip, begin, np.append(begin[1:], 0))
        best = np.minimum(change, skip)
        reach = np.minimum.accumulate(best - columns)
        source = np.maximum.accumulate(np.where(best - columns == reach, columns, 0))
        cost, begin = reach + columns, origin[source]
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    stop = min(low + len(passage) + end, len(region))
    start = max(0, int(begin[end]))
    return (start, stop, int(cost[end])) if cost[end] <= budget and start < stop else None


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """Blocks of BLOCK_CHARS at most (or one longer item), fetched one after the other.

    Null texts and those with fewer than GRAM letters and digits identify nothing and are left out.
    """
    block: list[tuple[int, str]] = []
    chars = 0
    for row in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct().toLocalIterator():
        if len(fold(row["text"])[0]) < GRAM:
            continue
        if block and chars + len(row["text"]) > BLOCK_CHARS:
            yield Passages.of(block)
            block, chars = [], 0
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"])
    if block:
        yield Passages.of(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start, end (code points) and edits of every benchmark passage in a whole text.

    Null and empty texts hold none. Repeated rows give repeated leaks; other columns are not read.
    """
    texts = documents.select("doc_id", "text")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {LEAK_SCHEMA}"

    def search(passages: Passages) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(passages)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = [(i, leak) for i, text in enumerate(batch["text"].to_pylist()) if text for leak in find_passages(text, shared.value)]
                doc_ids = batch["doc_id"].take(pa.array([i for i, _ in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, *(pa.array([leak[name] for _, leak in rows], pa.int64()) for name in ("item_id", "start", "end")), pa.array([leak["edits"] for _, leak in rows], pa.int32())],
                    ["doc_id", "item_id", "start", "end", "edits"],
                )

        return texts.mapInArrow(found, schema)

    found = [search(passages) for passages in benchmark_blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Each further block of a large benchmark searches what the one before left, written in between
    so that a task holds one block at a time.
    """

    def clean(kept: DataFrame, passages: Passages) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(passages)

        def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield batch.filter(pa.array([not (text and find_passages(text, shared.value)) for text in batch["text"].to_pylist()], pa.bool_()))

        return kept.mapInArrow(without, kept.schema)

    kept = documents
    for i, passages in enumerate(benchmark_blocks(benchmark)):
        kept = clean(stage(kept, "documents_without_leaks") if i else kept, passages)
    return kept
