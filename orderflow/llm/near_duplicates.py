"""Groups of near-duplicate documents: SuperMinHash signatures, banding and exact confirmation.

A document is its set of five-word shingles. In a SuperMinHash signature every shingle visits the
places of the signature in an order of its own, with values that rise from step to step. The
values are therefore spread more evenly than independent hashes, and most shingles stop early.

Documents with equal sets count as one. Others are compared if their signatures agree in one of
BANDS bands. That misses one pair in four million at a similarity of 0.85, and one in 17,000 at
0.8; much lower thresholds would need other bands. Large clusters of similar documents are compared in pairs of blocks, by matrix products over the shared shingles,
and each task returns a spanning set of the links it confirms, not all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import connected, union_find
from orderflow.llm.word_pieces import slices
from orderflow.llm.words import split_words, word_hashes

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
#: Least similarity of linked documents, in hundredths, where none is given.
LEAST_PERCENT = 85
#: Documents of a cluster compared in one block.
BLOCK_DOCUMENTS = 512
#: Shingles hashed at a time.
_CHUNK = 4_096
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)
_STEP, _ONE, _TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ONE
    x = (x ^ (x >> np.uint64(27))) * _TWO
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's distinct shingles. Shorter texts have one of all their words."""
    codes, words, starts = split_words(texts)
    hashes = _mixed(word_hashes(words))[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * _STEP + hashes[i : i + len(rolled)]
    rolled = _mixed(rolled)
    sets = []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[start : end - SHINGLE_WORDS + 1]))
        else:
            # Each word counts by its place, and their number does too.
            place = np.arange(start - end, 0, dtype=np.int64).view(np.uint64)
            sets.append(_mixed(_mixed(hashes[start:end] + place * _TWO).sum(keepdims=True)) if end > start else np.zeros(0, np.uint64))
    return sets


def superminhash(sets: list[np.ndarray], places: int = BANDS * ROWS) -> np.ndarray:
    """One row of `places` values for each non-empty set. Equal values mean the same least shingle."""
    signature = np.full((len(sets), places), np.inf)
    every = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    identity = np.arange(places, dtype=np.uint8 if places <= 256 else np.int32)
    flat = signature.reshape(-1)
    for begin in range(0, len(every), _CHUNK):
        shingles, owner = every[begin : begin + _CHUNK], owners[begin : begin + _CHUNK]
        order = np.tile(identity, (len(shingles), 1))
        base, rows = owner * places, np.arange(len(shingles))
        for step in range(places):
            drawn = _mixed(shingles + np.uint64((step + 1) * int(_STEP) % 2**64))
            chosen = step + ((drawn & _LOW) * np.uint64(places - step) >> _HALF).astype(np.int64)
            place = order[rows, chosen]
            order[rows, chosen] = order[:, step]
            np.minimum.at(flat, base + place, step + (drawn >> _HALF) / 2.0**32)
            # A set whose places all hold values of the steps so far can't change any more.
            owned = slice(owner[0], owner[-1] + 1)
            going = (signature[owned].max(1) >= step + 1)[owner - owner[0]]
            if not going.all():
                shingles, owner, order, base = shingles[going], owner[going], order[going], base[going]
                rows = rows[: len(shingles)]
            if not len(shingles):
                break
    return signature


def signed_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash and the hashes of the BANDS bands (none for an empty set)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            sets = shingle_sets(batch["text"])
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list[list[int]] = [[] for _ in sets]
            if full:
                values = superminhash([sets[i] for i in full]).view(np.uint64).reshape(len(full), BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
                for i in range(ROWS):
                    keys = _mixed(keys * _STEP + values[:, :, i])
                for i, row in zip(full, keys.view(np.int64).tolist(), strict=True):
                    bands[i] = row
            hashes = [_mixed(s ^ _STEP).sum(dtype=np.uint64) for s in sets]
            columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_hash", "bands"])

    return documents.select("doc_id", "text").mapInArrow(signed, "doc_id long, n_shingles long, set_hash long, bands array<long>")


def confirmed_links(doc_ids: np.ndarray, sets: list[np.ndarray], first: int, least_percent: int = LEAST_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links between the first `first` documents and all others given.

    With `first` equal to their number, all are compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, columns, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((first, len(sets)), np.float32)
    # Shingles in many documents go through matrix products, rarer ones through their few pairs.
    common = np.flatnonzero(spread > 24)
    place = np.full(len(shingles), -1)
    place[common] = np.arange(len(common))
    at = place[columns]
    for low in range(0, len(common), 4_096):
        some = (at >= low) & (at < low + 4_096)
        present = np.zeros((len(sets), min(4_096, len(common) - low)), np.float32)
        present[rows[some], at[some] - low] = 1
        shared += present[:first] @ present.T
    rare = (spread[columns] > 1) & (at < 0)
    order = np.argsort(columns[rare], kind="stable")
    key, row = columns[rare][order], rows[rare][order]
    for gap in range(1, 24):
        same = np.flatnonzero(key[gap:] == key[:-gap])
        if not len(same):
            break
        a, b = row[same], row[same + gap]
        inside = a < first
        np.add.at(shared, (a[inside], b[inside]), 1)
        inside = b < first
        np.add.at(shared, (b[inside], a[inside]), 1)
    union = sizes[:first, None] + sizes - shared
    a, b = np.nonzero(100 * shared >= least_percent * union)
    a, b = a[a != b], b[a != b]
    ids, roots = union_find(doc_ids[a], doc_ids[b]) if len(a) else (a, b)
    return ids[ids != roots], roots[ids != roots]


def near_duplicate_groups(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that is reachable over links.

    Documents are linked if they share `least_percent` hundredths of their shingles or more.
    doc_id must be whole numbers. A document without words has no shingles and stands alone. Rows
    that repeat a doc_id give one row. Other columns are not read.
    """
    signed = signed_documents(documents).dropDuplicates(["doc_id"]).checkpoint()
    # One document, the smallest, stands for all with the same set.
    twins = signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    firsts = signed.join(twins.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected(banded.join(buckets, "band").select(F.col("doc_id").alias("a"), "b")).checkpoint()
    # Stored first: tasks that went on to join up the links would run two Python processes each.
    links = _compared(documents, clusters, least_percent).checkpoint()
    groups = connected(links)
    same = signed.join(twins, ["set_hash", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("id"))
    return same.join(groups, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _compared(documents: DataFrame, clusters: DataFrame, least_percent: int) -> DataFrame:
    """Confirmed links (a, b) within clusters (id, component)."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    member = clusters.join(sizes, "component").select(F.col("id").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    texts = documents.select("doc_id", "text").join(member, "doc_id").dropDuplicates(["doc_id"])

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch["text"])]
            yield pa.record_batch([batch["doc_id"], batch["component"], batch["blocks"], batch["block"], pa.array(sets, pa.binary())], ["doc_id", "component", "blocks", "block", "shingles"])

    sets = texts.mapInArrow(shingled, "doc_id long, component long, blocks int, block int, shingles binary")
    # Each block meets every other block of its cluster once, and itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = sets.withColumn("other", other).select("doc_id", "component", "block", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def confirmed(group: pd.DataFrame) -> pd.DataFrame:
        low = group["low"].iloc[0]
        group = group.sort_values("block", kind="stable")
        found = confirmed_links(group["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]], int((group["block"] == low).sum()), least_percent)
        return pd.DataFrame({"a": found[0], "b": found[1]}, dtype="int64")

    return paired.groupBy("component", "low", "high").applyInPandas(confirmed, "a long, b long")


def keep_first_of_group(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents without near-duplicates of another: of each group the smallest doc_id stays."""
    copies = near_duplicate_groups(documents, least_percent).where("doc_id != component_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
