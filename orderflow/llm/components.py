"""Connected groups of a large graph, given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and the smallest id of each one's group."""
    ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in zip(at[: len(left)].tolist(), at[len(left) :].tolist(), strict=True):
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return ids, ids[[root(x) for x in range(len(ids))]]


def connected(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked one reaches. `links` has long columns a and b.

    Tasks first shrink their own links by union-find. What is left is joined up between tasks:
    in turn each id is linked to the smallest of its larger, then of its smaller neighbours' groups,
    until nothing changes. Hot ids are reduced before each shuffle.
    """

    def shrunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, roots = union_find(batch["a"].to_numpy(), batch["b"].to_numpy())
            changed = ids != roots
            yield pa.record_batch([pa.array(ids[changed]), pa.array(roots[changed])], ["a", "b"])

    # Each link runs from the larger id, a, to the smaller, b.
    edges = links.select("a", "b").where("a != b").mapInArrow(shrunk, "a long, b long").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.where("least < a")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*").where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        state = now
