"""Mergeable distinct-count sketches (HyperLogLog, built into Spark)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def distinct_estimate(col: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, from a mergeable HyperLogLog sketch.

    Sketches pass over empty text, so a prefix makes it count.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), col.cast("string")), lg_k)), F.lit(0)).cast("long")


def pair_text(cols: Sequence[str]) -> Column:
    """One text per tuple, NULL if any part is NULL; each part but the last is length-prefixed so
    different tuples never give the same text."""
    parts = []
    for c in cols[:-1]:
        parts += [F.length(c).cast("string"), F.lit(":"), F.col(c)]
    return F.concat(*parts, F.col(cols[-1]))
