"""Exact-copy detection without a window over whole rows.

A window partitioned by all columns sends every copy of a row to one task, so a single row
repeated billions of times would stall one task. Here copies are counted with a hash aggregate
instead: map-side partial aggregation collapses each hot group to one row per input task before
the shuffle. When copies must be materialised again, groups larger than ``chunk_rows`` are cut
into chunks that are spread over the cluster before they are expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.sources.tables import stage

DEFAULT_CHUNK_ROWS = 1_000_000
#: Most digests sent to every task, which take some 260 MB there.
MOST_DIGESTS = 4_000_000


def distinct_with_copies(df: DataFrame, cols: Sequence[str] | None = None, copies_col: str = "copies") -> DataFrame:
    """One row per distinct value of ``cols`` (NULL equal to NULL) with the number of copies."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col))


def expand_range(
    df: DataFrame,
    first: Column,
    last: Column,
    number_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Emit one row per integer in ``[first, last]`` for each input row, numbered in ``number_col``.

    Rows with an empty range emit nothing. Ranges up to ``chunk_rows`` long are expanded where
    they are; longer ones are split into chunks that are redistributed before expansion, so no
    single task emits more than ``chunk_rows`` rows for one input row.
    """
    cols = df.columns
    lo, hi = "_range_lo", "_range_hi"
    ranged = df.withColumn(lo, first.cast("long")).withColumn(hi, last.cast("long"))
    small = ranged.filter((F.col(hi) >= F.col(lo)) & (F.col(hi) - F.col(lo) < chunk_rows)).select(
        *cols, F.explode(F.sequence(F.col(lo), F.col(hi))).alias(number_col)
    )
    chunk = "_range_chunk"
    big = (
        ranged.filter(F.col(hi) - F.col(lo) >= chunk_rows)
        .select(*cols, lo, hi, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(hi) - F.col(lo)) / chunk_rows).cast("long"))).alias(chunk))
        .repartition(chunk)
        .select(
            *cols,
            F.explode(
                F.sequence(
                    F.col(lo) + F.col(chunk) * chunk_rows,
                    F.least(F.col(hi), F.col(lo) + F.col(chunk) * chunk_rows + (chunk_rows - 1)),
                )
            ).alias(number_col),
        )
    )
    return small.unionByName(big)


def row_digest(cols: Sequence[str]) -> Column:
    """64 bits of a row's text. Equal rows have equal digests; others seldom do."""
    return F.xxhash64(*cols)


def repeated_digests(df: DataFrame, cols: Sequence[str], digest: Column | None = None) -> DataFrame:
    """Digests that several rows have, each once. Tasks hold a few bytes for each row rather than its text.

    They are sent to every task that looks them up, unless there are more than ``MOST_DIGESTS``.
    """
    digests = df.select((row_digest(cols) if digest is None else digest).alias("_digest"))
    repeated = stage(digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_digest"), "repeated-digests")
    return repeated.hint("broadcast") if repeated.count() <= MOST_DIGESTS else repeated


def split_by_digest(df: DataFrame, cols: Sequence[str], repeated: DataFrame, digest: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows that surely have no copy, left where they stand, and those that must be compared by their text."""
    rows = df.withColumn("_digest", row_digest(cols) if digest is None else digest)
    return rows.join(repeated, "_digest", "left_anti").drop("_digest"), rows.join(repeated, "_digest", "left_semi").drop("_digest")


def split_by_copies(df: DataFrame, cols: Sequence[str], copies_col: str = "copies", digest: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows that surely have no copy, and the distinct ones of all others with their number of copies."""
    rows = df.select(*cols)
    alone, several = split_by_digest(rows, cols, repeated_digests(rows, cols, digest), digest)
    return alone, distinct_with_copies(several, cols, copies_col)


def number_copies(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    number_col: str = "copy_number",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    digest: Column | None = None,
) -> DataFrame:
    """Every input row with ``number_col``: copies of one row (NULL equal to NULL) get 1..n.

    Since copies are identical, which copy carries which number does not matter; rows that may have
    copies are rebuilt from the copy counts.
    """
    cols = list(cols or df.columns)
    alone, counted = split_by_copies(df, cols, "_copies", digest)
    several = expand_range(counted, F.lit(1), F.col("_copies"), number_col, chunk_rows).select(*cols, F.col(number_col).cast("int").alias(number_col))
    return alone.select(*cols, F.lit(1).alias(number_col)).unionByName(several)
