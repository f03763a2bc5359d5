"""Whether rows already occur in a large table, comparing every column with NULL equal to NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.sources.tables import stage

#: Bits for each key in the bitmaps of ``split_by_key``, and the most in all: 128 MB sent to every task.
KEY_BITS, MOST_BITS = 32, 1 << 30


def null_safe_match(cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = eq if cond is None else cond & eq
    return cond


def mark_seen(rows: DataFrame, history: DataFrame, cols: Sequence[str], flag: str = "_seen") -> DataFrame:
    """``rows`` plus a boolean ``flag``: whether an equal row (NULL equal to NULL) is in ``history``.

    The rows are staged as a table first, so Spark knows their size in bytes: it broadcasts few
    of them into a scan of the history, and shuffles both sides on the columns otherwise.
    """
    cols = list(cols)
    keys = stage(rows.select(*cols).distinct(), "probe-rows")
    renamed = history.select(*[F.col(c).alias("_h_" + c) for c in cols])
    hits = renamed.join(keys, null_safe_match(cols, "_h_"), "left_semi")
    hits = hits.distinct().withColumn(flag, F.lit(True))
    marked = rows.join(hits, null_safe_match(cols, "_h_"), "left")
    return marked.select(*rows.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def not_in(rows: DataFrame, table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows of ``rows`` with no equal row in ``table`` (NULL equal to NULL)."""
    return mark_seen(rows, table, cols, "_in_table").filter(~F.col("_in_table")).drop("_in_table")


def split_by_key(rows: DataFrame, keys: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that surely have none of ``keys`` in ``cols``, and those that must be joined with the keys to tell.

    Hashed keys are marked in bitmaps, which every task gets, so that rows stay where they are. About
    one row in ``KEY_BITS`` is taken for likely by chance. ``cols`` must not be NULL in either table.
    """
    cols = list(cols)
    place = F.pmod(F.xxhash64(*cols), F.lit(min(MOST_BITS, max(1, keys.count()) * KEY_BITS))) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket", "left")
    marked = marked.select(*rows.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias("_marked"))
    return marked.where("NOT _marked").select(*rows.columns), marked.where("_marked").select(*rows.columns)
