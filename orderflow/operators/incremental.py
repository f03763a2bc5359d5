"""Incremental processing of update batches: high-water marks, merges by line key and the
per-batch view of cleaning.

Winners per (order_id, sku) are chosen with two aggregates instead of a window over the key:
first per (key, received_at) - so a hot key spreads over its arrival times - then per key over
those few rows. A key whose latest rows differ is marked as not fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import read_order_ts
from orderflow.operators.cleaning import REASON
from orderflow.operators.dedup import repeated_digests, split_by_digest
from orderflow.operators.membership import not_in, split_by_key
from orderflow.operators.rules import first_reason, order_line_rules
from orderflow.operators.typed import typed_columns
from orderflow.schemas import RAW_COLUMNS
from orderflow.sources.tables import stage

KEY = ["order_id", "sku"]


def high_water_mark(loaded: DataFrame, ts_col: str = "order_ts") -> Column:
    """The latest readable order time among already loaded rows, as a scalar subquery."""
    return loaded.agg(F.max(read_order_ts(F.col(ts_col)))).scalar()


def split_by_high_water_mark(updates: DataFrame, last_batch: int) -> tuple[DataFrame, DataFrame]:
    """(newer, missed) among rows with batch_id > last_batch.

    newer: order time readable and later than the mark (every readable one if there is no mark).
    missed: unreadable order time, or at or before the mark. Together they hold every new row.
    """
    mark = high_water_mark(updates.filter(F.col("batch_id") <= last_batch))
    fresh = updates.filter(F.col("batch_id") > last_batch)
    ts = read_order_ts(F.col("order_ts"))
    is_newer = ts.isNotNull() & (mark.isNull() | (ts > mark))
    return fresh.filter(is_newer), fresh.filter(~is_newer)


def key_winners(changes: DataFrame, key: Sequence[str] = KEY, cols: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Per key with no NULL part: the row with the latest received_at (``row``), its time
    (``changed_at``) and ``fixed`` - False when differing rows tie at that time."""
    key = list(key)
    with_key = changes.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False))
    per_time = with_key.groupBy(*key, "received_at").agg(
        F.min(F.struct(*cols)).alias("_least"),
        F.max(F.struct(*cols)).alias("_row"),
    )
    same = F.col("_least").eqNullSafe(F.col("_row")).alias("_same")
    return per_time.groupBy(*key).agg(
        F.max_by(F.struct(same, "_row"), "received_at").alias("_w"),
        F.max("received_at").alias("changed_at"),
    ).select(*key, F.col("_w._row").alias("row"), "changed_at", F.col("_w._same").alias("fixed"))


def _null_key(df: DataFrame, key: Sequence[str]) -> Column:
    return F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(True)


def loose_rows(target: DataFrame, changes: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Distinct changes with a NULL key part that equal no row of the target."""
    loose = changes.where(_null_key(changes, key)).select(*cols).distinct()
    return not_in(loose, target.where(_null_key(target, key)).select(*cols), cols)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str] = KEY,
    cols: Sequence[str] = RAW_COLUMNS,
    winners: DataFrame | None = None,
    loose: DataFrame | None = None,
) -> DataFrame:
    """Merge ``changes`` into ``target`` by ``key``: the latest change of a key replaces every
    target row of that key or is added when the key is new. Target rows of other keys stay,
    repeats included. Rows with a NULL key part never match: such target rows stay and such
    change rows are added once, unless the target already holds an identical row, so applying
    the same changes again changes nothing. ``winners`` and ``loose`` may pass precomputed
    ``key_winners`` and ``loose_rows``."""
    key, cols = list(key), list(cols)
    winners = key_winners(changes, key, cols) if winners is None else winners
    kept = target.select(*cols).join(winners.select(*key), key, "left_anti")
    replaced = winners.select("row.*").select(*cols)
    loose = loose_rows(target, changes, key, cols) if loose is None else loose
    return kept.unionByName(replaced).unionByName(loose).select(*cols)


def upsert_in_place(target: DataFrame, winners: DataFrame, loose: DataFrame, key: Sequence[str] = KEY, cols: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """``upsert`` for a target that isn't stored by key: a bitmap of the changed keys tells which rows
    stay, so that only rows likely to be replaced are shuffled."""
    key, cols = list(key), list(cols)
    rows, keys = target.select(*cols), winners.select(*key)
    kept, likely = split_by_key(rows.where(~_null_key(rows, key)), keys, key)
    stays = kept.unionByName(likely.join(keys, key, "left_anti").select(*cols)).unionByName(rows.where(_null_key(rows, key)))
    return stays.unionByName(winners.select("row.*").select(*cols)).unionByName(loose.select(*cols))


def line_history(target: DataFrame, changes: DataFrame, key: Sequence[str] = KEY, cols: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Each distinct line with the periods (``valid_from``, ``valid_to``) in which merging the changes
    by arrival would have held it. NULL means from the start, and until now.

    A change equal to a line already held starts no period, but ends those of the key's other lines.
    Rows with a NULL key part never end. Copies of a key's changes are reduced before the window.
    """
    key, cols = list(key), list(cols)
    by_time = Window.partitionBy(*key).orderBy("valid_from")
    versions = changes.where(~_null_key(changes, key)).groupBy(*key, F.col("received_at").alias("valid_from")).agg(F.max(F.struct(*cols)).alias("row"))
    before = F.lag("row").over(by_time)
    versions = versions.withColumn("is_new", before.isNull() | ~before.eqNullSafe(F.col("row"))).where("is_new")
    versions = versions.withColumns({"valid_to": F.lead("valid_from").over(by_time), "is_first": F.row_number().over(by_time) == 1})
    versions = stage(versions.drop("is_new"), "line-versions")
    loose = changes.where(_null_key(changes, key)).groupBy(*cols).agg(F.min("received_at").alias("valid_from"))
    first = versions.where("is_first").select("row.*", "valid_from", "valid_to").unionByName(loose.withColumn("valid_to", F.lit(None).cast("timestamp")))
    # A line from the start ends with its key's first change, unless that change repeats it.
    ends = versions.where("is_first").select(*key, F.col("valid_from").alias("_end"))
    start = target.select(*cols).join(ends, key, "left").select(*cols, F.lit(True).alias("_start"), F.col("_end"))
    change = first.select(*cols, F.lit(True).alias("_change"), "valid_from", "valid_to")
    marks = ["_start", "_change", "_end", "valid_from", "valid_to"]
    # Most lines stand alone. Only those that may have copies are brought together.
    repeated = repeated_digests(target.select(*cols).unionByName(first.select(*cols)), cols)
    alone, several = split_by_digest(start.unionByName(change, allowMissingColumns=True), cols, repeated)
    held = alone.select(*cols, *marks).unionByName(several.groupBy(*cols).agg(*[F.max(c).alias(c) for c in marks]))
    held = held.select(
        *cols, F.when(F.col("_start").isNull(), F.col("valid_from")).alias("valid_from"),
        F.when(F.col("_change"), F.col("valid_to")).otherwise(F.col("_end")).alias("valid_to"),
    )
    return held.unionByName(versions.where("NOT is_first").select("row.*", "valid_from", "valid_to"))


def status_changes(raw: DataFrame, changes: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per line key in both tables with a fixed winner: each distinct old status that differs from
    the winner's status (NULL equal to NULL), with the winner's arrival time."""
    key = list(key)
    winners = key_winners(changes, key).filter(F.col("fixed")).select(
        *key, F.col("row.status").alias("new_status"), "changed_at"
    )
    old = raw.select(*key, F.col("status").alias("old_status")).distinct()
    both = old.join(winners, key, "inner")
    return both.filter(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        *key, "old_status", "new_status", "changed_at"
    )


def first_arrivals(updates: DataFrame, cols: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Distinct 14-column rows of a stream of batches with their copy count and the kept copy's
    ``batch_id`` and ``received_at`` (the earliest arrival, ties by batch), tagged with the
    reason the kept copy is rejected (NULL if clean)."""
    cols = list(cols)
    grouped = updates.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("received_at", "batch_id")).alias("_first"),
    )
    return grouped.select(
        *cols, "copies",
        F.col("_first.batch_id").alias("batch_id"),
        F.col("_first.received_at").alias("received_at"),
        first_reason(order_line_rules()).alias(REASON),
    )


def batch_quality(updates: DataFrame, rates: DataFrame) -> DataFrame:
    """Per batch: rows received, rows quarantined, rows kept and kept rows lacking a rate.

    A row lacks a rate when its rate date is unreadable or ``rates`` has no row for its
    (date, currency); ``rates`` should hold the base currency at 1.0 for every date.
    """
    arrivals = first_arrivals(updates)
    kept = arrivals.filter(F.col(REASON).isNull()).select(*typed_columns(), "batch_id")
    r = rates.select(F.col("fx_date").alias("_d"), F.col("currency").alias("_c"), F.lit(True).alias("_has"))
    with_rate = kept.join(r, (F.col("fx_reference_date") == F.col("_d")) & (F.col("currency") == F.col("_c")), "left")
    clean_per_batch = with_rate.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("clean"), F.count_if(F.col("_has").isNull()).alias("missing_rates")
    )
    rows = updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(clean_per_batch, "batch_id", "left")
    clean = F.coalesce(F.col("clean"), F.lit(0))
    return out.select(
        "batch_id",
        F.col("rows").cast("long"),
        (F.col("rows") - clean).cast("long").alias("quarantined"),
        clean.cast("long").alias("clean"),
        F.coalesce(F.col("missing_rates"), F.lit(0)).cast("long").alias("missing_rates"),
    )

