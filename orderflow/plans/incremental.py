"""Incremental queries over ``order_updates``: extraction by high-water mark, merges by line key,
status changes, a date-partitioned refresh of the clean table and per-batch quality."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import read_date, read_order_ts
from orderflow.operators import incremental as inc
from orderflow.operators import rates as fx
from orderflow.operators.cleaning import clean_lines, tag_lines
from orderflow.operators.key_changes import batch_keys, month_changes
from orderflow.operators.membership import split_by_key
from orderflow.operators.quality import spend_summary
from orderflow.operators.reports import spend_by
from orderflow.operators.rules import first_reason, order_line_rules
from orderflow.plans import sql_fragments as q
from orderflow.plans.inputs import order_lines_raw, order_updates, rate_quotes
from orderflow.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, LINE_DAYS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, UPDATE_COLUMNS
from orderflow.session import scratch_path
from orderflow.sources.keyed_table import KeyedTable
from orderflow.sources.tables import overwrite, overwrite_partitions, publish, stage, table_path

LAST_LOADED_BATCH = 300
#: Last batches of the first and second delivery; the third holds the rest.
DELIVERY_ENDS = (120, 240)
PARTITION_COL = "fx_reference_date"
RAW_DAY = "rate_day"


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows after the last loaded batch whose order time is past the high-water mark;
    the run appends them to a fresh output table and records the new mark beside it."""
    root = scratch_path(spark, "incremental-extract")
    run_incremental_extract(order_updates(spark, folder), LAST_LOADED_BATCH, f"{root}/order_lines_new", f"{root}/_high_water_mark")
    return spark.read.parquet(f"{root}/order_lines_new").select(*UPDATE_COLUMNS)


def late_update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows after the last loaded batch that a high-water mark on order time misses."""
    _, missed = inc.split_by_high_water_mark(order_updates(spark, folder), LAST_LOADED_BATCH)
    return missed


def run_incremental_extract(updates: DataFrame, last_batch: int, out_path: str, mark_path: str) -> DataFrame:
    """Append the newer rows to ``out_path`` and record the new high-water mark in ``mark_path``.

    The mark table holds one row: the last loaded batch and the latest order time loaded.
    """
    newer, _ = inc.split_by_high_water_mark(updates, last_batch)
    newer.select(*UPDATE_COLUMNS).write.mode("append").parquet(out_path)
    loaded = updates.filter(F.col("batch_id") <= last_batch).unionByName(newer)
    mark = loaded.agg(
        F.max("batch_id").alias("last_batch"),
        F.max(read_order_ts(F.col("order_ts"))).alias("high_water_mark"),
    )
    overwrite(mark, mark_path)
    return updates.sparkSession.read.parquet(mark_path)


def lines_by_key(spark: SparkSession, path: str) -> KeyedTable:
    """Raw order lines stored in buckets of their key, the target of ``run_upsert``."""
    return KeyedTable(spark, path, RAW_SCHEMA, inc.KEY)


def run_upsert(target: KeyedTable, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the target by order_id + sku, in place, and return its rows.

    The target isn't shuffled, for it is stored by key. A crash leaves it as it was, and running
    the merge again with the same changes does too.
    """
    return target.replace(inc.upsert(target.read(), changes, winners=stage(inc.key_winners(changes), "key-winners")))


def upsert_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order lines, stored by key in a fresh warehouse folder, after the update batches were merged into them."""
    target = lines_by_key(spark, table_path(scratch_path(spark, "upsert"), "order_lines_raw"))
    target.replace(order_lines_raw(spark, folder))
    return run_upsert(target, order_updates(spark, folder))


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return inc.status_changes(order_lines_raw(spark, folder), order_updates(spark, folder))


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per update batch: rows, quarantined, clean and clean rows lacking a rate."""
    updates = order_updates(spark, folder)
    dates = updates.select(read_date("fx_reference_date").alias("fx_date")).where(F.col("fx_date").isNotNull()).distinct()
    rates = fx.sized_for_join(fx.rate_table(dates, rate_quotes(spark, folder)))
    return inc.batch_quality(updates, rates)


def _line_days(spark: SparkSession, raw_path: str) -> KeyedTable:
    """Index of the lines stored at ``raw_path``: the days that hold a key, with the time of the entry.

    Only a key's latest entries count, so refreshes add to the index and never rewrite it.
    """
    return KeyedTable(spark, f"{raw_path.rstrip('/')}.days", LINE_DAYS_SCHEMA, inc.KEY)


def _day_entries(lines: DataFrame) -> DataFrame:
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    return lines.where("order_id IS NOT NULL AND sku IS NOT NULL").select(*inc.KEY, read_date(F.col(PARTITION_COL)).alias(RAW_DAY)).distinct().withColumn("indexed_at", now)


def run_key_summary(updates: DataFrame, summary_path: str) -> DataFrame:
    """Add the key summaries of newly delivered batches to ``summary_path`` and compare all months."""
    batch_keys(updates).write.mode("append").parquet(summary_path)
    return month_changes(updates.sparkSession.read.parquet(summary_path))


def delivered_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated new, repeated and lost keys of the updates of each month against the month before."""
    return run_key_summary(order_updates(spark, folder), table_path(scratch_path(spark, "delivered-keys"), "batch_keys"))


def write_raw_by_date(raw: DataFrame, raw_path: str) -> None:
    """Store raw lines by the day their rate date reads as, for refreshes that follow each other,
    and index the days by line key."""
    overwrite(raw.withColumn(RAW_DAY, read_date(F.col(PARTITION_COL))), raw_path, partition_by=[RAW_DAY])
    _line_days(raw.sparkSession, raw_path).replace(_day_entries(raw))


def _on_days(day: Column, days: Sequence[dt.date | None]) -> Column:
    """Whether a day is one of ``days``; None stands for NULL. Prunes partitions by that day."""
    known = day.isin([d for d in days if d is not None])
    return known | day.isNull() if None in days else known


def _days_of(*dates: DataFrame) -> list[dt.date | None]:
    """The distinct days in one-column tables. There are no more of them than days in a calendar."""
    return [row[0] for row in reduce(DataFrame.union, dates).distinct().collect()]


def run_stored_refresh(spark: SparkSession, target_path: str, raw_path: str, changes: DataFrame) -> DataFrame:
    """``run_partitioned_refresh`` over raw lines stored by ``write_raw_by_date``.

    The index tells which days hold the changed keys, so no other day's lines are read. The merged
    raw lines of the touched dates are stored too, so the next refresh builds on this one. The
    index is brought up to date last: a refresh that broke off can simply be run again.
    """
    winners = stage(inc.key_winners(changes), "key-winners")
    index = _line_days(spark, raw_path)
    entries = index.read().join(winners.select(*inc.KEY), inc.KEY, "left_semi")
    latest = entries.groupBy(*inc.KEY).agg(F.max("indexed_at").alias("indexed_at"))
    replaced = stage(entries.join(latest, [*inc.KEY, "indexed_at"]).select(RAW_DAY).distinct(), "replaced-days")
    # Changes without a key are compared with the lines of their own days.
    own_days = changes.where("order_id IS NULL OR sku IS NULL").select(read_date(F.col(PARTITION_COL)))
    days = _days_of(replaced, winners.select(read_date(F.col(f"row.{PARTITION_COL}"))), own_days)
    lines = spark.read.parquet(raw_path).where(_on_days(F.col(RAW_DAY), days)).select(*RAW_COLUMNS)
    refreshed = _refresh_dates(target_path, lines, changes, winners, replaced, raw_path)
    index.append(_day_entries(winners.select("row.*")))
    return refreshed


def run_partitioned_refresh(
    target_path: str, target_raw: DataFrame, changes: DataFrame, winners: DataFrame | None = None, loose: DataFrame | None = None
) -> DataFrame:
    """Apply ``changes`` to the clean table at ``target_path``, stored by ``fx_reference_date``.

    ``target_raw`` holds the raw lines that the table was cleaned from. Only partitions of touched
    dates are rewritten. Copies of a line share its key, so clean lines whose key didn't change stay
    as they are, and go from the old file of their date to the new one without a shuffle. Lines
    without a full key are cleaned again. A touched date left without clean rows is overwritten with
    an empty partition. If a run breaks off while Spark swaps the files of dates, write the table anew.
    ``winners`` and ``loose`` may pass precomputed ``key_winners`` and ``loose_rows``.
    """
    spark, day, keyless = target_raw.sparkSession, read_date(F.col(PARTITION_COL)), F.expr("order_id IS NULL OR sku IS NULL")
    winners = stage(inc.key_winners(changes), "key-winners") if winners is None else winners
    loose = stage(inc.loose_rows(target_raw, changes, inc.KEY, RAW_COLUMNS), "keyless-lines") if loose is None else loose
    added = winners.select("row.*").unionByName(loose)
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(target_path)
    keys = winners.select(*inc.KEY)
    kept, likely = split_by_key(stored.where(~keyless), keys, inc.KEY)
    touched = _days_of(likely.join(keys, inc.KEY, "left_semi").select(PARTITION_COL), added.select(day))
    again = target_raw.where(keyless & _on_days(day, touched)).select(*RAW_COLUMNS)
    stays = likely.where(_on_days(F.col(PARTITION_COL), touched)).join(keys, inc.KEY, "left_anti")
    fresh = stage(clean_lines(tag_lines(added.unionByName(again))).unionByName(stays).select(*CLEAN_COLUMNS), "fresh-lines")
    kept = kept.where(_on_days(F.col(PARTITION_COL), touched)).select(*CLEAN_COLUMNS)
    left = _days_of(kept.select(PARTITION_COL), fresh.select(PARTITION_COL))
    _replace_dates(kept.unionByName(fresh.hint("rebalance", PARTITION_COL)), target_path, PARTITION_COL, set(touched) - set(left), in_place=True)
    return spark.read.parquet(target_path)


def _refresh_dates(target_path: str, lines: DataFrame, changes: DataFrame, winners: DataFrame, replaced: DataFrame, raw_path: str) -> DataFrame:
    """Merge the changes into the lines of the days they touch and replace those days' partitions,
    the clean and the raw ones."""
    day = read_date(F.col(PARTITION_COL))
    loose = stage(inc.loose_rows(lines, changes, inc.KEY, RAW_COLUMNS), "keyless-lines")
    touched = _days_of(replaced, winners.select("row.*").select(day), loose.select(day))
    merged = inc.upsert(lines.where(_on_days(day, touched)), changes, winners=winners, loose=loose)
    merged = stage(merged, "touched-lines")
    # A day keeps a clean line if any of its lines, copies or not, breaks no rule.
    kept = _days_of(merged.where(first_reason(order_line_rules()).isNull()).select(day))
    _replace_dates(clean_lines(tag_lines(merged)).select(*CLEAN_COLUMNS), target_path, PARTITION_COL, set(touched) - set(kept))
    left = _days_of(merged.select(day))
    _replace_dates(merged.withColumn(RAW_DAY, day), raw_path, RAW_DAY, set(touched) - set(left))
    return lines.sparkSession.read.parquet(target_path)


def _replace_dates(fresh: DataFrame, path: str, column: str, emptied: set[dt.date | None], in_place: bool = False) -> None:
    """Overwrite the dates of a table that ``fresh`` has rows for, and empty others."""
    overwrite_partitions(fresh, path, column, in_place)
    empty = fresh.sparkSession.createDataFrame([], fresh.drop(column).schema)
    for day in emptied:
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={name}")


def write_partitioned_clean(raw: DataFrame, target_path: str) -> None:
    overwrite(clean_lines(tag_lines(raw)), target_path, partition_by=[PARTITION_COL])


def partitioned_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date-partitioned clean table, apply the update batches to the touched dates and
    return the refreshed table."""
    target = scratch_path(spark, "orders-clean-by-date")
    raw = order_lines_raw(spark, folder)
    write_partitioned_clean(raw, target)
    out = run_partitioned_refresh(target, raw, order_updates(spark, folder))
    return out.select(*CLEAN_COLUMNS)


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order line with the period it was valid, written as ``order_line_history``."""
    history = inc.line_history(order_lines_raw(spark, folder), order_updates(spark, folder))
    return publish(history, scratch_path(spark, "history"), "order_line_history")


def incremental_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table and spend report refreshed after each of three update deliveries."""
    updates, batch = order_updates(spark, folder), F.col("batch_id")
    first, second = DELIVERY_ENDS
    deliveries = [updates.where(batch <= first), updates.where((batch > first) & (batch <= second)), updates.where(batch > second)]
    return run_refreshes(order_lines_raw(spark, folder), deliveries, rate_quotes(spark, folder), scratch_path(spark, "refreshes"))


def run_refreshes(raw: DataFrame, deliveries: Sequence[DataFrame], quotes: DataFrame, warehouse: str) -> DataFrame:
    """Store clean lines by rate date under ``warehouse``, merge each delivery into the lines that the
    last one stored and rebuild ``customer_spend_eur``. Returns one row of counts per delivery.

    Every delivery stores the merged raw lines as a table of its own, ``orders_raw_<number>``. Lines
    that it doesn't change are copied by the tasks that read them, whatever dates it touches.
    """
    spark, clean_path = raw.sparkSession, table_path(warehouse, "orders_clean")
    write_partitioned_clean(raw, clean_path)
    rows = []
    for number, changes in enumerate(deliveries, start=1):
        winners = stage(inc.key_winners(changes), "key-winners")
        loose = stage(inc.loose_rows(raw, changes, inc.KEY, RAW_COLUMNS), "keyless-lines")
        clean = run_partitioned_refresh(clean_path, raw, changes, winners, loose)
        raw = publish(inc.upsert_in_place(raw, winners, loose), warehouse, f"orders_raw_{number}")
        converted = fx.convert_to_eur(clean, fx.sized_for_join(fx.build_fx_rates(clean, quotes)))
        spend = publish(spend_by(converted, ordered=False), warehouse, "customer_spend_eur")
        rows.append((number, changes.count(), raw.count(), clean.count(), *spend_summary(spend).first()))
    return spark.createDataFrame(rows, "delivery int, updates long, raw_lines long, clean_lines long, customers long, grand_total_eur double")


_TS = q.order_ts_value("order_ts")
_HWM = f"h AS (SELECT max({_TS}) AS mark FROM order_updates WHERE batch_id <= {LAST_LOADED_BATCH})"
_UPD_COLS = ", ".join(UPDATE_COLUMNS)
INCREMENTAL_EXTRACT_SQL = (
    f"WITH {_HWM} SELECT {_UPD_COLS} FROM order_updates, h WHERE batch_id > {LAST_LOADED_BATCH} "
    f"AND {_TS} IS NOT NULL AND (h.mark IS NULL OR {_TS} > h.mark)"
)
LATE_UPDATE_ROWS_SQL = (
    f"WITH {_HWM} SELECT {_UPD_COLS} FROM order_updates, h WHERE batch_id > {LAST_LOADED_BATCH} "
    f"AND ({_TS} IS NULL OR {_TS} <= h.mark)"
)
_RAW = q.RAW_COLS_SQL
_WINNERS = (
    "pt AS (SELECT order_id, sku, received_at, count(DISTINCT (" + _RAW + ")) AS variants, "
    "arg_max((" + _RAW + "), (" + ", ".join(f"{c} IS NOT NULL, coalesce({c}, '')" for c in RAW_COLUMNS) + ")) AS r "
    "FROM order_updates WHERE order_id IS NOT NULL AND sku IS NOT NULL "
    "GROUP BY order_id, sku, received_at), "
    "w AS (SELECT order_id, sku, arg_max(r, received_at) AS r, arg_max(variants, received_at) AS variants, "
    "max(received_at) AS changed_at FROM pt GROUP BY order_id, sku)"
)
UPSERT_ORDER_LINES_SQL = (
    f"WITH {_WINNERS} SELECT {_RAW} FROM order_lines_raw t WHERE NOT EXISTS "
    "(SELECT 1 FROM w WHERE w.order_id = t.order_id AND w.sku = t.sku) "
    "UNION ALL SELECT " + ", ".join(f"r[{i + 1}] AS {c}" for i, c in enumerate(RAW_COLUMNS)) + " FROM w "
    f"UNION ALL (SELECT DISTINCT {_RAW} FROM order_updates WHERE order_id IS NULL OR sku IS NULL "
    f"EXCEPT SELECT {_RAW} FROM order_lines_raw)"
)
STATUS_CHANGES_SQL = (
    f"WITH {_WINNERS}, old AS (SELECT DISTINCT order_id, sku, status AS old_status FROM order_lines_raw) "
    "SELECT old.order_id, old.sku, old.old_status, w.r[5] AS new_status, w.changed_at FROM old JOIN w "
    "ON old.order_id = w.order_id AND old.sku = w.sku WHERE w.variants = 1 AND old.old_status IS DISTINCT FROM w.r[5]"
)
BATCH_QUALITY_REPORT_SQL = (
    f"WITH firsts AS (SELECT {_RAW}, arg_min(batch_id, (received_at, batch_id)) AS batch_id, {q.REASON_SQL} AS reject_reason "
    "FROM order_updates GROUP BY ALL), "
    f"kept AS (SELECT batch_id, {q.date_value('fx_reference_date')} AS d, currency FROM firsts WHERE reject_reason IS NULL), "
    "cur AS (SELECT quote_date, arg_max(rate, published_at) AS rate FROM rate_quotes WHERE base = 'EUR' AND rate > 0 "
    "AND currency = 'RON' GROUP BY quote_date), "
    "per AS (SELECT batch_id, count(*) AS clean, count(*) FILTER (WHERE d IS NULL OR currency IS NULL OR currency NOT IN ('EUR', 'RON') "
    "OR (currency = 'RON' AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.quote_date <= kept.d))) AS missing_rates "
    "FROM kept GROUP BY batch_id), rows_per AS (SELECT batch_id, count(*) AS n FROM order_updates GROUP BY batch_id) "
    "SELECT r.batch_id, CAST(r.n AS BIGINT) AS rows, CAST(r.n - coalesce(p.clean, 0) AS BIGINT) AS quarantined, "
    "CAST(coalesce(p.clean, 0) AS BIGINT) AS clean, CAST(coalesce(p.missing_rates, 0) AS BIGINT) AS missing_rates "
    "FROM rows_per r LEFT JOIN per p ON r.batch_id = p.batch_id"
)
PARTITIONED_REFRESH_SQL = (
    f"WITH src AS ({UPSERT_ORDER_LINES_SQL}), {q.tagged_cte('src')} SELECT * FROM clean"
)
