"""Cleaning queries and the cleaning job over ``order_lines_raw``.

The job deduplicates on the raw text, applies the row rules in order, types the survivors and
writes ``orders_clean`` and ``orders_quarantine``. The tagged distinct rows are materialised
once (a Parquet table in the shared checkpoint folder) so both outputs and the
conservation check read the same rows without recomputing the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import cleaning as ops
from orderflow.operators.dedup import number_copies
from orderflow.operators.typed import apply_types
from orderflow.plans import sql_fragments as q
from orderflow.plans.inputs import order_lines_raw
from orderflow.schemas import QUARANTINE_COLUMNS, RAW_COLUMNS
from orderflow.session import scratch_path
from orderflow.sources.tables import overwrite, stage, table_path


def tagged_raw(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tag_lines(order_lines_raw(spark, folder))


def clean_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean order lines, computed lazily (for composing further queries)."""
    return ops.clean_lines(tagged_raw(spark, folder))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job: writes ``orders_clean`` and ``orders_quarantine`` to a fresh warehouse
    folder, checks that they add up to the raw lines, and returns the written clean lines."""
    out = run_cleaning(order_lines_raw(spark, folder), scratch_path(spark, "cleaning"))
    return spark.read.parquet(out.clean_path)


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job's rejected side: raw lines with the first rule each broke."""
    out = run_cleaning(order_lines_raw(spark, folder), scratch_path(spark, "cleaning"))
    return spark.read.parquet(out.quarantine_path)


def clean_orders_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job with money as decimal(18,2), to compare totals at half cents."""
    out = run_cleaning(order_lines_raw(spark, folder), scratch_path(spark, "cleaning"), exact_money=True)
    return spark.read.parquet(out.clean_path)


def recovery_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Missing categories and customer ids of rejected lines, suggested from other lines for review."""
    return ops.recovery_candidates(stage(tagged_raw(spark, folder), "tagged-lines"))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed and remaining after each rule, in rule order."""
    return ops.funnel(tagged_raw(spark, folder))


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, clean and quarantined row counts, which must add up."""
    return ops.reconcile(order_lines_raw(spark, folder), tagged_raw(spark, folder))


def quarantine_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per reject reason."""
    return ops.breakdown(tagged_raw(spark, folder))


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line numbered among its exact copies (1..n)."""
    return number_copies(order_lines_raw(spark, folder), RAW_COLUMNS)


def typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line typed, with a rounded line total; nothing rejected."""
    return apply_types(order_lines_raw(spark, folder))


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean columns with type, non-NULL count and values lost in typing."""
    return ops.schema_report(tagged_raw(spark, folder))


def repeated_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """order_id + sku pairs held by more than one clean line."""
    return ops.repeated_line_keys(clean_lines_of(spark, folder))


def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of raw lines that cleaning rejects."""
    return ops.quarantine_by_day(tagged_raw(spark, folder))


@dataclass
class CleaningOutput:
    clean_path: str
    quarantine_path: str
    raw_rows: int
    clean_rows: int
    quarantined_rows: int


def run_cleaning(raw: DataFrame, warehouse: str, exact_money: bool = False) -> CleaningOutput:
    """Write ``orders_clean`` and ``orders_quarantine`` under ``warehouse`` and check conservation.

    Both tables are replaced, so a rerun on the same input gives the same tables. Raises if
    the written tables do not add up to the input row count. With ``exact_money`` money is
    decimal(18,2) instead of double.
    """
    spark = raw.sparkSession
    tagged = stage(ops.tag_lines(raw), "tagged-lines")
    clean_path = table_path(warehouse, "orders_clean")
    quarantine_path = table_path(warehouse, "orders_quarantine")
    overwrite(ops.clean_lines(tagged, exact_money=exact_money), clean_path)
    overwrite(ops.quarantine_lines(tagged).select(*QUARANTINE_COLUMNS), quarantine_path)
    raw_rows = raw.count()
    clean_rows = spark.read.parquet(clean_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    if clean_rows + quarantined != raw_rows:
        raise RuntimeError(f"cleaning lost rows: raw={raw_rows} clean={clean_rows} quarantine={quarantined}")
    return CleaningOutput(clean_path, quarantine_path, raw_rows, clean_rows, quarantined)


_TAGGED = q.tagged_cte()

CLEAN_ORDERS_SQL = f"WITH {_TAGGED} SELECT * FROM clean"

_PRICE = q.strip("unit_price")
_CENTS = f"TRY_CAST(regexp_extract({_PRICE}, '^[+-]?[0-9]*[.]?[0-9]{{0,2}}') AS DECIMAL(18,2))"
_BEYOND = (
    f"TRY_CAST((CASE WHEN {_PRICE} LIKE '-%' THEN '-' ELSE '' END) || '0.00' || "
    f"regexp_extract({_PRICE}, '[.][0-9]{{2}}([0-9]{{1,25}})', 1) AS DECIMAL(27,27))"
)
CLEAN_ORDERS_DECIMAL_SQL = (
    f"WITH {_TAGGED}, typed AS (SELECT {q.TYPED_SELECT_SQL}, {q.decimal_value('unit_price')} IS NOT NULL AS is_price, "
    f"TRY_CAST({_PRICE} AS DECIMAL(18,2)) AS price, {_CENTS} AS cents, {_BEYOND} AS beyond "
    "FROM tagged WHERE reject_reason IS NULL) SELECT * EXCLUDE (is_price, price, cents, beyond) REPLACE (CASE WHEN is_price THEN price END AS unit_price, "
    "CASE WHEN is_price THEN TRY_CAST(CAST(qty AS DECIMAL(10,0)) * cents + CAST(CAST(qty AS DECIMAL(10,0)) * beyond AS DECIMAL(18,2)) AS DECIMAL(18,2)) END AS line_total) FROM typed"
)

QUARANTINE_ORDERS_SQL = (
    f"WITH {_TAGGED} "
    f"SELECT {q.RAW_COLS_SQL}, 'duplicate row' AS reject_reason FROM tagged, range(1, copies) "
    f"UNION ALL SELECT {q.RAW_COLS_SQL}, reject_reason FROM tagged WHERE reject_reason IS NOT NULL"
)


def _recovered(reason: str, key: str, value: str) -> str:
    return (
        f"SELECT {', '.join('t.' + c for c in RAW_COLUMNS)}, t.reject_reason, CASE WHEN len(v.led) = 1 THEN v.led[1] END AS suggested_value, "
        "coalesce(v.most, 0)::BIGINT AS supporting_lines, coalesce(v.total, 0)::BIGINT AS fellow_lines FROM tagged t LEFT JOIN ("
        "SELECT k, max(n) AS most, sum(n) AS total, list(value) FILTER (WHERE n = top) AS led FROM ("
        "SELECT *, max(n) OVER (PARTITION BY k) AS top FROM ("
        f"SELECT {key} AS k, {value} AS value, count(*) AS n FROM clean WHERE {value} IS NOT NULL AND trim({key}, ' ') <> '' GROUP BY 1, 2)) "
        f"GROUP BY k) v ON v.k = {key.replace('sku', 't.sku').replace('customer_email', 't.customer_email')} WHERE t.reject_reason = '{reason}'"
    )


RECOVERY_CANDIDATES_SQL = (
    f"WITH {_TAGGED} {_recovered('missing category', 'sku', 'category')} UNION ALL "
    + _recovered("missing customer id", "lower(trim(customer_email, ' '))", "CAST(customer_id AS VARCHAR)")
)

_COUNTS = (
    "counts AS (SELECT sum(copies) AS raw_rows, sum(copies - 1) AS q1, "
    "count(*) FILTER (WHERE reject_reason = 'test order') AS q2, "
    "count(*) FILTER (WHERE reject_reason = 'missing category') AS q3, "
    "count(*) FILTER (WHERE reject_reason = 'missing customer id') AS q4, "
    "count(*) FILTER (WHERE reject_reason = 'invalid quantity') AS q5, "
    "count(*) FILTER (WHERE reject_reason = 'placeholder price') AS q6 FROM tagged)"
)

CLEANING_FUNNEL_SQL = (
    f"WITH {_TAGGED}, {_COUNTS} "
    "SELECT CAST(step AS INTEGER) AS step, reject_reason, CAST(quarantined AS BIGINT) AS quarantined, "
    "CAST(remaining AS BIGINT) AS remaining FROM ("
    "SELECT 1 AS step, 'duplicate row' AS reject_reason, q1 AS quarantined, raw_rows - q1 AS remaining FROM counts "
    "UNION ALL SELECT 2, 'test order', q2, raw_rows - q1 - q2 FROM counts "
    "UNION ALL SELECT 3, 'missing category', q3, raw_rows - q1 - q2 - q3 FROM counts "
    "UNION ALL SELECT 4, 'missing customer id', q4, raw_rows - q1 - q2 - q3 - q4 FROM counts "
    "UNION ALL SELECT 5, 'invalid quantity', q5, raw_rows - q1 - q2 - q3 - q4 - q5 FROM counts "
    "UNION ALL SELECT 6, 'placeholder price', q6, raw_rows - q1 - q2 - q3 - q4 - q5 - q6 FROM counts)"
)

RECONCILE_COUNTS_SQL = (
    "SELECT 'raw' AS bucket, CAST(count(*) AS BIGINT) AS rows FROM order_lines_raw "
    f"UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM ({CLEAN_ORDERS_SQL}) "
    f"UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM ({QUARANTINE_ORDERS_SQL})"
)

QUARANTINE_BREAKDOWN_SQL = (
    f"SELECT reject_reason, CAST(count(*) AS BIGINT) AS how_many FROM ({QUARANTINE_ORDERS_SQL}) GROUP BY reject_reason"
)

DEDUP_EXACT_SQL = (
    f"SELECT {q.RAW_COLS_SQL}, CAST(row_number() OVER (PARTITION BY {q.RAW_COLS_SQL}) AS INTEGER) AS copy_number "
    "FROM order_lines_raw"
)

TYPED_ORDERS_SQL = f"SELECT {q.TYPED_SELECT_SQL} FROM order_lines_raw"

REPEATED_LINE_KEYS_SQL = (
    f"WITH {_TAGGED} SELECT order_id, sku, CAST(count(*) AS BIGINT) AS lines FROM clean "
    "GROUP BY order_id, sku HAVING count(*) > 1"
)

QUARANTINE_BY_DAY_SQL = (
    f"WITH {_TAGGED} SELECT CAST({q.order_ts_value('order_ts')} AS DATE) AS order_day, "
    "CAST(sum(copies) AS BIGINT) AS raw_rows, "
    "CAST(sum(copies - 1 + CASE WHEN reject_reason IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS quarantined, "
    "sum(copies - 1 + CASE WHEN reject_reason IS NOT NULL THEN 1 ELSE 0 END) / sum(copies) AS quarantine_share "
    "FROM tagged GROUP BY 1"
)


def _lost(col: str, typed: str) -> str:
    return f"CAST(count(*) FILTER (WHERE NOT {q.blank(col)} AND {typed} IS NULL) AS BIGINT)"


SCHEMA_REPORT_SQL = (
    f"WITH {_TAGGED}, c AS (SELECT {q.TYPED_SELECT_SQL}, customer_id AS r_customer_id, order_ts AS r_order_ts, "
    "qty AS r_qty, unit_price AS r_unit_price, fx_reference_date AS r_fx FROM tagged WHERE reject_reason IS NULL) "
    "SELECT col_name, data_type, non_null, lost_in_cast FROM ("
    "SELECT 1 AS k, 'order_id' AS col_name, 'string' AS data_type, CAST(count(order_id) AS BIGINT) AS non_null, CAST(0 AS BIGINT) AS lost_in_cast FROM c "
    f"UNION ALL SELECT 2, 'customer_id', 'bigint', count(customer_id), {_lost('r_customer_id', 'customer_id')} FROM c "
    "UNION ALL SELECT 3, 'customer_email', 'string', count(customer_email), 0 FROM c "
    f"UNION ALL SELECT 4, 'order_ts', 'timestamp', count(order_ts), {_lost('r_order_ts', 'order_ts')} FROM c "
    "UNION ALL SELECT 5, 'status', 'string', count(status), 0 FROM c "
    "UNION ALL SELECT 6, 'channel', 'string', count(channel), 0 FROM c "
    "UNION ALL SELECT 7, 'sku', 'string', count(sku), 0 FROM c "
    "UNION ALL SELECT 8, 'product_name', 'string', count(product_name), 0 FROM c "
    "UNION ALL SELECT 9, 'category', 'string', count(category), 0 FROM c "
    f"UNION ALL SELECT 10, 'qty', 'int', count(qty), {_lost('r_qty', 'qty')} FROM c "
    f"UNION ALL SELECT 11, 'unit_price', 'double', count(unit_price), {_lost('r_unit_price', 'unit_price')} FROM c "
    "UNION ALL SELECT 12, 'line_total', 'double', count(line_total), 0 FROM c "
    "UNION ALL SELECT 13, 'currency', 'string', count(currency), 0 FROM c "
    "UNION ALL SELECT 14, 'country', 'string', count(country), 0 FROM c "
    f"UNION ALL SELECT 15, 'fx_reference_date', 'date', count(fx_reference_date), {_lost('r_fx', 'fx_reference_date')} FROM c"
    ") ORDER BY k"
)
