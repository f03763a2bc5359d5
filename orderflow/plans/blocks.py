"""Queries exposing single building blocks of the jobs: one rule's rejects, timestamp
normalisation, status and category filters, and the individual profile pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import read_order_ts, ts_shape
from orderflow.operators import profiling as prof
from orderflow.operators import reports
from orderflow.operators.cleaning import REASON, quarantine_lines, tag_lines
from orderflow.operators.rules import INVALID_QUANTITY, MISSING_CATEGORY, MISSING_CUSTOMER_ID, PLACEHOLDER_PRICE, TEST_ORDER
from orderflow.plans import sql_fragments as q
from orderflow.plans.cleaning import QUARANTINE_ORDERS_SQL, clean_lines_of
from orderflow.plans.inputs import order_lines_raw
from orderflow.schemas import RAW_COLUMNS

PREVIEW_ROWS = 500


def _rejected_by(spark: SparkSession, folder: str, reason: str) -> DataFrame:
    return quarantine_lines(tag_lines(order_lines_raw(spark, folder))).filter(F.col(REASON) == reason)


def reject_test_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose first broken rule is the test-order rule."""
    return _rejected_by(spark, folder, TEST_ORDER)


def reject_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    return _rejected_by(spark, folder, MISSING_CATEGORY)


def reject_missing_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _rejected_by(spark, folder, MISSING_CUSTOMER_ID)


def reject_invalid_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return _rejected_by(spark, folder, INVALID_QUANTITY)


def reject_placeholder_price(spark: SparkSession, folder: str) -> DataFrame:
    return _rejected_by(spark, folder, PLACEHOLDER_PRICE)


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line's order time text, its shape and the UTC instant it reads as."""
    return order_lines_raw(spark, folder).select(
        "order_id", "order_ts", ts_shape("order_ts").alias("ts_shape"), read_order_ts("order_ts").alias("order_ts_utc")
    )


def completed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines whose status is exactly 'completed'."""
    return reports.with_status(clean_lines_of(spark, folder))


def category_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Completed clean lines in Books or Electronics, exact text."""
    return reports.in_categories(reports.with_status(clean_lines_of(spark, folder)))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return prof.row_count(order_lines_raw(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return prof.duplicate_counts(order_lines_raw(spark, folder))


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    return prof.missing_profile(order_lines_raw(spark, folder))


def profile_status(spark: SparkSession, folder: str) -> DataFrame:
    return prof.field_counts(order_lines_raw(spark, folder), "status")


def profile_category(spark: SparkSession, folder: str) -> DataFrame:
    return prof.field_counts(order_lines_raw(spark, folder), "category")


def profile_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return prof.integer_profile(order_lines_raw(spark, folder), "qty")


def profile_price(spark: SparkSession, folder: str) -> DataFrame:
    return prof.number_profile(order_lines_raw(spark, folder), "unit_price")


def profile_dates(spark: SparkSession, folder: str) -> DataFrame:
    return prof.date_profile(order_lines_raw(spark, folder), "fx_reference_date")


def profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    return prof.key_profile(order_lines_raw(spark, folder))


def profile_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Currency and country frequencies stacked as (field, value, how_many), most frequent first."""
    counts = prof.value_counts(order_lines_raw(spark, folder), ["currency", "country"])
    return counts.orderBy("field", F.desc("how_many"), "value")


def preview(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` raw lines in the order of all columns (a repeatable sample for eyeballing)."""
    order = [F.col(c).asc_nulls_first() for c in RAW_COLUMNS]
    return order_lines_raw(spark, folder).orderBy(*order).limit(n)


def _reject_sql(reason: str) -> str:
    return f"SELECT * FROM ({QUARANTINE_ORDERS_SQL}) WHERE reject_reason = '{reason}'"


REJECT_TEST_ORDERS_SQL = _reject_sql(TEST_ORDER)
REJECT_MISSING_CATEGORY_SQL = _reject_sql(MISSING_CATEGORY)
REJECT_MISSING_CUSTOMER_SQL = _reject_sql(MISSING_CUSTOMER_ID)
REJECT_INVALID_QUANTITY_SQL = _reject_sql(INVALID_QUANTITY)
REJECT_PLACEHOLDER_PRICE_SQL = _reject_sql(PLACEHOLDER_PRICE)

_SHAPE = (
    "CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'iso' "
    "WHEN regexp_full_match(order_ts, '[0-9]{9,10}') THEN 'epoch' "
    "WHEN regexp_full_match(order_ts, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN 'day_first' ELSE 'other' END"
)
NORMALIZE_TIMESTAMPS_SQL = (
    f"SELECT order_id, order_ts, {_SHAPE} AS ts_shape, {q.order_ts_value('order_ts')} AS order_ts_utc FROM order_lines_raw"
)
COMPLETED_ORDERS_SQL = f"WITH {q.tagged_cte()} SELECT * FROM clean WHERE status = 'completed'"
CATEGORY_FILTER_SQL = (
    f"WITH {q.tagged_cte()} SELECT * FROM clean WHERE status = 'completed' AND category IN ('Books', 'Electronics')"
)
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_rows FROM order_lines_raw"
PROFILE_DUPLICATES_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_lines_raw)) AS unique_rows, "
    "CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_raw)) AS duplicate_rows, "
    "CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_raw WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in RAW_COLUMNS)
    + ")) AS duplicate_rows_skip_null FROM order_lines_raw"
)
PROFILE_MISSING_SQL = (
    "SELECT " + ", ".join(f"CAST(count(*) FILTER (WHERE {q.blank(c)}) AS BIGINT) AS null_{c}" for c in RAW_COLUMNS) + " FROM order_lines_raw"
)
PROFILE_STATUS_SQL = "SELECT status, CAST(count(*) AS BIGINT) AS how_many FROM order_lines_raw GROUP BY status"
PROFILE_CATEGORY_SQL = "SELECT category, CAST(count(*) AS BIGINT) AS how_many FROM order_lines_raw GROUP BY category"
PROFILE_QUANTITY_SQL = (
    f"SELECT min({q.int_value('qty')}) AS min_qty, max({q.int_value('qty')}) AS max_qty, "
    f"CAST(count(*) FILTER (WHERE {q.int_value('qty')} <= 0) AS BIGINT) AS zero_or_negative, "
    "CAST(count(*) FILTER (WHERE qty IS NULL OR NOT regexp_full_match(qty, '-?[0-9]+')) AS BIGINT) AS not_a_whole_number FROM order_lines_raw"
)
PROFILE_PRICE_SQL = (
    f"SELECT min({q.decimal_value('unit_price')}) AS min_price, max({q.decimal_value('unit_price')}) AS max_price, "
    f"CAST(count(*) FILTER (WHERE {q.decimal_value('unit_price')} = 0) AS BIGINT) AS zero_price, "
    f"CAST(count(*) FILTER (WHERE {q.decimal_value('unit_price')} = 999999) AS BIGINT) AS placeholder_999999, "
    "CAST(count(*) FILTER (WHERE unit_price IS NULL OR NOT regexp_full_match(unit_price, '[0-9]+([.][0-9]+)?')) AS BIGINT) AS not_a_number "
    "FROM order_lines_raw"
)
PROFILE_DATES_SQL = (
    f"SELECT min({q.date_value('fx_reference_date')}) AS earliest_fx_date, max({q.date_value('fx_reference_date')}) AS latest_fx_date, "
    f"CAST(count(*) FILTER (WHERE {q.date_value('fx_reference_date')} IS NULL) AS BIGINT) AS invalid_dates FROM order_lines_raw"
)
PROFILE_KEYS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    + ", ".join(f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_{c}" for c in ["order_id", "sku", "customer_id", "customer_email"])
    + ", CAST(count(DISTINCT (order_id, sku)) FILTER (WHERE order_id IS NOT NULL AND sku IS NOT NULL) AS BIGINT) AS distinct_order_id_sku "
    "FROM order_lines_raw"
)
PROFILE_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value, CAST(count(*) AS BIGINT) AS how_many FROM order_lines_raw GROUP BY {f}"
    for f in ["currency", "country"]
)
PREVIEW_SQL = (
    f"SELECT {q.RAW_COLS_SQL} FROM order_lines_raw ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in RAW_COLUMNS)
    + f" LIMIT {PREVIEW_ROWS}"
)
