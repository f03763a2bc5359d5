"""Profiling queries over ``order_lines_raw``, taken before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import profiling as prof
from orderflow.plans import sql_fragments as q
from orderflow.plans.inputs import order_lines_raw
from orderflow.schemas import RAW_COLUMNS


def profile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Named data-quality counts of the raw lines."""
    return prof.profile(order_lines_raw(spark, folder))


def profile_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return prof.ranges(order_lines_raw(spark, folder))


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.value_counts(order_lines_raw(spark, folder))


def profile_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prof.approx_key_counts(order_lines_raw(spark, folder))


def _shape(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'iso' "
        f"WHEN regexp_full_match({col}, '[0-9]{{9,10}}') THEN 'epoch' "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN 'day_first' ELSE 'other' END"
    )


def _c(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


_COUNTS = [
    ("total_rows", "CAST(count(*) AS BIGINT)"),
    ("unique_rows", "(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_lines_raw))"),
    ("duplicate_rows", "CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_raw))"),
    (
        "duplicate_rows_skip_null",
        "CAST(count(*) AS BIGINT) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_raw WHERE "
        + " AND ".join(f"{c} IS NOT NULL" for c in RAW_COLUMNS)
        + "))",
    ),
    *[(f"missing_{c}", _c(q.blank(c))) for c in RAW_COLUMNS],
    *[(f"distinct_{c}", f"CAST(count(DISTINCT {c}) AS BIGINT)") for c in ["order_id", "sku", "customer_id", "customer_email"]],
    ("distinct_order_id_sku", "CAST(count(DISTINCT (order_id, sku)) FILTER (WHERE order_id IS NOT NULL AND sku IS NOT NULL) AS BIGINT)"),
    ("zero_or_negative_qty", _c(f"{q.int_value('qty')} <= 0")),
    ("qty_not_whole", _c("qty IS NULL OR NOT regexp_full_match(qty, '-?[0-9]+')")),
    ("zero_price", _c(f"{q.decimal_value('unit_price')} = 0")),
    ("placeholder_999999", _c(f"{q.decimal_value('unit_price')} = 999999")),
    ("price_not_a_number", _c("unit_price IS NULL OR NOT regexp_full_match(unit_price, '[0-9]+([.][0-9]+)?')")),
    ("invalid_fx_dates", _c(f"{q.date_value('fx_reference_date')} IS NULL")),
    ("ts_iso", _c(f"{_shape('order_ts')} = 'iso'")),
    ("ts_epoch", _c(f"{_shape('order_ts')} = 'epoch'")),
    ("ts_day_first", _c(f"{_shape('order_ts')} = 'day_first'")),
    ("ts_other", _c(f"{_shape('order_ts')} = 'other'")),
]

PROFILE_ORDERS_SQL = (
    "SELECT metric, CAST(value AS BIGINT) AS value FROM (SELECT "
    + ", ".join(f"{expr} AS {name}" for name, expr in _COUNTS)
    + " FROM order_lines_raw) UNPIVOT (value FOR metric IN ("
    + ", ".join(name for name, _ in _COUNTS)
    + "))"
)

PROFILE_RANGES_SQL = (
    f"SELECT min({q.int_value('qty')}) AS min_qty, max({q.int_value('qty')}) AS max_qty, "
    f"min({q.decimal_value('unit_price')}) AS min_price, max({q.decimal_value('unit_price')}) AS max_price, "
    f"min({q.date_value('fx_reference_date')}) AS earliest_fx_date, max({q.date_value('fx_reference_date')}) AS latest_fx_date "
    "FROM order_lines_raw"
)

PROFILE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value, CAST(count(*) AS BIGINT) AS how_many FROM order_lines_raw GROUP BY {f}"
    for f in ["status", "category", "currency", "country", "channel"]
)
