"""DuckDB expressions that restate the reading and cleaning rules, used to build the DuckDB
statements that tests compare the Spark queries with. They are independent of the Spark code paths."""

from __future__ import annotations

RAW_COLS_SQL = (
    "order_id, customer_id, customer_email, order_ts, status, channel, sku, product_name, "
    "category, qty, unit_price, currency, country, fx_reference_date"
)


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"


def bigint_digits(col: str) -> str:
    s = strip(col)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def int_value(col: str) -> str:
    s = strip(col)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def decimal_value(col: str) -> str:
    s = strip(col)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END)"


def date_value(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END)"


def order_ts_value(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({col}, '[0-9]{{9,10}}') THEN make_timestamp(CAST({col} AS BIGINT) * 1000000) "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%d/%m/%Y %H:%M') END)"
    )


def round2(expr: str) -> str:
    """Half away from zero on the decimal digits, as Spark rounds a double."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def blank(col: str) -> str:
    return f"(coalesce(trim({col}, ' '), '') = '')"


REASON_SQL = (
    "CASE WHEN status = 'test' THEN 'test order' "
    f"WHEN {blank('category')} THEN 'missing category' "
    f"WHEN {blank('customer_id')} THEN 'missing customer id' "
    f"WHEN {int_value('qty')} <= 0 THEN 'invalid quantity' "
    f"WHEN {decimal_value('unit_price')} = 999999 THEN 'placeholder price' END"
)

TYPED_SELECT_SQL = (
    f"order_id, {bigint_digits('customer_id')} AS customer_id, customer_email, "
    f"{order_ts_value('order_ts')} AS order_ts, status, channel, sku, product_name, category, "
    f"{int_value('qty')} AS qty, {decimal_value('unit_price')} AS unit_price, "
    f"{round2(int_value('qty') + ' * ' + decimal_value('unit_price'))} AS line_total, "
    f"currency, country, {date_value('fx_reference_date')} AS fx_reference_date"
)


def tagged_cte(source: str = "order_lines_raw") -> str:
    """CTEs ``tagged`` (distinct raw rows, copies, reason of the kept copy) and ``clean``."""
    return (
        f"tagged AS (SELECT {RAW_COLS_SQL}, count(*) AS copies, {REASON_SQL} AS reject_reason "
        f"FROM {source} GROUP BY ALL), "
        f"clean AS (SELECT {TYPED_SELECT_SQL} FROM tagged WHERE reject_reason IS NULL)"
    )
