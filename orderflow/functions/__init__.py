"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from orderflow.functions.parse import (
    exact_line_total,
    is_blank,
    line_total,
    read_bigint_digits,
    read_date,
    read_decimal,
    read_int,
    read_money,
    read_order_ts,
    round_money,
    strip_ws,
    ts_shape,
    utc_date,
    utc_month,
)

__all__ = [
    "exact_line_total",
    "is_blank",
    "line_total",
    "read_bigint_digits",
    "read_date",
    "read_decimal",
    "read_int",
    "read_money",
    "read_order_ts",
    "round_money",
    "strip_ws",
    "ts_shape",
    "utc_date",
    "utc_month",
]
