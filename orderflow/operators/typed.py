"""Typing landed order lines: the raw text becomes bigint, int, double, date and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import exact_line_total, line_total, read_bigint_digits, read_date, read_decimal, read_int, read_money, read_order_ts
from orderflow.schemas import CLEAN_COLUMNS


def typed_columns(prefix: str = "", exact_money: bool = False) -> list:
    """The clean-table projection over raw text columns (optionally prefixed).

    With ``exact_money`` unit_price and line_total are decimal(18,2) instead of double.
    """

    def c(name: str):
        return F.col(prefix + name)

    qty = read_int(c("qty"))
    price = read_money(c("unit_price")) if exact_money else read_decimal(c("unit_price"))
    total = exact_line_total(qty, c("unit_price")) if exact_money else line_total(qty, price)
    return [
        c("order_id").alias("order_id"),
        read_bigint_digits(c("customer_id")).alias("customer_id"),
        c("customer_email").alias("customer_email"),
        read_order_ts(c("order_ts")).alias("order_ts"),
        c("status").alias("status"),
        c("channel").alias("channel"),
        c("sku").alias("sku"),
        c("product_name").alias("product_name"),
        c("category").alias("category"),
        qty.alias("qty"),
        price.alias("unit_price"),
        total.alias("line_total"),
        c("currency").alias("currency"),
        c("country").alias("country"),
        read_date(c("fx_reference_date")).alias("fx_reference_date"),
    ]


def apply_types(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type every raw line without rejecting any; extra columns in ``keep`` are carried along."""
    out = df.select(*typed_columns(), *[F.col(k) for k in (keep or [])])
    return out.select(*CLEAN_COLUMNS, *(keep or []))
