"""Cleaning rules: each is a reason and a predicate over the raw text.

Rules run in order and a row takes the reason of the first rule whose predicate is TRUE. A
predicate that is NULL (for example on unreadable text) does not match, so the row stays
clean, exactly as a ``DELETE ... WHERE`` would keep it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions import is_blank, read_decimal, read_int

DUPLICATE_ROW = "duplicate row"
TEST_ORDER = "test order"
MISSING_CATEGORY = "missing category"
MISSING_CUSTOMER_ID = "missing customer id"
INVALID_QUANTITY = "invalid quantity"
PLACEHOLDER_PRICE = "placeholder price"

# Reject reasons in the order the rules run; the duplicate rule always comes first.
REJECT_REASONS = [
    DUPLICATE_ROW,
    TEST_ORDER,
    MISSING_CATEGORY,
    MISSING_CUSTOMER_ID,
    INVALID_QUANTITY,
    PLACEHOLDER_PRICE,
]

PLACEHOLDER_PRICE_VALUE = 999999


@dataclass(frozen=True)
class Rule:
    reason: str
    predicate: Column


def equals(col: str, value: str) -> Column:
    """Exact, case-sensitive and untrimmed text match."""
    return F.col(col) == F.lit(value)


def missing(col: str) -> Column:
    return is_blank(col)


def at_most(col: str, bound: int) -> Column:
    """The text read as an integer is at most ``bound``; unreadable text does not match."""
    return read_int(col) <= F.lit(bound)


def sentinel(col: str, value: float) -> Column:
    """The text read as a number equals a placeholder value."""
    return read_decimal(col) == F.lit(float(value))


def order_line_rules() -> list[Rule]:
    """The row rules that follow deduplication, in order."""
    return [
        Rule(TEST_ORDER, equals("status", "test")),
        Rule(MISSING_CATEGORY, missing("category")),
        Rule(MISSING_CUSTOMER_ID, missing("customer_id")),
        Rule(INVALID_QUANTITY, at_most("qty", 0)),
        Rule(PLACEHOLDER_PRICE, sentinel("unit_price", PLACEHOLDER_PRICE_VALUE)),
    ]


def first_reason(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule that is TRUE, or NULL when none is."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.predicate, F.lit(False))
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is TRUE; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def empty_like(df: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """No rows, the same columns, plus typed extra columns (``{"reject_reason": "string"}``)."""
    out = df.limit(0)
    for name, dtype in (extra or {}).items():
        out = out.withColumn(name, F.lit(None).cast(T._parse_datatype_string(dtype)))
    return out
