"""Small hand-made inputs shared by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderflow.schemas import RAW_COLUMNS, RAW_SCHEMA, RATE_QUOTES_SCHEMA

BASE_LINE = {
    "order_id": "E00",
    "customer_id": "1",
    "customer_email": "a@example.com",
    "order_ts": "2026-08-20T10:15:30",
    "status": "completed",
    "channel": "web",
    "sku": "S1",
    "product_name": "Item",
    "category": "Books",
    "qty": "2",
    "unit_price": "10.50",
    "currency": "EUR",
    "country": "RO",
    "fx_reference_date": "2026-08-24",
}


def line(**overrides) -> tuple:
    values = dict(BASE_LINE)
    values.update(overrides)
    return tuple(values[c] for c in RAW_COLUMNS)


# Edge cases: rule order, NULL predicates, text shapes and the revenue threshold.
EDGE_LINES = [
    line(order_id="E01"),
    line(order_id="E01"),
    line(order_id="E02", customer_id="2", order_ts="1787221530", currency="RON", qty="1", unit_price="52.504"),
    line(order_id="E03", order_ts="03/08/2026 09:05", status="refunded"),
    line(order_id="E04", status="test", category=None),
    line(order_id="E04", status="test", category=None),
    line(order_id="E05", category=" ", customer_id=None),
    line(order_id="E06", customer_id="", qty="0"),
    line(order_id="E07", qty="-3", unit_price="999999"),
    line(order_id="E08", unit_price="999999.0"),
    line(order_id="E09", customer_id="3", unit_price="0"),
    line(order_id="E10", customer_id="4", qty="abc"),
    line(order_id="E11", status=None, order_ts="31/02/2026 10:00"),
    line(order_id="E12", customer_id="5", currency="USD"),
    line(order_id="E13", customer_id="6", unit_price="-5"),
    line(order_id="E14", customer_id="7", country="HU", qty="1", unit_price="40000"),
]

EDGE_REASONS = {
    "duplicate row": 2,
    "test order": 1,
    "missing category": 1,
    "missing customer id": 1,
    "invalid quantity": 1,
    "placeholder price": 1,
}


def quotes_rows(rates: dict[str, float], published: str = "2026-08-28T12:00:00") -> list[tuple]:
    ts = dt.datetime.fromisoformat(published)
    return [(dt.date.fromisoformat(d), "EUR", "RON", r, ts) for d, r in rates.items()]


# RON quotes around the edge-case dates: Friday the 21st covers the weekend of the 22nd and 23rd.
EDGE_QUOTES = {
    "2026-08-21": 5.2563,
    "2026-08-24": 5.2504,
    "2026-08-25": 5.2537,
    "2026-08-26": 5.2568,
    "2026-08-27": 5.2584,
}


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def quotes_df(spark, rows):
    return spark.createDataFrame(rows, RATE_QUOTES_SCHEMA)
