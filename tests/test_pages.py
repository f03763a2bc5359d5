import datetime as dt
import json

import pandas as pd

from orderflow.schemas import ORDER_PAGES_SCHEMA
from orderflow.sources import order_pages as pages_src
from orderflow.sources.order_pages import field_kind_counts, land_order_pages, latest_successful, page_fetch_report

T0 = dt.datetime(2026, 1, 6, 2, 0, 0)


def _page(page_no, body, status=200, minutes=0):
    return (page_no, page_no * 1000, page_no * 1000 + 999, T0 + dt.timedelta(minutes=minutes), status, body)


# Made-up page bodies: numbers written with and without fractions, escapes, null and absent keys.
BODY_A = (
    '[{"order_id":"ORD-1","customer_id":1000000467,"qty":2.0,"unit_price":12.50,"order_ts":1765910182,'
    '"product_name":"Caf\\u00e9 \\u2013 ok","category":null,"sku":"SKU-1","extra":"ignored"},'
    '{"order_id":"ORD-1","customer_id":"1000000467","qty":"2","unit_price":"12.5","status":"completed","sku":"SKU-1"},'
    '{"order_id":"ORD-1","customer_id":"1000000467","qty":"2","unit_price":"12.5","status":"completed","sku":"SKU-1"}]'
)


def test_landing_keeps_literal_text_and_all_records(spark):
    pages = spark.createDataFrame([_page(0, BODY_A)], ORDER_PAGES_SCHEMA)
    rows = land_order_pages(pages).collect()
    assert len(rows) == 3
    first = [r for r in rows if r["qty"] == "2.0"][0]
    assert first["customer_id"] == "1000000467"
    assert first["unit_price"] == "12.5"
    assert first["order_ts"] == "1765910182"
    assert first["product_name"] == "Café – ok"
    assert first["category"] is None and first["status"] is None
    assert sum(1 for r in rows if r["qty"] == "2") == 2


def test_latest_successful_fetch_wins(spark):
    old = json.dumps([{"order_id": "OLD"}])
    new = json.dumps([{"order_id": "NEW"}, {"order_id": "NEW2"}])
    pages = spark.createDataFrame(
        [_page(0, old, minutes=0), _page(0, new, minutes=5), _page(0, '{"error":"busy"}', status=503, minutes=9), _page(1, '{"error":"x"}', status=429)],
        ORDER_PAGES_SCHEMA,
    )
    assert sorted(r["order_id"] for r in land_order_pages(pages).collect()) == ["NEW", "NEW2"]
    assert [r["page_no"] for r in latest_successful(pages).collect()] == [0]


def test_a_fetch_stored_twice_lands_once(spark):
    pages = spark.createDataFrame([_page(0, BODY_A), _page(0, BODY_A), _page(1, '[{"qty":12345678.50}]')], ORDER_PAGES_SCHEMA)
    rows = land_order_pages(pages).collect()
    assert len(rows) == 4
    assert "12345678.5" in {r["qty"] for r in rows}


def test_field_kinds_add_up_per_field(spark):
    pages = spark.createDataFrame([_page(0, BODY_A)], ORDER_PAGES_SCHEMA)
    kinds = {(r["field"], r["kind"]): r["records"] for r in field_kind_counts(pages).collect()}
    assert kinds[("qty", "float")] == 1 and kinds[("qty", "string")] == 2
    assert kinds[("customer_id", "integer")] == 1
    assert kinds[("category", "null")] == 1 and kinds[("category", "absent")] == 2
    assert kinds[("status", "absent")] == 1
    for field in {f for f, _ in kinds}:
        assert sum(n for (f, _), n in kinds.items() if f == field) == 3


def test_page_fetch_report_counts(spark):
    full = json.dumps([{"order_id": str(i)} for i in range(1000)])
    short = json.dumps([{"order_id": "x"}])
    pages = spark.createDataFrame(
        [
            _page(0, '{"error":"busy"}', status=503, minutes=0),
            _page(0, full, minutes=1),
            _page(1, short, minutes=2),
            _page(1, short, minutes=3),
            _page(2, '{"error":"busy"}', status=429, minutes=4),
        ],
        ORDER_PAGES_SCHEMA,
    )
    rep = {r["page_no"]: r.asDict() for r in page_fetch_report(pages).collect()}
    assert rep[0] == {"page_no": 0, "fetches": 2, "failed_fetches": 1, "landed": True, "records": 1000, "short_page": False, "repeated_success": False}
    assert rep[1]["short_page"] and rep[1]["repeated_success"] and rep[1]["records"] == 1
    assert rep[2] == {"page_no": 2, "fetches": 1, "failed_fetches": 1, "landed": False, "records": 0, "short_page": False, "repeated_success": False}


class _Taken:
    """Stands for a table of pages and gives back the function that would decode them."""

    schema = {}

    def select(self, *_):
        return self

    def mapInPandas(self, decode, _):
        return decode


def test_decoded_records_are_handed_on_before_the_next_pages_are_decoded():
    decode = pages_src.records_from_bodies(_Taken(), ["order_id"])
    body = json.dumps([{"order_id": f"O{n}"} for n in range(1_000)])
    tables = list(decode(iter([pd.DataFrame({"page_no": range(30), "body": [body] * 30})])))
    assert sum(map(len, tables)) == 30_000
    assert max(map(len, tables)) < pages_src.RECORDS_AT_ONCE + 1_000
