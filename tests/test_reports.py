"""Reports over a few made-up lines whose results are worked out by hand."""

import datetime as dt

import pytest

from orderflow.operators import reports as ops
from orderflow.plans import cleaning, reports
from orderflow.schemas import RATE_QUOTES_SCHEMA, RAW_SCHEMA
from tests.rows import line, quotes_rows

#: One RON is worth 0.2 EUR. Order A's first line came twice, and order D's currency has no rate.
LINES = [
    line(order_id="A", customer_id="1"),
    line(order_id="A", customer_id="1"),
    line(order_id="A", customer_id="1", sku="S2", category="Electronics", currency="RON", qty="1", unit_price="50"),
    line(order_id="B", customer_id="2", country="DE", channel="mobile_app", status="refunded", qty="1", unit_price="7"),
    line(order_id="C", customer_id="2", country="DE", channel="marketplace", sku="S3", category="Toys", order_ts="2026-09-01T00:00:00", qty="3", unit_price="5"),
    line(order_id="D", customer_id="3", currency="USD"),
]
AUGUST, SEPTEMBER = dt.date(2026, 8, 1), dt.date(2026, 9, 1)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    spark.createDataFrame(LINES, RAW_SCHEMA).write.parquet(f"{folder}/order_lines_raw.parquet")
    spark.createDataFrame(quotes_rows({"2026-08-24": 5.0}), RATE_QUOTES_SCHEMA).write.parquet(f"{folder}/rate_quotes.parquet")
    return folder


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.top_customers, [(1, 1, 31.0), (2, 2, 15.0)]),
        (reports.top_products_eur, [(1, "S1", 1, 21.0), (2, "S3", 1, 15.0), (3, "S2", 1, 10.0)]),
        (reports.refund_share_by_category, [("Books", 21.0, 7.0, 0.25), ("Electronics", 10.0, 0.0, 0.0), ("Toys", 15.0, 0.0, 0.0)]),
        (reports.customer_refunds_eur, [(2, 1, 7.0)]),
        (reports.order_totals_eur, [("A", 2, 31.0), ("C", 1, 15.0)]),
        (reports.customer_spend_monthly, [(1, AUGUST, 2, 31.0), (2, SEPTEMBER, 1, 15.0)]),
        (reports.monthly_revenue_by_category, [(AUGUST, "Books", 1, 21.0), (AUGUST, "Electronics", 1, 10.0), (SEPTEMBER, "Toys", 1, 15.0)]),
        (reports.spend_summary, [(2, 46.0)]),
        (reports.spend_sanity, [(0, 0)]),
        (reports.missing_rate_rows, [(1,)]),
        (cleaning.repeated_line_keys, []),
    ],
)
def test_report_gives_the_rows_worked_out_by_hand(spark, shop, report, expected):
    assert sorted(tuple(row) for row in report(spark, shop).collect()) == expected


def test_reports_read_the_published_tables(spark, shop, workdir):
    out = cleaning.run_cleaning(spark.read.parquet(f"{shop}/order_lines_raw.parquet"), workdir)
    reports.run_daily_refresh(spark.read.parquet(out.clean_path), spark.read.parquet(f"{shop}/rate_quotes.parquet"), workdir)
    lines = reports.published_lines(spark, workdir)
    assert [tuple(row) for row in ops.top_customers(ops.spend_by(lines)).collect()] == [(1, 1, 31.0), (2, 2, 15.0)]
    assert "order_lines_raw" not in lines._jdf.queryExecution().toString()
