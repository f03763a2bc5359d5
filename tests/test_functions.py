import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflow.functions import is_blank, line_total, read_bigint_digits, read_date, read_decimal, read_int, read_order_ts, ts_shape


def _eval(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_read_int_accepts_only_signed_digits(spark):
    got = _eval(spark, read_int, ["2", " 3 ", "-3", "+1", "2.0", "abc", "", None, "99999999999", "\t4\t"])
    assert got == [2, 3, -3, 1, None, None, None, None, None, 4]


def test_read_bigint_digits_rejects_signs_and_fractions(spark):
    got = _eval(spark, read_bigint_digits, ["1000000050", " 7 ", "5.0", "-5", "", None, "7000000001"])
    assert got == [1000000050, 7, None, None, None, None, 7000000001]


def test_read_decimal_plain_notation_only(spark):
    got = _eval(spark, read_decimal, ["12.5", "12.50", "12", " 999999.00 ", "N/A", "12,50", "-5", "1e3", None, ".5"])
    assert got == [12.5, 12.5, 12.0, 999999.0, None, None, -5.0, None, None, 0.5]


def test_read_date_real_days_only(spark):
    got = _eval(spark, read_date, ["2025-01-03", "2025-02-30", "2025/01/03", "2025-1-3", None, " 2025-01-03"])
    assert got == [dt.date(2025, 1, 3), None, None, None, None, None]


def test_read_order_ts_shapes(spark):
    values = [
        "2025-01-03T16:40:58",
        "1735784654",
        "02/01/2025 14:27",
        "2025-01-03 16:40:58",
        "1735784654000",
        "17357846",
        "31/02/2025 10:00",
        "",
        None,
        "2025-01-03T16:40:58\n",
    ]
    got = _eval(spark, read_order_ts, values)
    utc = dt.timezone.utc
    want = [
        dt.datetime(2025, 1, 3, 16, 40, 58),
        dt.datetime.fromtimestamp(1735784654, utc).replace(tzinfo=None),
        dt.datetime(2025, 1, 2, 14, 27),
        None, None, None, None, None, None, None,
    ]
    assert got == want


def test_ts_shape_labels(spark):
    got = _eval(spark, ts_shape, ["2025-01-03T16:40:58", "123456789", "02/01/2025 14:27", "31/02/2025 10:00", None, "x"])
    assert got == ["iso", "epoch", "day_first", "day_first", "other", "other"]


def test_blank_is_spaces_only_not_tabs(spark):
    got = _eval(spark, is_blank, [None, "", " ", "   ", "\t", "Books", " Books "])
    assert got == [True, True, True, True, False, False, False]


@pytest.mark.parametrize("qty,price,want", [(3, 19.99, 59.97), (1, 1.005, 1.01), (2, -0.125, -0.25), (None, 2.0, None), (2, None, None)])
def test_line_total_rounds_half_away_from_zero(spark, qty, price, want):
    df = spark.createDataFrame([(qty, price)], "q int, p double")
    assert df.select(line_total("q", "p")).first()[0] == want


def test_order_ts_and_days_ignore_the_session_zone(spark):
    from orderflow.functions import utc_date, utc_month

    df = spark.createDataFrame([("2025-01-31T23:30:00",), ("31/01/2025 23:30",), ("1738366200",), ("2025-01-03T10:00:60",)], "v string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        ts = read_order_ts(F.col("v"))
        got = [(r[0], r[1], r[2]) for r in df.select(F.unix_seconds(ts), utc_date(ts), utc_month(ts)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    day, month = dt.date(2025, 1, 31), dt.date(2025, 1, 1)
    assert got == [(1738366200, day, month), (1738366200, day, month), (1738366200, day, month), (None, None, None)]


def test_distinct_estimate_counts_empty_text(spark):
    from orderflow.functions.sketches import distinct_estimate

    assert spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string").agg(distinct_estimate(F.col("v"))).first()[0] == 3


def test_comparison_allows_a_cent_on_money_only():
    from tests.compare import rows_equal, tolerance

    assert rows_equal((10.01,), (10.0,), [tolerance("revenue_eur")])
    assert not rows_equal((0.105,), (0.1,), [tolerance("refund_share")])


def test_exact_line_totals_are_rounded_once(spark):
    from decimal import Decimal

    from orderflow.functions.parse import exact_line_total

    cases = {
        (1, "1.004999999999999"): "1.00", (1, "1.005"): "1.01", (1, "-1.005"): "-1.01", (3, "0.00166666666666666666"): "0.00", (3, "0.0016666666666666667"): "0.01",
        (-3, "-.0025"): "0.01", (2, " 9999999999999.99 "): "19999999999999.98", (2, "9999999999999999.99"): None, (2, "12,5"): None, (2, "7."): "14.00", (2, "+.5"): "1.00", (2, "N/A"): None,
    }
    rows = spark.createDataFrame(list(cases), "qty int, price string")
    got = {(r["qty"], r["price"]): r["total"] for r in rows.select("*", exact_line_total(rows["qty"], "price").alias("total")).collect()}
    assert got == {key: total and Decimal(total) for key, total in cases.items()}
