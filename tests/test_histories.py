"""Line history, chained refreshes and daily reports against rows and laws worked out by hand."""

import datetime as dt
import re
from collections import Counter

from orderflow.operators import rates as fx
from orderflow.operators.cleaning import clean_lines, tag_lines
from orderflow.operators.incremental import line_history, upsert
from orderflow.operators.quality import reports_by_day, spend_summary
from orderflow.operators.reports import spend_by
from orderflow.plans import incremental, reports
from orderflow.plans.inputs import order_lines_raw, order_updates, rate_quotes
from orderflow.schemas import RAW_COLUMNS, UPDATE_SCHEMA
from tests.rows import line, raw_df


def _at(day):
    return dt.datetime(2026, 9, day)


def test_history_of_made_up_lines(spark):
    old, other, new = line(order_id="A", qty="1"), line(order_id="A", qty="2"), line(order_id="A", qty="3")
    loose = line(order_id="L", sku=None)
    start = raw_df(spark, [old, old, other, line(order_id="B")])
    updates = [(*old, 1, _at(1)), (*new, 2, _at(2)), (*new, 3, _at(3)), (*old, 4, _at(4)), (*loose, 5, _at(6)), (*loose, 5, _at(5))]
    found = line_history(start, spark.createDataFrame(updates, UPDATE_SCHEMA))
    got = {(r["order_id"], r["qty"], r["valid_from"], r["valid_to"]) for r in found.collect()}
    assert got == {
        ("A", "1", None, _at(2)), ("A", "2", None, _at(1)), ("A", "3", _at(2), _at(4)), ("A", "1", _at(4), None),
        ("B", "2", None, None), ("L", "2", _at(5), None),
    }
    assert found.count() == 6


def test_open_periods_are_the_merged_lines(spark, sf001):
    raw, updates = order_lines_raw(spark, sf001), order_updates(spark, sf001)
    held = incremental.order_line_history(spark, sf001).where("valid_to IS NULL").select(*RAW_COLUMNS)
    assert Counter(map(tuple, held.collect())) == Counter(map(tuple, upsert(raw, updates).distinct().collect()))


def test_refreshes_equal_a_full_recompute(spark, sf001, workdir):
    """On the lines of one week, so that few partitions are written. The last delivery is empty."""
    week = "fx_reference_date BETWEEN '2025-03-03' AND '2025-03-09'"
    merged, quotes = order_lines_raw(spark, sf001).where(week), rate_quotes(spark, sf001)
    updates = order_updates(spark, sf001).where(week)
    deliveries = [updates.where("batch_id % 2 = 0"), updates.where("batch_id % 2 = 1"), updates.where("batch_id < 0")]
    got = incremental.run_refreshes(merged, deliveries, quotes, workdir).collect()
    assert [r["delivery"] for r in got] == [1, 2, 3]
    assert [r["updates"] for r in got] == [d.count() for d in deliveries]
    for row, changes in zip(got, deliveries, strict=True):
        merged = upsert(merged, changes).checkpoint()
        clean = clean_lines(tag_lines(merged))
        spend = spend_summary(spend_by(fx.convert_to_eur(clean, fx.build_fx_rates(clean, quotes)))).first()
        assert (row["raw_lines"], row["clean_lines"], row["customers"]) == (merged.count(), clean.count(), spend["customers"])
        assert abs(row["grand_total_eur"] - spend["grand_total_eur"]) < 0.05


def test_daily_reports_equal_single_ones(spark, sf001):
    first, last = dt.date(2025, 12, 29), dt.date(2025, 12, 31)
    got = {r["run_date"]: r for r in reports.backfill_quality_reports(spark, sf001, first, last).collect()}
    assert sorted(got) == [first, dt.date(2025, 12, 30), last]
    clean, quotes = clean_lines(tag_lines(order_lines_raw(spark, sf001))), rate_quotes(spark, sf001)
    for day in (first, last):
        rates = fx.build_fx_rates(clean, quotes, f"{day} 07:00:00")
        converted = fx.convert_to_eur(clean, rates)
        spend = spend_by(converted)
        want = reports.quality.quality_report(clean, rates, spend, reports.reports.revenue_above(converted), day).first()
        assert all(got[day][c] == want[c] for c in want.asDict())
        assert abs(got[day]["grand_total_eur"] - spend_summary(spend).first()["grand_total_eur"]) < 0.05


def test_rate_history_of_made_up_quotes(spark):
    def at(day, hour=12):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    def day(number):
        return dt.date(2026, 3, number)

    quotes = [
        (day(2), "EUR", "RON", 5.0, at(2)), (day(2), "EUR", "RON", 5.0, at(2)), (day(2), "EUR", "RON", 5.0, at(3)),
        (day(4), "EUR", "RON", 0.0, at(4)), (day(4), "EUR", "RON", 5.4, at(9)),
        (day(5), "EUR", "RON", 5.5, at(5)), (day(2), "EUR", "RON", 5.1, at(6)),
    ]
    needed = spark.createDataFrame([(day(n), "RON") for n in (1, 3, 4, 20)], "fx_date date, currency string")
    table = spark.createDataFrame(quotes, "quote_date date, base string, currency string, rate double, published_at timestamp")
    got = {(r["fx_date"].day, r["rate_to_eur"], r["rate_date"].day, r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in fx.rate_history(needed, table).collect()}
    # The quote of the 4th comes late: by then the 20th already goes by that of the 5th.
    assert got == {(3, 5.0, 2, 2, 6), (3, 5.1, 2, 6, None), (4, 5.0, 2, 2, 6), (4, 5.1, 2, 6, 9), (4, 5.4, 4, 9, None), (20, 5.0, 2, 2, 5), (20, 5.5, 5, 5, None)}
    runs = fx.rates_by_run(needed.where("day(fx_date) = 4").select("fx_date"), table, day(1), day(10), 12)
    rates = {r["run_date"].day: r["rate_to_eur"] for r in runs.where("currency = 'RON'").collect()}
    assert rates == {2: 5.0, 3: 5.0, 4: 5.0, 5: 5.0, 6: 5.1, 7: 5.1, 8: 5.1, 9: 5.4, 10: 5.4}
    assert runs.where("currency = 'EUR'").count() == 10


def test_open_rates_are_the_current_ones(spark, sf001):
    now = reports.rate_history(spark, sf001).where("valid_to IS NULL").select("fx_date", "currency", "rate_to_eur", "rate_date")
    assert Counter(map(tuple, now.collect())) == Counter(map(tuple, reports.rates_asof(spark, sf001).select(now.columns).collect()))


def test_key_changes_from_stored_summaries(spark, workdir):
    from orderflow.plans.incremental import run_key_summary

    def delivery(month, batch, orders):
        return [(*line(order_id=f"O{n}", sku=None if n % 2 else "", customer_id=str(n % 7)), batch, dt.datetime(2026, month, 5)) for n in orders]

    first = delivery(1, 1, range(300)) + delivery(1, 2, range(200, 400))
    run_key_summary(spark.createDataFrame(first, UPDATE_SCHEMA), f"{workdir}/keys")
    # The earlier rows are gone; only their summaries are left.
    later = delivery(2, 3, range(100, 450)) + delivery(4, 4, range(10))
    got = {(r["month"].month, r["candidate"]): tuple(r)[2:] for r in run_key_summary(spark.createDataFrame(later, UPDATE_SCHEMA), f"{workdir}/keys").collect()}
    assert len(got) == 15
    assert got[1, "order_id"] == (500, 400, 400, 0, 0)
    assert got[2, "order_id"] == (350, 350, 50, 300, 100)
    assert got[4, "order_id"] == (10, 10, 10, 0, 0)
    assert got[2, "sku"] == (350, 1, 0, 1, 0) and got[2, "order_id+sku"] == (350, 175, 25, 150, 50)
    assert got[2, "customer_id"] == (350, 7, 0, 7, 0)


def test_lines_without_copies_are_not_grouped_by_their_text(spark):
    # Made-up lines, one of them twice, and a change to another.
    lines = raw_df(spark, [line(order_id=name) for name in "AABC"])
    changes = spark.createDataFrame([(*line(order_id="C", qty="7"), 1, dt.datetime(2026, 1, 1))], UPDATE_SCHEMA)
    history = line_history(lines, changes)
    assert Counter(row["order_id"] for row in history.collect()) == {"A": 1, "B": 1, "C": 2}
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_customers_are_not_shuffled_once_for_every_day(spark):
    """Two days in different months; the RON rate is known from the second one on."""
    need, january, february = dt.date(2026, 1, 1), dt.date(2026, 1, 31), dt.date(2026, 2, 1)
    lines = [(1, 10.0, "EUR"), (1, 50.0, "RON"), (2, -20.0, "RON"), (3, None, "EUR"), (None, 1.0, "EUR")]
    lines = spark.createDataFrame(
        [(customer, "completed", "Books", "RO", total, currency, need) for customer, total, currency in lines],
        "customer_id long, status string, category string, country string, line_total double, currency string, fx_reference_date date",
    )
    rates = [(need, "EUR", 1.0, january), (need, "EUR", 1.0, february), (need, "RON", 5.0, february)]
    rates = spark.createDataFrame(rates, "fx_date date, currency string, rate_to_eur double, run_date date")
    found = reports_by_day(lines, rates, spark.createDataFrame([(january,), (february,)], "run_date date"))
    assert "hashpartitioning(run_date, customer_id" not in re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())
    got = {r["run_date"]: (r["missing_rates"], r["negatives"], r["customers"], r["countries"], r["grand_total_eur"]) for r in found.collect()}
    assert got == {january: (2, 0, 3, 0, 11.0), february: (0, 1, 4, 0, 17.0)}
