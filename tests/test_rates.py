import datetime as dt

from orderflow.operators import quality, reports
from orderflow.operators import rates as fx
from orderflow.operators.cleaning import clean_lines, tag_lines
from tests.rows import EDGE_LINES, EDGE_QUOTES, quotes_df, raw_df

D = dt.date.fromisoformat


def _dates(spark, days):
    return spark.createDataFrame([(D(d),) for d in days], "fx_date date")


def test_rate_table_carries_last_rate_forward(spark):
    days = [f"2026-08-{d}" for d in range(23, 32)] + ["2026-09-01", "2026-09-02", "2026-09-03"]
    table = fx.rate_table(_dates(spark, days), quotes_df(spark, [r for r in _quotes()])).collect()
    assert len(table) == 24
    ron = {r["fx_date"].isoformat(): r["rate_to_eur"] for r in table if r["currency"] == "RON"}
    assert ron["2026-08-23"] == 5.2563
    assert ron["2026-08-24"] == 5.2504
    assert ron["2026-08-31"] == 5.2584 and ron["2026-09-03"] == 5.2584
    assert {r["rate_to_eur"] for r in table if r["currency"] == "EUR"} == {1.0}


def _quotes(extra=()):
    ts = dt.datetime(2026, 8, 28, 12)
    rows = [(D(d), "EUR", "RON", r, ts) for d, r in EDGE_QUOTES.items()]
    return rows + list(extra)


def test_earlier_snapshot_uses_rates_published_by_then(spark):
    late = (D("2026-08-26"), "EUR", "RON", 9.0, dt.datetime(2026, 8, 30))
    quotes = quotes_df(spark, _quotes([late]))
    days = _dates(spark, ["2026-08-26", "2026-08-27"])
    now = {r["fx_date"].isoformat(): r["rate_to_eur"] for r in fx.rate_table(days, quotes).collect() if r["currency"] == "RON"}
    before = {r["fx_date"].isoformat(): r["rate_to_eur"] for r in fx.rate_table(days, quotes, as_of="2026-08-29 00:00:00").collect() if r["currency"] == "RON"}
    assert now["2026-08-26"] == 9.0 and before["2026-08-26"] == 5.2568


def test_zero_and_repeated_quotes(spark):
    zero_first = (D("2026-08-28"), "EUR", "RON", 0.0, dt.datetime(2026, 8, 28, 9))
    fixed = (D("2026-08-28"), "EUR", "RON", 5.3, dt.datetime(2026, 8, 28, 11))
    copies = [fixed, fixed]
    quotes = quotes_df(spark, _quotes([zero_first, *copies]))
    cur = {(r["quote_date"].isoformat()): (r["rate"], r["versions"]) for r in fx.current_quotes_with_versions(quotes).collect()}
    assert cur["2026-08-28"] == (5.3, 2)
    only_zero = quotes_df(spark, [zero_first])
    assert fx.current_quotes_with_versions(only_zero).count() == 0


def test_gap_is_reported_missing(spark):
    quotes = quotes_df(spark, [q for q in _quotes() if q[0] != D("2026-08-21")])
    clean = clean_lines(tag_lines(raw_df(spark, EDGE_LINES)))
    rates = fx.build_fx_rates(clean, quotes)
    keys = quality.missing_rate_keys(clean, rates).first()[0]
    rows = quality.missing_rate_rows(clean, rates).first()[0]
    assert keys >= 1 and rows >= 1


def test_edge_case_reports(spark):
    clean = clean_lines(tag_lines(raw_df(spark, EDGE_LINES)))
    rates = fx.build_fx_rates(clean, quotes_df(spark, _quotes()))
    converted = fx.convert_to_eur(clean, fx.sized_for_join(rates))
    spend = {r["customer_id"]: r["total_spend_eur"] for r in reports.spend_by(converted).collect()}
    assert spend == {1: 21.0, 2: 10.0, 3: 0.0, 4: None, 6: -10.0, 7: 40000.0}
    assert reports.revenue_above(converted).count() == 0
    report = quality.quality_report(clean, rates, reports.spend_by(converted), reports.revenue_above(converted), D("2027-01-10")).first()
    assert (report["missing_rates"], report["negatives"], report["customers"], report["countries"]) == (1, 1, 6, 0)
    assert report["message"] == "This is today's report (2027-01-10): Data quality — missing_rates=1, negatives=1, customers=6, countries=0"


def test_threshold_is_strict(spark):
    rows = spark.createDataFrame(
        [("completed", "Books", "HU", 40000.0), ("completed", "Electronics", "RO", 30000.0), ("completed", "Books", "RO", 10000.01)],
        "status string, category string, country string, amount_eur double",
    )
    assert {r["country"]: r["revenue_eur"] for r in reports.revenue_above(rows).collect()} == {"RO": 40000.01}


def test_rates_are_broadcast_by_their_size_in_bytes(spark):
    rates = spark.createDataFrame([(D("2026-08-24"), "EUR", 1.0)], "fx_date date, currency string, rate_to_eur double")
    lines = spark.createDataFrame([(D("2026-08-24"), "EUR", 5.0)], "fx_reference_date date, currency string, line_total double")
    hinted = fx.convert_to_eur(lines, fx.sized_for_join(rates))
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = fx.convert_to_eur(lines, fx.sized_for_join(rates))
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert plain.first()["amount_eur"] == 5.0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dense_calendar_names_the_business_day(spark):
    quotes = quotes_df(spark, _quotes())
    cal = {r["fx_date"].isoformat(): r for r in fx.dense_asof_calendar(quotes, "2026-08-20", "2026-08-24").collect()}
    assert "2026-08-20" not in cal
    assert cal["2026-08-23"]["rate_date"] == D("2026-08-21")
    assert cal["2026-08-24"]["rate_date"] == D("2026-08-24")
