"""Rate and EUR report queries over ``order_lines_raw`` and ``rate_quotes``.

Conversion joins the clean lines to a rate table built for the distinct rate dates of the
raw lines. A date's rate does not depend on which other dates are requested and the join
drops dates no line uses, so converted lines equal those joined to the published rate table,
while the rate dates come from a one-column scan instead of a second cleaning shuffle. The
rate table is materialised and size-checked before it is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import read_date
from orderflow.operators import quality, reports
from orderflow.operators import rates as fx
from orderflow.operators.cleaning import clean_lines, tag_lines
from orderflow.plans import sql_fragments as q
from orderflow.plans.inputs import order_lines_raw, rate_quotes
from orderflow.session import scratch_path
from orderflow.sources.tables import overwrite, publish, read_table, stage, table_path

RESTATEMENT_AS_OF = "2025-12-30 07:00:00"
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2025, 12, 1), dt.date(2025, 12, 31)
#: Hour (UTC) of the daily refresh.
REFRESH_HOUR = 7
ASOF_START = "2025-01-01"
ASOF_END = "2026-01-04"
#: Columns of clean lines that conversion, EUR reports and their checks read.
REPORT_COLUMNS = ["customer_id", "status", "category", "country", "line_total", "currency", "fx_reference_date"]


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_lines(tag_lines(order_lines_raw(spark, folder)))


def _clean_once(spark: SparkSession, folder: str) -> DataFrame:
    """The columns that reports use, staged as a table for queries that read them several times:
    each branch would otherwise repeat the cleaning shuffle."""
    return stage(_clean(spark, folder).select(*REPORT_COLUMNS), "report-lines")


def published_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Converted lines from the ``orders_clean`` and ``fx_rates`` tables of a warehouse folder, the
    input of every report operator. Nothing is cleaned or looked up again."""
    return fx.convert_to_eur(read_table(spark, warehouse, "orders_clean"), read_table(spark, warehouse, "fx_rates"))


def _join_rates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    raw_dates = order_lines_raw(spark, folder).select(read_date("fx_reference_date").alias("fx_date"))
    dates = raw_dates.where(F.col("fx_date").isNotNull()).distinct()
    return fx.sized_for_join(fx.rate_table(dates, rate_quotes(spark, folder), as_of))


def converted_lines(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return fx.convert_to_eur(_clean(spark, folder), _join_rates(spark, folder, as_of))


def convert_to_eur(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with a rate, plus the unrounded EUR amount."""
    return converted_lines(spark, folder)


def build_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily EUR/RON rate table for every date the clean lines need, written as ``fx_rates``."""
    rates = fx.build_fx_rates(_clean(spark, folder), rate_quotes(spark, folder))
    return publish(rates, scratch_path(spark, "rates"), "fx_rates")


def rates_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Dense calendar of as-of rates per quoted currency with the business day they come from."""
    return fx.dense_asof_calendar(rate_quotes(spark, folder), ASOF_START, ASOF_END)


def rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each day's rate with the period in which it was the known one, written as ``rate_history``."""
    quotes = rate_quotes(spark, folder)
    usable = fx.usable_quotes(quotes)
    history = fx.rate_history(fx.calendar(usable, ASOF_START, ASOF_END), quotes)
    return publish(history, scratch_path(spark, "rates"), "rate_history")


def current_rate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Current usable quote per quote date and currency, after corrections and redeliveries."""
    return fx.current_quotes_with_versions(rate_quotes(spark, folder)).select(
        "quote_date", "currency", "rate", "published_at", F.col("versions").cast("long")
    )


def distinct_fx_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("fx_reference_date").distinct().orderBy("fx_reference_date")


def distinct_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("currency").distinct().orderBy("currency")


def fx_date_span(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).agg(
        F.min("fx_reference_date").alias("first_date"),
        F.max("fx_reference_date").alias("last_date"),
        F.count_distinct("fx_reference_date").cast("long").alias("distinct_dates"),
    )


def fx_rates_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rates_summary(fx.build_fx_rates(_clean(spark, folder), rate_quotes(spark, folder)))


def missing_rate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_rate_keys(_clean(spark, folder), _join_rates(spark, folder))


def missing_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_rate_rows(_clean(spark, folder), _join_rates(spark, folder))


def spend_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer EUR spend computed lazily (for composing further queries)."""
    return reports.spend_by(converted_lines(spark, folder))


def customer_spend_eur(spark: SparkSession, folder: str) -> DataFrame:
    """Total EUR spend per customer over completed lines, written as ``customer_spend_eur`` and
    read back highest first."""
    spend = reports.spend_by(converted_lines(spark, folder), ordered=False)
    table = publish(spend, scratch_path(spark, "reports"), "customer_spend_eur")
    return table.orderBy(F.col("total_spend_eur").desc_nulls_last(), F.col("customer_id").asc_nulls_last())


def customer_spend_with_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by(converted_lines(spark, folder), statuses=(reports.COMPLETED, reports.REFUNDED))


def customer_refunds_eur(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refunds_by_customer(converted_lines(spark, folder))


def country_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Books + Electronics EUR revenue per country above 40,000, written as
    ``country_category_revenue`` and read back highest first."""
    revenue = reports.revenue_above(converted_lines(spark, folder), ordered=False)
    table = publish(revenue, scratch_path(spark, "reports"), "country_category_revenue")
    return table.orderBy(F.col("revenue_eur").desc(), F.col("country").asc_nulls_last())


def country_revenue_all_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by(converted_lines(spark, folder), ["country", "category"])


def daily_revenue_eur(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by(converted_lines(spark, folder), ["fx_reference_date", "country"])


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by(converted_lines(spark, folder), ["channel", "country"])


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_category(converted_lines(spark, folder))


def refund_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refund_share_by_category(converted_lines(spark, folder))


def customer_spend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """EUR spend per customer and month, for trend reports next to the all-time total."""
    return reports.spend_by_month(converted_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers buy again in the months after their first purchase, and for how much."""
    return reports.retention(converted_lines(spark, folder))


def backfill_quality_reports(spark: SparkSession, folder: str, first: dt.date = BACKFILL_FIRST, last: dt.date = BACKFILL_LAST) -> DataFrame:
    """The quality report and grand total of each past day, with the quotes known at 07:00 UTC that day.

    Lines are cleaned once and summed by rate date and currency before they meet the days' rates.
    """
    clean = _clean_once(spark, folder)
    quotes = rate_quotes(spark, folder)
    dates = stage(clean.select(F.col("fx_reference_date").alias("fx_date")).where(F.col("fx_date").isNotNull()).distinct(), "rate-dates")
    rates = stage(fx.rates_by_run(dates, quotes, first, last, REFRESH_HOUR), "rates-by-day")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    return quality.reports_by_day(clean, rates, days)


def order_totals_eur(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_totals(converted_lines(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(spend_by_customer(spark, folder), 10)


def top_products_eur(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(converted_lines(spark, folder), 20)


def spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.spend_summary(spend_by_customer(spark, folder))


def spend_sanity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.spend_sanity(spend_by_customer(spark, folder))


def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_customers(_clean(spark, folder))


def spend_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose spend changes once quotes published after an earlier run count."""
    clean = _clean_once(spark, folder)
    before = reports.spend_by(fx.convert_to_eur(clean, _join_rates(spark, folder, RESTATEMENT_AS_OF)))
    after = reports.spend_by(fx.convert_to_eur(clean, _join_rates(spark, folder)))
    return reports.spend_change(before, after)


def rate_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per needed RON rate date: the business day behind the rate, its age and the lines using it."""
    per_date = _clean(spark, folder).groupBy(F.col("fx_reference_date").alias("fx_date")).agg(
        F.count_if(F.col("currency") == "RON").cast("long").alias("lines")
    ).where(F.col("fx_date").isNotNull())
    ron = fx.rate_table(per_date.select("fx_date"), rate_quotes(spark, folder), with_rate_date=True).where(
        F.col("currency") == "RON"
    )
    out = ron.join(per_date, "fx_date")
    return out.select(
        "fx_date", "rate_date", F.datediff("fx_date", "rate_date").cast("int").alias("days_stale"), "lines"
    )


def quality_report(spark: SparkSession, folder: str, run_date: str | dt.date | None = None) -> DataFrame:
    """The one-row quality report over the clean lines, rate table and both reports."""
    clean = _clean_once(spark, folder)
    rates = _join_rates(spark, folder)
    converted = fx.convert_to_eur(clean, rates)
    return quality.quality_report(clean, rates, reports.spend_by(converted), reports.revenue_above(converted), run_date)


def run_daily_refresh(clean: DataFrame, quotes: DataFrame, warehouse: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Rebuild ``fx_rates``, then ``customer_spend_eur``, then ``country_category_revenue`` under
    ``warehouse``, and compute the quality report from the written tables. ``clean`` is read several
    times, so pass the published clean table rather than a plan that cleans.

    Every table is replaced, so a rerun on the same inputs leaves the same tables; an error in
    one step stops the later ones. Returns the report row.
    """
    spark = clean.sparkSession
    rates_path = table_path(warehouse, "fx_rates")
    overwrite(fx.build_fx_rates(clean, quotes), rates_path)
    rates = spark.read.parquet(rates_path)
    converted = fx.convert_to_eur(clean, rates)
    spend_path = table_path(warehouse, "customer_spend_eur")
    overwrite(reports.spend_by(converted, ordered=False), spend_path)
    revenue_path = table_path(warehouse, "country_category_revenue")
    overwrite(reports.revenue_above(converted, ordered=False), revenue_path)
    report = quality.quality_report(
        clean, rates, spark.read.parquet(spend_path), spark.read.parquet(revenue_path), run_date
    )
    return report


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job over a fresh warehouse folder in the shared checkpoint location."""
    warehouse = scratch_path(spark, "daily-refresh")
    clean = publish(_clean(spark, folder), warehouse, "orders_clean")
    return run_daily_refresh(clean, rate_quotes(spark, folder), warehouse)


# The same results as DuckDB statements over the same tables, compared with these queries by the tests.
_TAGGED = q.tagged_cte()


def _rates_cte(as_of: str | None = None) -> str:
    pub = f" AND published_at <= TIMESTAMPTZ '{as_of}+00'" if as_of else ""
    return (
        "cur AS (SELECT quote_date, currency, arg_max(rate, published_at) AS rate FROM rate_quotes "
        f"WHERE base = 'EUR' AND rate > 0 AND currency = 'RON'{pub} GROUP BY quote_date, currency), "
        "dates AS (SELECT DISTINCT fx_reference_date AS fx_date FROM clean WHERE fx_reference_date IS NOT NULL), "
        "rates AS (SELECT fx_date, 'EUR' AS currency, 1.0::DOUBLE AS rate_to_eur FROM dates UNION ALL "
        "SELECT d.fx_date, 'RON', c.rate FROM dates d ASOF JOIN cur c ON d.fx_date >= c.quote_date)"
    )


_CONV = (
    "conv AS (SELECT clean.*, clean.line_total / rates.rate_to_eur AS amount_eur FROM clean JOIN rates "
    "ON clean.fx_reference_date = rates.fx_date AND clean.currency = rates.currency)"
)
_BASE = f"WITH {_TAGGED}, {_rates_cte()}, {_CONV} "

BUILD_FX_RATES_SQL = f"WITH {_TAGGED}, {_rates_cte()} SELECT * FROM rates"
RATE_HISTORY_SQL = (
    "WITH q AS (SELECT DISTINCT currency, quote_date, published_at, rate FROM rate_quotes WHERE base = 'EUR' AND rate > 0), "
    f"days AS (SELECT CAST(d AS DATE) AS fx_date FROM generate_series(DATE '{ASOF_START}', DATE '{ASOF_END}', INTERVAL 1 DAY) t(d)), "
    "known AS (SELECT DISTINCT fx_date, currency, published_at, max((quote_date, published_at, rate)) OVER "
    "(PARTITION BY fx_date, currency ORDER BY published_at RANGE UNBOUNDED PRECEDING) AS k FROM days JOIN q ON quote_date <= fx_date), "
    "steps AS (SELECT *, lag((k[1], k[3])) OVER w AS before FROM known WINDOW w AS (PARTITION BY fx_date, currency ORDER BY published_at)) "
    "SELECT fx_date, currency, k[3] AS rate_to_eur, k[1] AS rate_date, published_at AS valid_from, "
    "lead(published_at) OVER (PARTITION BY fx_date, currency ORDER BY published_at) AS valid_to "
    "FROM steps WHERE before IS DISTINCT FROM (k[1], k[3])"
)
CONVERT_TO_EUR_SQL = _BASE + "SELECT * FROM conv"
CUSTOMER_SPEND_EUR_SQL = (
    _BASE + f"SELECT customer_id, {q.round2('sum(amount_eur)')} AS total_spend_eur FROM conv "
    "WHERE status = 'completed' GROUP BY customer_id"
)
CUSTOMER_SPEND_WITH_REFUNDS_SQL = (
    _BASE + f"SELECT customer_id, {q.round2('sum(amount_eur)')} AS total_spend_eur FROM conv "
    "WHERE status IN ('completed', 'refunded') GROUP BY customer_id"
)
CUSTOMER_REFUNDS_EUR_SQL = (
    _BASE + f"SELECT customer_id, count(*) AS refunded_lines, {q.round2('sum(amount_eur)')} AS refunded_eur "
    "FROM conv WHERE status = 'refunded' GROUP BY customer_id"
)
COUNTRY_CATEGORY_REVENUE_SQL = (
    _BASE + f"SELECT country, {q.round2('sum(amount_eur)')} AS revenue_eur FROM conv "
    "WHERE status = 'completed' AND category IN ('Books', 'Electronics') GROUP BY country "
    "HAVING sum(amount_eur) > 40000"
)
COUNTRY_REVENUE_ALL_CATEGORIES_SQL = (
    _BASE + f"SELECT country, category, count(*) AS lines, {q.round2('sum(amount_eur)')} AS revenue_eur "
    "FROM conv WHERE status = 'completed' GROUP BY country, category"
)
DAILY_REVENUE_EUR_SQL = (
    _BASE + f"SELECT fx_reference_date, country, count(*) AS lines, {q.round2('sum(amount_eur)')} AS revenue_eur "
    "FROM conv WHERE status = 'completed' GROUP BY fx_reference_date, country"
)
REVENUE_BY_CHANNEL_SQL = (
    _BASE + f"SELECT channel, country, count(*) AS lines, {q.round2('sum(amount_eur)')} AS revenue_eur "
    "FROM conv WHERE status = 'completed' GROUP BY channel, country"
)
MONTHLY_REVENUE_BY_CATEGORY_SQL = (
    _BASE + "SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, category, count(*) AS lines, "
    f"{q.round2('sum(amount_eur)')} AS revenue_eur FROM conv WHERE status = 'completed' GROUP BY 1, 2"
)
REFUND_SHARE_BY_CATEGORY_SQL = (
    _BASE + "SELECT category, "
    f"{q.round2('coalesce(sum(amount_eur) FILTER (WHERE status = ' + chr(39) + 'completed' + chr(39) + '), 0)')} AS completed_eur, "
    f"{q.round2('coalesce(sum(amount_eur) FILTER (WHERE status = ' + chr(39) + 'refunded' + chr(39) + '), 0)')} AS refunded_eur, "
    "CASE WHEN coalesce(sum(amount_eur) FILTER (WHERE status = 'completed'), 0) + coalesce(sum(amount_eur) FILTER (WHERE status = 'refunded'), 0) <> 0 "
    "THEN coalesce(sum(amount_eur) FILTER (WHERE status = 'refunded'), 0) / (coalesce(sum(amount_eur) FILTER (WHERE status = 'completed'), 0) "
    "+ coalesce(sum(amount_eur) FILTER (WHERE status = 'refunded'), 0)) END AS refund_share "
    "FROM conv WHERE status IN ('completed', 'refunded') GROUP BY category"
)
CUSTOMER_SPEND_MONTHLY_SQL = (
    _BASE + "SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines, "
    f"{q.round2('sum(amount_eur)')} AS spend_eur FROM conv WHERE status = 'completed' GROUP BY 1, 2"
)
CUSTOMER_RETENTION_SQL = (
    _BASE + ", bought AS (SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month, amount_eur FROM conv "
    "WHERE status = 'completed' AND customer_id IS NOT NULL AND order_ts IS NOT NULL), "
    "firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1), "
    "per AS (SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since, "
    f"count(DISTINCT customer_id) AS customers, {q.round2('sum(amount_eur)')} AS revenue_eur FROM bought JOIN firsts USING (customer_id) GROUP BY 1, 2) "
    "SELECT per.*, per.customers / started.customers AS retention FROM per "
    "JOIN (SELECT cohort_month, customers FROM per WHERE months_since = 0) started USING (cohort_month)"
)
ORDER_TOTALS_EUR_SQL = (
    _BASE + f"SELECT order_id, count(*) AS lines, {q.round2('sum(amount_eur)')} AS order_eur "
    "FROM conv WHERE status = 'completed' GROUP BY order_id"
)
TOP_CUSTOMERS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_spend_eur DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank, "
    f"customer_id, total_spend_eur FROM ({CUSTOMER_SPEND_EUR_SQL}) WHERE total_spend_eur IS NOT NULL "
    "ORDER BY total_spend_eur DESC, customer_id ASC NULLS LAST LIMIT 10"
)
TOP_PRODUCTS_EUR_SQL = (
    _BASE + "SELECT CAST(row_number() OVER (ORDER BY s DESC, sku ASC NULLS LAST) AS INTEGER) AS rank, sku, lines, "
    f"{q.round2('s')} AS revenue_eur FROM (SELECT sku, count(*) AS lines, sum(amount_eur) AS s FROM conv "
    "WHERE status = 'completed' GROUP BY sku) WHERE s IS NOT NULL ORDER BY s DESC, sku ASC NULLS LAST LIMIT 20"
)
SPEND_SUMMARY_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS customers, {q.round2('sum(total_spend_eur)')} AS grand_total_eur "
    f"FROM ({CUSTOMER_SPEND_EUR_SQL})"
)
SPEND_SANITY_SQL = (
    "SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers, "
    f"CAST(count(*) FILTER (WHERE total_spend_eur < 0) AS BIGINT) AS bad_totals FROM ({CUSTOMER_SPEND_EUR_SQL})"
)
MISSING_RATE_ROWS_SQL = (
    f"WITH {_TAGGED}, {_rates_cte()} SELECT CAST(count(*) AS BIGINT) AS missing_rates FROM clean "
    "WHERE NOT EXISTS (SELECT 1 FROM rates WHERE rates.fx_date = clean.fx_reference_date AND rates.currency = clean.currency)"
)
MISSING_RATE_KEYS_SQL = (
    f"WITH {_TAGGED}, {_rates_cte()} SELECT CAST(count(*) AS BIGINT) AS orders_missing_a_rate FROM "
    "(SELECT DISTINCT fx_reference_date, currency FROM clean) k "
    "WHERE NOT EXISTS (SELECT 1 FROM rates WHERE rates.fx_date = k.fx_reference_date AND rates.currency = k.currency)"
)
FX_RATES_SUMMARY_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS rows, min(fx_date) AS first_date, max(fx_date) AS last_date FROM ({BUILD_FX_RATES_SQL})"
)
DISTINCT_FX_DATES_SQL = f"WITH {_TAGGED} SELECT DISTINCT fx_reference_date FROM clean"
DISTINCT_CURRENCIES_SQL = f"WITH {_TAGGED} SELECT DISTINCT currency FROM clean"
FX_DATE_SPAN_SQL = (
    f"WITH {_TAGGED} SELECT min(fx_reference_date) AS first_date, max(fx_reference_date) AS last_date, "
    "CAST(count(DISTINCT fx_reference_date) AS BIGINT) AS distinct_dates FROM clean"
)
QUALITY_REPORT_SQL = (
    "SELECT m.missing_rates, s.negatives, s.customers, r.countries, "
    "printf('Data quality — missing_rates=%d, negatives=%d, customers=%d, countries=%d', "
    "m.missing_rates, s.negatives, s.customers, r.countries) AS message "
    f"FROM ({MISSING_RATE_ROWS_SQL}) m, "
    "(SELECT CAST(count(*) FILTER (WHERE total_spend_eur < 0) AS BIGINT) AS negatives, CAST(count(*) AS BIGINT) AS customers "
    f"FROM ({CUSTOMER_SPEND_EUR_SQL})) s, (SELECT CAST(count(*) AS BIGINT) AS countries FROM ({COUNTRY_CATEGORY_REVENUE_SQL})) r"
)
DAILY_REFRESH_SQL = QUALITY_REPORT_SQL
RATES_ASOF_SQL = (
    "WITH cur AS (SELECT quote_date, currency, arg_max(rate, published_at) AS rate FROM rate_quotes "
    "WHERE base = 'EUR' AND rate > 0 GROUP BY quote_date, currency), "
    "days AS (SELECT CAST(d AS DATE) AS fx_date, c.currency FROM range(DATE '2025-01-01', DATE '2026-01-05', INTERVAL 1 DAY) t(d), "
    "(SELECT DISTINCT currency FROM cur) c) "
    "SELECT days.fx_date, days.currency, cur.rate AS rate_to_eur, cur.quote_date AS rate_date FROM days "
    "ASOF JOIN cur ON days.currency = cur.currency AND days.fx_date >= cur.quote_date"
)
CURRENT_RATE_QUOTES_SQL = (
    "SELECT quote_date, currency, arg_max(rate, published_at) FILTER (WHERE base = 'EUR' AND rate > 0) AS rate, "
    "max(published_at) FILTER (WHERE base = 'EUR' AND rate > 0) AS published_at, "
    "CAST(count(DISTINCT (base, rate, published_at)) AS BIGINT) AS versions FROM rate_quotes "
    "GROUP BY quote_date, currency HAVING count(*) FILTER (WHERE base = 'EUR' AND rate > 0) > 0"
)
RATE_STALENESS_SQL = (
    f"WITH {_TAGGED}, cur AS (SELECT quote_date, arg_max(rate, published_at) AS rate FROM rate_quotes "
    "WHERE base = 'EUR' AND rate > 0 AND currency = 'RON' GROUP BY quote_date), "
    "per AS (SELECT fx_reference_date AS fx_date, count(*) FILTER (WHERE currency = 'RON') AS lines FROM clean "
    "WHERE fx_reference_date IS NOT NULL GROUP BY 1) "
    "SELECT per.fx_date, cur.quote_date AS rate_date, CAST(per.fx_date - cur.quote_date AS INTEGER) AS days_stale, "
    "CAST(per.lines AS BIGINT) AS lines FROM per ASOF JOIN cur ON per.fx_date >= cur.quote_date"
)
_BEFORE = (
    f"WITH {_TAGGED}, {_rates_cte(RESTATEMENT_AS_OF)}, {_CONV} SELECT customer_id, "
    f"{q.round2('sum(amount_eur)')} AS total_spend_eur FROM conv WHERE status = 'completed' GROUP BY customer_id"
)
SPEND_RESTATEMENT_SQL = (
    f"SELECT coalesce(b.customer_id, a.customer_id) AS customer_id, b.total_spend_eur AS spend_before, "
    f"a.total_spend_eur AS spend_after, {q.round2('a.total_spend_eur - b.total_spend_eur')} AS change "
    f"FROM ({_BEFORE}) b FULL OUTER JOIN ({CUSTOMER_SPEND_EUR_SQL}) a ON b.customer_id IS NOT DISTINCT FROM a.customer_id "
    "WHERE b.total_spend_eur IS DISTINCT FROM a.total_spend_eur"
)
