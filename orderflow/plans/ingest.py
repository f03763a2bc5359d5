"""Ingest queries: landed order pages and the rate-service log.

``run_ingest`` lands ``orders_raw`` from the pages table; ``run_ingest_and_clean`` continues
with the cleaning job, so API pages go in and typed clean lines come out.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import quality, reports
from orderflow.operators import rates as fx
from orderflow.operators.cleaning import clean_lines, tag_lines
from orderflow.plans import sql_fragments as q
from orderflow.plans.cleaning import CleaningOutput, run_cleaning
from orderflow.plans.inputs import order_lines_raw, order_pages, rate_quotes, rate_responses
from orderflow.plans.reports import published_lines
from orderflow.schemas import RAW_COLUMNS
from orderflow.sources import order_pages as pages_src
from orderflow.sources import rate_log
from orderflow.session import scratch_path
from orderflow.sources.tables import overwrite, publish, read_table, table_path

log = logging.getLogger(__name__)


def ingest_order_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land ``orders_raw`` from the latest successful fetch of each page and return it."""
    warehouse = scratch_path(spark, "ingest")
    run_ingest(order_pages(spark, folder), warehouse)
    return spark.read.parquet(table_path(warehouse, "orders_raw"))


def page_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return pages_src.page_fetch_report(order_pages(spark, folder))


def page_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """JSON types found per order field in the landed pages."""
    return pages_src.field_kind_counts(pages_src.latest_successful(order_pages(spark, folder)))


def clean_ingested_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages in, typed clean lines out: land ``orders_raw``, then run the cleaning job."""
    out = run_ingest_and_clean(order_pages(spark, folder), scratch_path(spark, "ingest"))
    return spark.read.parquet(out.clean_path)


def fetch_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate table from the logged service answers, labelled by the requested date, written as
    ``fx_rates``."""
    rates = rate_log.rates_from_responses(rate_responses(spark, folder))
    return publish(rates, scratch_path(spark, "rates"), "fx_rates")


def rate_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    return rate_log.rate_fetch_report(rate_responses(spark, folder))


def rate_source_diff(spark: SparkSession, folder: str) -> DataFrame:
    """RON rates from the service log against rates built from the quote feed, where they differ."""
    fetched = rate_log.rates_from_responses(rate_responses(spark, folder)).where(F.col("currency") == "RON").select(
        F.col("fx_date").alias("_d"), F.col("rate_to_eur").alias("fetched_rate")
    )
    clean = clean_lines(tag_lines(order_lines_raw(spark, folder)))
    built = fx.build_fx_rates(clean, rate_quotes(spark, folder)).where(F.col("currency") == "RON").select(
        "fx_date", F.col("rate_to_eur").alias("built_rate")
    )
    both = fetched.join(built, F.col("_d") == F.col("fx_date"), "full_outer")
    out = both.select(
        F.coalesce("fx_date", "_d").alias("fx_date"),
        "fetched_rate",
        "built_rate",
        (F.col("built_rate") - F.col("fetched_rate")).alias("difference"),
    )
    return out.filter(~F.col("fetched_rate").eqNullSafe(F.col("built_rate")))


def run_ingest(pages: DataFrame, warehouse: str) -> int:
    """Land ``orders_raw`` under ``warehouse`` (replacing it) and return the landed row count."""
    path = table_path(warehouse, "orders_raw")
    overwrite(pages_src.land_order_pages(pages).select(*RAW_COLUMNS), path)
    landed = pages.sparkSession.read.parquet(path).count()
    log.info("landed %d order lines in %s", landed, path)
    return landed


def run_ingest_and_clean(pages: DataFrame, warehouse: str) -> CleaningOutput:
    """Land ``orders_raw`` from pages, then write ``orders_clean`` and ``orders_quarantine``."""
    run_ingest(pages, warehouse)
    raw = pages.sparkSession.read.parquet(table_path(warehouse, "orders_raw"))
    return run_cleaning(raw, warehouse)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow from landed pages and logged rate answers to both EUR reports, in one table."""
    return run_full_load(order_pages(spark, folder), rate_responses(spark, folder), scratch_path(spark, "full-load"))


def run_full_load(pages: DataFrame, responses: DataFrame, warehouse: str) -> DataFrame:
    """Land, clean, build ``fx_rates`` and publish both reports under ``warehouse``.

    Every table is replaced, so a rerun gives the same tables; an error in one step stops the later
    ones. The quality report is logged. Returns (report, name, amount_eur) with a row per report row.
    """
    spark = pages.sparkSession
    run_ingest_and_clean(pages, warehouse)
    rates = publish(rate_log.rates_from_responses(responses).where(F.col("rate_to_eur") > 0), warehouse, "fx_rates")
    lines = published_lines(spark, warehouse)
    spend = publish(reports.spend_by(lines, ordered=False), warehouse, "customer_spend_eur")
    revenue = publish(reports.revenue_above(lines, ordered=False), warehouse, "country_category_revenue")
    log.info(quality.quality_report(read_table(spark, warehouse, "orders_clean"), rates, spend, revenue).first()["message"])
    named = spend.select(F.lit("customer_spend_eur").alias("report"), F.col("customer_id").cast("string").alias("name"), F.col("total_spend_eur").alias("amount_eur"))
    return named.unionByName(revenue.select(F.lit("country_category_revenue").alias("report"), F.col("country").alias("name"), F.col("revenue_eur").alias("amount_eur")))


# The same results as DuckDB statements over the same tables, compared with these queries by the tests. DuckDB re-prints JSON numbers, which matches
# the literal text for the numbers these tables hold.
_LATEST_PAGES = (
    "latest AS (SELECT page_no, arg_max(body, fetched_at) AS body FROM order_pages WHERE http_status = 200 GROUP BY page_no), "
    "recs AS (SELECT unnest(from_json(body, '[\"JSON\"]')) AS r FROM latest)"
)
INGEST_ORDER_PAGES_SQL = (
    f"WITH {_LATEST_PAGES} SELECT "
    + ", ".join(f"json_extract_string(r, '$.{c}') AS {c}" for c in RAW_COLUMNS)
    + " FROM recs"
)
_KIND_CASE = (
    "CASE WHEN json_type(r, '$.{c}') IS NULL THEN 'absent' WHEN json_type(r, '$.{c}') = 'NULL' THEN 'null' "
    "WHEN json_type(r, '$.{c}') = 'VARCHAR' THEN 'string' WHEN json_type(r, '$.{c}') IN ('BIGINT', 'UBIGINT') THEN 'integer' "
    "WHEN json_type(r, '$.{c}') = 'DOUBLE' THEN 'float' WHEN json_type(r, '$.{c}') = 'BOOLEAN' THEN 'boolean' "
    "WHEN json_type(r, '$.{c}') = 'OBJECT' THEN 'object' ELSE 'array' END"
)
PAGE_FIELD_TYPES_SQL = (
    f"WITH {_LATEST_PAGES} SELECT field, kind, CAST(count(*) AS BIGINT) AS records FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS field, {_KIND_CASE.format(c=c)} AS kind FROM recs" for c in RAW_COLUMNS)
    + ") GROUP BY field, kind"
)
CLEAN_INGESTED_PAGES_SQL = f"WITH src AS ({INGEST_ORDER_PAGES_SQL}), {q.tagged_cte('src')} SELECT * FROM clean"
PAGE_FETCH_REPORT_SQL = (
    "WITH per AS (SELECT page_no, count(*) AS fetches, count(*) FILTER (WHERE http_status <> 200) AS failed_fetches, "
    "count(*) FILTER (WHERE http_status = 200) AS ok, "
    "arg_max(json_array_length(body), fetched_at) FILTER (WHERE http_status = 200) AS recs, "
    "arg_max(range_end - range_start + 1, fetched_at) FILTER (WHERE http_status = 200) AS asked "
    "FROM order_pages GROUP BY page_no) "
    "SELECT page_no, CAST(fetches AS BIGINT) AS fetches, CAST(failed_fetches AS BIGINT) AS failed_fetches, ok > 0 AS landed, "
    "CAST(coalesce(recs, 0) AS BIGINT) AS records, coalesce(ok > 0 AND recs < asked, false) AS short_page, ok > 1 AS repeated_success FROM per"
)
_ANSWERS = (
    f"ans AS (SELECT {q.date_value('request_date')} AS fx_date, requested_at, request_id, "
    "CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.rates.RON') AS DOUBLE) END AS ron "
    "FROM rate_responses WHERE http_status = 200)"
)
FETCH_RATES_SQL = (
    f"WITH {_ANSWERS} SELECT DISTINCT fx_date, 'EUR' AS currency, 1.0::DOUBLE AS rate_to_eur FROM ans WHERE fx_date IS NOT NULL "
    "UNION ALL SELECT fx_date, 'RON', arg_max(ron, (requested_at, request_id)) FROM ans "
    "WHERE fx_date IS NOT NULL AND ron IS NOT NULL GROUP BY fx_date"
)
RATE_FETCH_REPORT_SQL = (
    "WITH per AS (SELECT request_date, count(*) AS calls, count(*) FILTER (WHERE http_status <> 200) AS failed_calls, "
    "count(*) FILTER (WHERE http_status = 200) > 0 AS answered, "
    "arg_max({'d': json_extract_string(body, '$.date')}, (requested_at, request_id)) FILTER (WHERE http_status = 200).d AS bd, "
    "count(DISTINCT TRY_CAST(json_extract(body, '$.rates.RON') AS DOUBLE)) FILTER (WHERE http_status = 200) AS ron_rates "
    "FROM rate_responses GROUP BY request_date) "
    f"SELECT request_date, CAST(calls AS BIGINT) AS calls, CAST(failed_calls AS BIGINT) AS failed_calls, answered, "
    f"CASE WHEN answered THEN {q.date_value('bd')} END AS body_date, "
    f"CAST({q.date_value('request_date')} - CASE WHEN answered THEN {q.date_value('bd')} END AS INTEGER) AS days_back, "
    "ron_rates > 1 AS restated FROM per"
)


def _rate_source_diff_sql() -> str:
    from orderflow.plans.reports import BUILD_FX_RATES_SQL

    return (
        f"WITH f AS (SELECT fx_date, rate_to_eur FROM ({FETCH_RATES_SQL}) WHERE currency = 'RON'), "
        f"b AS (SELECT fx_date, rate_to_eur FROM ({BUILD_FX_RATES_SQL}) WHERE currency = 'RON') "
        "SELECT coalesce(b.fx_date, f.fx_date) AS fx_date, f.rate_to_eur AS fetched_rate, b.rate_to_eur AS built_rate, "
        "b.rate_to_eur - f.rate_to_eur AS difference FROM f FULL OUTER JOIN b ON f.fx_date = b.fx_date "
        "WHERE f.rate_to_eur IS DISTINCT FROM b.rate_to_eur"
    )


RATE_SOURCE_DIFF_SQL = _rate_source_diff_sql()
FULL_LOAD_SQL = (
    f"WITH src AS ({INGEST_ORDER_PAGES_SQL}), {q.tagged_cte('src')}, rates AS (SELECT * FROM ({FETCH_RATES_SQL}) WHERE rate_to_eur > 0), "
    "conv AS (SELECT clean.*, line_total / rate_to_eur AS amount_eur FROM clean JOIN rates "
    "ON fx_reference_date = fx_date AND clean.currency = rates.currency WHERE status = 'completed') "
    f"SELECT 'customer_spend_eur' AS report, CAST(customer_id AS VARCHAR) AS name, {q.round2('sum(amount_eur)')} AS amount_eur FROM conv GROUP BY customer_id "
    f"UNION ALL SELECT 'country_category_revenue', country, {q.round2('sum(amount_eur)')} FROM conv "
    "WHERE category IN ('Books', 'Electronics') GROUP BY country HAVING sum(amount_eur) > 40000"
)
