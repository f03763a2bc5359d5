"""Streaming queries: each runs its stream over the given tables until every available file is
processed (``availableNow``), then returns the table the stream maintains. Progress and state
live under a fresh folder in the shared checkpoint location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans import sql_fragments as q
from orderflow.plans.incremental import UPSERT_ORDER_LINES_SQL
from orderflow.plans.ingest import INGEST_ORDER_PAGES_SQL
from orderflow.plans.inputs import order_lines_raw, rate_quotes
from orderflow.plans.reports import _CONV, _rates_cte
from orderflow.schemas import ORDER_PAGES_SCHEMA, RATE_QUOTES_SCHEMA, UPDATE_COLUMNS, UPDATE_SCHEMA
from orderflow.session import scratch_path
from orderflow.streaming import pages, spend, updates
from orderflow.streaming import quotes as quote_stream
from orderflow.streaming.sources import stream_table


def _run(query) -> None:
    query.awaitTermination()


def stream_dedup_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows with redelivered exact copies dropped, over the whole stream."""
    root = scratch_path(spark, "stream-dedup-updates")
    stream = stream_table(spark, folder, "order_updates", UPDATE_SCHEMA)
    _run(updates.start_dedup_updates(stream, f"{root}/order_updates_dedup", f"{root}/_checkpoint"))
    return spark.read.schema(UPDATE_SCHEMA).parquet(f"{root}/order_updates_dedup").select(*UPDATE_COLUMNS)


def stream_clean_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines appended as update batches arrive, with the kept copy's batch and arrival."""
    root = scratch_path(spark, "stream-clean-updates")
    stream = stream_table(spark, folder, "order_updates", UPDATE_SCHEMA)
    _run(updates.start_clean_updates(stream, root, f"{root}/_checkpoint"))
    return updates.CleanStreamTables(root).clean.read(spark)


def stream_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Customer spend kept current per line key, and published after each batch, while updates stream into the order lines."""
    root = scratch_path(spark, "stream-customer-spend")
    stream = stream_table(spark, folder, "order_updates", UPDATE_SCHEMA)
    start, quotes = order_lines_raw(spark, folder), rate_quotes(spark, folder)
    _run(spend.start_keyed_customer_spend(stream, start, root, f"{root}/_checkpoint", quotes))
    published = spend.KeyedSpendTables(root).published.read_latest(spark)
    return spend.KeyedSpendTables(root).spend(spark, quotes) if published is None else published


def resume_ingest_order_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Order pages landed as a restartable stream; each page's latest successful fetch once."""
    root = scratch_path(spark, "stream-order-pages")
    stream = stream_table(spark, folder, "order_pages", ORDER_PAGES_SCHEMA)
    _run(pages.start_page_landing(stream, root, f"{root}/_checkpoint"))
    return pages.PageLandingTables(root).orders_raw(spark)


def current_rate_quotes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current quotes table maintained from the quote feed read as a stream."""
    root = scratch_path(spark, "stream-rate-quotes")
    stream = stream_table(spark, folder, "rate_quotes", RATE_QUOTES_SCHEMA)
    _run(quote_stream.start_current_quotes(stream, root, f"{root}/_checkpoint"))
    return quote_stream.QuoteTables(root).current.read_latest(spark)


STREAM_DEDUP_UPDATES_SQL = "SELECT DISTINCT * FROM order_updates"
STREAM_CLEAN_UPDATES_SQL = (
    f"WITH firsts AS (SELECT {q.RAW_COLS_SQL}, min((received_at, batch_id)) AS f, {q.REASON_SQL} AS reject_reason "
    "FROM order_updates GROUP BY ALL) "
    f"SELECT {q.TYPED_SELECT_SQL}, f[2] AS batch_id, f[1] AS received_at FROM firsts WHERE reject_reason IS NULL"
)
STREAM_CUSTOMER_SPEND_SQL = (
    f"WITH src AS ({UPSERT_ORDER_LINES_SQL}), {q.tagged_cte('src')}, {_rates_cte()}, {_CONV} "
    f"SELECT customer_id, {q.round2('sum(amount_eur)')} AS total_spend_eur FROM conv WHERE status = 'completed' GROUP BY customer_id"
)
RESUME_INGEST_ORDER_PAGES_SQL = INGEST_ORDER_PAGES_SQL
