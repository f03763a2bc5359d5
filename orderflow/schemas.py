"""Column lists and schemas of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 order-line fields, in table order, exactly as landed from the orders API.
RAW_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_email",
    "order_ts",
    "status",
    "channel",
    "sku",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "currency",
    "country",
    "fx_reference_date",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# order_updates adds the delivery batch and arrival time to the 14 raw fields.
UPDATE_COLUMNS = RAW_COLUMNS + ["batch_id", "received_at"]
UPDATE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType(), True), T.StructField("received_at", T.TimestampType(), True)]
)

# Which day's stored lines hold an order line's key.
LINE_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("rate_day", T.DateType(), True),
        T.StructField("indexed_at", T.TimestampType(), True),
    ]
)

# Typed clean lines: line_total sits right after unit_price.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_email", T.StringType(), True),
        T.StructField("order_ts", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("qty", T.IntegerType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("line_total", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("fx_reference_date", T.DateType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

QUARANTINE_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("reject_reason", T.StringType(), True)])
QUARANTINE_COLUMNS = RAW_COLUMNS + ["reject_reason"]

FX_RATES_SCHEMA = T.StructType(
    [
        T.StructField("fx_date", T.DateType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("rate_to_eur", T.DoubleType(), True),
    ]
)

RATE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_date", T.DateType(), True),
        T.StructField("base", T.StringType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("rate", T.DoubleType(), True),
        T.StructField("published_at", T.TimestampType(), True),
    ]
)

ORDER_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_no", T.LongType(), True),
        T.StructField("range_start", T.LongType(), True),
        T.StructField("range_end", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

RATE_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("request_date", T.StringType(), True),
        T.StructField("symbols", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
