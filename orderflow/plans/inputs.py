"""Input tables of the order jobs, read from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.schemas import RAW_COLUMNS, UPDATE_COLUMNS
from orderflow.sources.tables import read_table


def order_lines_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines_raw").select(*RAW_COLUMNS)


def order_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_updates").select(*UPDATE_COLUMNS)


def order_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_pages")


def rate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_quotes")


def rate_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_responses")
