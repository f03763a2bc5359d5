"""Keeping the current rate quotes table up to date as quotes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.rates import current_quotes_with_versions
from orderflow.schemas import RATE_QUOTES_SCHEMA
from orderflow.operators.membership import mark_seen
from orderflow.streaming.epochs import EpochTable, VersionedTable

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("quote_date", T.DateType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("rate", T.DoubleType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("versions", T.LongType(), True),
    ]
)


class QuoteTables:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.seen = EpochTable(f"{root}/_quote_rows", RATE_QUOTES_SCHEMA)
        self.current = VersionedTable(f"{root}/current_rate_quotes", CURRENT_SCHEMA)


def quotes_batch(batch: DataFrame, epoch: int, tables: QuoteTables) -> None:
    """Add the batch's new distinct quote rows and rebuild the current quotes they affect.

    Pairs the batch does not touch are carried over from the previous version unchanged.
    """
    spark = batch.sparkSession
    cols = RATE_QUOTES_SCHEMA.fieldNames()
    history = tables.seen.read(spark, before=epoch)
    fresh = mark_seen(batch.select(*cols).distinct(), history, cols)
    new_rows = fresh.filter("NOT _seen").drop("_seen")
    tables.seen.write(new_rows, epoch)
    touched = batch.select("quote_date", "currency").distinct()
    rows = tables.seen.read(spark, before=epoch + 1)
    rebuilt = current_quotes_with_versions(rows.join(touched, ["quote_date", "currency"], "left_semi"))
    previous = tables.current.read_latest(spark, before=epoch)
    if previous is not None:
        rebuilt = previous.join(touched, ["quote_date", "currency"], "left_anti").unionByName(rebuilt)
    tables.current.write(rebuilt.select(*CURRENT_SCHEMA.fieldNames()), epoch)


def start_current_quotes(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    tables = QuoteTables(root)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: quotes_batch(df, epoch, tables))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
