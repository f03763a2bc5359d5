"""Landing order pages as they are fetched, exactly once per page version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.schemas import RAW_COLUMNS, RAW_SCHEMA
from orderflow.sources.order_pages import latest_successful, records_from_bodies
from orderflow.streaming.epochs import EpochTable

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("page_no", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body_hash", T.LongType(), True),
    ]
)
RECORDS_SCHEMA = T.StructType(
    [T.StructField("page_no", T.LongType(), True), T.StructField("fetched_at", T.TimestampType(), True)] + list(RAW_SCHEMA.fields)
)


class PageLandingTables:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.index = EpochTable(f"{root}/_landed_pages", INDEX_SCHEMA)
        self.records = EpochTable(f"{root}/orders_raw_records", RECORDS_SCHEMA)

    def orders_raw(self, spark: SparkSession) -> DataFrame:
        """The landed records of each page's latest landed fetch, as the raw order-line table."""
        latest = self.index.read(spark).groupBy("page_no").agg(F.max("fetched_at").alias("fetched_at"))
        return self.records.read(spark).join(latest, ["page_no", "fetched_at"], "left_semi").select(*RAW_COLUMNS)


def land_batch(batch: DataFrame, epoch: int, tables: PageLandingTables) -> None:
    """Land the pages of this batch whose latest successful fetch is new or differs from, and is
    later than, the version already landed."""
    spark = batch.sparkSession
    fetched = latest_successful(batch).withColumn("body_hash", F.xxhash64("body"))
    landed = tables.index.read(spark, before=epoch).groupBy("page_no").agg(
        F.max_by(F.struct("fetched_at", "body_hash"), "fetched_at").alias("_l")
    )
    joined = fetched.join(landed, "page_no", "left")
    to_land = joined.filter(
        F.col("_l").isNull()
        | ((F.col("fetched_at") > F.col("_l.fetched_at")) & (F.col("body_hash") != F.col("_l.body_hash")))
    ).drop("_l").persist()
    tables.records.write(records_from_bodies(to_land, carry=["page_no", "fetched_at"]), epoch)
    tables.index.write(to_land.select("page_no", "fetched_at", "body_hash"), epoch)
    to_land.unpersist()


def start_page_landing(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    tables = PageLandingTables(root)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: land_batch(df, epoch, tables))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
