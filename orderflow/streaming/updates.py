"""Streaming jobs over update batches: drop redelivered copies and clean as batches arrive."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.cleaning import REASON
from orderflow.operators.dedup import expand_range
from orderflow.operators.rules import DUPLICATE_ROW, first_reason, order_line_rules
from orderflow.operators.typed import typed_columns
from orderflow.schemas import CLEAN_SCHEMA, QUARANTINE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, UPDATE_COLUMNS
from orderflow.session import rocksdb_state
from orderflow.sources.tables import stage
from orderflow.streaming.epochs import EpochTable

#: Rows whose copies a task counts at a time.
ROWS_AT_ONCE = 100_000
STREAM_CLEAN_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType(), True), T.StructField("received_at", T.TimestampType(), True)]
)


# Redelivered exact copies ------------------------------------------------------------------

def start_dedup_updates(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct row once to the table at ``out_path``, however late its copies come.

    The rows seen are keyed state in the checkpoint, so a batch costs what its own rows cost. The
    file sink's log keeps a replayed batch from being read twice.
    """
    distinct = stream.select(*UPDATE_COLUMNS).dropDuplicates()
    sink = distinct.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    with rocksdb_state(stream.sparkSession):
        return sink.trigger(availableNow=True).start()


# Cleaning as batches arrive ----------------------------------------------------------------

class CleanStreamTables:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.clean = EpochTable(f"{root}/orders_clean", STREAM_CLEAN_SCHEMA)
        self.quarantine = EpochTable(f"{root}/orders_quarantine", QUARANTINE_SCHEMA)


def count_copies(stream: DataFrame) -> DataFrame:
    """For each batch, its distinct 14-column rows with its ``copies`` of them and all that ``arrived`` so far.

    Copies are counted within tasks first, so a hot row costs little to move, and then once more
    where its counts meet. What has arrived is keyed state. Batches are told apart by their start time.
    """

    names = [*RAW_COLUMNS, "copies", "received_at", "batch_id"]

    def merged(parts: list[pa.Table]) -> pa.Table:
        rows = pa.concat_tables(parts, promote_options="default").group_by(RAW_COLUMNS, use_threads=False)
        return rows.aggregate([("copies", "sum"), ("received_at", "min"), ("batch_id", "min")]).rename_columns(names)

    def counted_once(parts: Iterator[pa.RecordBatch], most: float = math.inf) -> Iterator[pa.RecordBatch]:
        """The distinct rows of one task with their copies and first arrival, from rows or from such counts.

        Counts of more than ``most`` rows are handed on, and counting starts anew.
        """
        held, fresh = [], 0
        for part in parts:
            held.append(pa.Table.from_batches([part]))
            fresh += part.num_rows
            # Merged when they have doubled, so that a row is counted again a few times only.
            if fresh >= max(ROWS_AT_ONCE, held[0].num_rows):
                held, fresh = [merged(held)], 0
                if held[0].num_rows > most:
                    yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    def counted_in_parts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from counted_once(parts, ROWS_AT_ONCE // 2)

    kinds = T.StructType([*RAW_SCHEMA, T.StructField("copies", T.LongType()), T.StructField("received_at", T.TimestampType()), T.StructField("batch_id", T.LongType())])
    rows = stream.select(*RAW_COLUMNS, F.lit(1).cast("long").alias("copies"), "received_at", "batch_id")
    counted = rows.mapInArrow(counted_in_parts, kinds).repartition(*RAW_COLUMNS).mapInArrow(counted_once, kinds).withColumn("began", F.current_timestamp())
    own = F.max(F.struct("began", "copies", "received_at", "batch_id")).alias("own")
    return counted.groupBy(*RAW_COLUMNS).agg(F.sum("copies").alias("arrived"), own).select(*RAW_COLUMNS, "arrived", "own.copies", "own.received_at", "own.batch_id")


def clean_batch(counted: DataFrame, epoch: int, tables: CleanStreamTables) -> None:
    """Clean one batch of counted rows. The first arrival of a distinct row goes through the rules;
    every other copy, in this batch or a later one, is a ``duplicate row``."""
    counted = stage(counted, "counted-copies")
    fresh = counted.filter("arrived = copies").withColumn(REASON, first_reason(order_line_rules()))
    clean = fresh.filter(F.col(REASON).isNull()).select(*typed_columns(), "batch_id", "received_at")
    extra = counted.select(*RAW_COLUMNS, F.when(F.col("arrived") > F.col("copies"), F.col("copies")).otherwise(F.col("copies") - 1).alias("_dups"))
    dups = expand_range(extra, F.lit(1), F.col("_dups"), "_n").select(*RAW_COLUMNS, F.lit(DUPLICATE_ROW).alias(REASON))
    ruled = fresh.filter(F.col(REASON).isNotNull()).select(*RAW_COLUMNS, REASON)
    tables.clean.write(clean, epoch)
    tables.quarantine.write(dups.unionByName(ruled), epoch)


def start_clean_updates(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Append clean lines and quarantined rows under ``root`` as batches arrive.

    What has arrived is keyed state in the checkpoint: a batch looks up its own rows there and reads
    nothing that earlier batches wrote. A replayed batch finds the state as it was and rewrites its output.
    """
    tables = CleanStreamTables(root)
    with rocksdb_state(stream.sparkSession):
        handler = count_copies(stream).writeStream.foreachBatch(lambda df, epoch: clean_batch(df, epoch, tables))
        return handler.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
