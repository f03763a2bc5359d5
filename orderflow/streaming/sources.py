"""Reading landed tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderflow.streaming.epochs import is_directory


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a directory of files or a single file.

    New files landing in a directory table become new micro-batches, oldest first.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
