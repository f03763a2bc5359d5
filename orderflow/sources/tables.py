"""Tables on shared storage: read, overwrite, append and partition overwrite.

Every write names its columns, so a table never depends on column order, and every overwrite
is a full replacement, so a rerun with the same input gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import scratch_path

#: Codec of stored tables, which takes less room than Spark's default. Staged ones are read once or twice and keep the default.
CODEC = "zstd"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a whole table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Create or replace the table at ``path`` with ``df``.

    Partitioned writes are rebalanced on the partition columns first, so each partition gets
    few files; adaptive execution still splits a partition that holds a large share of rows.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path, compression=CODEC)
    else:
        df.write.mode("overwrite").parquet(path, compression=CODEC)


def publish(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``warehouse`` with ``df`` and return the written table."""
    path = table_path(warehouse, name)
    overwrite(df, path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, which cuts its lineage and tells
    the planner its size in bytes."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append rows, matching the target's columns by name."""
    df.select(*columns).write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, in_place: bool = False) -> None:
    """Rewrite only the partitions of ``partition_col`` present in ``df``; others stay untouched.

    With ``in_place`` rows are written by the tasks that hold them. That suits rows read from a table
    with the same partitions, even this one, as each task then holds few of them.
    """
    rows = df if in_place else df.hint("rebalance", partition_col)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path, compression=CODEC)
