"""Tables stored in buckets of their key, so that merges by key needn't shuffle them.

A table is a folder of numbered versions. Replacing its rows writes a new version, which counts
once Spark has marked the write as complete. A crash at any point therefore leaves the old table or
the new one, and never a mixture. Earlier versions stay until someone clears them away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.session import hadoop_path

BUCKETS = 64
_VERSION = re.compile(r"version=(\d+)")


class KeyedTable:
    """Rows of `schema` under `path`, in `buckets` buckets by `keys`. Keep both the same for a path.

    All rows of one key share a bucket, so the keys should be about as many as the rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, list(keys), buckets

    def _numbers(self) -> tuple[int, int]:
        """The latest complete version and the latest one begun, 0 if there is none."""
        files, folder = hadoop_path(self.spark, self.path)
        names = [entry.getPath() for entry in files.listStatus(folder)] if files.exists(folder) else []
        begun = {int(m[1]): name for name in names if (m := _VERSION.fullmatch(name.getName()))}
        complete = [number for number, name in begun.items() if files.exists(hadoop_path(self.spark, f"{name}/_SUCCESS")[1])]
        return max(complete, default=0), max(begun, default=0)

    def _version(self, number: int) -> str:
        """Name of the catalog table over one version's folder, which tells Spark of its buckets."""
        place = f"{self.path}/version={number}"
        name = f"keyed_{hashlib.sha256(place.encode()).hexdigest()[:24]}"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema)
        keys = ", ".join(f"`{key}`" for key in self.keys)
        quoted = place.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{quoted}'")
        return name

    def _insert(self, rows: DataFrame, number: int) -> None:
        rows.select(self.schema.fieldNames()).repartition(self.buckets, *self.keys).write.insertInto(self._version(number))

    def read(self) -> DataFrame:
        """The rows of the latest complete version."""
        number, _ = self._numbers()
        if not number:
            return self.spark.createDataFrame([], self.schema)
        name = self._version(number)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make `rows` the table's only ones; they may be computed from the present ones."""
        self._insert(rows, self._numbers()[1] + 1)
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Add rows to the latest complete version."""
        self._insert(rows, self._numbers()[0] or 1)
