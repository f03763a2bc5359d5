"""Tables written one micro-batch at a time, under ``<path>/epoch=<n>``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.session import hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


class EpochTable:
    """Rows appended per epoch. Rewriting an epoch replaces exactly that epoch's rows."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, epoch: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")

    def read(self, spark: SparkSession, before: int | None = None, with_epoch: bool = False) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("epoch", T.LongType(), True)])
        if not path_exists(spark, self.path):
            df = spark.createDataFrame([], full)
        else:
            df = spark.read.schema(full).parquet(self.path)
        if before is not None:
            df = df.filter(F.col("epoch") < before)
        return df if with_epoch else df.drop("epoch")

    def epochs(self, spark: SparkSession, before: int | None = None) -> list[int]:
        if not path_exists(spark, self.path):
            return []
        fs, hpath = hadoop_path(spark, self.path)
        out = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("epoch="):
                n = int(name.split("=", 1)[1])
                if before is None or n < before:
                    out.append(n)
        return sorted(out)


class MergedEpochs(EpochTable):
    """Rows appended per epoch, whose runs of FAN, FAN * FAN and so on epochs are merged as they fill up.

    A reader takes the longest merged runs, so the number of files and of outdated rows it meets grows
    with the logarithm of the epochs. ``merge`` reduces the rows of several epochs to what still counts. A
    replayed epoch writes its own run, and those that end with it, again.
    """

    FAN = 8

    def __init__(self, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        super().__init__(path, schema)
        self.merge = merge

    def _run(self, first: int, size: int) -> str:
        return f"{self.path}/epochs={first}-{first + size - 1}"

    def write(self, df: DataFrame, epoch: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._run(epoch, 1))
        size = self.FAN
        while epoch >= 0 and (epoch + 1) % size == 0:
            first = epoch + 1 - size
            parts = [self._run(first + n * (size // self.FAN), size // self.FAN) for n in range(self.FAN)]
            rows = df.sparkSession.read.schema(self.schema).parquet(*parts)
            self.merge(rows).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._run(first, size))
            size *= self.FAN

    def runs(self, before: int) -> list[str]:
        """The folders that hold epochs -1 (the start) up to ``before``, merged as far as possible."""
        paths, first = [self._run(-1, 1)], 0
        while first < before:
            size = 1
            while first % (size * self.FAN) == 0 and first + size * self.FAN <= before:
                size *= self.FAN
            paths.append(self._run(first, size))
            first += size
        return paths

    def read(self, spark: SparkSession, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """The merged rows of all epochs, or of those before one, and only ``of`` some keys if given."""
        before = self.last(spark) + 1 if before is None else before
        paths = [path for path in self.runs(before) if path_exists(spark, path)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*paths)
        return self.merge(rows if of is None else rows.join(of, of.columns, "left_semi"))

    def last(self, spark: SparkSession) -> int:
        """The latest epoch written, -1 if there is none but the start."""
        if not path_exists(spark, self.path):
            return -1
        fs, hpath = hadoop_path(spark, self.path)
        return max((int(status.getPath().getName().rpartition("-")[2]) for status in fs.listStatus(hpath) if not status.getPath().getName().endswith("=-1--1")), default=-1)


class VersionedTable(EpochTable):
    """A whole table rewritten per epoch; readers take the latest complete version."""

    def read_latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        versions = self.epochs(spark, before)
        if not versions:
            return None
        return spark.read.schema(self.schema).parquet(f"{self.path}/epoch={versions[-1]}")
