import os

from pyspark.sql import functions as F

from orderflow.operators.rules import delete_where, empty_like
from orderflow.schemas import RAW_SCHEMA
from orderflow.sources.keyed_table import KeyedTable
from orderflow.sources.tables import append, overwrite, overwrite_partitions, read_table, table_path
from tests.rows import line, raw_df


def test_overwrite_then_append_by_name(spark, workdir):
    path = table_path(workdir, "orders_quarantine")
    df = raw_df(spark, [line()]).withColumn("reject_reason", F.lit("test order"))
    overwrite(df, path)
    shuffled = df.select("reject_reason", *reversed(df.columns[:-1]))
    append(shuffled, path, df.columns)
    got = spark.read.parquet(path)
    assert got.columns == df.columns and got.count() == 2
    assert {r["reject_reason"] for r in got.collect()} == {"test order"}
    assert read_table(spark, workdir, "orders_quarantine").count() == 2


def test_keyed_table_is_replaced_by_itself_and_survives_a_broken_write(spark, workdir):
    table = KeyedTable(spark, f"{workdir}/it's/lines", RAW_SCHEMA, ["order_id", "sku"], buckets=4)
    assert table.read().count() == 0
    table.replace(raw_df(spark, [line(), line(order_id="B"), line(order_id="B"), line(order_id="C", sku=None)]))
    out = table.replace(table.read().where(F.col("order_id") == "B"))
    assert [r["order_id"] for r in out.collect()] == ["B", "B"]
    # A write that broke off has files but no mark of completion.
    raw_df(spark, [line(order_id="half")]).write.parquet(f"{table.path}/version=3")
    os.remove(f"{table.path}/version=3/_SUCCESS")
    assert {r["order_id"] for r in table.read().collect()} == {"B"}
    table.append(raw_df(spark, [line(order_id="D")]))
    assert sorted(r["order_id"] for r in table.read().collect()) == ["B", "B", "D"]
    again = KeyedTable(spark, table.path, RAW_SCHEMA, ["order_id", "sku"], buckets=4)
    assert [r["order_id"] for r in again.replace(raw_df(spark, [line(order_id="E")])).collect()] == ["E"]
    assert os.path.exists(f"{table.path}/version=4/_SUCCESS")


def test_partition_overwrite_keeps_other_partitions(spark, workdir):
    path = f"{workdir}/by_day"
    df = spark.createDataFrame([("a", "d1"), ("b", "d2")], "v string, day string")
    overwrite(df, path, partition_by=["day"])
    overwrite_partitions(spark.createDataFrame([("c", "d2")], "v string, day string"), path, "day")
    assert sorted((r["v"], r["day"]) for r in spark.read.parquet(path).collect()) == [("a", "d1"), ("c", "d2")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_delete_where_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "q int")
    assert sorted(r["q"] for r in delete_where(df, F.col("q") <= 0).collect() if r["q"] is not None) == [1]
    assert delete_where(df, F.col("q") <= 0).count() == 2


def test_empty_like_adds_typed_column(spark):
    out = empty_like(raw_df(spark, [line()]), {"reject_reason": "string"})
    assert out.count() == 0 and out.schema["reject_reason"].dataType.typeName() == "string"
