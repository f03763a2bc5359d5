import duckdb
from pyspark.sql import functions as F

from orderflow.operators.profiling import approx_key_counts, duplicate_counts, value_counts
from orderflow.plans.cleaning import clean_orders
from orderflow.plans.reports import approx_customers_by_country
from tests.compare import data_dir
from tests.rows import line, raw_df


def test_approximate_key_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/order_lines_raw.parquet")
    got = {r["candidate"]: r["approx_distinct"] for r in approx_key_counts(raw).collect()}
    con = duckdb.connect()
    t = f"read_parquet('{folder}/order_lines_raw.parquet')"
    exact = {
        c: con.sql(f"SELECT count(DISTINCT {c}) FROM {t}").fetchall()[0][0]
        for c in ["order_id", "sku", "customer_id", "customer_email"]
    }
    exact["order_id+sku"] = con.sql(f"SELECT count(DISTINCT (order_id, sku)) FROM {t} WHERE order_id IS NOT NULL AND sku IS NOT NULL").fetchall()[0][0]
    for cand, n in exact.items():
        assert abs(got[cand] - n) <= 0.05 * n, (cand, got[cand], n)


def test_duplicates_with_and_without_null_rows(spark):
    rows = [line(), line(), line(customer_id=None), line(customer_id=None), line(order_id="B")]
    d = duplicate_counts(raw_df(spark, rows)).first()
    assert (d["total_rows"], d["unique_rows"], d["duplicate_rows"], d["duplicate_rows_skip_null"]) == (5, 3, 2, 3)


def test_value_counts_keep_null_and_exact_text(spark):
    rows = [line(status="completed"), line(status="Completed"), line(status=None), line(status=None)]
    got = {(r["field"], r["value"]): r["how_many"] for r in value_counts(raw_df(spark, rows), ["status"]).collect()}
    assert got == {("status", "completed"): 1, ("status", "Completed"): 1, ("status", None): 2}


def test_approximate_customers_per_country_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["country"]: (r["lines"], r["approx_customers"]) for r in approx_customers_by_country(spark, folder).collect()}
    exact = {r["country"]: (r["lines"], r["n"]) for r in clean_orders(spark, folder).filter("status = 'completed'").groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, (lines, n) in exact.items():
        assert got[k][0] == lines
        assert abs(got[k][1] - n) <= 0.05 * n
