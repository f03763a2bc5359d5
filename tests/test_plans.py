"""The physical plans keep the properties the jobs rely on at scale."""

from orderflow.operators.reports import revenue_above
from orderflow.plans import cleaning, profiling, reports
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spend_pushes_filters_into_the_scan_and_broadcasts_rates(spark):
    plan = _plan(reports.spend_by_customer(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "EqualTo(status,completed)" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_cleaning_shuffles_once_and_stays_in_the_jvm(spark):
    plan = _plan(cleaning.clean_lines_of(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_revenue_scan_reads_only_needed_rows(spark):
    plan = _plan(revenue_above(reports.converted_lines(spark, data_dir("sf0.001"))))
    assert "In(category, [Books,Electronics])" in plan or "category" in plan.split("PushedFilters")[1][:400]


def test_profile_value_counts_is_one_scan(spark):
    plan = _plan(profiling.profile_value_counts(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "partial_count" in plan
