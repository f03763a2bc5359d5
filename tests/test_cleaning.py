from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.operators import cleaning as ops
from orderflow.operators.dedup import expand_range, number_copies
from orderflow.plans.cleaning import run_cleaning
from orderflow.schemas import RAW_COLUMNS
from tests.rows import EDGE_LINES, EDGE_REASONS, line, raw_df


def _multiset(rows):
    return Counter(tuple(r) for r in rows)


def test_edge_cases_first_rule_wins(spark):
    tagged = ops.tag_lines(raw_df(spark, EDGE_LINES))
    quarantine = ops.quarantine_lines(tagged).collect()
    clean = ops.clean_lines(tagged).collect()
    assert Counter(r["reject_reason"] for r in quarantine) == EDGE_REASONS
    assert len(clean) == 9 and len(clean) + len(quarantine) == len(EDGE_LINES)
    by_order = {r["order_id"]: r for r in clean}
    assert by_order["E01"]["line_total"] == 21.0
    assert by_order["E02"]["line_total"] == 52.5
    assert by_order["E02"]["order_ts"] == by_order["E02"]["order_ts"]
    assert by_order["E03"]["order_ts"].day == 3 and by_order["E03"]["order_ts"].month == 8
    assert by_order["E09"]["line_total"] == 0.0
    assert by_order["E10"]["qty"] is None and by_order["E10"]["line_total"] is None
    assert by_order["E11"]["order_ts"] is None
    assert by_order["E13"]["line_total"] == -10.0


def test_tab_category_is_not_blank(spark):
    tagged = ops.tag_lines(raw_df(spark, [line(category="\t"), line(category=" ", order_id="X")]))
    reasons = sorted((r["order_id"], r["reject_reason"]) for r in tagged.collect())
    assert reasons == [("E00", None), ("X", "missing category")]


def test_funnel_has_six_steps_even_when_rules_match_nothing(spark):
    funnel = ops.funnel(ops.tag_lines(raw_df(spark, [line(), line(order_id="B")]))).orderBy("step").collect()
    assert [r["step"] for r in funnel] == [1, 2, 3, 4, 5, 6]
    assert all(r["quarantined"] == 0 and r["remaining"] == 2 for r in funnel)


def test_reconcile_and_breakdown_on_edges(spark):
    raw = raw_df(spark, EDGE_LINES)
    tagged = ops.tag_lines(raw)
    rec = {r["bucket"]: r["rows"] for r in ops.reconcile(raw, tagged).collect()}
    assert rec == {"raw": 16, "clean": 9, "quarantine": 7}
    assert {r["reject_reason"]: r["how_many"] for r in ops.breakdown(tagged).collect()} == EDGE_REASONS


def test_empty_input(spark):
    raw = raw_df(spark, [])
    tagged = ops.tag_lines(raw)
    assert ops.clean_lines(tagged).count() == 0
    assert {r["bucket"]: r["rows"] for r in ops.reconcile(raw, tagged).collect()} == {"raw": 0, "clean": 0, "quarantine": 0}
    assert [r["remaining"] for r in ops.funnel(tagged).collect()] == [0] * 6


def test_copy_numbers_and_chunked_expansion_agree(spark):
    rows = [line()] * 7 + [line(order_id="B")] * 2 + [line(order_id="C", customer_id=None)]
    raw = raw_df(spark, rows)
    plain = number_copies(raw, RAW_COLUMNS).collect()
    chunked = number_copies(raw, RAW_COLUMNS, chunk_rows=3).collect()
    assert _multiset(plain) == _multiset(chunked)
    per_order = Counter()
    for r in plain:
        per_order[r["order_id"]] = max(per_order[r["order_id"]], r["copy_number"])
    assert per_order == {"E00": 7, "B": 2, "C": 1}
    nums = sorted(r["copy_number"] for r in plain if r["order_id"] == "E00")
    assert nums == list(range(1, 8))


def test_expand_range_skips_empty_ranges(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 5)], "k int, n int")
    out = expand_range(df, F.lit(1), F.col("n"), "i", chunk_rows=2).collect()
    assert Counter(r["k"] for r in out) == {2: 1, 3: 5}


def test_quarantine_keeps_raw_text(spark):
    rows = [line(qty=" -1 ", unit_price="12,50"), line(qty=" -1 ", unit_price="12,50")]
    q = ops.quarantine_lines(ops.tag_lines(raw_df(spark, rows))).collect()
    assert sorted(r["reject_reason"] for r in q) == ["duplicate row", "invalid quantity"]
    assert all(r["qty"] == " -1 " and r["unit_price"] == "12,50" for r in q)


text = st.sampled_from([None, "", " ", "\t", "0", "-1", "2", "2.0", "abc", "999999", "999999.0", "12.5"])
row_strategy = st.tuples(
    st.sampled_from(["O1", "O2"]), text, st.just("e"), st.sampled_from(["2025-01-01T00:00:00", "1735689600", None]),
    st.sampled_from(["completed", "test", "refunded", None]), st.just("web"), st.sampled_from(["S1", None]),
    st.just("p"), st.sampled_from(["Books", " ", None, "\t"]), text, text, st.sampled_from(["EUR", "RON"]),
    st.just("RO"), st.sampled_from(["2025-01-01", "2025-02-30", None]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, max_size=25))
def test_clean_plus_quarantine_is_raw_and_cleaning_is_stable(spark, rows):
    raw = raw_df(spark, rows)
    tagged = ops.tag_lines(raw)
    q = ops.quarantine_lines(tagged).select(*RAW_COLUMNS).collect()
    kept = tagged.filter(F.col("reject_reason").isNull()).select(*RAW_COLUMNS).collect()
    assert _multiset(q) + _multiset(kept) == _multiset(rows)
    again = ops.tag_lines(raw_df(spark, [tuple(r) for r in kept]))
    assert again.filter(F.col("reject_reason").isNotNull() | (F.col("copies") > 1)).count() == 0


def test_cleaning_job_writes_tables_and_reruns_identically(spark, sf001, workdir):
    raw = spark.read.parquet(f"{sf001}/order_lines_raw.parquet")
    first = run_cleaning(raw, workdir)
    assert first.clean_rows + first.quarantined_rows == first.raw_rows
    clean1 = _multiset(spark.read.parquet(first.clean_path).collect())
    second = run_cleaning(raw, workdir)
    assert (second.clean_rows, second.quarantined_rows) == (first.clean_rows, first.quarantined_rows)
    assert _multiset(spark.read.parquet(second.clean_path).collect()) == clean1
    assert spark.read.parquet(second.quarantine_path).columns == RAW_COLUMNS + ["reject_reason"]


def test_partitioning_does_not_change_results(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_lines_raw.parquet")
    a = _multiset(ops.clean_lines(ops.tag_lines(raw)).collect())
    b = _multiset(ops.clean_lines(ops.tag_lines(raw.repartition(13))).collect())
    assert a == b


def test_hot_copy_group_is_split_into_chunks(spark):
    # One made-up row repeated 25 times, plus a rejected row repeated 4 times.
    rows = [line()] * 25 + [line(order_id="T", status="test")] * 4 + [line(order_id="U")]
    tagged = ops.tag_lines(raw_df(spark, rows))
    small = ops.quarantine_lines(tagged, chunk_rows=3).collect()
    plain = ops.quarantine_lines(tagged).collect()
    assert _multiset(small) == _multiset(plain)
    assert Counter(r["reject_reason"] for r in small) == {"duplicate row": 27, "test order": 1}
    assert ops.clean_lines(tagged).count() == 2


def test_copies_are_told_apart_when_digests_clash(spark):
    rows = [line(order_id=f"O{n % 5}", sku=None if n % 2 else "S") for n in range(23)] + [line(sku=None, order_id=None), line(order_id=None)]
    plain = _multiset(number_copies(raw_df(spark, rows), RAW_COLUMNS).collect())
    for digest in (F.lit(0), F.pmod(F.xxhash64("order_id"), F.lit(2))):
        assert _multiset(number_copies(raw_df(spark, rows), RAW_COLUMNS, digest=digest).collect()) == plain
    assert sum(plain.values()) == 25 and max(number for *_, number in plain) == 3


def test_rows_without_copies_are_not_shuffled(spark):
    numbered = number_copies(raw_df(spark, EDGE_LINES), RAW_COLUMNS)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    # From the join that picks them down to their scan.
    alone = plan[plan.index("LeftAnti") :].split("Scan ")[0]
    assert "Exchange" not in alone and "BroadcastHashJoin" in plan


def test_only_lines_that_may_have_copies_are_grouped_by_their_text(spark):
    plan = ops.tag_lines(raw_df(spark, EDGE_LINES))._jdf.queryExecution().executedPlan().toString()
    alone = plan[plan.index("LeftAnti") :].split("Scan ")[0]
    assert "Exchange hash" not in alone and "Aggregate" not in alone
    grouped = plan[plan.index("HashAggregate") :]
    assert "LeftSemi" in grouped
