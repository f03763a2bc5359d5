import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from orderflow.operators import incremental as inc
from orderflow.operators import membership
from orderflow.plans import incremental
from orderflow.plans.incremental import lines_by_key, run_incremental_extract, run_partitioned_refresh, run_stored_refresh, run_upsert, write_partitioned_clean, write_raw_by_date
from orderflow.schemas import RAW_COLUMNS, UPDATE_COLUMNS, UPDATE_SCHEMA
from orderflow.sources.tables import overwrite_partitions
from tests.compare import data_dir
from tests.rows import line, raw_df

T0 = dt.datetime(2025, 3, 1, 12, 0)


def _upd(spark, rows):
    return spark.createDataFrame([r + (b, T0 + dt.timedelta(hours=h)) for r, b, h in rows], UPDATE_SCHEMA)


def _ms(rows):
    return Counter(tuple(r) for r in rows)


def test_extract_and_late_rows_partition_the_new_batches(spark):
    updates = spark.read.parquet(f"{data_dir('sf0.001')}/order_updates.parquet").select(*UPDATE_COLUMNS)
    newer, missed = inc.split_by_high_water_mark(updates, 300)
    fresh = updates.filter(F.col("batch_id") > 300)
    assert _ms(newer.collect()) + _ms(missed.collect()) == _ms(fresh.collect())


def test_no_mark_lists_only_unreadable(spark):
    updates = _upd(spark, [(line(order_ts="2025-01-01T00:00:00"), 5, 0), (line(order_ts="junk"), 6, 1)])
    newer, missed = inc.split_by_high_water_mark(updates, 1)
    assert newer.count() == 1 and [r["order_ts"] for r in missed.collect()] == ["junk"]


def test_extract_job_records_new_mark(spark, workdir):
    updates = _upd(spark, [(line(order_ts="2025-01-01T00:00:00"), 1, 0), (line(order_ts="2025-02-01T00:00:00"), 2, 1)])
    mark = run_incremental_extract(updates, 1, f"{workdir}/out", f"{workdir}/mark").first()
    assert mark["last_batch"] == 2 and mark["high_water_mark"] == dt.datetime(2025, 2, 1)


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = raw_df(spark, [line(order_id="A", status="completed"), line(order_id="A", status="completed"), line(order_id="B"), line(order_id="N", sku=None)])
    changes = _upd(spark, [
        (line(order_id="A", status="refunded"), 2, 1),
        (line(order_id="A", status="completed", qty="3"), 1, 0),
        (line(order_id="C"), 2, 2),
        (line(order_id="M", sku=None), 2, 3),
        (line(order_id="M", sku=None), 2, 3),
    ])
    once = inc.upsert(target, changes)
    got = _ms(once.collect())
    assert got[tuple(line(order_id="A", status="refunded"))] == 1
    assert got[tuple(line(order_id="B"))] == 1 and got[tuple(line(order_id="C"))] == 1
    assert got[tuple(line(order_id="M", sku=None))] == 1 and got[tuple(line(order_id="N", sku=None))] == 1
    assert sum(got.values()) == 5
    assert _ms(inc.upsert(once, changes).collect()) == got


def test_upsert_is_idempotent_on_tables(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/order_lines_raw.parquet").select(*RAW_COLUMNS)
    updates = spark.read.parquet(f"{folder}/order_updates.parquet")
    once = inc.upsert(raw, updates)
    assert _ms(inc.upsert(once, updates).collect()) == _ms(once.collect())


def test_status_changes_skip_unfixed_winners(spark):
    raw = raw_df(spark, [line(order_id="A"), line(order_id="B"), line(order_id="C", status=None)])
    changes = _upd(spark, [
        (line(order_id="A", status="refunded"), 1, 0),
        (line(order_id="B", status="refunded"), 1, 0),
        (line(order_id="B", status="test"), 1, 0),
        (line(order_id="C", status="completed"), 1, 0),
    ])
    got = sorted((r["order_id"], r["old_status"], r["new_status"]) for r in inc.status_changes(raw, changes).collect())
    assert got == [("A", "completed", "refunded"), ("C", None, "completed")]


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_partitioned_refresh_rewrites_only_touched_dates(spark, workdir):
    target_raw = raw_df(spark, [
        line(order_id="A", fx_reference_date="2025-01-01"),
        line(order_id="B", fx_reference_date="2025-01-02"),
        line(order_id="C", fx_reference_date="2025-01-03"),
        line(order_id="D", fx_reference_date=None),
    ])
    changes = _upd(spark, [(line(order_id="A", fx_reference_date="2025-01-04", qty="3"), 1, 0)])
    path = f"{workdir}/clean_by_date"
    write_partitioned_clean(target_raw, path)
    before = _files(path)
    out = run_partitioned_refresh(path, target_raw, changes)
    after = _files(path)
    untouched = [p for p in before if "2025-01-02" in p or "2025-01-03" in p or "__HIVE_DEFAULT_PARTITION__" in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    got = {r["order_id"]: (r["fx_reference_date"], r["qty"]) for r in out.collect()}
    assert got == {"A": (dt.date(2025, 1, 4), 3), "B": (dt.date(2025, 1, 2), 2), "C": (dt.date(2025, 1, 3), 2), "D": (None, 2)}


def test_unchanged_lines_are_not_shuffled_by_a_refresh(spark, workdir, monkeypatch):
    target_raw = raw_df(spark, [line(order_id=f"A{n}") for n in range(40)] + [line(order_id=None), line(order_id=None)])
    changes = _upd(spark, [(line(order_id="A1", qty="3"), 1, 0), (line(order_id="new", sku=None), 1, 0)])
    path, plans = f"{workdir}/clean_by_date", []
    write_partitioned_clean(target_raw, path)

    def noted(rows, path, column, in_place=False):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString() if in_place else "RebalancePartitions")
        return overwrite_partitions(rows, path, column, in_place)

    monkeypatch.setattr(incremental, "overwrite_partitions", noted)
    for _ in range(2):  # A second run changes nothing.
        got = Counter((r["order_id"], r["qty"]) for r in run_partitioned_refresh(path, target_raw, changes).collect())
        assert got == Counter([(f"A{n}", 3 if n == 1 else 2) for n in range(40)] + [(None, 2), ("new", 2)])
    # Only new lines are dealt out by date.
    assert len(plans) == 2 and all("Union" in plan.partition("RebalancePartitions")[0] for plan in plans)


def test_lines_that_no_delivery_changes_are_merged_without_a_shuffle(spark):
    same = line(order_id="A0")
    target = raw_df(spark, [line(order_id=f"A{n}") for n in range(40)] + [same, line(order_id=None), line(order_id=None)])
    changes = _upd(spark, [(line(order_id="A1", qty="3"), 1, 0), (line(order_id="new"), 1, 0), (line(order_id=None), 1, 0), (line(order_id="new", sku=None), 1, 0)])
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = inc.upsert_in_place(target, inc.key_winners(changes), inc.loose_rows(target, changes, inc.KEY, RAW_COLUMNS))
        unchanged = merged._jdf.queryExecution().sparkPlan().children().apply(0).toString()
        assert "BroadcastHashJoin" in unchanged and "SortMergeJoin" not in unchanged
        assert _ms(merged.collect()) == _ms(inc.upsert(target, changes).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)


def test_rows_set_apart_have_none_of_the_keys(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("cast(id % 1000 AS string) AS a", "id AS b")
    keys = spark.range(0, 2000, 7).selectExpr("cast(id AS string) AS a")
    for most in (membership.MOST_BITS, 64):  # With few bits most rows are marked by chance.
        monkeypatch.setattr(membership, "MOST_BITS", most)
        apart, likely = ([r["b"] for r in part.collect()] for part in membership.split_by_key(rows, keys, ["a"]))
        assert sorted(apart + likely) == list(range(3000)) and all(n % 1000 % 7 for n in apart)
        assert most == 64 or len(likely) < 3000 / 7 * 1.5


def test_refreshes_follow_each_other(spark, workdir):
    raw = raw_df(spark, [line(order_id="A", fx_reference_date="2025-01-01"), line(order_id="B", fx_reference_date="2025-01-01"), line(order_id=None, fx_reference_date="2025-01-02")])
    clean, stored = f"{workdir}/clean", f"{workdir}/raw"
    write_partitioned_clean(raw, clean)
    write_raw_by_date(raw, stored)
    before = _files(clean)
    run_stored_refresh(spark, clean, stored, _upd(spark, [(line(order_id="A", fx_reference_date="2025-01-01", qty="3"), 1, 0)]))
    # The second delivery also repeats a line without an order id, which adds nothing to its date.
    again = [(line(order_id="B", fx_reference_date="2025-01-01", qty="1"), 2, 0), (line(order_id=None, fx_reference_date="2025-01-02"), 2, 0)]
    out = run_stored_refresh(spark, clean, stored, _upd(spark, again))
    assert {r["order_id"]: r["qty"] for r in out.collect()} == {"A": 3, "B": 1, None: 2}
    assert all(_files(clean).get(p) == at for p, at in before.items() if "2025-01-02" in p)


def test_refresh_reads_only_the_days_that_hold_changed_keys(spark, workdir):
    days = [f"2025-01-0{n}" for n in range(1, 6)]
    raw = raw_df(spark, [line(order_id=f"L{n}", fx_reference_date=day) for n, day in enumerate(days)] + [line(order_id="L0", fx_reference_date=None)])
    clean, stored = f"{workdir}/clean", f"{workdir}/raw"
    write_partitioned_clean(raw, clean)
    write_raw_by_date(raw, stored)
    run_stored_refresh(spark, clean, stored, _upd(spark, [(line(order_id="L1", fx_reference_date=days[2], qty="3"), 1, 0)]))
    # A day that can't be read any more stops nothing, as long as no changed key lies in it.
    for day in (days[1], days[3]):
        for name in os.listdir(f"{stored}/rate_day={day}"):
            with open(f"{stored}/rate_day={day}/{name}", "wb") as file:
                file.write(b"unreadable")
    changes = [(line(order_id="L1", fx_reference_date=days[4], qty="1"), 2, 0), (line(order_id="L0", fx_reference_date=days[0], qty="3"), 2, 0)]
    for _ in range(2):
        out = run_stored_refresh(spark, clean, stored, _upd(spark, changes))
        assert sorted((r["order_id"], str(r["fx_reference_date"]), r["qty"]) for r in out.collect()) == [
            ("L0", days[0], 3), ("L1", days[4], 1), ("L2", days[2], 2), ("L3", days[3], 2), ("L4", days[4], 2),
        ]


def test_upsert_job_rewrites_in_place_and_reruns_unchanged(spark, workdir):
    target = lines_by_key(spark, f"{workdir}/order_lines_raw.parquet")
    target.replace(raw_df(spark, [line(order_id="A"), line(order_id="B")]))
    changes = _upd(spark, [(line(order_id="A", status="refunded"), 1, 0)])
    once = _ms(run_upsert(target, changes).collect())
    assert once[tuple(line(order_id="A", status="refunded"))] == 1 and sum(once.values()) == 2
    assert _ms(run_upsert(target, changes).collect()) == once == _ms(target.read().collect())


def test_upsert_does_not_shuffle_its_target(spark, workdir):
    target = lines_by_key(spark, f"{workdir}/lines")
    target.replace(raw_df(spark, [line(order_id=f"A{n}") for n in range(50)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        winners = inc.key_winners(_upd(spark, [(line(order_id="A1", qty="1"), 1, 0)]))
        kept = target.read().join(winners.select(*inc.KEY), inc.KEY, "left_anti")
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    left = plan[: plan.index("FileScan parquet")]
    assert "SortMergeJoin" in left and "Exchange" not in left and "Bucketed: true" in plan
    assert kept.count() == 49
