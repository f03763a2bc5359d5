import glob
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from orderflow.operators.cleaning import clean_lines, tag_lines
from orderflow.schemas import ORDER_PAGES_SCHEMA, RAW_COLUMNS, UPDATE_COLUMNS, UPDATE_SCHEMA
from orderflow.sources.order_pages import land_order_pages
from orderflow.streaming import pages, updates
from orderflow.streaming.sources import stream_table
from tests.compare import data_dir


def _ms(rows):
    return Counter(tuple(r) for r in rows)


def _pieces(table_path, order_col, parts):
    t = pq.read_table(table_path).sort_by(order_col)
    step = max(1, -(-t.num_rows // parts))
    return [t.slice(i * step, step) for i in range(parts)]


def _land(pieces, out_dir, name, first=0):
    """Write table pieces as new files of a landing folder, each newer than the last."""
    os.makedirs(f"{out_dir}/{name}.parquet", exist_ok=True)
    for i, piece in enumerate(pieces, start=first):
        path = f"{out_dir}/{name}.parquet/part-{i:03d}.parquet"
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _drop_last_commit(checkpoint):
    """Forget that the last batch finished, as if the job died after writing its output."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(query):
    query.awaitTermination()


def test_clean_stream_survives_restart_and_replay(spark, workdir):
    src = f"{data_dir('sf0.001')}/order_updates.parquet"
    pieces = _pieces(src, "received_at", 4)
    _land(pieces[:2], workdir, "order_updates")
    root, ckpt = f"{workdir}/clean", f"{workdir}/ckpt"

    def start():
        stream = stream_table(spark, workdir, "order_updates", UPDATE_SCHEMA, max_files_per_trigger=1)
        return updates.start_clean_updates(stream, root, ckpt)

    _run(start())
    _land(pieces[2:], workdir, "order_updates", first=2)
    _run(start())
    _drop_last_commit(ckpt)
    _run(start())
    got = updates.CleanStreamTables(root).clean.read(spark)
    want = clean_lines(tag_lines(spark.read.parquet(src)))
    assert _ms(got.drop("batch_id", "received_at").collect()) == _ms(want.collect())
    q = updates.CleanStreamTables(root).quarantine.read(spark).count()
    assert got.count() + q == spark.read.parquet(src).count()


def test_clean_stream_reads_nothing_of_earlier_batches(spark, workdir):
    source = pq.read_table(f"{data_dir('sf0.001')}/order_updates.parquet").sort_by("received_at").slice(0, 40)
    _land([source], workdir, "order_updates")
    root, ckpt = f"{workdir}/clean", f"{workdir}/ckpt"

    def run():
        _run(updates.start_clean_updates(stream_table(spark, workdir, "order_updates", UPDATE_SCHEMA), root, ckpt))

    run()
    # The tables may be moved away between batches: all that a batch needs is stream state.
    os.rename(root, f"{workdir}/earlier")
    _land([source, source.slice(0, 10)], workdir, "order_updates", first=1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        run()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    tables = updates.CleanStreamTables(root)
    assert tables.clean.read(spark).count() == 0
    assert Counter(r["reject_reason"] for r in tables.quarantine.read(spark).collect()) == {"duplicate row": 50}


def test_dedup_stream_emits_each_row_once(spark, workdir):
    src = f"{data_dir('odd')}/order_updates.parquet"
    _land(_pieces(src, "received_at", 3), workdir, "order_updates")
    out, ckpt = f"{workdir}/dedup", f"{workdir}/ckpt"
    stream = stream_table(spark, workdir, "order_updates", UPDATE_SCHEMA, max_files_per_trigger=1)
    _run(updates.start_dedup_updates(stream, out, ckpt))
    _drop_last_commit(ckpt)
    stream = stream_table(spark, workdir, "order_updates", UPDATE_SCHEMA, max_files_per_trigger=1)
    _run(updates.start_dedup_updates(stream, out, ckpt))
    got = spark.read.parquet(out).select(*UPDATE_COLUMNS).collect()
    want = spark.read.parquet(src).select(*UPDATE_COLUMNS).distinct().collect()
    assert _ms(got) == _ms(want)


def test_page_landing_lands_each_page_once(spark, workdir):
    src = f"{data_dir('sf0.001')}/order_pages.parquet"
    _land(_pieces(src, "fetched_at", 3), workdir, "order_pages")
    root, ckpt = f"{workdir}/pages", f"{workdir}/ckpt"
    for _ in range(2):
        stream = stream_table(spark, workdir, "order_pages", ORDER_PAGES_SCHEMA, max_files_per_trigger=1)
        _run(pages.start_page_landing(stream, root, ckpt))
        _drop_last_commit(ckpt)
    got = pages.PageLandingTables(root).orders_raw(spark).collect()
    want = land_order_pages(spark.read.parquet(src)).collect()
    assert _ms(got) == _ms(want)


def test_current_quotes_stream_equals_batch_after_restart(spark, workdir):
    from orderflow.operators.rates import current_quotes_with_versions
    from orderflow.schemas import RATE_QUOTES_SCHEMA
    from orderflow.streaming import quotes

    src = f"{data_dir('sf0.01')}/rate_quotes.parquet"
    pieces = _pieces(src, "published_at", 3)
    _land(pieces[:1], workdir, "rate_quotes")
    root, ckpt = f"{workdir}/quotes", f"{workdir}/ckpt"

    def run():
        stream = stream_table(spark, workdir, "rate_quotes", RATE_QUOTES_SCHEMA, max_files_per_trigger=1)
        _run(quotes.start_current_quotes(stream, root, ckpt))

    run()
    _land(pieces[1:], workdir, "rate_quotes", first=1)
    run()
    _drop_last_commit(ckpt)
    run()
    cols = ["quote_date", "currency", "rate", "published_at", "versions"]
    got = quotes.QuoteTables(root).current.read_latest(spark).select(*cols).collect()
    want = current_quotes_with_versions(spark.read.parquet(src)).select(*cols).collect()
    assert _ms(got) == _ms(want)


def test_keyed_spend_stream_matches_batch_after_restart_and_replay(spark, workdir):
    import datetime as dt

    from orderflow.operators import rates as fx
    from orderflow.operators import reports
    from orderflow.operators.incremental import upsert
    from orderflow.schemas import RAW_COLUMNS
    from orderflow.streaming import spend

    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/order_lines_raw.parquet").select(*RAW_COLUMNS)
    quotes_df = spark.read.parquet(f"{folder}/rate_quotes.parquet")
    updates_path = f"{folder}/order_updates.parquet"
    pieces = _pieces(updates_path, "received_at", 3)
    # A made-up stale change: an older arrival for a key that a later batch also changes.
    first = pieces[0].to_pylist()[0]
    stale = dict(first, status="test", received_at=first["received_at"] - dt.timedelta(days=400))
    import pyarrow as pa

    stale_piece = pa.Table.from_pylist([stale], schema=pieces[0].schema)
    _land(pieces[:2], workdir, "order_updates")
    root, ckpt = f"{workdir}/spend", f"{workdir}/ckpt"

    def run():
        stream = stream_table(spark, workdir, "order_updates", UPDATE_SCHEMA, max_files_per_trigger=1)
        _run(spend.start_keyed_customer_spend(stream, raw, root, ckpt))

    run()
    _land([pieces[2], stale_piece], workdir, "order_updates", first=2)
    run()
    _drop_last_commit(ckpt)
    run()
    got = spend.KeyedSpendTables(root).spend(spark, quotes_df).collect()
    all_updates = spark.read.parquet(updates_path)
    merged = upsert(raw, all_updates)
    clean = clean_lines(tag_lines(merged))
    want = reports.spend_by(fx.convert_to_eur(clean, fx.build_fx_rates(clean, quotes_df))).collect()
    got_map = {r["customer_id"]: r["total_spend_eur"] for r in got}
    want_map = {r["customer_id"]: r["total_spend_eur"] for r in want}
    assert got_map.keys() == want_map.keys()
    for k, v in want_map.items():
        assert (v is None and got_map[k] is None) or abs(got_map[k] - v) <= 0.011, (k, got_map[k], v)


def test_streamed_spend_follows_corrected_quotes_and_holds_huge_prices(spark, workdir):
    """Made-up lines: prices of 22 and 31 digits, and a rate corrected after the lines arrived."""
    import datetime as dt

    from orderflow.streaming import spend
    from tests.rows import line, quotes_df, quotes_rows, raw_df

    huge = {"order_id": "C", "customer_id": "3", "qty": "1", "unit_price": "1" + "0" * 30}
    start = [
        line(order_id="A", customer_id="1", currency="RON", qty="3", unit_price="100"),
        line(order_id="B", customer_id="2", qty="1", unit_price="1" + "0" * 21),
        line(**huge),
        line(**huge | {"order_id": "D"}),
        line(order_id="E", customer_id="4", qty="abc"),
    ]
    tables = spend.KeyedSpendTables(f"{workdir}/spend")
    spend.start_state(raw_df(spark, start), tables)
    first = quotes_rows({"2026-08-24": 5.0})
    corrected = first + quotes_rows({"2026-08-24": 4.0}, "2026-09-20T12:00:00")

    def totals(quotes):
        return {r["customer_id"]: r["total_spend_eur"] for r in tables.spend(spark, quotes_df(spark, quotes)).collect()}

    assert totals(first) == {1: 60.0, 2: 1e21, 3: 2e30, 4: None}
    assert totals(corrected) == {1: 75.0, 2: 1e21, 3: 2e30, 4: None}
    refund = (*line(**huge | {"status": "refunded"}), 1, dt.datetime(2026, 9, 1))
    batch = spark.createDataFrame([refund], UPDATE_SCHEMA)
    for _ in range(2):  # the second run replays the batch
        spend.spend_batch(batch, 0, tables)
    assert totals(corrected) == {1: 75.0, 2: 1e21, 3: 1e30, 4: None}
    assert totals([]) == {2: 1e21, 3: 1e30, 4: None}


def test_merged_epochs_keep_reads_level(spark, workdir):
    from pyspark.sql import functions as F

    from orderflow.streaming.epochs import MergedEpochs

    class Small(MergedEpochs):
        FAN = 3

    def latest(rows):
        return rows.groupBy("key").agg(F.max("epoch").alias("epoch"))

    schema = spark.range(0).selectExpr("id AS key", "id AS epoch").schema
    table = Small(f"{workdir}/state", schema, latest)
    table.write(spark.range(10).selectExpr("id AS key", "CAST(-1 AS BIGINT) AS epoch"), -1)
    for epoch in range(20):
        for _ in range(2 if epoch in (8, 13) else 1):  # two of the epochs are replayed
            table.write(spark.createDataFrame([(epoch % 4, epoch)], schema), epoch)
        # The start, and at most two runs of each length.
        assert len(table.runs(epoch + 1)) <= 7
    for before in (0, 1, 9, 14, 20, None):
        upto = 20 if before is None else before
        want = {key: max([e for e in range(upto) if e % 4 == key], default=-1) for key in range(10)}
        assert {r["key"]: r["epoch"] for r in table.read(spark, before).collect()} == want
    assert [r["epoch"] for r in table.read(spark, 14, of=spark.createDataFrame([(1,)], "key long")).collect()] == [13]
    # Eighteen single epochs are no longer read.
    assert [path.rpartition("=")[2] for path in table.runs(20)] == ["-1--1", "0-8", "9-17", "18-18", "19-19"]


class _Passes:
    """Stands for a stream and keeps the functions that its tasks would run."""

    def __init__(self):
        self.functions = []

    def mapInArrow(self, function, _):
        self.functions.append(function)
        return self

    def __getattr__(self, _):
        return lambda *_: self


def test_tasks_hand_on_their_counts_before_they_hold_all_rows(spark):
    passes = _Passes()
    updates.count_copies(passes)
    held, given = 0, 0

    def parts():
        nonlocal held
        for start in range(0, 600_000, 10_000):
            held = max(held, start - given)
            ids = [f"O{n // 2}" for n in range(start, start + 10_000)]
            names = [*RAW_COLUMNS, "copies", "received_at", "batch_id"]
            yield pa.record_batch([pa.array(ids)] * len(RAW_COLUMNS) + [pa.array([1] * 10_000)] * 3, names)

    counts = []
    for part in passes.functions[0](parts()):
        given += sum(part["copies"].to_pylist())
        counts.append(part)
    assert given == 600_000 and held < 250_000
    whole = pa.Table.from_batches(passes.functions[1](iter(counts)))
    assert whole.num_rows == 300_000 and set(whole["copies"].to_pylist()) == {2}
