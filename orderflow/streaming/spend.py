"""Customer spend kept current per line key while update batches stream in.

Exact copies always share ``order_id + sku``, and every cleaning rule looks at one row, so the
clean lines of one key depend on that key's rows alone. A batch only replaces the keys it
touches: it takes back their previous amounts and adds the new ones. Amounts stay in their own
currency, by rate date, and are converted when the report is read, so that a corrected quote
restates earlier spend too. Sums are decimals, so adding and taking back is exact and the order
of batches does not matter.

State, under one root (all written per epoch, so a replayed batch overwrites its own output; epoch -1
holds the starting lines, and small epochs are merged into larger ones):

* ``_lines``: what each key adds since its latest change.
* ``_loose``: rows whose key has a NULL part; they never match, so they are only added once.
* ``_changes``: how each batch changed the amounts; their sum over all epochs is the spend.
* ``customer_spend_eur``: the report after each batch, at the rates known then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions import round_money
from orderflow.operators import rates as fx
from orderflow.operators.cleaning import clean_lines, tag_lines
from orderflow.operators.incremental import KEY, key_winners
from orderflow.operators.membership import not_in
from orderflow.operators.reports import COMPLETED
from orderflow.schemas import RAW_COLUMNS, RAW_SCHEMA, UPDATE_COLUMNS
from orderflow.session import checkpoint_root
from orderflow.sources.tables import stage
from orderflow.streaming.epochs import MergedEpochs, VersionedTable, path_exists

BASE_EPOCH = -1
NULL_KEY = "order_id IS NULL OR sku IS NULL"
AMOUNT = T.DecimalType(38, 2)
#: Larger line totals would overflow the decimal sums. Each such value is counted on its own instead.
OUTSIZE = 1e25

#: What amounts are summed by. ``outsize`` is the line total itself beyond the limit, otherwise NULL.
SPEND_FIELDS = [
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("currency", T.StringType(), True),
    T.StructField("fx_reference_date", T.DateType(), True),
    T.StructField("outsize", T.DoubleType(), True),
]
SPEND_KEY = [field.name for field in SPEND_FIELDS]
SUM_FIELDS = [
    T.StructField("amount", AMOUNT, True),
    T.StructField("n_amounts", T.LongType(), True),
    T.StructField("n_lines", T.LongType(), True),
]
SUMS = [field.name for field in SUM_FIELDS]
CHANGE_SCHEMA = T.StructType(SPEND_FIELDS + SUM_FIELDS)
LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("epoch", T.LongType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("amounts", T.ArrayType(CHANGE_SCHEMA), True),
    ]
)
REPORT_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType(), True), T.StructField("total_spend_eur", T.DoubleType(), True)])


def _latest(lines: DataFrame) -> DataFrame:
    """The entry of each key's latest epoch."""
    entry = F.max_by(F.struct("epoch", "changed_at", "amounts"), "epoch").alias("entry")
    return lines.groupBy(*KEY).agg(entry).select(*KEY, "entry.*")


def _summed(changes: DataFrame) -> DataFrame:
    """Changes added up, one row per customer, currency and rate date."""
    return changes.groupBy(*SPEND_KEY).agg(*[F.sum(name).cast(field.dataType).alias(name) for name, field in zip(SUMS, SUM_FIELDS, strict=True)])


class KeyedSpendTables:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.lines = MergedEpochs(f"{root}/_lines", LINE_SCHEMA, _latest)
        self.loose = MergedEpochs(f"{root}/_loose", RAW_SCHEMA, DataFrame.distinct)
        self.changes = MergedEpochs(f"{root}/_changes", CHANGE_SCHEMA, _summed)
        self.published = VersionedTable(f"{root}/customer_spend_eur", REPORT_SCHEMA)

    def spend(self, spark: SparkSession, quotes: DataFrame) -> DataFrame:
        """The spend report at the current quotes: (customer_id, total_spend_eur), NULL when no
        amount was known."""
        return report(self.changes.read(spark), quotes)


def report(changes: DataFrame, quotes: DataFrame) -> DataFrame:
    """EUR spend per customer from summed changes. Amounts without a rate are left out."""
    held = changes.filter(F.col("n_lines") > 0)
    total = F.coalesce(F.col("outsize") * F.col("n_amounts"), F.col("amount").cast("double"))
    held = held.withColumn("line_total", F.when(F.col("n_amounts") > 0, total))
    rates = fx.sized_for_join(fx.build_fx_rates(changes, quotes))
    return fx.convert_to_eur(held, rates).groupBy("customer_id").agg(round_money(F.sum("amount_eur")).alias("total_spend_eur"))


def contributions(lines: DataFrame) -> DataFrame:
    """What each (order_id, sku) adds: completed amounts of its clean lines in their own currency.

    Lines without a currency or a rate date can never be converted and add nothing.
    """
    clean = clean_lines(tag_lines(lines.select(*RAW_COLUMNS)))
    completed = clean.filter((F.col("status") == COMPLETED) & F.col("currency").isNotNull() & F.col("fx_reference_date").isNotNull())
    usual = F.abs("line_total") < OUTSIZE
    return completed.withColumn("outsize", F.when(~usual, F.col("line_total"))).groupBy(*KEY, *SPEND_KEY).agg(
        F.coalesce(F.sum(F.when(usual, F.col("line_total")).cast(AMOUNT)), F.lit(0)).cast(AMOUNT).alias("amount"),
        F.count("line_total").alias("n_amounts"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def _entries(lines: DataFrame, changed: DataFrame, epoch: int) -> DataFrame:
    """An entry for every key of ``changed`` (with changed_at): what its ``lines`` add, if anything."""
    amounts = contributions(lines).groupBy(*KEY).agg(F.collect_list(F.struct(*SPEND_KEY, *SUMS)).alias("amounts"))
    return changed.select(*KEY, "changed_at").join(amounts, KEY, "left").withColumn("epoch", F.lit(epoch).cast("long"))


def start_state(start_lines: DataFrame, tables: KeyedSpendTables) -> None:
    """Write the starting entries, loose rows and amounts once (epoch -1)."""
    spark = start_lines.sparkSession
    if path_exists(spark, f"{tables.changes.runs(0)[0]}/_SUCCESS"):
        return
    raw = start_lines.select(*RAW_COLUMNS)
    keys = raw.where(f"NOT ({NULL_KEY})").select(*KEY).distinct().withColumn("changed_at", F.lit(None).cast("timestamp"))
    loose = stage(raw.where(NULL_KEY), "loose-lines")
    tables.lines.write(_entries(raw, keys, BASE_EPOCH), BASE_EPOCH)
    tables.loose.write(loose.distinct(), BASE_EPOCH)
    held = tables.lines.read(spark, before=0).select(F.inline("amounts"))
    tables.changes.write(_summed(held.unionByName(contributions(loose).drop(*KEY))), BASE_EPOCH)


def spend_batch(batch: DataFrame, epoch: int, tables: KeyedSpendTables, quotes: DataFrame | None = None) -> None:
    """Merge one batch into the state and, given quotes, write the report anew."""
    spark = batch.sparkSession
    changes = batch.select(*UPDATE_COLUMNS)
    winners = stage(key_winners(changes), "spend-winners")

    # What each changed key adds now. A change that arrived before that one comes too late.
    held = tables.lines.read(spark, before=epoch, of=winners.select(*KEY)).select(*KEY, F.col("changed_at").alias("_held_at"), "amounts")
    effective = winners.join(held, KEY, "left").filter(F.col("_held_at").isNull() | (F.col("changed_at") > F.col("_held_at")))
    effective = stage(effective.select(*KEY, "row", "changed_at", "amounts"), "spend-effective")
    removed = effective.select(F.inline("amounts")).select(*SPEND_KEY, *[F.negative(name).alias(name) for name in SUMS])

    # Rows whose key has a NULL part are added once unless an identical row is present.
    loose = not_in(changes.where(NULL_KEY).select(*RAW_COLUMNS).distinct(), tables.loose.read(spark, before=epoch), RAW_COLUMNS)
    loose = stage(loose, "loose-lines")
    entries = stage(_entries(effective.select("row.*"), effective, epoch), "spend-entries")

    tables.lines.write(entries, epoch)
    tables.loose.write(loose, epoch)
    added = entries.select(F.inline("amounts")).unionByName(contributions(loose).drop(*KEY))
    tables.changes.write(_summed(added.unionByName(removed)), epoch)
    if quotes is not None:
        tables.published.write(report(tables.changes.read(spark, before=epoch + 1), quotes), epoch)


def start_keyed_customer_spend(stream: DataFrame, start_lines: DataFrame, root: str, checkpoint: str, quotes: DataFrame | None = None) -> StreamingQuery:
    """Keep the spend state under ``root`` current and, given quotes, its report published after each batch."""
    checkpoint_root(stream.sparkSession)
    tables = KeyedSpendTables(root)
    start_state(start_lines, tables)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: spend_batch(df, epoch, tables, quotes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
