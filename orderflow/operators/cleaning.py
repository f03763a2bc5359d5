"""The cleaning split: raw order lines into typed clean lines and a quarantine with a reason.

Rows equal in all 14 raw text columns are counted once (see ``orderflow.operators.dedup``), and
the row rules are evaluated once per distinct row. For a group of ``n`` copies:

* the first ``n - 1`` copies are quarantined as ``duplicate row``;
* the remaining copy gets the reason of the first row rule it breaks, or is clean.

Because the rules only look at the raw text, all copies of a row would get the same reason,
so deciding it once per distinct row is exact. Every count the cleaning reports need (funnel,
reconciliation, reasons per day) is an aggregate over the tagged distinct rows and never
expands copies again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import is_blank, read_order_ts, utc_date
from orderflow.operators.dedup import DEFAULT_CHUNK_ROWS, expand_range, split_by_copies
from orderflow.operators.rules import DUPLICATE_ROW, MISSING_CATEGORY, MISSING_CUSTOMER_ID, REJECT_REASONS, Rule, first_reason, order_line_rules
from orderflow.operators.typed import typed_columns
from orderflow.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS

COPIES = "copies"
REASON = "reject_reason"


def tag_lines(raw: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Distinct raw rows with ``copies`` and the ``reject_reason`` of the kept copy (NULL if clean)."""
    rules = order_line_rules() if rules is None else rules
    alone, counted = split_by_copies(raw, RAW_COLUMNS, COPIES)
    distinct = alone.withColumn(COPIES, F.lit(1).cast("long")).unionByName(counted)
    return distinct.withColumn(REASON, first_reason(rules))


def clean_lines(tagged: DataFrame, keep_raw: bool = False, exact_money: bool = False) -> DataFrame:
    """Typed clean lines: one per distinct raw row that no rule rejects.

    With ``keep_raw`` the raw text columns ride along with a ``raw_`` prefix. With ``exact_money``
    money is decimal(18,2) instead of double.
    """
    kept = tagged.filter(F.col(REASON).isNull())
    cols = typed_columns(exact_money=exact_money)
    if keep_raw:
        cols += [F.col(c).alias("raw_" + c) for c in RAW_COLUMNS]
    return kept.select(*cols)


def quarantine_lines(tagged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The rejected raw rows with their reason: extra copies, then rows a later rule rejects."""
    dup_rows = expand_range(
        tagged.filter(F.col(COPIES) > 1).select(*RAW_COLUMNS, COPIES),
        F.lit(2),
        F.col(COPIES),
        "_copy",
        chunk_rows,
    ).select(*RAW_COLUMNS, F.lit(DUPLICATE_ROW).alias(REASON))
    ruled = tagged.filter(F.col(REASON).isNotNull()).select(*RAW_COLUMNS, REASON)
    return dup_rows.unionByName(ruled)


def recovery_candidates(tagged: DataFrame) -> DataFrame:
    """Lines rejected for a missing category or customer id, with the value most clean lines of the
    same sku, or of the same e-mail address, agree on (NULL if none or several lead)."""
    clean = clean_lines(tagged)
    email = F.lower(F.trim("customer_email"))
    by_sku = _recovered(tagged, clean, MISSING_CATEGORY, F.col("sku"), F.col("category"))
    by_email = _recovered(tagged, clean, MISSING_CUSTOMER_ID, email, F.col("customer_id").cast("string"))
    return by_sku.unionByName(by_email)


def _recovered(tagged: DataFrame, clean: DataFrame, reason: str, key: F.Column, value: F.Column) -> DataFrame:
    """Lines rejected for ``reason`` with the leading ``value`` of the clean lines that share their ``key``."""
    votes = clean.select(key.alias("_key"), value.alias("_value")).where(~is_blank("_key") & F.col("_value").isNotNull())
    votes = votes.groupBy("_key", "_value").agg(F.count(F.lit(1)).alias("_n"))
    # Values with equal counts are merged first, so that a tie shows without sorting a key's values.
    levels = votes.groupBy("_key", "_n").agg(F.count(F.lit(1)).alias("_values"), F.min("_value").alias("_value"))
    led = levels.groupBy("_key").agg(F.max(F.struct("_n", "_values", "_value")).alias("_top"), F.sum(F.col("_n") * F.col("_values")).alias("_all"))
    lines = tagged.where(F.col(REASON) == reason).select(*RAW_COLUMNS, REASON, key.alias("_key"))
    return lines.join(led, "_key", "left").select(
        *RAW_COLUMNS, REASON,
        F.when(F.col("_top._values") == 1, F.col("_top._value")).alias("suggested_value"),
        F.coalesce("_top._n", F.lit(0)).cast("long").alias("supporting_lines"),
        F.coalesce("_all", F.lit(0)).cast("long").alias("fellow_lines"),
    )


def _quarantined_per_row() -> F.Column:
    """Quarantined copies of one tagged row: the extra copies plus the kept one if it is rejected."""
    return (F.col(COPIES) - 1) + F.when(F.col(REASON).isNotNull(), 1).otherwise(0)


def reason_counts(tagged: DataFrame) -> DataFrame:
    """One row with the raw total and the number of rows per reject reason (all six, zeros kept)."""
    aggs = [F.sum(COPIES).alias("raw_rows"), F.sum(F.col(COPIES) - 1).alias("q_0")]
    for i, reason in enumerate(REJECT_REASONS[1:], start=1):
        aggs.append(F.count_if(F.col(REASON) == reason).alias(f"q_{i}"))
    return tagged.agg(*aggs).select(
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        *[F.coalesce(F.col(f"q_{i}"), F.lit(0)).cast("long").alias(f"q_{i}") for i in range(len(REJECT_REASONS))],
    )


def funnel(tagged: DataFrame) -> DataFrame:
    """Rows removed and rows left after each rule, in rule order; one row per rule, zeros included."""
    counts = reason_counts(tagged)
    rows = []
    removed_so_far = F.lit(0).cast("long")
    for i, reason in enumerate(REJECT_REASONS):
        removed_so_far = removed_so_far + F.col(f"q_{i}")
        rows.append(
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(reason).alias("reject_reason"),
                F.col(f"q_{i}").alias("quarantined"),
                (F.col("raw_rows") - removed_so_far).alias("remaining"),
            )
        )
    return counts.select(F.inline(F.array(*rows))).select(
        F.col("step").cast("int"), "reject_reason", F.col("quarantined").cast("long"), F.col("remaining").cast("long")
    )


def breakdown(tagged: DataFrame) -> DataFrame:
    """Quarantined rows per reject reason, for the reasons that occur."""
    counts = reason_counts(tagged)
    rows = [F.struct(F.lit(r).alias("reject_reason"), F.col(f"q_{i}").alias("how_many")) for i, r in enumerate(REJECT_REASONS)]
    return counts.select(F.inline(F.array(*rows))).filter(F.col("how_many") > 0)


def reconcile(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """Raw, clean and quarantined row counts; raw is counted from the input itself."""
    raw_count = raw.agg(F.count(F.lit(1)))
    both = tagged.agg(
        F.count_if(F.col(REASON).isNull()).alias("clean"),
        F.coalesce(F.sum(_quarantined_per_row()), F.lit(0)).alias("quarantine"),
    ).select(raw_count.scalar().alias("raw"), "clean", "quarantine")
    return both.select(
        F.inline(
            F.array(
                F.struct(F.lit("raw").alias("bucket"), F.col("raw").cast("long").alias("rows")),
                F.struct(F.lit("clean").alias("bucket"), F.col("clean").cast("long").alias("rows")),
                F.struct(F.lit("quarantine").alias("bucket"), F.col("quarantine").cast("long").alias("rows")),
            )
        )
    )


def quarantine_by_day(tagged: DataFrame) -> DataFrame:
    """Per UTC order day (NULL for unreadable times): raw rows, quarantined rows and their share."""
    day = utc_date(read_order_ts(F.col("order_ts"))).alias("order_day")
    per = tagged.groupBy(day).agg(
        F.sum(COPIES).cast("long").alias("raw_rows"),
        F.sum(_quarantined_per_row()).cast("long").alias("quarantined"),
    )
    return per.select("order_day", "raw_rows", "quarantined", (F.col("quarantined") / F.col("raw_rows")).alias("quarantine_share"))


def repeated_line_keys(clean: DataFrame) -> DataFrame:
    """(order_id, sku) pairs held by two or more clean lines."""
    return (
        clean.groupBy("order_id", "sku")
        .agg(F.count(F.lit(1)).alias("lines"))
        .filter(F.col("lines") > 1)
    )


_SIMPLE_TYPE = {"StringType": "string", "LongType": "bigint", "IntegerType": "int", "DoubleType": "double", "DateType": "date", "TimestampType": "timestamp"}


def schema_report(tagged: DataFrame) -> DataFrame:
    """Per clean column: type name, non-NULL count and values lost when text was typed."""
    lines = clean_lines(tagged, keep_raw=True)
    aggs = []
    for name in CLEAN_COLUMNS:
        aggs.append(F.count(F.col(name)).alias(f"nn_{name}"))
        if name in RAW_COLUMNS and CLEAN_SCHEMA[name].dataType.typeName() != "string":
            lost = F.count_if(~is_blank(F.col("raw_" + name)) & F.col(name).isNull())
        else:
            lost = F.lit(0)
        aggs.append(lost.alias(f"lost_{name}"))
    one = lines.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("col_name"),
            F.lit(_SIMPLE_TYPE[type(CLEAN_SCHEMA[name].dataType).__name__]).alias("data_type"),
            F.col(f"nn_{name}").cast("long").alias("non_null"),
            F.col(f"lost_{name}").cast("long").alias("lost_in_cast"),
        )
        for name in CLEAN_COLUMNS
    ]
    return one.select(F.inline(F.array(*rows)))
