"""Read-only profiles of raw order lines.

Simple counts are fused into one aggregate (one scan). Exact distinct counts run as their own
aggregates so their shuffles carry only the columns they need; approximate counts use
HyperLogLog++ sketches that merge map-side and never shuffle raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import is_blank, read_date, read_decimal, read_int, ts_shape
from orderflow.functions.sketches import SKETCH_LG_K, distinct_estimate, pair_text
from orderflow.operators.dedup import distinct_with_copies
from orderflow.schemas import RAW_COLUMNS

KEY_CANDIDATES = ["order_id", "sku", "customer_id", "customer_email"]
VALUE_COUNT_FIELDS = ["status", "category", "currency", "country", "channel"]
WHOLE_NUMBER = r"^-?[0-9]+\z"
PLAIN_PRICE = r"^[0-9]+([.][0-9]+)?\z"


def _metrics(one_row: DataFrame, names: Sequence[str]) -> DataFrame:
    """A one-row frame of counts as (metric, value) rows, in the given order."""
    rows = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value")) for n in names]
    return one_row.select(F.inline(F.array(*rows)))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("total_rows"))


def column_counts(raw: DataFrame) -> DataFrame:
    """One scan: totals, blanks per column, quantity, price, date and timestamp-shape counts."""
    shape = ts_shape("order_ts")
    aggs: list[Column] = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(is_blank(c)).alias(f"missing_{c}") for c in RAW_COLUMNS]
    aggs += [
        F.count_if(read_int("qty") <= 0).alias("zero_or_negative_qty"),
        F.count_if(~F.coalesce(F.col("qty").rlike(WHOLE_NUMBER), F.lit(False))).alias("qty_not_whole"),
        F.count_if(read_decimal("unit_price") == 0).alias("zero_price"),
        F.count_if(read_decimal("unit_price") == 999999).alias("placeholder_999999"),
        F.count_if(~F.coalesce(F.col("unit_price").rlike(PLAIN_PRICE), F.lit(False))).alias("price_not_a_number"),
        F.count_if(read_date("fx_reference_date").isNull()).alias("invalid_fx_dates"),
        F.count_if(shape == "iso").alias("ts_iso"),
        F.count_if(shape == "epoch").alias("ts_epoch"),
        F.count_if(shape == "day_first").alias("ts_day_first"),
        F.count_if(shape == "other").alias("ts_other"),
    ]
    return raw.agg(*aggs)


def duplicate_counts(raw: DataFrame, cols: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """total_rows, unique_rows (NULL equal to NULL), duplicate_rows and duplicate_rows_skip_null
    (where rows holding any NULL count as duplicates, as a multi-column COUNT(DISTINCT) does)."""
    groups = distinct_with_copies(raw.select(*cols), cols, "_n")
    no_null = F.lit(True)
    for c in cols:
        no_null = no_null & F.col(c).isNotNull()
    one = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
        F.count(F.lit(1)).alias("unique_rows"),
        F.count_if(no_null).alias("_unique_no_null"),
    )
    return one.select(
        "total_rows",
        "unique_rows",
        (F.col("total_rows") - F.col("unique_rows")).alias("duplicate_rows"),
        (F.col("total_rows") - F.col("_unique_no_null")).alias("duplicate_rows_skip_null"),
    )


def key_counts(raw: DataFrame, candidates: Sequence[str | Sequence[str]] = (*KEY_CANDIDATES, ("order_id", "sku"))) -> DataFrame:
    """Exact distinct non-NULL values per candidate key; a tuple candidate counts pairs with no NULL."""
    counts = []
    for cand in candidates:
        cols = [cand] if isinstance(cand, str) else list(cand)
        # Each candidate reads its own columns: several distinct counts in one aggregate repeat every row.
        keys = raw.select(*cols).dropna().distinct()
        counts.append(keys.agg(F.count(F.lit(1))).scalar().alias("distinct_" + "_".join(cols)))
    return raw.sparkSession.range(1).select(*counts)


def approx_key_counts(raw: DataFrame, candidates: Sequence[str | Sequence[str]] = (*KEY_CANDIDATES, ("order_id", "sku")), lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(candidate, total_rows, approx_distinct): sketch estimates of distinct non-NULL keys.

    Sketches are built per task and merged, so raw values never cross the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    names = []
    for cand in candidates:
        cols = [cand] if isinstance(cand, str) else list(cand)
        names.append("+".join(cols))
        expr = F.col(cols[0]) if len(cols) == 1 else pair_text(cols)
        aggs.append(distinct_estimate(expr, lg_k).alias(f"a{len(names)}"))
    one = raw.agg(*aggs)
    rows = [
        F.struct(F.lit(n).alias("candidate"), F.col("total_rows").cast("long").alias("total_rows"), F.col(f"a{i}").alias("approx_distinct"))
        for i, n in enumerate(names, start=1)
    ]
    return one.select(F.inline(F.array(*rows)))


def value_counts(raw: DataFrame, fields: Sequence[str] = VALUE_COUNT_FIELDS) -> DataFrame:
    """(field, value, how_many) for every raw value of each field, NULL included, in one scan."""
    long = raw.select(*fields).unpivot([], list(fields), "field", "value")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).cast("long").alias("how_many"))


def ranges(raw: DataFrame) -> DataFrame:
    """Smallest and largest quantity, price and rate date, read as numbers and dates."""
    qty, price, day = read_int("qty"), read_decimal("unit_price"), read_date("fx_reference_date")
    return raw.agg(
        F.min(qty).alias("min_qty"), F.max(qty).alias("max_qty"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.min(day).alias("earliest_fx_date"), F.max(day).alias("latest_fx_date"),
    )


PROFILE_METRICS = (
    ["total_rows", "unique_rows", "duplicate_rows", "duplicate_rows_skip_null"]
    + [f"missing_{c}" for c in RAW_COLUMNS]
    + [f"distinct_{c}" for c in KEY_CANDIDATES]
    + ["distinct_order_id_sku"]
    + ["zero_or_negative_qty", "qty_not_whole", "zero_price", "placeholder_999999", "price_not_a_number", "invalid_fx_dates"]
    + ["ts_iso", "ts_epoch", "ts_day_first", "ts_other"]
)


def profile(raw: DataFrame) -> DataFrame:
    """The full profile as (metric, value) rows."""
    cols = column_counts(raw)
    dups = duplicate_counts(raw)
    keys = key_counts(raw)
    col_names = [n for n in PROFILE_METRICS if n in cols.columns and n != "total_rows"]
    return (
        _metrics(dups, ["total_rows", "unique_rows", "duplicate_rows", "duplicate_rows_skip_null"])
        .unionByName(_metrics(cols, col_names))
        .unionByName(_metrics(keys, keys.columns))
    )


def missing_profile(raw: DataFrame, cols: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row: NULL-or-blank count per column, as ``null_<column>``."""
    return raw.agg(*[F.count_if(is_blank(c)).cast("long").alias(f"null_{c}") for c in cols])


def field_counts(raw: DataFrame, field: str) -> DataFrame:
    """(<field>, how_many): every raw value with its count, NULL included, most frequent first."""
    counts = raw.groupBy(field).agg(F.count(F.lit(1)).cast("long").alias("how_many"))
    return counts.orderBy(F.col("how_many").desc(), F.col(field).asc_nulls_first())


def integer_profile(raw: DataFrame, col: str = "qty") -> DataFrame:
    v = read_int(col)
    return raw.agg(
        F.min(v).alias(f"min_{col}"),
        F.max(v).alias(f"max_{col}"),
        F.count_if(v <= 0).cast("long").alias("zero_or_negative"),
        F.count_if(~F.coalesce(F.col(col).rlike(WHOLE_NUMBER), F.lit(False))).cast("long").alias("not_a_whole_number"),
    )


def number_profile(raw: DataFrame, col: str = "unit_price", sentinel: float = 999999) -> DataFrame:
    v = read_decimal(col)
    return raw.agg(
        F.min(v).alias("min_price"),
        F.max(v).alias("max_price"),
        F.count_if(v == 0).cast("long").alias("zero_price"),
        F.count_if(v == float(sentinel)).cast("long").alias(f"placeholder_{int(sentinel)}"),
        F.count_if(~F.coalesce(F.col(col).rlike(PLAIN_PRICE), F.lit(False))).cast("long").alias("not_a_number"),
    )


def date_profile(raw: DataFrame, col: str = "fx_reference_date") -> DataFrame:
    v = read_date(col)
    return raw.agg(
        F.min(v).alias("earliest_fx_date"),
        F.max(v).alias("latest_fx_date"),
        F.count_if(v.isNull()).cast("long").alias("invalid_dates"),
    )


def key_profile(raw: DataFrame) -> DataFrame:
    """total_rows and exact distinct counts of the candidate keys; a key's count equals total_rows."""
    keys = key_counts(raw)
    total = raw.agg(F.count(F.lit(1)))
    return keys.select(total.scalar().cast("long").alias("total_rows"), *[F.col(c).cast("long") for c in keys.columns])
