"""New, repeated and lost keys from month to month, estimated from stored summaries of each batch.

A summary holds a theta sketch of every candidate key. Sketches can be merged, intersected and
subtracted, so months are compared without reading a single earlier row again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import utc_month
from orderflow.functions.sketches import pair_text

#: log2 of the keys a sketch keeps: 2^14, for about 0.8% standard error of the keys compared.
THETA_LG_K = 14
CANDIDATES = {name: [name] for name in ("order_id", "sku", "customer_id", "customer_email")} | {"order_id+sku": ["order_id", "sku"]}


def batch_keys(updates: DataFrame) -> DataFrame:
    """One row per batch, month of arrival and candidate: the rows and a sketch of the keys."""
    # Sketches pass over empty text, so a prefix makes it count.
    sketches = [F.theta_sketch_agg(F.concat(F.lit("="), pair_text(cols)), THETA_LG_K).alias(name) for name, cols in CANDIDATES.items()]
    held = updates.groupBy("batch_id", utc_month("received_at").alias("month")).agg(F.count(F.lit(1)).alias("rows"), *sketches)
    each = F.array(*[F.struct(F.lit(name).alias("candidate"), F.col(f"`{name}`").alias("keys")) for name in CANDIDATES])
    return held.select("batch_id", "month", "rows", F.inline(each))


def month_changes(batches: DataFrame) -> DataFrame:
    """Per month and candidate: the rows, and estimates of its distinct keys, of those that the month
    before lacks or has too, and of those it has lost. A month after one without rows has only new keys."""
    months = batches.groupBy("month", "candidate").agg(F.sum("rows").alias("rows"), F.theta_union_agg("keys", THETA_LG_K).alias("keys"))
    before = months.select(F.add_months("month", 1).alias("month"), "candidate", F.col("keys").alias("earlier"))
    keys, earlier = F.col("keys"), F.col("earlier")

    def estimate(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    return months.join(before, ["month", "candidate"], "left").select(
        "month", "candidate", "rows",
        estimate(keys).alias("distinct_keys"),
        F.when(earlier.isNull(), estimate(keys)).otherwise(estimate(F.theta_difference(keys, earlier))).alias("new_keys"),
        estimate(F.theta_intersection(keys, earlier)).alias("repeated_keys"),
        estimate(F.theta_difference(earlier, keys)).alias("lost_keys"),
    )
