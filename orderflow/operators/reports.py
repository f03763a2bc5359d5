"""EUR reports over converted order lines (``amount_eur``).

Every report is a hash aggregate on its keys with map-side partial aggregation, so a hot key
(one reseller holding a large share of lines) is reduced inside each task before the shuffle.
Sums are rounded once, after aggregation, with halves away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import round_money, utc_month
from orderflow.functions.sketches import distinct_estimate

COMPLETED = "completed"
REFUNDED = "refunded"
DEFAULT_CATEGORIES = ("Books", "Electronics")
DEFAULT_THRESHOLD = 40000.0


def with_status(df: DataFrame, statuses: Sequence[str] = (COMPLETED,)) -> DataFrame:
    """Lines whose status is exactly one of ``statuses`` (case-sensitive, untrimmed)."""
    return df.filter(F.col("status").isin(list(statuses)))


def in_categories(df: DataFrame, categories: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    return df.filter(F.col("category").isin(list(categories)))


def eur_sum(col: str = "amount_eur") -> Column:
    """Unrounded sum, NULLs ignored (NULL when every value is NULL)."""
    return F.sum(F.col(col))


def spend_by(
    converted: DataFrame,
    by: str = "customer_id",
    statuses: Sequence[str] = (COMPLETED,),
    out: str = "total_spend_eur",
    ordered: bool = True,
) -> DataFrame:
    """Rounded EUR total per ``by`` over lines with the given statuses, highest first.

    With ``ordered=False`` the rows are left unsorted, for writing a table that readers sort.
    """
    agg = with_status(converted, statuses).groupBy(by).agg(round_money(eur_sum()).alias(out))
    return agg.orderBy(F.col(out).desc_nulls_last(), F.col(by).asc_nulls_last()) if ordered else agg


def revenue_above(
    converted: DataFrame,
    by: str = "country",
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    threshold: float = DEFAULT_THRESHOLD,
    ordered: bool = True,
) -> DataFrame:
    """EUR revenue per ``by`` over completed lines of the pooled categories, keeping groups whose
    unrounded sum is strictly above ``threshold``; highest first unless ``ordered=False``."""
    sums = in_categories(with_status(converted), categories).groupBy(by).agg(eur_sum().alias("_s"))
    kept = sums.filter(F.col("_s") > F.lit(float(threshold))).select(by, round_money("_s").alias("revenue_eur"))
    return kept.orderBy(F.col("revenue_eur").desc(), F.col(by).asc_nulls_last()) if ordered else kept


def revenue_by(converted: DataFrame, keys: Sequence[str | Column], statuses: Sequence[str] = (COMPLETED,)) -> DataFrame:
    """Line count and rounded EUR revenue per key combination (NULL is its own group)."""
    return with_status(converted, statuses).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), round_money(eur_sum()).alias("revenue_eur")
    )


def retention(converted: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who buy, what they spend and their
    share of the customers who started that month.

    Lines are summed per customer and month first, so the windows see few rows of each customer.
    """
    lines = with_status(converted).where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    monthly = lines.groupBy("customer_id", utc_month("order_ts").alias("month")).agg(eur_sum().alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = monthly.select("month", "amount", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), round_money(F.sum("amount")).alias("revenue_eur")
    )
    started = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("customers") / started)


def monthly_revenue_by_category(converted: DataFrame) -> DataFrame:
    month = utc_month("order_ts").alias("month")
    return revenue_by(converted, [month, F.col("category")])


def spend_by_month(converted: DataFrame) -> DataFrame:
    """Completed EUR spend per customer and UTC calendar month of the order time (NULL month for
    unreadable times), rounded once per group."""
    return with_status(converted).groupBy("customer_id", utc_month("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), round_money(eur_sum()).alias("spend_eur")
    )


def order_totals(converted: DataFrame) -> DataFrame:
    return with_status(converted).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), round_money(eur_sum()).alias("order_eur")
    )


def refunds_by_customer(converted: DataFrame) -> DataFrame:
    return with_status(converted, (REFUNDED,)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("refunded_lines"), round_money(eur_sum()).alias("refunded_eur")
    )


def refund_share_by_category(converted: DataFrame) -> DataFrame:
    """Completed and refunded EUR per category and the refunded share R / (C + R)."""
    sums = with_status(converted, (COMPLETED, REFUNDED)).groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, F.col("amount_eur"))), F.lit(0.0)).alias("c"),
        F.coalesce(F.sum(F.when(F.col("status") == REFUNDED, F.col("amount_eur"))), F.lit(0.0)).alias("r"),
    )
    return sums.select(
        "category",
        round_money("c").alias("completed_eur"),
        round_money("r").alias("refunded_eur"),
        F.when((F.col("c") + F.col("r")) != 0, F.col("r") / (F.col("c") + F.col("r"))).alias("refund_share"),
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of ``k`` rows
    per partition, so only those few rows reach the final ranking step.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_customers(spend: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_spend_eur").desc(), F.col("customer_id").asc_nulls_last()]
    ranked = top_k(spend.filter(F.col("total_spend_eur").isNotNull()), k, order)
    return ranked.select("rank", "customer_id", "total_spend_eur")


def top_products(converted: DataFrame, k: int = 20) -> DataFrame:
    sums = with_status(converted).groupBy("sku").agg(F.count(F.lit(1)).alias("lines"), eur_sum().alias("_s"))
    order = [F.col("_s").desc(), F.col("sku").asc_nulls_last()]
    ranked = top_k(sums.filter(F.col("_s").isNotNull()), k, order)
    return ranked.select("rank", "sku", "lines", round_money("_s").alias("revenue_eur"))


def approx_customers(lines: DataFrame, by: str = "country", lg_k: int = 14) -> DataFrame:
    """Exact line count and a HyperLogLog sketch estimate of distinct customers per ``by``.

    With 2^14 buckets the relative standard error is about 0.8%, well inside a 5% band; each
    sketch is a few kilobytes, built per task and merged, and can be kept and merged again.
    """
    return with_status(lines).groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        distinct_estimate(F.col("customer_id"), lg_k).alias("approx_customers"),
    )


def spend_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose spend differs between two versions (NULL equal to NULL; a missing side is NULL)."""
    b = before.select("customer_id", F.col("total_spend_eur").alias("spend_before"))
    a = after.select(F.col("customer_id").alias("_cid"), F.col("total_spend_eur").alias("spend_after"))
    both = b.join(a, b["customer_id"].eqNullSafe(a["_cid"]), "full_outer")
    out = both.select(
        F.coalesce(F.col("customer_id"), F.col("_cid")).alias("customer_id"),
        "spend_before",
        "spend_after",
        round_money(F.col("spend_after") - F.col("spend_before")).alias("change"),
    )
    return out.filter(~F.col("spend_before").eqNullSafe(F.col("spend_after")))
