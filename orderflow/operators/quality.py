"""Post-run checks: rate coverage, report sanity and the one-row quality report.

Checks return numbers and never raise; deciding to fail a run is the caller's choice.
Counts use ``count_if`` so an empty input gives 0 rather than NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.reports import DEFAULT_THRESHOLD, in_categories, with_status


def _rate_keys(rates: DataFrame) -> DataFrame:
    return rates.select(F.col("fx_date").alias("_fx_date"), F.col("currency").alias("_fx_currency")).distinct()


def _no_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    keys = _rate_keys(rates)
    cond = (F.col("fx_reference_date") == F.col("_fx_date")) & (F.col("currency") == F.col("_fx_currency"))
    return lines.join(keys, cond, "left_anti")


def missing_rate_keys(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct (date, currency) pairs of the lines with no rate row; a NULL part always counts."""
    pairs = lines.select("fx_reference_date", "currency").distinct()
    return _no_rate(pairs, rates).agg(F.count(F.lit(1)).cast("long").alias("orders_missing_a_rate"))


def missing_rate_rows(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines that would drop out of EUR conversion for lack of a rate."""
    return _no_rate(lines.select("fx_reference_date", "currency"), rates).agg(
        F.count(F.lit(1)).cast("long").alias("missing_rates")
    )


def spend_summary(spend: DataFrame) -> DataFrame:
    """Customers in the spend report and the grand total of the already rounded totals."""
    return spend.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.round(F.sum("total_spend_eur"), 2).alias("grand_total_eur"),
    )


def spend_sanity(spend: DataFrame) -> DataFrame:
    """Rows without a customer id and rows with a total below zero (zero and NULL are fine)."""
    return spend.agg(
        F.count_if(F.col("customer_id").isNull()).cast("long").alias("null_customers"),
        F.count_if(F.col("total_spend_eur") < 0).cast("long").alias("bad_totals"),
    )


def rates_summary(rates: DataFrame) -> DataFrame:
    return rates.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("fx_date").alias("first_date"),
        F.max("fx_date").alias("last_date"),
    )


def _message() -> F.Column:
    return F.format_string(
        "Data quality — missing_rates=%d, negatives=%d, customers=%d, countries=%d",
        "missing_rates", "negatives", "customers", "countries",
    )


def reports_by_day(lines: DataFrame, rates: DataFrame, days: DataFrame) -> DataFrame:
    """One quality report with the grand total for each ``run_date`` of ``days``.

    ``rates`` holds a rate table for every run_date. Amounts are summed by customer or country, rate
    date and currency first. The sums of one customer are brought together before they meet the days'
    rates, a month of them in one row, so that no row is shuffled once for every day.
    """
    day, rate_key = ["run_date"], ["fx_date", "currency"]
    lines = lines.withColumnRenamed("fx_reference_date", "fx_date")

    names = {number: f"day_{number}" for number in range(1, 32)}
    of_day = [F.max(F.when(F.dayofmonth("run_date") == number, F.col("rate_to_eur"))).alias(name) for number, name in names.items()]
    known = F.expr("bit_or(shiftleft(1L, day(run_date) - 1))").alias("known")
    # One row for each rate date, currency and month: few, however many lines there are.
    months = F.broadcast(rates.groupBy(*rate_key, F.trunc("run_date", "month").alias("month")).agg(known, *of_day))

    def totals(some: DataFrame, by: str) -> DataFrame:
        sums = some.groupBy(by, *rate_key).agg(F.sum("line_total").alias("amount")).repartition(by)
        eur = [F.sum(F.col("amount") / F.col(name)).alias(name) for name in names.values()]
        wide = sums.join(months, rate_key).groupBy(by, "month").agg(F.bit_or("known").alias("known"), *eur)
        each = [
            F.struct(F.date_add("month", number - 1).alias("run_date"), F.col(name).alias("eur"), (F.getbit("known", F.lit(number - 1)) == 1).alias("is_known"))
            for number, name in names.items()
        ]
        return wide.select(by, F.inline(F.array(*each))).where("is_known").drop("is_known")

    completed = with_status(lines)
    spend = totals(completed, "customer_id").withColumn("eur", F.round("eur", 2)).groupBy(*day).agg(
        F.count_if(F.col("eur") < 0).alias("negatives"), F.count(F.lit(1)).alias("customers"), F.round(F.sum("eur"), 2).alias("grand_total_eur")
    )
    countries = totals(in_categories(completed), "country").where(F.col("eur") > DEFAULT_THRESHOLD).groupBy(*day).agg(F.count(F.lit(1)).alias("countries"))
    keys = lines.groupBy(*rate_key).agg(F.count(F.lit(1)).alias("n"))
    rated = keys.join(rates, rate_key).groupBy(*day).agg(F.sum("n").alias("rated"))
    found = days.join(rated, day, "left").join(spend, day, "left").join(countries, day, "left")
    found = found.withColumn("missing_rates", keys.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar() - F.coalesce("rated", F.lit(0)))
    found = found.fillna(0, ["negatives", "customers", "countries"])
    return found.select("run_date", "missing_rates", "negatives", "customers", "countries", "grand_total_eur", F.concat(_today(F.col("run_date")), _message()).alias("message"))


def _today(day: F.Column) -> F.Column:
    return F.format_string("This is today's report (%s): ", day.cast("string"))


def quality_report(
    lines: DataFrame,
    rates: DataFrame,
    spend: DataFrame,
    revenue: DataFrame,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """One row: missing_rates, negatives, customers, countries and a readable message."""
    missing = missing_rate_rows(lines, rates)
    countries = revenue.agg(F.count(F.lit(1)).cast("long"))
    one = spend.agg(
        F.count_if(F.col("total_spend_eur") < 0).cast("long").alias("negatives"),
        F.count(F.lit(1)).cast("long").alias("customers"),
    ).select(missing.scalar().alias("missing_rates"), "negatives", "customers", countries.scalar().alias("countries"))
    message = _message()
    if run_date is not None:
        day = run_date.isoformat() if isinstance(run_date, dt.date) else str(run_date)
        message = F.concat(_today(F.lit(day)), message)
    return one.select("missing_rates", "negatives", "customers", "countries", message.alias("message"))
