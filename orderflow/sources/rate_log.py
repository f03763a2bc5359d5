"""The logged calls to the rate service: one rate table labelled by the requested date, and a
per-date report of calls, failures and how far back the answered business day lies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import read_date

OK = 200
BASE = "EUR"
RESPONSE_SCHEMA = "struct<amount: double, base: string, date: string, rates: map<string, double>>"


def rates_from_responses(responses: DataFrame, symbols: Sequence[str] = ("RON",), base: str = BASE) -> DataFrame:
    """(fx_date, currency, rate_to_eur): per answered, readable request date, the base at 1.0 and
    each requested symbol at its latest answered number (ties: highest request_id).

    A later answer without the symbol never hides an earlier rate. The date is the one asked for,
    even when the answer names an earlier business day.
    """
    answers = responses.filter(F.col("http_status") == OK).select(
        read_date("request_date").alias("fx_date"),
        F.struct("requested_at", "request_id").alias("asked"),
        F.from_json("body", RESPONSE_SCHEMA)["rates"].alias("rates"),
    ).where(F.col("fx_date").isNotNull())
    named = [F.struct(F.lit(s).alias("currency"), F.try_element_at("rates", F.lit(s)).alias("rate")) for s in symbols if s != base]
    named.append(F.struct(F.lit(base).alias("currency"), F.lit(1.0).alias("rate")))
    found = answers.select("fx_date", "asked", F.inline(F.array(*named))).where(F.col("rate").isNotNull())
    return found.groupBy("fx_date", "currency").agg(F.max_by("rate", "asked").alias("rate_to_eur"))


def rate_fetch_report(responses: DataFrame) -> DataFrame:
    """Per request_date text: calls, failed calls, answered, the answer's business day, how many
    days back it lies and whether answers restated the RON rate."""
    ok = F.col("http_status") == OK
    parsed = responses.select(
        "request_date", "http_status", "requested_at", "request_id",
        F.when(ok, F.from_json("body", RESPONSE_SCHEMA)).alias("r"),
    )
    per = parsed.groupBy("request_date").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_if(~ok).cast("long").alias("failed_calls"),
        (F.count_if(ok) > 0).alias("answered"),
        F.max_by(F.col("r.date"), F.when(ok, F.struct("requested_at", "request_id"))).alias("_body_date"),
        F.count_distinct(F.when(ok, F.try_element_at(F.col("r.rates"), F.lit("RON")))).alias("_ron_rates"),
    )
    body_date = F.when(F.col("answered"), read_date("_body_date"))
    return per.select(
        "request_date", "calls", "failed_calls", "answered",
        body_date.alias("body_date"),
        F.datediff(read_date("request_date"), body_date).cast("int").alias("days_back"),
        (F.col("_ron_rates") > 1).alias("restated"),
    )
