"""Asking a rate service for daily rates, once per distinct needed date, on executors.

The calls run in ``mapInPandas`` over the distinct dates, spread over ``partitions`` tasks.
Each answer (after retries) becomes a row shaped like the rate-service log, so the same
parser that reads the logged calls builds the rate table, labelled by the requested date.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import scratch_path
from orderflow.sources.http_pages import fetch_url
from orderflow.sources.rate_log import rates_from_responses

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_SCHEMA = "request_id long, request_date string, symbols string, requested_at timestamp, http_status int, body string"


def call_rate_service(
    dates: DataFrame,
    url: str,
    symbols: Sequence[str] = ("RON",),
    partitions: int = 8,
    headers: dict[str, str] | None = None,
    retries: int = 2,
    backoff: float = 90.0,
    timeout: float = 30.0,
) -> DataFrame:
    """One logged call per distinct date in ``dates`` (column ``fx_date``).

    ``url`` has ``{date}`` and ``{symbols}`` placeholders. Failed calls are retried
    ``retries`` times, ``backoff`` seconds apart and doubling; the final answer is logged.
    """
    wanted = ",".join(symbols)
    hdrs = dict(headers or {})

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for day in pdf["fx_date"]:
                text = day.isoformat() if hasattr(day, "isoformat") else str(day)[:10]
                status, body = fetch_url(url.format(date=text, symbols=wanted), hdrs, timeout, retries, backoff)
                rows.append((0, text, wanted, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body))
            yield pd.DataFrame(rows, columns=["request_id", "request_date", "symbols", "requested_at", "http_status", "body"])

    distinct = dates.select("fx_date").where(F.col("fx_date").isNotNull()).distinct().repartition(partitions)
    return distinct.mapInPandas(call, LOG_SCHEMA)


def fetch_rates_live(dates: DataFrame, url: str, symbols: Sequence[str] = ("RON",), **kwargs) -> DataFrame:
    """The rate table for ``dates`` from the live service: EUR at 1.0 plus each answered symbol.

    The answers are stored before they are read, so each date is asked for once. A date that the
    service doesn't know (404) has no rates; dates whose calls failed otherwise are an error.
    """
    spark, path = dates.sparkSession, scratch_path(dates.sparkSession, "rate-answers")
    call_rate_service(dates, url, symbols, **kwargs).write.parquet(path)
    log = spark.read.parquet(path)
    failed = [r["request_date"] for r in log.where(~F.col("http_status").isin(200, 404)).orderBy("request_date").limit(10).collect()]
    if failed:
        raise RuntimeError(f"no answer for rate dates, the first being {', '.join(failed)}")
    return rates_from_responses(log, symbols)
