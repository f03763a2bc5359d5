"""Landed pages of the paged orders API: pick each page's latest successful fetch and turn its
JSON array into order-line records, every value kept as text.

Selecting the fetch is a Spark aggregate over page numbers and times, without the bodies. Decoding
runs in ``mapInPandas`` with Python's ``json`` module, because the landed text must keep the digits
of integers, give other numbers as plain decimals (``12.50`` becomes ``12.5``, never ``1.25E7``) and
must tell a JSON ``null`` from a missing key; Spark's JSON readers write exponents and merge those
two cases. Arrow batches are bounded by
``spark.sql.execution.arrow.maxBytesPerBatch``, so a task holds a bounded number of bodies.
"""

from __future__ import annotations

import json
import math
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schemas import RAW_COLUMNS
from orderflow.sources.tables import stage

# The decoding helpers travel to executors by value, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = 200
#: Decoded records are handed on once there are so many, since they take many times the memory of their JSON.
RECORDS_AT_ONCE = 5_000


class _Int(str):
    """A JSON integer, kept as the text it was written as."""


class _Float(str):
    """A JSON number with a fraction or exponent, as written."""


def _decode(text: str):
    return json.loads(text, parse_int=_Int, parse_float=_Float, parse_constant=_Float)


def _plain(value):
    """Nested JSON back to plain Python values, numbers as numbers, for re-serialising."""
    if isinstance(value, _Int):
        return int(value)
    if isinstance(value, _Float):
        return float(value)
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def json_kind(record, field: str) -> str:
    """The JSON type of ``record[field]``: string, integer, float, boolean, object, array, null or absent."""
    if not isinstance(record, dict) or field not in record:
        return "absent"
    value = record[field]
    if value is None:
        return "null"
    if isinstance(value, _Int):
        return "integer"
    if isinstance(value, _Float):
        return "float"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"


def as_text(record, field: str) -> str | None:
    """A field as landed text: strings decoded, integers as written, other numbers as the shortest
    decimal text of the 64-bit float they read as, null and absent as NULL."""
    if not isinstance(record, dict):
        return None
    value = record.get(field)
    if value is None:
        return None
    if isinstance(value, _Float) and math.isfinite(float(value)):
        return repr(float(value))
    if isinstance(value, str):
        return str.__str__(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(_plain(value), ensure_ascii=False, separators=(",", ":"))


def _page_records(body: str, page_no) -> list:
    records = _decode(body)
    if not isinstance(records, list):
        raise ValueError(f"page {page_no}: a successful body must be a JSON array")
    return records


def latest_successful(pages: DataFrame) -> DataFrame:
    """Per page_no with a status-200 fetch: the latest such fetch (page_no, fetched_at, range, body).

    The fetches are chosen without their bodies and staged, so that Spark knows their size when it
    joins them back. Only a fetch that was stored more than once has its bodies shuffled.
    """
    ok = pages.filter((F.col("http_status") == OK) & F.col("page_no").isNotNull() & F.col("fetched_at").isNotNull())
    fetches = ok.groupBy("page_no", "fetched_at").agg(F.count(F.lit(1)).alias("_copies"))
    latest = fetches.groupBy("page_no").agg(F.max(F.struct("fetched_at", "_copies")).alias("_f")).select("page_no", "_f.*")
    columns = ["page_no", "fetched_at", "range_start", "range_end", "body"]
    found = ok.select(*columns).join(stage(latest, "latest-fetches"), ["page_no", "fetched_at"])
    once = found.where(F.col("_copies") == 1).select(*columns)
    return once.unionByName(found.where(F.col("_copies") > 1).select(*columns).dropDuplicates(["page_no"]))


def records_from_bodies(bodies: DataFrame, fields: Sequence[str] = RAW_COLUMNS, carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of each body's JSON array, with ``fields`` as text.

    Columns named in ``carry`` (such as ``page_no``) are copied from the page onto its records.
    """
    fields, carry = list(fields), list(carry)
    carried = [bodies.schema[c] for c in carry]
    schema = T.StructType(carried + [T.StructField(f, T.StringType(), True) for f in fields])

    def table(rows: list[list]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=carry + fields)
        for f in fields:
            out[f] = out[f].astype(object)
        return out

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for i, (page_no, body) in enumerate(zip(pdf["page_no"], pdf["body"])):
                extra = [pdf[c].iloc[i] for c in carry]
                for rec in _page_records(body, page_no):
                    rows.append(extra + [as_text(rec, f) for f in fields])
                if len(rows) >= RECORDS_AT_ONCE:
                    yield table(rows)
                    rows = []
            yield table(rows)

    needed = list(dict.fromkeys(["page_no", "body", *carry]))
    return bodies.select(*needed).mapInPandas(decode, schema)


def field_kind_counts(bodies: DataFrame, fields: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """(field, kind, records): how many records hold each JSON type per field.

    Counts are pre-aggregated inside each task and summed by Spark afterwards.
    """
    fields = list(fields)
    schema = "field string, kind string, records long"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            tally: Counter = Counter()
            for page_no, body in zip(pdf["page_no"], pdf["body"]):
                for rec in _page_records(body, page_no):
                    for f in fields:
                        tally[(f, json_kind(rec, f))] += 1
            yield pd.DataFrame(
                [(f, k, n) for (f, k), n in tally.items()], columns=["field", "kind", "records"]
            )

    partial = bodies.select("page_no", "body").mapInPandas(count, schema)
    return partial.groupBy("field", "kind").agg(F.sum("records").cast("long").alias("records"))


def land_order_pages(pages: DataFrame) -> DataFrame:
    """The raw order-line table from landed pages: 14 text columns, identical records all kept."""
    return records_from_bodies(latest_successful(pages))


def page_fetch_report(pages: DataFrame) -> DataFrame:
    """Per page: fetches, failures, whether it landed, its record count and short/repeat flags.

    Record counts are taken per fetch with the built-in ``json_array_length`` before the
    aggregate, so page bodies never travel through the shuffle.
    """
    ok = F.col("http_status") == OK
    per_fetch = pages.select(
        "page_no", "fetched_at", "http_status",
        F.when(ok, F.struct(
            F.json_array_length("body").cast("long").alias("records"),
            (F.col("range_end") - F.col("range_start") + 1).alias("asked"),
        )).alias("landed_fetch"),
    )
    per_page = per_fetch.groupBy("page_no").agg(
        F.count(F.lit(1)).cast("long").alias("fetches"),
        F.count_if(F.col("http_status") != OK).cast("long").alias("failed_fetches"),
        F.count_if(F.col("http_status") == OK).alias("_ok"),
        F.max_by("landed_fetch", F.when(F.col("http_status") == OK, F.col("fetched_at"))).alias("_latest"),
    )
    landed = F.col("_ok") > 0
    records = F.when(landed, F.col("_latest.records")).otherwise(F.lit(0)).cast("long")
    return per_page.select(
        "page_no",
        "fetches",
        "failed_fetches",
        landed.alias("landed"),
        records.alias("records"),
        (landed & (F.coalesce(records < F.col("_latest.asked"), F.lit(False)))).alias("short_page"),
        (F.col("_ok") > 1).alias("repeated_success"),
    )
