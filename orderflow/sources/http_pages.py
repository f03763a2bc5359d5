"""Reading a paged JSON listing over HTTP as a Spark data source.

The listing answers inclusive record ranges (``0-999``, ``1000-1999``, ...) with a JSON array of
flat objects. The number of pages is settled first: from the ``pages`` option, or by asking for a few
pages to find where records end. Each partition then reads a range of its own, in parallel on
executors, and no row passes through the driver. A short page in the middle ends nothing, and a
missing one is an error, so no page is lost silently. Land the result once: every action on
the DataFrame fetches again.

Usage::

    register(spark)
    df = (spark.read.format("paged_json")
          .option("url", "https://host/orders?range={start}-{end}")
          .option("header.Authorization", "Bearer ...")
          .option("partitions", "16")
          .load())
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orderflow.schemas import RAW_COLUMNS, RAW_SCHEMA
from orderflow.sources.order_pages import _decode, as_text
from orderflow.streaming.epochs import EpochTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# So many pages in a row without records end the listing; a shorter gap is a fault of the service.
END_PAGES = 3
RETRY_STATUSES = {429, 500, 502, 503, 504}


def fetch_url(url: str, headers: dict[str, str], timeout: float, retries: int, backoff: float) -> tuple[int, str | None]:
    """GET ``url``; retry 429 and 5xx answers with exponential backoff. Returns (status, body)."""
    attempt = 0
    while True:
        status, body = 0, None
        try:
            req = urllib.request.Request(url, headers=headers)
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            status = err.code
            body = err.read().decode("utf-8", "replace") if err.fp else None
        except urllib.error.URLError as err:
            if isinstance(err.reason, FileNotFoundError):
                return 404, None
            status = 503
        except FileNotFoundError:
            return 404, None
        if status not in RETRY_STATUSES or attempt >= retries:
            return status, body
        time.sleep(backoff * (2**attempt))
        attempt += 1


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", "1000"))
        self.n = int(options.get("partitions", "8"))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff", "1.0"))
        self.pages = int(options["pages"]) if "pages" in options else None
        self.first_page = int(options.get("first_page", "0"))
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}

    def partitions(self):
        pages = self.count_pages() if self.pages is None else self.pages
        first, count = self.first_page, max(0, pages - self.first_page)
        n = max(1, min(self.n, count))
        return [InputPartition((first + count * i // n, first + count * (i + 1) // n)) for i in range(n)]

    def count_pages(self) -> int:
        """Pages up to the last one with records, by doubling and then halving the distance.

        A listing ends with a page that isn't full, if need be an empty one. If a full page is followed
        by one that is missing, the service has a gap there, whatever lies behind it.
        """
        if self._ended(0):
            return 0
        low, high = 0, 1
        while not self._ended(high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self._ended(middle) else (middle, high)
        while not self._records(high - 1):
            high -= 1
        if len(self._records(high - 1)) >= self.page_size and self._records(high) is None:
            raise RuntimeError(f"page {high} is missing although page {high - 1} is full")
        return high

    def _ended(self, page: int) -> bool:
        return not any(self._records(page + i) for i in range(END_PAGES))

    def _records(self, page: int) -> list | None:
        """The records of a page, or None if there is no such page."""
        start = page * self.page_size
        url = self.url.format(start=start, end=start + self.page_size - 1, page=page)
        status, body = fetch_url(url, self.headers, self.timeout, self.retries, self.backoff)
        if status == 404:
            return None
        if status != 200 or body is None:
            raise RuntimeError(f"page {page}: HTTP {status} after {self.retries} retries")
        records = _decode(body)
        if not isinstance(records, list):
            raise ValueError(f"page {page}: the answer must be a JSON array")
        return records

    def read(self, partition):
        for page in range(*partition.value):
            records = self._records(page)
            if records is None:
                raise RuntimeError(f"page {page} is missing although later pages hold records")
            for rec in records:
                yield tuple(as_text(rec, c) for c in RAW_COLUMNS)


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json")``: the 14 order fields as text."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in RAW_COLUMNS)

    def reader(self, schema):
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedJsonDataSource)


def _options(url: str, page_size: int, partitions: int, headers: dict[str, str] | None, retries: int, backoff: float) -> dict[str, str]:
    numbers = {"page_size": page_size, "partitions": partitions, "retries": retries, "backoff": backoff}
    return {"url": url} | {name: str(value) for name, value in numbers.items()} | {f"header.{key}": value for key, value in (headers or {}).items()}


def read_paged(spark: SparkSession, url: str, page_size: int = 1000, partitions: int = 8, headers: dict[str, str] | None = None, retries: int = 3, backoff: float = 1.0) -> DataFrame:
    """The listing at ``url`` (with ``{start}`` and ``{end}`` placeholders) as raw order lines."""
    register(spark)
    return spark.read.format("paged_json").options(**_options(url, page_size, partitions, headers, retries, backoff)).load()


def land_paged(
    spark: SparkSession, url: str, folder: str, step_pages: int = 1000, page_size: int = 1000, partitions: int = 8, headers: dict[str, str] | None = None, retries: int = 3, backoff: float = 1.0
) -> DataFrame:
    """The listing at ``url``, landed in ``folder`` in steps of so many pages and read from there.

    A read that was stopped goes on at the step it was in: complete steps aren't fetched again.
    Only the last landed one is, as the listing may have grown since. Every run over one folder
    must take the same ``page_size`` and ``step_pages``.
    """
    register(spark)
    options = _options(url, page_size, partitions, headers, retries, backoff)
    pages = PagedJsonReader(options).count_pages()
    landed = EpochTable(folder, RAW_SCHEMA)
    begun = landed.epochs(spark)
    for step in range(begun[-1] if begun else 0, -(-pages // step_pages)):
        first = step * step_pages
        landed.write(spark.read.format("paged_json").options(**options, first_page=first, pages=min(pages, first + step_pages)).load(), step)
    return landed.read(spark)
