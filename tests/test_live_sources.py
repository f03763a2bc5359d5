"""The live sources against local files standing in for the services (no server is started)."""

import json
import os
from unittest.mock import patch

import pytest

from orderflow.sources.http_pages import land_paged, read_paged
from orderflow.sources.rate_service import fetch_rates_live


def _write_pages(folder, total, page_size):
    # Made-up listing of `total` records, written as one file per inclusive range.
    os.makedirs(folder, exist_ok=True)
    page = 0
    while True:
        start = page * page_size
        recs = [{"order_id": f"ORD-{i}", "qty": 1 if i % 2 else 1.0, "unit_price": "9.99"} for i in range(start, min(total, start + page_size))]
        with open(f"{folder}/{start}-{start + page_size - 1}.json", "w") as fh:
            fh.write(json.dumps(recs))
        if len(recs) < page_size:
            return
        page += 1


def test_paged_reader_reads_every_record_once_for_edge_totals(spark, workdir):
    for total in [0, 9, 10, 11, 35]:
        folder = f"{workdir}/pages-{total}"
        _write_pages(folder, total, 10)
        df = read_paged(spark, f"file://{folder}/{{start}}-{{end}}.json", page_size=10, partitions=3, retries=0)
        ids = sorted(int(r["order_id"].split("-")[1]) for r in df.collect())
        assert ids == list(range(total))


def _read(spark, folder):
    return read_paged(spark, f"file://{folder}/{{start}}-{{end}}.json", page_size=10, partitions=2, retries=0)


def test_a_short_page_in_the_middle_loses_nothing(spark, workdir):
    _write_pages(f"{workdir}/pages", 55, 10)
    with open(f"{workdir}/pages/10-19.json", "w") as fh:
        fh.write('[{"order_id": "ORD-10"}]')
    assert _read(spark, f"{workdir}/pages").count() == 46


def test_a_missing_page_in_the_middle_is_an_error(spark, workdir):
    _write_pages(f"{workdir}/pages", 55, 10)
    os.rename(f"{workdir}/pages/10-19.json", f"{workdir}/pages/elsewhere.json")
    with pytest.raises(Exception, match="page 1 is missing"):
        _read(spark, f"{workdir}/pages").count()


def test_a_long_gap_is_an_error(spark, workdir):
    _write_pages(f"{workdir}/pages", 155, 10)
    for page in range(2, 9):
        os.rename(f"{workdir}/pages/{page}0-{page}9.json", f"{workdir}/pages/elsewhere-{page}.json")
    with pytest.raises(Exception, match="page 2 is missing"):
        _read(spark, f"{workdir}/pages").count()


def test_a_stopped_read_goes_on_where_it_was(spark, workdir):
    def land():
        rows = land_paged(spark, f"file://{workdir}/pages/{{start}}-{{end}}.json", f"{workdir}/landed", step_pages=2, page_size=10, partitions=2, retries=0).collect()
        return sorted(int(r["order_id"].split("-")[1]) for r in rows)

    _write_pages(f"{workdir}/pages", 75, 10)
    broken = f"{workdir}/pages/50-59.json"
    with open(broken) as fh:
        body = fh.read()
    with open(broken, "w") as fh:
        fh.write('{"error": "made up"}')
    with pytest.raises(Exception, match="page 5: the answer must be a JSON array"):
        land()
    with open(broken, "w") as fh:
        fh.write(body)
    # The first steps are complete. Other records in their pages would show that they are fetched again.
    with open(f"{workdir}/pages/10-19.json", "w") as fh:
        fh.write('[{"order_id": "ORD-999"}]')
    assert land() == list(range(75))
    _write_pages(f"{workdir}/pages", 93, 10)
    assert land() == list(range(93))


def test_each_rate_date_is_asked_for_once(spark, workdir):
    asked = f"{workdir}/asked"

    def answer(url, headers, timeout, retries, backoff):
        with open(asked, "a") as fh:
            fh.write(f"{url}\n")
        return 200, '{"amount":1.0,"base":"EUR","date":"2025-01-03","rates":{"RON":5.0}}'

    dates = spark.createDataFrame([("2025-01-03",), ("2025-01-04",)], "d string").selectExpr("to_date(d) AS fx_date")
    with patch("orderflow.sources.rate_service.fetch_url", answer):
        assert fetch_rates_live(dates, "https://rates.example/{date}").count() == 4
    with open(asked) as fh:
        assert sorted(fh.read().split()) == ["https://rates.example/2025-01-03", "https://rates.example/2025-01-04"]


def test_paged_reader_keeps_number_text(spark, workdir):
    folder = f"{workdir}/pages"
    _write_pages(folder, 4, 10)
    qty = sorted(r["qty"] for r in read_paged(spark, f"file://{folder}/{{start}}-{{end}}.json", page_size=10, partitions=2, retries=0).collect())
    assert qty == ["1", "1", "1.0", "1.0"]


def test_rate_fetch_labels_requested_date(spark, workdir):
    folder = f"{workdir}/rates"
    os.makedirs(folder)
    # Made-up answers: the 4th is a Saturday answered with Friday's rate; the 6th is not answered.
    with open(f"{folder}/2025-01-03.json", "w") as fh:
        fh.write('{"amount":1.0,"base":"EUR","date":"2025-01-03","rates":{"RON":5.0101}}')
    with open(f"{folder}/2025-01-04.json", "w") as fh:
        fh.write('{"amount":1.0,"base":"EUR","date":"2025-01-03","rates":{"RON":5.0101}}')
    dates = spark.createDataFrame([("2025-01-03",), ("2025-01-04",), ("2025-01-04",), ("2025-01-06",)], "d string").selectExpr("to_date(d) AS fx_date")
    got = sorted((r["fx_date"].isoformat(), r["currency"], r["rate_to_eur"]) for r in fetch_rates_live(dates, f"file://{folder}/{{date}}.json", partitions=2, retries=0).collect())
    assert got == [("2025-01-03", "EUR", 1.0), ("2025-01-03", "RON", 5.0101), ("2025-01-04", "EUR", 1.0), ("2025-01-04", "RON", 5.0101)]
