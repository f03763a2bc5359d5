"""Every query with a DuckDB statement of its result gives the same rows as DuckDB."""

import pytest

from orderflow.plans import blocks, cleaning, incremental, ingest, profiling, reports, streams
from tests.compare import assert_same_rows, data_dir

MODULES = [cleaning, reports, ingest, profiling, incremental, streams, blocks]


def _pairs():
    out = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(module, name, None)
                if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                    out.append((name, fn, getattr(module, attr)))
    return out


PAIRS = _pairs()


def test_every_query_module_has_duckdb_statements():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_duckdb(spark, dataset, name, fn, sql):
    folder = data_dir(dataset)
    assert_same_rows(fn(spark, folder), sql, folder)
