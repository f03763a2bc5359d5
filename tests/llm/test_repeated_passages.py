"""Removal of repeated passages, against a search that looks at every string. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import repeated_passages
from orderflow.llm.repeated_passages import equal_strings, remove_repeats


def plainly(texts, length):
    """(n_bytes, n_removed, n_spans, kept) of every text, from a count of all strings."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        rows.append((len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    shared = [prose[0][:199], prose[1][:200], prose[2][:203], prose[3]]
    for passage in shared * 12:
        prose.append(f"{rng.choice(prose)[:90]}{passage}{rng.choice(words)}")
    edited = list(prose[3])
    for at in range(50, len(edited), 230):
        edited[at] = "?"
    odd = [None, "", " ", "x" * 199, "y" * 200, "z" * 201, "z" * 5_000, "ab" * 700, "q" + "ab" * 100, "long " * 3_000, prose[5], prose[5], None]
    return [*prose, "".join(edited), *odd]


@pytest.mark.parametrize("length", [200, 45])
def test_removed_bytes_equal_a_plain_search(spark, texts, length):
    documents = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, kept string").repartition(5)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(documents, length).collect()}
    assert found == dict(enumerate(plainly(texts, length)))


def test_passages_across_buckets_and_blocks(spark, texts, monkeypatch):
    # Small blocks cut stretches and buckets anywhere; tasks get the sizes with the functions they run.
    cutter = repeated_passages._Stretches(200)
    data = "".join(t or "" for t in texts).encode()
    ends = np.array([len(data)])
    monkeypatch.setattr(repeated_passages, "_BLOCK", 300)
    strings = sorted(s for first, count, *_ in cutter.cut(np.frombuffer(data, np.uint8), ends) for f, c in zip(first, count, strict=True) for s in range(f, f + c))
    assert strings == list(range(len(data) - 199))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
        found = {r["doc_id"]: r["n_removed"] for r in remove_repeats(documents).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {i: row[1] for i, row in enumerate(plainly(texts, 200))}


def test_repeated_rows_and_ids(spark):
    rng = random.Random(1)
    first, second = ("".join(rng.choices("abcdef ", k=400)) for _ in range(2))
    rows = [(1, first), (1, first), (1, second), (None, second[:250]), (None, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found) == [(0, 0, 0), (0, 250, 250), (1, 400, 250), (1, 400, 400), (1, 400, 400)]
    assert remove_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_equal_strings_are_sorted_and_grouped():
    data = b"abcdefghij-abcdefghij-zbcdefghijk" + b"." * 8
    rows, opens = equal_strings(data, np.arange(len(data) - 9), 10)
    found = [data[r : r + 10] for r in rows]
    assert found == [b"abcdefghij"] * 2 + [b"bcdefghij-"] * 2 and opens.tolist() == [True, False, True, False]
