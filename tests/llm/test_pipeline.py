"""The corpus pipeline as a whole and its stages on documents with extra columns. All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

CLASHING = ["plain_text", "spans", "base_spans", "score", "lang_pred", "credential_parts", "column_0", "component_id", "band"]
SECRET = "token=0123456789abcdef01234567.rest"  # an invented credential


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    styles = {"aa": "bcdfa", "bb": "uvwxe"}
    texts = {i: (lang, " ".join("".join(rng.choices(styles[lang], k=6)) for _ in range(60))) for i in range(60) for lang in (sorted(styles)[i % 2],)}
    passage = texts[0][1]
    texts |= {
        60: ("aa", texts[2][1]), 61: (None, f"{texts[4][1]} {SECRET} {texts[6][1]}"), 62: ("aa", f"{texts[8][1]} {passage} {texts[10][1]}"),
        63: ("aa", "12 34 !!"), 64: ("aa", None), 65: ("aa", ""),
    }
    rows = [(i, text, lang, "web", len(text or ""), *(f"own {name}" for name in CLASHING)) for i, (lang, text) in texts.items()]
    columns = ", ".join(f"{name} string" for name in CLASHING)
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {columns}").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_extra_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = {"language": {63, 64, 65}, "near_duplicates": {60}, "benchmark_leaks": {0, 62}, "secrets": set()}
    before = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = {r["doc_id"]: r for r in out.collect()}
        assert before.keys() - rows.keys() == expected[name]
        assert all(r[column] == f"own {column}" for r in rows.values() for column in CLASHING)
        assert all(SECRET not in (r["text"] or "") for r in rows.values()) or name != "secrets"
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_run_applies_every_stage(spark, folder):
    found = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert found.keys() == set(range(1, 60)) | {61}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, ids in found.items():
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(texts[doc_id].replace(SECRET, "[REDACTED]"), add_special_tokens=False).ids
