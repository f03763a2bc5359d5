"""Prepares the documents table for training: filters, cleans and encodes it stage by stage.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read again
as the documents of the next stage, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.credentials import redact_credentials
from orderflow.llm.decontamination import drop_leaked
from orderflow.llm.encoding import encode_texts
from orderflow.llm.language_id import UNDETERMINED, predict_language, train_network
from orderflow.llm.near_duplicates import keep_first_of_group
from orderflow.llm.word_pieces import read_source
from orderflow.session import scratch_path

#: Share of five-word shingles, in hundredths, from which a document repeats another.
NEAR_PERCENT = 80


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the predicted one fills a missing `lang`."""
    # Under numbered names no column can clash with those of the prediction.
    names = [name if name in ("text", "lang") else f"column_{i}" for i, name in enumerate(docs.columns)]
    found = predict_language(docs.toDF(*names), train_network(docs, F.lit(True))).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(names).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return keep_first_of_group(docs, NEAR_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their text replaced and n_chars brought up to date."""
    return redact_credentials(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and token_ids (little-endian unsigned 32-bit integers) of every document."""
    return encode_texts(docs, read_source(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", keep_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each staged under the checkpoint location."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    place = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
