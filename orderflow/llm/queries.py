"""Named queries over a folder of Parquet tables: functions of (spark, folder).

Those that train a model learn from one part of the documents, told by a checksum of doc_id, and
say of every row whether it was held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import credentials, decontamination, encoding, language_id, language_model, licences, near_duplicates, repeated_passages, text_quality, token_counts
from orderflow.llm.word_pieces import read_source

#: Tokens that fit a training sequence.
SEQUENCE_TOKENS = 2_048
#: Least score of a text that is taken for a good one.
GOOD_SCORE = 0.3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _vocabulary() -> str:
    return read_source(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _fold(count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: numbers by kind, a digest of the plain ones and all spans."""
    found = credentials.find_credentials(_documents(spark, folder).select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda span: span["kind"])
    counts = [F.size(F.array_remove(kinds, part.kind)).alias(part.kind) for part in credentials.BASE_PARTS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{part.kind}") for part, others in zip(credentials.BASE_PARTS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(credentials.spans_text(F.col("base_spans")), 256).alias("base_sha256"), credentials.spans_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return decontamination.find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of their ids and of the decoded text."""
    source = _vocabulary()
    decoded = encoding.decode_tokens(encoding.encode_texts(_documents(spark, folder), source), source)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of six sevenths of them."""
    scored = language_model.score_texts(_documents(spark, folder), _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network trained on two thirds of them."""
    documents = _documents(spark, folder)
    network = language_id.train_network(documents, _fold(3) != 1)
    return language_id.predict_language(documents.select("doc_id", "text"), network).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a classifier trained on four fifths of the labels."""
    documents = _documents(spark, folder)
    weights = text_quality.train_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"), _fold(5) != 0)
    scored = text_quality.score_quality(documents, weights)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs about licensing in all documents, with their licence family."""
    return licences.find_licences(_documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    return token_counts.count_tokens(_documents(spark, folder), _vocabulary()).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), 85).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that belong to passages found elsewhere too, and a digest of the others."""
    return repeated_passages.remove_repeats(_documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
