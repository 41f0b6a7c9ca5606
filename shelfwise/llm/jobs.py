"""The text operators applied to a folder of tables, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (byte_bpe, decontamination, jaccard_join, language_mixture, nearest_vectors,
                           pseudo_likelihood, quality_rules, token_alignment, toxicity, url_filter,
                           weak_quality)
from shelfwise.llm.textual import in_fold

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Every how many-th stored vector is searched for.
SEARCHED = 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The multilingual token ranks in ``tokenizer_dir`` (default: the folder
    named by the environment variable TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.read_ranks(f"{folder}/{RANKS_FILE}")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labels."""
    docs = read(spark, tables_dir, "documents")
    model = language_mixture.fit_languages(docs.where(~in_fold("doc_id")))
    found = language_mixture.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", in_fold("doc_id").alias("held_out"), "lang_pred", "score",
                        "lang_shares")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    ranks = token_ranks()
    encoded = byte_bpe.encode_texts(read(spark, tables_dir, "documents"), ranks, keep=["doc_id"])
    return byte_bpe.decode_tokens(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality rules' verdict on every document."""
    return quality_rules.judge_quality(read(spark, tables_dir, "documents"),
                                       read(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return jaccard_join.jaccard_components(read(spark, tables_dir, "documents"), words=4, percent=85)


def weak_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt without labels."""
    docs = read(spark, tables_dir, "documents")
    return weak_quality.score_quality(docs, weak_quality.fit_weak_labels(docs), keep=["doc_id"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~in_fold("doc_id"))
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), keep=["doc_id"])
    return found.select("doc_id", in_fold("doc_id").alias("held_out"), "score", "predicted", "evidence")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of them all."""
    docs = read(spark, tables_dir, "documents")
    return pseudo_likelihood.score_texts(docs, pseudo_likelihood.fit_model(docs), keep=["doc_id"])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"),
                                      read(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth stored one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % SEARCHED == 0), k=20)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        read(spark, tables_dir, "documents"), token_alignment.ByteLevelTokens(f"{folder}/{BYTE_LEVEL_FILE}"),
        token_alignment.PieceTokens(f"{folder}/{PIECES_FILE}"), keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.weigh_links(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
