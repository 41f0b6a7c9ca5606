"""Clean a corpus of documents: one function per stage.

Each stage takes the documents that the one before kept, and its decisions
take effect.  The last one returns the kept documents' tokens.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, decontamination, jaccard_join, language_mixture, quality_rules
from shelfwise.llm.jobs import read, token_ranks
from shelfwise.llm.textual import if_small, stored


# Tells the rows of a stage's documents apart, whatever their ids.
ROW = "_row"
# A benchmark item of fewer words is too common to tell a leak.
LEAST_ITEM_WORDS = 3


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own: their file and their place in it,
    which stay the same however often the table is read.  Documents that do not come
    straight from files are stored first."""
    key = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.withColumn(ROW, key)
    except AnalysisException:
        return stored(docs, "documents").withColumn(ROW, key)


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered documents that are not among the rejected rows."""
    gone = stored(rejected.select(ROW).distinct(), "rejected")
    return rows.join(if_small(gone), ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language.  Where no document names
    its language, there is nothing to tell languages by, and all stay."""
    model = language_mixture.fit_languages(docs)
    if not model.languages:
        return docs
    rows = numbered(docs)
    found = language_mixture.identify_languages(rows, model, keep=[ROW])
    return without(rows, found.where(F.col("lang_pred") == language_mixture.UNKNOWN))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = numbered(docs)
    labels = rows.select("doc_id", ROW).join(read(spark, tables_dir, "labels"), "doc_id")
    verdicts = quality_rules.judge_quality(rows, labels, id_col=ROW)
    return without(rows, verdicts.where(~F.col("kept")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones;
    one without an id stays only where the group has no other."""
    rows = numbered(docs)
    ranked = rows.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    groups = jaccard_join.jaccard_components(ranked, id_col="rank")
    return without(rows, groups.where(F.col("rank") != F.col("component_id")).select(f"rank.{ROW}"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = numbered(docs)
    return without(rows, decontamination.find_leaks(
        rows, read(spark, tables_dir, "benchmark"), id_col=ROW, least_words=LEAST_ITEM_WORDS))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document.  They are decoded again, and the job stops
    if their bytes are not the text's."""
    ranks = token_ranks()
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    # Stored in between, or each task would run two Python workers at once, both with a tokenizer.
    encoded = stored(byte_bpe.encode_texts(docs.withColumn("digest", digest), ranks,
                                           keep=["doc_id", "lang", "source", "digest"]), "encoded")
    same = F.sha2("decoded", 256) == F.col("digest")
    return (byte_bpe.decode_tokens(encoded, ranks)
            .withColumn("n_tokens", F.when(same, F.size("token_ids").cast("long")).otherwise(
                F.raise_error(F.concat(F.lit("tokens do not decode to the text of document "), "doc_id")).cast("long")))
            .drop("digest", "decoded"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each stage's
    result is written to the shared folder before the next reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
