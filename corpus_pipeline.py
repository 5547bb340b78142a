"""Pipeline from raw documents to token IDs: filter by quality, deduplicate, decontaminate, redact secrets and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, whatever their names. See `feedloom.llm` for how nulls, duplicate rows and empty
tables are handled. Stages that pass text to Python workers configure the session to use small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import decontamination, quality, secret_scan, sentence_pieces, simhash
from feedloom.llm.queries import read_table, train_secret_model, token_digests
from feedloom.llm.runtime import set_small_batch_defaults, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source."""
    set_small_batch_defaults(spark)
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    set_small_batch_defaults(spark)
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark table in `sf_dir`."""
    set_small_batch_defaults(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust `n_chars` by the change in length. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs, train_secret_model(docs))
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length),
        train_secret_model(docs),
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token `ids`, token count, and digests of the IDs and the decoded text."""
    set_small_batch_defaults(spark)
    return sentence_pieces.encode(docs, with_decoded=True).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
