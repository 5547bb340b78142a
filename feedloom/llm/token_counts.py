"""Compute exact token statistics from a histogram of document lengths.

Grouping documents by token count yields at most sqrt(2 * tokens) + 1 rows. Totals, quantiles and the effect of
context limits are then derived from suffix sums over those rows, without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.prefix_sums import with_prefix_sums
from feedloom.llm.runtime import materialize
from feedloom.llm.sentence_pieces import count_tokens


def length_histogram(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Count `documents` by length (`n_tokens`), including duplicates. Null and empty texts have length 0."""
    return (
        count_tokens(docs, model_path)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("documents"))
    )


def build_length_profile(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics at each length in a histogram, or in a union of histograms.

    `longer_documents` and `longer_tokens` are suffix sums. `truncated_tokens` is the number of tokens remaining after
    truncating every document to this length, and `share_fitting` is the fraction of documents not truncated.
    """
    merged_df = materialize(
        histogram.groupBy("n_tokens").agg(F.sum("documents").alias("documents")),
        "length-histogram",
    )
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    cumulative_df = with_prefix_sums(
        merged_df, [length.desc()], rows=doc_count, tokens=length * doc_count
    )
    return cumulative_df.select(
        "n_tokens",
        "documents",
        F.col("rows_before").alias("longer_documents"),
        F.col("tokens_before").alias("longer_tokens"),
        (
            F.col("tokens_total")
            - F.col("tokens_before")
            + length * F.col("rows_before")
        ).alias("truncated_tokens"),
        ((F.col("rows_total") - F.col("rows_before")) / F.col("rows_total")).alias(
            "share_fitting"
        ),
        F.col("rows_total").alias("total_documents"),
        F.col("tokens_total").alias("total_tokens"),
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability `share` in [0, 1], return the smallest `n_tokens` covering that fraction of documents."""
    decimal_probs = F.array(*(F.lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(13,12)>"
    )
    exploded_df = profile.withColumn("share", F.explode(decimal_probs))
    cumulative_docs = F.col("total_documents") - F.col("longer_documents")
    candidates_df = exploded_df.filter(
        cumulative_docs >= F.col("share") * F.col("total_documents")
    )
    return candidates_df.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def compute_truncation_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` per `context_limit`, which need not be in the profile."""
    exploded_df = profile.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    within_limit = F.col("n_tokens") <= F.col("context_limit")
    over_limit_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        F.min(
            F.when(within_limit, F.col("longer_documents")).otherwise(
                F.col("total_documents")
            )
        ).alias("documents_cut"),
        F.min(
            F.when(within_limit, F.col("longer_tokens")).otherwise(
                F.col("total_tokens")
            )
        ).alias("tokens"),
    )
    tokens_lost = F.col("tokens") - F.col("context_limit") * F.col("documents_cut")
    tokens_kept = F.col("total_tokens") - tokens_lost
    return over_limit_df.select(
        "context_limit",
        "documents_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
