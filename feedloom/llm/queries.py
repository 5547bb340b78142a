"""Queries that run each operator on its full table with production settings, given a session and an input folder.

Arrays and texts are reported as digests so that runs are quick to compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    decontamination,
    language_model,
    personal_data,
    quality,
    secret_scan,
    sentence_pieces,
    sharding,
    simhash,
    token_counts,
    warc,
)
from feedloom.llm.personal_data_examples import generate_synthetic_examples
from feedloom.llm.runtime import materialize
from feedloom.sources.storage import create_scratch_folder

NUM_SHARDS = 40
NUM_FOLDS = 10


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Train the secret detector, using the documents' own languages as the non-secret baseline."""
    return secret_scan.train(
        materialize(secret_scan.generate_labelled_samples(docs), "secret-samples")
    )


def token_digests() -> list[Column]:
    """Return columns for an encoded document's token count and the digests of its `ids` and `decoded` text."""
    ids_string = F.col("ids").cast("string")
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.replace(ids_string, F.lit(" ")), F.lit("[]")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _format_spans(spans: Column | str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _build_span_report(
    detections: DataFrame, regex_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_format_spans(regex_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        _format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    matches = decontamination.find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the regex matches, plus all spans."""
    docs = read_table(spark, folder)
    kinds = secret_scan.PATTERN_KINDS
    regex_spans = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return _build_span_report(
        secret_scan.find_secrets(docs, train_secret_model(docs)), regex_spans, kinds
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under trigram and unigram models trained on 90% of the corpus."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS != 0
    return language_model.train_and_score(read_table(spark, folder), is_train).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, read them back and report each page's record metadata."""
    archive_path = create_scratch_folder(spark, "warc").path
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_path, with_payload=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data in each document: counts and a digest of the regex matches, plus all spans."""
    detections = personal_data.find_personal_data(
        read_table(spark, folder),
        personal_data.train(generate_synthetic_examples(spark)),
    )
    return _build_span_report(
        detections, F.col("pattern_spans"), personal_data.PATTERNS
    )


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token ids and decoded text."""
    return sentence_pieces.encode(read_table(spark, folder), with_decoded=True).select(
        "doc_id", *token_digests()
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, across `NUM_SHARDS` contiguous shards of nearly equal byte size."""
    return sharding.assign_shards(read_table(spark, folder), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component (edges: Hamming distance <= 3)."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.cluster_near_duplicates(read_table(spark, folder)).select(
        "doc_id", fingerprint, "component_id"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and its language and source thresholds."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    outliers = F.array_join("outliers", ",").alias("outliers")
    return quality.judge(read_table(spark, folder)).select(
        "doc_id", *count_cols, "base_failed", "kept", outliers
    )


def token_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For each token length, report the document count, quantile and tokens left by a context limit of that size."""
    return token_counts.build_length_profile(
        token_counts.length_histogram(read_table(spark, folder))
    )
