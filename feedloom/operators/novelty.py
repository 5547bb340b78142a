"""Count new jobs per run and distinct jobs per board."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, prepare_for_skew_join
from feedloom.model import COMMIT_ORDER, POSTING_KEY, RUN_KEY

# A sketch has 2**14 registers: at most 8 KB, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# With four ids per 64-bit word and seven bits per id, a full layer has a false positive rate of about 1 in 250.
IDS_PER_WORD = 4
BITS_PER_ID = 7
SEEN_FILTER_KEY = ["source", "words", "word"]
SEEN_FILTER_SCHEMA = "source string, words bigint, word bigint, bits bigint"


def get_ids_per_run(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the distinct job ids of each run in `manifests`, with the run's commit time."""
    ids = records.select(*RUN_KEY, "source_job_id").dropna().distinct()
    return ids.join(manifests.select(*RUN_KEY, "committed_at"), RUN_KEY)


def count_new_and_seen(
    records: DataFrame, manifests: DataFrame, known_postings: DataFrame | None = None
) -> DataFrame:
    """Count each manifest's new ids and those seen in an earlier commit of the same source.

    `known_postings` holds postings that were committed before any of `manifests`.
    """
    ids = get_ids_per_run(records, manifests)
    first_seen = ids.groupBy(*POSTING_KEY).agg(
        F.min(F.struct(*COMMIT_ORDER))["run_id"].alias("run_id")
    )
    if known_postings is not None:
        first_seen = first_seen.join(
            known_postings.select(*POSTING_KEY).distinct(), POSTING_KEY, "left_anti"
        )
    new_count = F.zeroifnull("new_records")
    return (
        manifests.select(*RUN_KEY)
        .join(
            first_seen.groupBy(*RUN_KEY).agg(F.count("*").alias("new_records")),
            RUN_KEY,
            "left",
        )
        .join(ids.groupBy(*RUN_KEY).count(), RUN_KEY, "left")
        .select(
            *RUN_KEY,
            new_count.alias("new_records"),
            (F.zeroifnull("count") - new_count).alias("previously_seen_records"),
        )
    )


def daily_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of job ids per source and ingestion date."""
    return (
        records.dropna(subset="source_job_id")
        .groupBy("source", "ingestion_date")
        .agg(
            F.hll_sketch_agg(F.xxhash64("source_job_id"), SKETCH_LOG_SIZE).alias(
                "sketch"
            )
        )
    )


def estimate_distinct_jobs(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct job counts using only `daily_sketches`."""
    date_window = Window.partitionBy("source").orderBy(F.unix_date("ingestion_date"))

    def estimate_since(day_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(day_offset, 0))
        )

    return sketches.select(
        "source",
        "ingestion_date",
        F.hll_sketch_estimate("sketch").alias("jobs_day"),
        estimate_since(-6).alias("jobs_week"),
        estimate_since(Window.unboundedPreceding).alias("jobs_to_date"),
    )


def _bloom_word_index() -> Column:
    return F.pmod(F.xxhash64("words", "source_job_id"), F.col("words")).alias("word")


def _bloom_mask() -> Column:
    digest = F.xxhash64("source_job_id")
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_ID)
    ]
    bits = [F.call_function("shiftleft", one, position) for position in positions]
    return reduce(lambda left, right: left.bitwiseOR(right), bits).alias("mask")


def _contains_mask(bits: Column) -> Column:
    return bits.bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))


def _compute_layer_sizes(ids: DataFrame, seen_filter: DataFrame) -> DataFrame:
    """Compute the words each source needs for its existing and incoming ids, rounded up to a power of two."""
    incoming_counts = ids.groupBy("source").agg(
        F.approx_count_distinct("source_job_id").cast("double").alias("ids")
    )
    existing_counts = seen_filter.select(
        "source", (F.bit_count("bits") / (BITS_PER_ID - 1)).alias("ids")
    )
    num_words = F.pow(
        2, F.ceil(F.log2(F.greatest(F.sum("ids") / IDS_PER_WORD, F.lit(1))))
    )
    return (
        incoming_counts.union(existing_counts)
        .groupBy("source")
        .agg(num_words.cast("bigint").alias("words"))
    )


def estimate_new_ids(
    records: DataFrame, manifests: DataFrame, seen_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Estimate new ids per commit from a filter of previously seen ids. Return the estimates and filter updates.

    The filter is a blocked Bloom filter (Putze et al., 2007) stored as rows of 64-bit words, so even a
    single large source is distributed across the cluster. A source that exceeds its capacity gets an additional,
    larger layer (Almeida et al., 2007). Seen ids never count as new; rare false positives count new ids as seen.
    """
    ids = checkpoint(get_ids_per_run(records, manifests))
    seen_ids = (
        ids.select(*POSTING_KEY)
        .distinct()
        .join(seen_filter.select("source", "words").distinct(), "source")
        .select(*POSTING_KEY, "words", _bloom_word_index(), _bloom_mask())
        .join(seen_filter, SEEN_FILTER_KEY)
        .filter(_contains_mask(F.col("bits")))
    )
    layer_sizes = prepare_for_skew_join(_compute_layer_sizes(ids, seen_filter))
    unseen_ids = ids.join(seen_ids, POSTING_KEY, "left_anti").join(
        layer_sizes, "source"
    )
    probes = checkpoint(
        unseen_ids.select(
            *RUN_KEY, "committed_at", "words", _bloom_word_index(), _bloom_mask()
        )
    )

    # Probe each word as it was before the run, so ids in the same run cannot cause false positives for each other.
    commit_window = Window.partitionBy(*SEEN_FILTER_KEY).orderBy(*COMMIT_ORDER)
    preceding_bits = F.zeroifnull(
        F.bit_or("mask").over(commit_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    new_counts = (
        probes.withColumn("bits", preceding_bits)
        .withColumn(
            "bits",
            F.bit_and("bits").over(Window.partitionBy(*SEEN_FILTER_KEY, *COMMIT_ORDER)),
        )
        .filter(~_contains_mask(F.col("bits")))
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("new_records"))
    )
    estimates = (
        manifests.select(*RUN_KEY)
        .join(
            ids.groupBy(*RUN_KEY).agg(F.count("*").alias("distinct_ids")),
            RUN_KEY,
            "left",
        )
        .join(new_counts, RUN_KEY, "left")
        .fillna(0)
        .withColumn(
            "previously_seen_records", F.col("distinct_ids") - F.col("new_records")
        )
    )
    changed_words = (
        probes.groupBy(*SEEN_FILTER_KEY)
        .agg(F.bit_or("mask").alias("added"))
        .join(seen_filter, SEEN_FILTER_KEY, "left")
        .select(
            *SEEN_FILTER_KEY,
            F.col("added").bitwiseOR(F.zeroifnull("bits")).alias("bits"),
        )
    )
    return estimates, changed_words
