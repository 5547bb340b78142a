"""Current postings: the latest version of each job, in a common schema for all feed kinds.

The lake stores every observation of a job, so most record JSON is superseded. The latest observation is
selected from the narrow metadata columns first, and only its JSON is then fetched and parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.execution import prepare_for_skew_join, with_known_size
from feedloom.functions.binding import with_computed_column
from feedloom.functions.json_values import as_string, as_strings, field
from feedloom.functions.records import get_field_by_kind, extract_title_and_company
from feedloom.functions.text import (
    cleaned,
    normalize_string_set,
    extract_headline_company,
    extract_headline_title,
    repaired,
)
from feedloom.functions.times import parse_json_timestamp, detect_time_format
from feedloom.model import FETCH_ORDER, POSTING_KEY, RECORD_KEY, RUN_KEY, RUN_ORDER
from feedloom.operators.inventory import last_commit_time, with_fields
from feedloom.operators.skew import join_lookup, bloom_semi_join

FIELD_SETTINGS = [
    "source",
    "kind",
    "title_field",
    "company_field",
    "published_field",
    "expiry_field",
]

# URL, location and tag field names for each feed kind.
URL_FIELDS = {
    "cursor": "applicationLink",
    "array": "url",
    "counted": "url",
    "rss": "link",
}
LOCATION_FIELDS = {
    "cursor": "locationRestrictions",
    "array": "location",
    "counted": "candidate_required_location",
    "rss": "region",
}
TAG_FIELDS = {
    "cursor": "categories",
    "array": "tags",
    "counted": "tags",
    "rss": "skills",
}

# Feed kinds where every run is a full snapshot of open jobs, so a job missing from the latest run is delisted.
COMPLETE_SNAPSHOT_KINDS = ("counted", "rss")


def get_latest_observations(
    records: DataFrame, runs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the fetch position and hash of each posting's latest record in the given runs.

    `aggregates` are additional aggregations over all of a posting's rows and may reference columns of `runs`.
    """
    return (
        records.dropna(subset="source_job_id")
        .join(runs, RUN_KEY)
        .groupBy(*POSTING_KEY)
        .agg(
            F.max(F.struct(*FETCH_ORDER, "record_sha256")).alias("latest"), *aggregates
        )
        .select("*", "latest.*")
        .drop("latest")
    )


def with_record_json(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Add `record_json` to observations. The join key is unique, so no source or posting can cause skew.

    The observations are materialized first. A Bloom filter then drops most unmatched records at the scan,
    and the rest are shuffled only if the observations are too large to broadcast.
    """
    observations = with_known_size(observations)
    return observations.join(
        bloom_semi_join(
            records.select(*RECORD_KEY, "record_json"), observations, RECORD_KEY
        ),
        RECORD_KEY,
    )


def with_fields_and_settings(latest: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the parsed `fields` and the source's `FIELD_SETTINGS` to rows that have a `record_json`."""
    return with_fields(
        join_lookup(latest, sources.select(*FIELD_SETTINGS), ["source"], POSTING_KEY)
    )


def current(
    records: DataFrame, runs: DataFrame, sources: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the latest observations for configured sources, with their parsed fields and field settings."""
    latest = get_latest_observations(records, runs, *aggregates).join(
        sources.select(*FIELD_SETTINGS), "source"
    )
    return with_fields(with_record_json(latest, records))


def configured_field(setting: str) -> Column:
    """Return the value of the field named by the given source setting."""
    return field(F.col("fields"), F.col(setting))


def published_at() -> Column:
    """Return the publish time of a `current` row."""
    return parse_json_timestamp(configured_field("published_field")).alias(
        "published_at"
    )


def expires_at() -> Column:
    """Return the expiry time of a `current` row, or null if its board does not provide one."""
    return parse_json_timestamp(configured_field("expiry_field")).alias("expires_at")


def names(**options) -> tuple[Column, Column]:
    """Return the title and company of a `current` row."""
    title, company = extract_title_and_company(
        F.col("fields"), F.col("title_field"), F.col("company_field"), **options
    )
    return title.alias("title"), company.alias("company")


def get_latest_versions(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each posting's latest record, with its observation count and distinct version count."""
    counts = F.count("*").alias("sightings"), F.count_distinct("record_sha256").alias(
        "versions"
    )
    return with_record_json(
        get_latest_observations(records, manifests, *counts), records
    ).select(
        *POSTING_KEY,
        "run_id",
        "extracted_at",
        "record_sha256",
        "record_json",
        "sightings",
        "versions",
    )


def normalize_postings(
    records: DataFrame, manifests: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return one normalized row per posting. Invalid fields become null or empty without dropping the posting."""

    def get_field(fields_by_kind: dict[str, str]) -> Column:
        return get_field_by_kind(F.col("fields"), F.col("kind"), **fields_by_kind)

    locations = get_field(LOCATION_FIELDS)
    tags = get_field(TAG_FIELDS)
    tag_texts = F.coalesce(as_strings(tags), F.array(as_string(tags)))
    split_tags = F.when(
        F.col("kind") == "rss", F.split(F.array_join(tag_texts, ","), ",")
    ).otherwise(tag_texts)
    return current(
        records, manifests, sources, F.min("extracted_at").alias("first_seen_at")
    ).select(
        *POSTING_KEY,
        *names(mend=repaired),
        cleaned(as_string(get_field(URL_FIELDS))).alias("url"),
        normalize_string_set(
            F.coalesce(as_strings(locations), F.array(as_string(locations)))
        ).alias("locations"),
        normalize_string_set(split_tags).alias("tags"),
        published_at(),
        expires_at(),
        "first_seen_at",
        F.col("extracted_at").alias("last_seen_at"),
    )


def newest(postings: DataFrame, limit: int) -> DataFrame:
    """Return the most recently published `current` rows per source. Spark applies the limit per partition first."""
    recency_window = Window.partitionBy("source").orderBy(
        F.desc("published_at"), "source_job_id"
    )
    return (
        with_computed_column(postings, "published_at", published_at())
        .dropna(subset="published_at")
        .select(*POSTING_KEY, *names(), "published_at")
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= limit)
        .select("source", "place", "source_job_id", "title", "company", "published_at")
    )


def get_active_postings(
    records: DataFrame, manifests: DataFrame, sources: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Return postings that are neither expired nor delisted as of the last commit."""
    runs = manifests.select(*RUN_KEY).join(
        ingest_runs.select("run_id", "run_after"), "run_id"
    )
    last_run = F.max(F.struct(*RUN_ORDER))
    snapshots = (
        records.select(*RUN_KEY)
        .distinct()
        .join(runs, RUN_KEY)
        .groupBy("source")
        .agg(last_run.alias("last_snapshot"))
    )
    still_listed = ~F.col("kind").isin(*COMPLETE_SNAPSHOT_KINDS) | (
        F.col("last_listed") == F.col("last_snapshot")
    )
    postings = current(records, runs, sources, last_run.alias("last_listed"))
    return (
        with_computed_column(postings, "expires_at", expires_at())
        .filter(
            F.isnull("expires_at") | (F.col("expires_at") > last_commit_time(manifests))
        )
        .select(
            *POSTING_KEY,
            names()[0],
            "expires_at",
            F.col("extracted_at").alias("last_seen_at"),
            "kind",
            "last_listed",
        )
        .join(prepare_for_skew_join(snapshots), "source")
        .filter(still_listed)
        .drop("kind", "last_listed", "last_snapshot")
    )


def parse_record_times(
    records: DataFrame, manifests: DataFrame, sources: DataFrame
) -> DataFrame:
    """Parse the publish and expiry times of every committed record and detect the publish time's format."""
    runs = with_known_size(
        manifests.select(*RUN_KEY).join(sources.select(*FIELD_SETTINGS), "source")
    )
    rows = with_fields(records.join(runs, RUN_KEY))
    time_format = detect_time_format(
        configured_field("published_field"), F.col("published_at")
    )
    return rows.select("*", published_at()).select(
        *RECORD_KEY, "published_at", time_format.alias("published_format"), expires_at()
    )


def _with_raw_title(postings: DataFrame) -> DataFrame:
    return postings.select(
        *POSTING_KEY, as_string(configured_field("title_field")).alias("raw_title")
    )


def repair_titles(postings: DataFrame) -> DataFrame:
    """Return the title of each `current` row before and after repairing double encoding."""
    raw = F.col("raw_title")
    titles = _with_raw_title(postings).withColumn("title", repaired(raw))
    return titles.withColumn("repaired", ~raw.eqNullSafe(F.col("title")))


def split_headlines(postings: DataFrame) -> DataFrame:
    """Split each `current` row's "Company: Title" headline into company and title, keeping the original."""
    raw = F.col("raw_title")
    return _with_raw_title(postings).withColumns(
        {"company": extract_headline_company(raw), "title": extract_headline_title(raw)}
    )


def get_latest_in_commits(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the latest observations in the given commits, each with its `ingestion_date` and commit time."""
    aggregates = [
        F.max_by(name, F.struct(*FETCH_ORDER)).alias(name)
        for name in ("ingestion_date", "committed_at")
    ]
    return get_latest_observations(
        records, manifests.select(*RUN_KEY, "committed_at"), *aggregates
    )


def with_batch_json(batch: DataFrame, records: DataFrame) -> DataFrame:
    """Add `record_json` to a checkpointed `get_latest_in_commits` batch, scanning only its ingestion dates."""
    ingestion_dates = [
        row.ingestion_date
        for row in batch.select("ingestion_date").distinct().collect()
    ]
    return with_record_json(
        batch, records.filter(F.col("ingestion_date").isin(ingestion_dates))
    )


def with_merge_actions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the `merge_action` for upserting each `get_latest_observations` row into a current postings table.

    A row fetched before the stored row is stale, even if its run was committed later.
    """
    fetch_order = F.struct(*FETCH_ORDER)
    stored = target.select(
        *POSTING_KEY,
        fetch_order.alias("stored_place"),
        F.col("record_sha256").alias("stored_sha256"),
    )
    action = (
        F.when(F.isnull("stored_place"), "inserted")
        .when(fetch_order < F.col("stored_place"), "stale")
        .when(F.col("record_sha256") != F.col("stored_sha256"), "updated")
        .otherwise("confirmed")
    )
    return batch.join(stored, POSTING_KEY, "left").select(
        *batch.columns, action.alias("merge_action")
    )
