"""Load stage: write the records of valid runs and verify them by reading them back before committing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import run_concurrently, with_known_size
from feedloom.jobs.validate import (
    ValidatedRuns,
    get_runs_awaiting_load,
    validate_archive,
    get_responses_to_parse,
)
from feedloom.model import POSTING_KEY, RUN_KEY
from feedloom.operators import inventory, novelty, pages
from feedloom.operators.skew import minute_bucket, with_preceding_sum
from feedloom.sources.lake import Lake
from feedloom.sources.record_files import (
    to_job_records,
    compute_checksums,
    summarize_run_records,
)
from feedloom.sources.schemas import MANIFESTS_SCHEMA
from feedloom.sources.storage import (
    create_empty_df,
    parsed_schema,
    generate_folder_name,
)


@dataclass(frozen=True)
class UncommittedLoad:
    """A load not yet referenced by any manifest, with the expected contents of its files."""

    load_id: str
    runs: DataFrame
    records: DataFrame


def _filter_loadable_runs(runs: DataFrame, reports: DataFrame) -> DataFrame:
    valid = reports.filter((F.col("verdict") == "valid") & ~F.col("has_reserved_names"))
    return runs.drop("requests").join(
        valid.select(*RUN_KEY, "batch", "responses", "responses_bytes"),
        [*RUN_KEY, "batch"],
    )


def _plan_load(lake: Lake, checked: ValidatedRuns | None) -> UncommittedLoad | None:
    """Plan a load of the valid runs in `checked` or, if None, of all uncommitted runs with a valid current handoff."""
    if checked:
        runs = _filter_loadable_runs(checked.runs, checked.reports)
        records = checked.records
        summaries = checked.contents
    else:
        runs = with_known_size(
            _filter_loadable_runs(
                get_runs_awaiting_load(lake), lake.report_table.read()
            )
        )
        if runs.isEmpty():
            return None
        parsed_pages = pages.parse_archived(
            get_responses_to_parse(lake, runs), with_texts=True
        )
        records = with_known_size(pages.build_record_rows(parsed_pages))
        summaries = summarize_run_records(records)
    runs = with_known_size(
        runs.join(summaries, RUN_KEY).filter(
            F.col("rows_found") == F.col("records_received")
        )
    )
    return (
        None
        if runs.isEmpty()
        else UncommittedLoad(generate_folder_name(), runs, records)
    )


def write_records(lake: Lake) -> UncommittedLoad | None:
    """Write the records of any validated, uncommitted runs without committing them."""
    if pending_load := _plan_load(lake, None):
        lake.record_files.write(
            pending_load.load_id, pending_load.records, pending_load.runs
        )
    return pending_load


def seen_ids(lake: Lake) -> DataFrame:
    """Return the keys of all committed postings. The table is updated incrementally, so each run is read only once."""
    table = lake.seen_table
    commits, watermark = inventory.get_commits_since(lake.manifests, table.progress())
    if watermark != table.progress():
        ids = (
            inventory.committed(lake.records_around(commits), commits)
            .select(*POSTING_KEY)
            .dropna()
            .distinct()
        )
        table.upsert(
            ids.join(table.read(), POSTING_KEY, "left_anti"), progress=watermark
        )
    return table.read()


def _join_written_files(
    lake: Lake, pending_load: UncommittedLoad, how: str
) -> DataFrame:
    written_checksums = compute_checksums(
        to_job_records(lake.record_files.read([pending_load.load_id]))
    )
    return pending_load.runs.join(written_checksums, written_checksums.columns, how)


def _get_verified_runs(lake: Lake, pending_load: UncommittedLoad) -> DataFrame:
    """Return the runs whose written records match the expected row count and checksum."""
    return with_known_size(_join_written_files(lake, pending_load, "left_semi"))


def _build_manifests(
    lake: Lake, pending_load: UncommittedLoad, runs: DataFrame
) -> DataFrame:
    """Build manifests that commit `runs` after all existing runs, ordered by extraction completion time.

    Because runs share files, each manifest reports the uncompressed size of that run's own content.
    """
    order_by = ["completed_at", "run_id"]
    earliest_commit_time = F.timestamp_micros(
        F.col("turn") + inventory.next_commit_micros(lake.manifests)
    )
    counts = novelty.count_new_and_seen(
        pending_load.records,
        runs.withColumn("committed_at", F.col("completed_at")),
        seen_ids(lake),
    )
    commit_columns = {
        "committed_at": F.greatest("completed_at", earliest_commit_time),
        "load_id": F.lit(pending_load.load_id),
        "records_written": F.col("rows_found"),
        "request_count": F.col("responses").cast("int"),
    }
    ranked_runs = with_preceding_sum(
        runs, "turn", F.lit(1), ["source"], order_by, minute_bucket("completed_at")
    )
    manifest_fields = [
        name for name in parsed_schema(MANIFESTS_SCHEMA).names if name != "files"
    ]
    manifest_bytes = (
        F.octet_length(F.to_json(F.struct(*manifest_fields)))
        .cast("bigint")
        .alias("manifest_bytes")
    )
    file_sizes = F.struct("records_bytes", "responses_bytes", manifest_bytes)
    return (
        ranked_runs.join(counts, RUN_KEY)
        .withColumns(commit_columns)
        .withColumn("files", file_sizes)
    )


def commit_records(lake: Lake, pending_load: UncommittedLoad) -> DataFrame:
    """Upsert and return a manifest for each run in a written load that passes read-back verification."""
    return lake.manifest_table.upsert(
        _build_manifests(lake, pending_load, _get_verified_runs(lake, pending_load))
    )


def load(lake: Lake, checked: ValidatedRuns | None = None) -> DataFrame:
    """Load and commit the valid runs in `checked` (default: all validated runs). Returns the new manifests.

    Runs in which a provider field uses a reserved name are excluded. Manifests are built concurrently with the
    file write, then rebuilt without any runs that fail read-back verification.
    """
    pending_load = _plan_load(lake, checked)
    if not pending_load:
        return create_empty_df(lake.spark, MANIFESTS_SCHEMA)

    def write_and_verify() -> bool:
        lake.record_files.write(
            pending_load.load_id, pending_load.records, pending_load.runs
        )
        return _join_written_files(lake, pending_load, "left_anti").isEmpty()

    all_verified, manifests = run_concurrently(
        lake.spark,
        write_and_verify,
        lambda: with_known_size(
            _build_manifests(lake, pending_load, pending_load.runs)
        ),
    )
    return (
        lake.manifest_table.upsert(manifests)
        if all_verified
        else commit_records(lake, pending_load)
    )


def validate_and_load(
    lake: Lake, handoffs: DataFrame | None = None, responses: DataFrame | None = None
) -> DataFrame:
    """Validate and load the runs in `handoffs` (default: all), parsing responses once. Returns the new manifests."""
    checked, _ = run_concurrently(
        lake.spark,
        lambda: validate_archive(lake, handoffs, responses),
        lambda: seen_ids(lake),
    )
    return load(lake, checked)
