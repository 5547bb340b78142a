"""Maintenance jobs that keep stored tables in sync with committed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, run_concurrently
from feedloom.model import FETCH_ORDER, POSTING_KEY, RECORD_KEY, RUN_KEY
from feedloom.operators import events, history, inventory, matching, novelty, postings
from feedloom.sources.keyed_table import KeyedTable, create_table_like
from feedloom.sources.lake import Lake
from feedloom.sources.record_files import to_job_records
from feedloom.sources.schemas import (
    CURRENT_POSTINGS_SCHEMA,
    INPUT_TABLES,
    METRIC_DOCUMENTS_SCHEMA,
)
from feedloom.sources.storage import Folder, generate_folder_name
from feedloom.sources.tables import Tables


def records_by_date_table(folder: Folder, records: DataFrame) -> KeyedTable:
    """Return a working copy of `job_records`, materialized on first write and partitioned by ingestion date."""
    return KeyedTable(
        folder,
        RECORD_KEY,
        INPUT_TABLES["job_records"],
        partition_by=["ingestion_date"],
        starting_rows=lambda: records,
    )


def delete_uncommitted_records(table: KeyedTable, manifests: DataFrame) -> DataFrame:
    """Delete the records of runs that have no manifest. Returns a per-run summary of the deleted rows."""
    records = table.read()
    uncommitted_runs = checkpoint(
        inventory.summarize_uncommitted_runs(records, manifests)
    )
    if not (table.was_written() and uncommitted_runs.isEmpty()):
        table.replace(inventory.committed(records, manifests))
    return uncommitted_runs


def postings_table(folder: Folder) -> KeyedTable:
    """Return the table holding the latest record per posting. Upserting an older row never overwrites a newer one."""
    return KeyedTable(
        folder, POSTING_KEY, CURRENT_POSTINGS_SCHEMA, precedence=FETCH_ORDER
    )


def merge_postings(
    table: KeyedTable,
    records: DataFrame,
    manifests: DataFrame,
    up_to: Column | None = None,
) -> DataFrame:
    """Upsert the runs committed since the last merge, and no later than `up_to`, into a `postings_table`.

    Returns the merge action for each posting in the batch. The merge is idempotent.
    """
    manifests = (
        manifests if up_to is None else manifests.filter(F.col("committed_at") <= up_to)
    )
    commits, watermark = inventory.get_commits_since(manifests, table.progress())
    batch = checkpoint(
        postings.with_merge_actions(
            table.read(), postings.get_latest_in_commits(records, commits)
        )
    )
    updates = postings.with_batch_json(
        batch.filter(F.col("merge_action") != "stale"), records
    )
    table.upsert(updates, progress=watermark)
    return batch.select(*POSTING_KEY, "merge_action")


def metric_documents_table(folder: Folder) -> KeyedTable:
    """Return the table holding one document per run with all metrics reported by its stages, regardless of name."""
    return KeyedTable(folder, RUN_KEY, METRIC_DOCUMENTS_SCHEMA)


def merge_metrics(table: KeyedTable, stage_events: DataFrame) -> DataFrame:
    """Merge the patches in `stage_events` into a `metric_documents_table`, field by field.

    Handles out-of-order and duplicate events. Returns the result of `events.merge_patch_fields`.
    """
    merged_fields = checkpoint(events.merge_patch_fields(stage_events))
    table.upsert(
        events.metric_documents(
            merged_fields, table.written(merged_fields.select(*RUN_KEY))
        )
    )
    return merged_fields


def update_seen_ids(
    folder: Folder, records: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Add the commits since the last call to the seen-ID filter in `folder`. Returns their new-job estimates."""
    seen_filter = KeyedTable(
        folder, novelty.SEEN_FILTER_KEY, novelty.SEEN_FILTER_SCHEMA
    )
    commits, watermark = inventory.get_commits_since(manifests, seen_filter.progress())
    estimates, changed_words = novelty.estimate_new_ids(
        records, commits, seen_filter.read()
    )
    seen_filter.upsert(changed_words, progress=watermark)
    return estimates


def current_postings(tables: Tables) -> DataFrame:
    """Return the rows of `postings.current`, using a lake's curated table when up to date to avoid a history scan."""
    if isinstance(tables, Lake):
        table = postings_table(tables.root / "postings" / "current")
        if (
            table.was_written()
            and inventory.get_commits_since(tables.manifests, None)[1]
            == table.progress()
        ):
            return postings.with_fields_and_settings(table.read(), tables.feed_sources)
    return postings.current(tables.job_records, tables.manifests, tables.feed_sources)


def publish_catalog(lake: Lake, unified: DataFrame | None = None) -> DataFrame:
    """Overwrite the lake's catalog (`job_catalog` in SQL) with the deduplicated, currently active jobs.

    Deduplication runs over all postings, so a closed posting can still link two active ones.
    """
    input_dfs = lake.job_records, lake.manifests, lake.feed_sources
    clusters, active_postings, unified = run_concurrently(
        lake.spark,
        lambda: matching.cluster_postings(current_postings(lake)),
        lambda: postings.get_active_postings(*input_dfs, lake.ingest_runs),
        lambda: postings.normalize_postings(*input_dfs) if unified is None else unified,
    )
    cluster_members = unified.join(active_postings, POSTING_KEY, "left_semi").join(
        clusters, POSTING_KEY
    )
    return lake.catalog_table.replace(matching.catalog(cluster_members))


def curate(lake: Lake) -> DataFrame:
    """Refresh the lake's curated tables: current postings, posting versions, unified postings and the job catalog.

    The tables are stored under `<lake>/postings`. Returns the unified postings.
    """
    folder = lake.root / "postings"
    records = lake.job_records
    manifests = lake.manifests
    merge_postings(postings_table(folder / "current"), records, manifests)
    versions = history.versions(records, manifests)
    create_table_like(
        versions, folder / "versions", [*POSTING_KEY, "version_number"]
    ).replace(versions)
    unified = postings.normalize_postings(records, manifests, lake.feed_sources)
    unified = create_table_like(unified, folder / "unified", POSTING_KEY).replace(
        unified
    )
    publish_catalog(lake, unified)
    return unified


def compact(lake: Lake) -> None:
    """Compact all committed records into a single load with fewer files and no uncommitted rows.

    The manifests are updated last, after which the old loads are listed among the lake's unused folders.
    """
    manifests = lake.manifest_table.written()
    load_id = generate_folder_name()
    size_columns = {
        "rows_found": F.col("records_written"),
        "records_bytes": F.zeroifnull("files.records_bytes"),
    }
    lake.record_files.write(
        load_id,
        to_job_records(lake.records_of(manifests)),
        manifests.withColumns(size_columns),
    )
    lake.manifest_table.rewrite(manifests.withColumn("load_id", F.lit(load_id)))
