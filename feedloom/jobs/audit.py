"""Read-only integrity audit that detects missing or modified committed records in a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.jobs.publish import is_published
from feedloom.model import RUN_KEY
from feedloom.sources.lake import Lake
from feedloom.sources.record_files import to_job_records, compute_checksums


def audit(lake: Lake) -> DataFrame:
    """Return `rows_found` and a `verdict` per manifest: ok, records_missing, count_differs or content_differs.

    The checksum covers each row's metadata and JSON, and typed columns are validated against that JSON. Missing or
    unreadable files count as zero rows. Runs still in the input tables have no checksum and only get a row count check.
    """
    files = lake.record_files
    written_manifests = lake.manifest_table.written()
    load_ids = [
        name
        for name in lake.loads_of(written_manifests)
        if (files.folder / f"load_id={name}").exists()
    ]
    join_key = [*RUN_KEY, "load_id"]
    stored_records = files.read(load_ids, ignoreCorruptFiles="true")
    # Aggregate first so that only one row per run is joined to the manifests.
    run_stats = (
        compute_checksums(to_job_records(stored_records, "load_id"), join_key)
        .unionByName(files.intact_counts(load_ids), allowMissingColumns=True)
        .groupBy(*join_key)
        .agg(
            F.sum("rows_found").alias("rows_found"),
            F.max("checksum").alias("checksum_found"),
            F.sum("intact").alias("intact"),
        )
    )
    if is_published(lake):
        runs = written_manifests.join(run_stats, join_key, "left")
    else:
        input_counts = (
            lake.read("job_records")
            .groupBy(*RUN_KEY)
            .agg(F.count("*").alias("rows_given"))
            .join(written_manifests, RUN_KEY, "left_anti")
        )
        runs = lake.manifests.join(run_stats, join_key, "left").join(
            input_counts, RUN_KEY, "left"
        )
        runs = runs.withColumn("rows_found", F.coalesce("rows_found", "rows_given"))

    row_count = F.zeroifnull("rows_found")
    is_modified = ~F.col("checksum").eqNullSafe(F.col("checksum_found")) | (
        F.zeroifnull("intact") != row_count
    )
    verdict = (
        F.when(
            row_count != F.col("records_written"),
            F.when(row_count == 0, "records_missing").otherwise("count_differs"),
        )
        .when(F.isnotnull("load_id") & is_modified, "content_differs")
        .otherwise("ok")
    )
    return runs.select(
        *RUN_KEY, row_count.alias("rows_found"), verdict.alias("verdict")
    )
