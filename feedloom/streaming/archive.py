"""Streaming ingestion of runs from their archived responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import with_known_size, filter_to_range_of
from feedloom.jobs.load import validate_and_load
from feedloom.model import REQUEST_KEY, RUN_KEY
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.lake import Lake
from feedloom.sources.schemas import INPUT_TABLES
from feedloom.streaming.live import StreamingJob

# Responses are deduplicated on CONTENT_KEY. A staged response is located by its batch ID and line ID.
CONTENT_KEY = [*REQUEST_KEY, "body_sha256"]
POSITION_COLUMNS = ["batch_id", "line"]


def late_responses_table(lake: Lake) -> KeyedTable:
    """Return the table of responses that arrived after their run was committed."""
    schema = (
        "source string, run_id string, seq int, body_sha256 string, batch_id bigint"
    )
    return KeyedTable(
        lake.root / "archive_stream" / "surplus", CONTENT_KEY, schema, append_only=True
    )


def archive_load(responses: DataFrame, lake: Lake) -> StreamingJob:
    """Build a job that validates, loads and commits each run once all responses in its handoff have arrived.

    Each response is staged once on arrival and reread only by batches with more responses for the same run.
    Incomplete or rejected runs get a validation report. Commits are final: redelivered responses are ignored,
    and other late responses are only recorded in `late_responses_table`.

    The job's result is the manifests written by the lake.
    """
    folder = lake.root / "archive_stream"
    late_table = late_responses_table(lake)
    schema = f"{INPUT_TABLES['archived_responses']}, line bigint, batch_id bigint"
    staging_table = KeyedTable(
        folder / "lines", POSITION_COLUMNS, schema, append_only=True, folds=False
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_new = F.col("batch_id") == batch_id
        if staging_table.progress() != batch_id:
            position_exprs = {
                "line": F.monotonically_increasing_id(),
                "batch_id": F.lit(batch_id),
            }
            staging_table.upsert(batch.withColumns(position_exprs), progress=batch_id)
        staged = staging_table.read()
        batch_runs = with_known_size(staged.filter(is_new).select(*RUN_KEY).distinct())

        def filter_to_batch_runs(df: DataFrame) -> DataFrame:
            return filter_to_range_of(df, batch_runs, "run_id").join(
                batch_runs, RUN_KEY, "left_semi"
            )

        deduped = (
            filter_to_batch_runs(staged)
            .groupBy(*CONTENT_KEY)
            .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("first"))
        )
        deduped = deduped.select(*CONTENT_KEY, "first.*")
        manifests = filter_to_batch_runs(lake.manifests)
        if late_table.progress() != batch_id:
            late_table.upsert(
                deduped.filter(is_new).join(manifests, RUN_KEY, "left_semi"),
                progress=batch_id,
            )

        pending_keys = with_known_size(
            deduped.join(manifests, RUN_KEY, "left_anti").select(*POSITION_COLUMNS)
        )
        pending = filter_to_range_of(staged, pending_keys, "batch_id").join(
            pending_keys, POSITION_COLUMNS, "left_semi"
        )
        validate_and_load(lake, filter_to_batch_runs(lake.extractions), pending)

    return StreamingJob(
        responses, process_batch, lake.manifest_table.written, folder / "_stream"
    )
