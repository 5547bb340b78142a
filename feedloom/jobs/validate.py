"""Validation stage: validate fetched runs from the archive, so retries need no new requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import repartition_by_request, run_concurrently, with_known_size
from feedloom.model import RUN_KEY
from feedloom.operators.pages import (
    ENTRY_COLUMNS,
    PARSE_SETTINGS,
    explode_entries,
    parse_archived,
    with_entries,
)
from feedloom.operators.validation import build_validation_reports, summarize_pages
from feedloom.sources.lake import Lake
from feedloom.sources.record_files import summarize_run_records


@dataclass(frozen=True)
class ValidatedRuns:
    """Materialized runs from `get_runs_awaiting_load`, with their reports, records and `summarize_run_records` output."""

    runs: DataFrame
    reports: DataFrame
    records: DataFrame
    contents: DataFrame


def get_runs_awaiting_load(lake: Lake, handoffs: DataFrame | None = None) -> DataFrame:
    """Return the fetched but uncommitted runs in `handoffs` (default: all), joined with their parse settings."""
    handoffs = lake.extractions if handoffs is None else handoffs
    uncommitted = handoffs.filter(F.col("status") == "fetched").join(
        lake.manifests, RUN_KEY, "left_anti"
    )
    return uncommitted.join(lake.feed_sources.select(*PARSE_SETTINGS), "source")


def get_responses_to_parse(
    lake: Lake, runs: DataFrame, responses: DataFrame | None = None
) -> DataFrame:
    """Return the responses for runs from `get_runs_awaiting_load`, reading the archive unless `responses` is given."""
    settings = runs.select(*PARSE_SETTINGS, "run_id", "batch", "archive_location")
    return repartition_by_request(
        lake.responses_of(settings)
        if responses is None
        else responses.join(settings, RUN_KEY)
    )


def _upsert_reports(lake: Lake, runs: DataFrame, pages: DataFrame) -> DataFrame:
    expected = runs.select(
        *RUN_KEY, "batch", "id_field", "requests", "records_received"
    )
    return lake.report_table.upsert(build_validation_reports(expected, pages))


def validate(lake: Lake) -> DataFrame:
    """Upsert and return a report for each fetched, uncommitted run, without writing records or changing state."""
    runs = with_known_size(get_runs_awaiting_load(lake))
    return _upsert_reports(
        lake,
        runs,
        with_known_size(
            summarize_pages(parse_archived(get_responses_to_parse(lake, runs)))
        ),
    )


def validate_archive(
    lake: Lake, handoffs: DataFrame | None = None, responses: DataFrame | None = None
) -> ValidatedRuns:
    """Like `validate`, for the runs in `handoffs` (default: all). Keeps the parsed records for the load to reuse."""
    runs = with_known_size(get_runs_awaiting_load(lake, handoffs))
    parsed = with_entries(
        parse_archived(get_responses_to_parse(lake, runs, responses), with_texts=True)
    )
    pages = with_known_size(summarize_pages(parsed, *ENTRY_COLUMNS))
    records = explode_entries(pages)
    reports, record_summaries = run_concurrently(
        lake.spark,
        lambda: _upsert_reports(lake, runs, pages),
        lambda: with_known_size(summarize_run_records(records)),
    )
    return ValidatedRuns(runs, reports, records, record_summaries)
