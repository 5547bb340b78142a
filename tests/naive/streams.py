from __future__ import annotations

from tests.naive.ingestion import loadable_runs
from tests.naive.operations import COUNTERS, merge_patches
from tests.naive.terms import integer, pick


def stream_archive_load(data):
    for run, extraction, record_count, ids in loadable_runs(data):
        yield (
            *run,
            extraction["ingestion_date"],
            len(data.archive[run]),
            record_count,
            len(ids),
        )


def stream_run_metrics(data):
    for run, events in data.events.items():
        counters = [integer(merge_patches(events).get(name)) for name in COUNTERS]
        yield (
            *run,
            len(events),
            *pick(events[-1], "stage", "status", "try_number", "event_at"),
            *counters,
        )
