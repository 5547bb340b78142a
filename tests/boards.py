"""Row factories for handwritten test scenarios. All job boards, jobs and response bodies are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

from tests.naive.terms import sha256_hex

FIRST_DAY = datetime(2026, 9, 1, 6, tzinfo=UTC)


def day(offset: float) -> datetime:
    return FIRST_DAY + timedelta(days=offset)


def source(name: str, kind: str = "counted", **overrides) -> dict:
    return {
        "source": name,
        "kind": kind,
        "ingest_mode": "incremental" if kind == "cursor" else "snapshot",
        "base_url": f"https://{name}.example/jobs",
        "id_field": "id",
        "required_fields": ["title"],
        "title_field": "title",
        "company_field": "company",
        "published_field": "pubDate",
        "max_pages": 200,
        "lookback_hours": 48,
        "overlap_seconds": 3600,
        "min_interval_ms": 1000,
        **overrides,
    }


def run(run_number: int, *sources: str, full_refresh: bool = False) -> dict:
    return {
        "run_id": f"r{run_number}",
        "run_after": day(run_number),
        "full_refresh": full_refresh,
        "sources": list(sources),
    }


def state(name: str, version: int = 0, **incremental) -> dict:
    state_fields = {
        "state_version": version,
        "status": "succeeded",
        "incremental": json.dumps(incremental),
    }
    return {"source": name, **state_fields, "updated_at": day(-1)}


def jobs(*ids: int, **fields) -> list[dict]:
    return [{"id": job_id, "title": f"Job {job_id}", **fields} for job_id in ids]


def page(records: list[dict], **envelope) -> bytes:
    return json.dumps({"jobs": records, **envelope}).encode()


def answer(
    name: str, run_number: int, body: bytes | None, seq: int = 1, **overrides
) -> dict:
    """Build a fetch log row."""
    request = {
        "source": name,
        "run_id": f"r{run_number}",
        "seq": seq,
        "attempt": 1,
        "url": f"https://{name}.example/{seq}",
    }
    return {
        **request,
        "fetched_at": day(run_number),
        "elapsed_ms": 5,
        "status": 200,
        "body": body,
        **overrides,
    }


def archived(name: str, run_number: int, body: bytes, seq: int = 1) -> dict:
    body_fields = {
        "body": body.decode(),
        "body_encoding": "utf-8",
        "body_bytes": len(body),
        "body_sha256": sha256_hex(body),
    }
    return {
        **answer(name, run_number, body, seq),
        **body_fields,
        "attempts": 1,
        "ingestion_date": day(run_number).date(),
    }


def _commit_fields(name: str, run_number: int) -> dict:
    state_update = {
        "state_version_before": run_number,
        "state_after": json.dumps({"run": run_number}),
    }
    return {
        "source": name,
        "run_id": f"r{run_number}",
        "ingestion_date": day(run_number).date(),
        "try_number": 1,
        **state_update,
    }


def make_handoff(name: str, run_number: int, *bodies: bytes) -> dict:
    return {
        **_commit_fields(name, run_number),
        "status": "fetched",
        "started_at": day(run_number),
        "completed_at": day(run_number),
        "records_received": sum(len(json.loads(body)["jobs"]) for body in bodies),
        "requests": [
            {"seq": seq, "body_sha256": sha256_hex(body)}
            for seq, body in enumerate(bodies, 1)
        ],
    }


def make_manifest(name: str, run_number: int, **overrides) -> dict:
    counts = {"records_written": 1, "request_count": 1, "files": {}}
    return {
        **_commit_fields(name, run_number),
        **counts,
        "committed_at": day(run_number),
        **overrides,
    }


def loaded(name: str, run_number: int, records: list[dict]) -> list[dict]:
    """Build rows for the job_records table."""
    request = {
        "source": name,
        "run_id": f"r{run_number}",
        "request_seq": 1,
        "request_url": f"https://{name}.example/1",
    }
    return [
        {
            **request,
            "source_job_id": str(record["id"]),
            "ingestion_date": day(run_number).date(),
            "extracted_at": day(run_number),
            "record_index": index,
            "record_sha256": sha256_hex(json.dumps(record, sort_keys=True).encode()),
            "record_json": json.dumps(record),
        }
        for index, record in enumerate(records)
    ]
