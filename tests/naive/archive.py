from __future__ import annotations

import json
import re
from collections import Counter

from tests.naive.terms import (
    KINDS,
    RESERVED_NAMES,
    decode_archived_body,
    canonical_json,
    group_by,
    integer,
    is_intact,
    job_id,
    count_missing,
    number,
    parse_page,
    pick,
    run_of,
    sha256_hex,
    string,
    string_list,
)


def _iter_pages(data, kinds=KINDS):
    for run_key, responses in data.archive.items():
        source = data.sources.get(run_key[0])
        for row in responses:
            if source and source["kind"] in kinds and is_intact(row):
                page = parse_page(source["kind"], row, decode_archived_body(row))
                if not page.error:
                    yield row, page


def _iter_records(data, kinds=KINDS):
    for row, page in _iter_pages(data, kinds):
        for index, record in enumerate(page.records):
            yield (*run_of(row), row["seq"], index), record, row, page


def _read_fields(record, convert, *field_names):
    return [convert(record.get(name)) for name in field_names]


def archive_write_and_scan(data):
    for run_key, responses in data.answers.items():
        for seq, row in enumerate(
            (row for row in responses if row["status"] == 200), 1
        ):
            body = row["body"] or b""
            encoding = (
                "utf-8" if body.decode(errors="ignore").encode() == body else "base64"
            )
            yield (
                *run_key,
                seq,
                *pick(row, "url", "fetched_at", "attempt"),
                encoding,
                len(body),
                sha256_hex(body),
            )


def archive_integrity(data):
    for run_key, responses in data.archive.items():
        for row in responses:
            content = decode_archived_body(row)
            if content is None:
                yield (*run_key, row["seq"], "undecodable", None, None)
            else:
                status = "ok" if is_intact(row) else "hash_mismatch"
                yield (
                    *run_key,
                    row["seq"],
                    status,
                    len(content),
                    len(content) == row["body_bytes"],
                )


def archive_vs_extraction(data):
    fetched_runs = {
        run_key
        for run_key, row in data.extractions.items()
        if row["status"] == "fetched"
    }
    for run_key in (fetched_runs | set(data.archive)) - set(data.manifests):
        responses = data.archive.get(run_key, [])
        requests = data.extractions.get(run_key, {}).get("requests")
        counts = len(responses), None if requests is None else len(requests)
        if counts[0] != counts[1]:
            yield (
                *run_key,
                0,
                "no_extraction" if requests is None else "count_differs",
                *counts,
            )
            continue
        for row, request in zip(responses, requests):
            if row["status"] != 200:
                yield (*run_key, row["seq"], "bad_status", *counts)
            if decode_archived_body(row) is None or sha256_hex(
                decode_archived_body(row)
            ) != (request or {}).get("body_sha256"):
                yield (*run_key, row["seq"], "body_differs", *counts)


def replay_archive(data):
    for (source, run_id, seq, index), record, row, _ in _iter_records(data):
        lineage = (
            *pick(row, "ingestion_date", "fetched_at"),
            seq,
            *pick(row, "url", "context"),
            index,
        )
        tagged_records = parse_page(
            data.sources[source]["kind"],
            row,
            decode_archived_body(row),
            parse_float="<<{}>>".format,
        ).records
        record_json = re.sub(
            r'"<<(.*?)>>"',
            r"\1",
            json.dumps(
                tagged_records[index], separators=(",", ":"), ensure_ascii=False
            ),
        )
        yield source, job_id(
            data.sources[source], record
        ), run_id, *lineage, sha256_hex(canonical_json(record).encode()), record_json


def canonical_record_hash(data):
    for key, occurrences in group_by(
        _iter_records(data),
        lambda item: (item[0][0], sha256_hex(canonical_json(item[1]).encode())),
    ).items():
        yield (
            *key,
            len(occurrences),
            len({record_key[1] for record_key, *_ in occurrences}),
        )


def parse_cursor_pages(data):
    for record_key, record, _, _ in _iter_records(data, ["cursor"]):
        texts = _read_fields(record, string, "guid", "title", "companyName")
        numbers = _read_fields(
            record, number, "pubDate", "expiryDate", "minSalary", "maxSalary"
        )
        yield (
            *record_key,
            *texts,
            *numbers,
            string(record.get("currency")),
            string_list(record.get("categories")),
        )


def parse_array_pages(data):
    for record_key, record, _, _ in _iter_records(data, ["array"]):
        texts = _read_fields(record, string, "position", "company", "location")
        numbers = _read_fields(record, integer, "epoch", "salary_min", "salary_max")
        yield (
            *record_key,
            job_id(data.sources[record_key[0]], record),
            *texts,
            *numbers,
            string_list(record.get("tags")),
        )


def parse_counted_pages(data):
    for record_key, record, _, page in _iter_records(data, ["counted"]):
        texts = _read_fields(
            record,
            string,
            "title",
            "company_name",
            "category",
            "publication_date",
            "url",
        )
        declared_count = integer(page.envelope.get("job-count"))
        yield (
            *record_key,
            integer(record.get("id")),
            *texts,
            string_list(record.get("tags")),
            declared_count,
        )


def parse_rss_items(data):
    for row, page in _iter_pages(data, ["rss"]):
        for index, item in enumerate(page.channel.named("item")):
            tag_counts = Counter()
            for node in item.children:
                attributes = sorted(
                    f"{name}={value}" for name, value in node.attributes.items()
                )
                element = (
                    node.name,
                    tag_counts[node.name],
                    node.text,
                    attributes,
                    len(node.children),
                )
                yield (*run_of(row), row["seq"], index, *element)
                tag_counts[node.name] += 1


def page_metadata_warnings(data):
    for row, page in _iter_pages(data):
        kind = data.sources[row["source"]]["kind"]
        envelope = page.envelope or {}
        count = len(page.records)
        metadata = dict.fromkeys(
            ["cursor", "total", "updated", "title", "ttl", "warning"]
        )
        if kind == "cursor":
            metadata["cursor"] = string(envelope.get("nextCursor")) or None
            metadata["total"], metadata["updated"] = _read_fields(
                envelope, integer, "totalCount", "updatedAt"
            )
        elif kind == "array":
            metadata["updated"] = integer(envelope.get("last_updated"))
            metadata["warning"] = None if envelope else "notice_missing"
        elif kind == "counted":
            metadata["total"] = integer(envelope.get("total-job-count"))
            metadata["warning"] = (
                None
                if integer(envelope.get("job-count")) in (None, count)
                else "count_differs"
            )
        else:
            metadata |= {
                name: nodes[0].text
                for name in ("title", "ttl")
                if (nodes := page.channel.named(name))
            }
            metadata["warning"] = None if count else "feed_empty"
        yield (*run_of(row), row["seq"], count, *metadata.values())


def missing_required_fields(data):
    for run_key, items in group_by(
        _iter_records(data), lambda item: item[0][:2]
    ).items():
        records = [item[1] for item in items]
        for name in set(data.sources[run_key[0]]["required_fields"]) - {None}:
            if n_missing := count_missing(records, name):
                severity = "error" if n_missing * 20 > len(records) else "warning"
                yield (
                    *run_key,
                    name,
                    n_missing,
                    len(records),
                    n_missing / len(records),
                    severity,
                )


def metadata_collisions(data):
    for run_key, items in group_by(
        _iter_records(data), lambda item: item[0][:2]
    ).items():
        for name in RESERVED_NAMES:
            if positions := [
                record_key[2:] for record_key, record, _, _ in items if name in record
            ]:
                yield (*run_key, name, len(positions), *min(positions))


def rejected_responses(data):
    for run_key, responses in data.archive.items():
        for row in responses if run_key[0] in data.sources else []:
            content = decode_archived_body(row)
            integrity_error = (
                "undecodable"
                if content is None
                else None if is_intact(row) else "hash_mismatch"
            )
            if (
                reason := integrity_error
                or parse_page(data.sources[run_key[0]]["kind"], row, content).error
            ):
                yield (*run_key, row["seq"], reason)
