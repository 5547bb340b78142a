"""Shared helpers for the reference implementation: JSON, XML, timestamp and header parsing, and row selection."""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from xml.parsers import expat

import pyarrow.parquet as pq
import regex

KINDS = ("cursor", "array", "counted", "rss")
RESERVED_NAMES = {
    *("_source", "_source_job_id", "_run_id", "_ingestion_date", "_extracted_at"),
    *(
        "_request_seq",
        "_request_url",
        "_request_context",
        "_record_index",
        "_record_sha256",
    ),
}
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def pick(row, *names):
    return tuple(row[name] for name in names)


def run_of(row):
    return pick(row, "source", "run_id")


def fetch_order(row):
    return pick(row, "extracted_at", "run_id", "request_seq", "record_index")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


class Data:
    """All input tables in a directory, loaded into memory."""

    def __init__(self, folder):
        def read_table(name):
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        self.sources = {
            row["source"]: row
            for row in read_table("feed_sources")
            if row["kind"] in KINDS
        }
        self.runs = {row["run_id"]: row for row in read_table("ingest_runs")}
        self.states = {row["source"]: row for row in read_table("source_states")}
        self.manifests = {run_of(row): row for row in read_table("manifests")}
        self.extractions = {run_of(row): row for row in read_table("extractions")}
        self.archive = group_by(
            sorted(read_table("archived_responses"), key=lambda row: row["seq"]), run_of
        )
        self.committed = sorted(
            (row for row in read_table("job_records") if run_of(row) in self.manifests),
            key=fetch_order,
        )
        events = {row["event_id"]: row for row in read_table("stage_events")}
        self.events = group_by(
            sorted(events.values(), key=lambda row: pick(row, "event_at", "event_id")),
            run_of,
        )
        attempts = {
            pick(row, "source", "run_id", "seq", "attempt"): row
            for row in read_table("fetch_log")
        }
        self.attempts = [attempts[key] for key in sorted(attempts)]
        self.answers = group_by(
            {
                pick(row, "source", "run_id", "seq"): row for row in self.attempts
            }.values(),
            run_of,
        )

    def run_order(self, run_id):
        return self.runs[run_id]["run_after"], run_id

    def stored_state(self, source):
        return parse_json_object(self.states.get(source, {}).get("incremental"))

    def postings(self):
        """Return committed rows grouped by posting, in fetch order."""
        rows_with_id = [
            row for row in self.committed if row["source_job_id"] is not None
        ]
        return group_by(rows_with_id, lambda row: pick(row, "source", "source_job_id"))

    def latest(self):
        """Yield (key, source config, latest record, all rows) for each posting from a configured source."""
        for key, rows in self.postings().items():
            if key[0] in self.sources:
                yield key, self.sources[key[0]], parse_json_object(
                    rows[-1]["record_json"]
                ), rows


def sha256_hex(content):
    return hashlib.sha256(content or b"").hexdigest()


def load_json(text, **options):
    def reject_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=reject_constant, **options)


def parse_json_object(text, **options):
    try:
        value = load_json(text or "", **options)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def string(value):
    return value if type(value) is str else None


def integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def string_list(value):
    return (
        [item for item in value if type(item) is str] if type(value) is list else None
    )


def json_type(value):
    return {str: "string", bool: "boolean", list: "list", dict: "object"}.get(
        type(value), "number"
    )


def canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def trim_to_none(value):
    return trim(value) or None if type(value) is str else None


def match_form(text):
    return text and regex.sub(r"[^\p{L}\p{Nd}]+", " ", text.lower()).strip(" ") or None


def repair(text):
    try:
        return text and text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


def extract_title_and_company(source, record, mend=lambda text: text):
    title = mend(string(record.get(source["title_field"])))
    if source["company_field"] is not None:
        return trim_to_none(title), trim_to_none(
            mend(string(record.get(source["company_field"])))
        )
    company, separator, job_title = (title or "").partition(": ")
    return (
        (trim_to_none(job_title), trim_to_none(company))
        if separator
        else (trim_to_none(title), None)
    )


def _time_if_in_range(timestamp):
    return timestamp if datetime(1900, 1, 1, tzinfo=UTC) <= timestamp else None


def rfc822(text):
    pattern = r"(?:[A-Za-z]{3}, )?(\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:[0-5]\d)( [+-]\d{4}| GMT|)"
    match = re.fullmatch(pattern, text, re.A)
    try:
        utc_offset = match[2].replace(" GMT", "") or " +0000"
        return _time_if_in_range(
            datetime.strptime(match[1] + utc_offset, "%d %b %Y %H:%M:%S %z").astimezone(
                UTC
            )
        )
    except (TypeError, ValueError, OverflowError):
        return None


def parse_time_and_format(value):
    if value is None or (type(value) is str and not trim(value)):
        return None, "missing"
    timestamp = time_format = None
    try:
        if number(value) is not None:
            timestamp, time_format = (
                _time_if_in_range(
                    EPOCH + timedelta(microseconds=round(Decimal(str(value)) * 10**6))
                ),
                "unix",
            )
        elif type(value) is str:
            iso_match = re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(Z|[+-]\d\d:\d\d|)",
                trim(value),
                re.A,
            )
            if iso_match:
                timestamp = _time_if_in_range(
                    datetime.fromisoformat(
                        iso_match[0] + ("" if iso_match[1] else "Z")
                    ).astimezone(UTC)
                )
                time_format = "iso_zoned" if iso_match[1] else "iso_plain"
            else:
                timestamp, time_format = rfc822(trim(value)), "rfc822"
    except (ValueError, OverflowError):
        timestamp = None
    return timestamp, time_format if timestamp else "invalid"


def parse_time_field(record, name):
    return parse_time_and_format(record.get(name))[0]


def get_header(row, name):
    values = [
        entry["value"]
        for entry in row["headers"] or []
        if entry and (entry["name"] or "").lower() == name
    ]
    return values[-1] if values else None


def decode_archived_body(row):
    if row["body_encoding"] == "utf-8":
        return row["body"].encode()
    base64_match = re.fullmatch(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", row["body"]
    )
    return base64.b64decode(row["body"]) if base64_match else None


def is_intact(row):
    content = decode_archived_body(row)
    return content is not None and sha256_hex(content) == row["body_sha256"]


@dataclass
class XmlNode:
    name: str
    attributes: dict
    text: str = ""
    children: list = field(default_factory=list)

    def named(self, name):
        return [child for child in self.children if child.name == name]

    def members(self):
        groups = group_by(self.children, lambda child: child.name)
        return {
            name: [n.value() for n in nodes] if nodes[1:] else nodes[0].value()
            for name, nodes in groups.items()
        }

    def value(self):
        if not self.attributes and not self.children:
            return self.text
        text = {"#text": self.text} if trim(self.text) else {}
        return {
            **{"@" + name: value for name, value in self.attributes.items()},
            **self.members(),
            **text,
        }


def _parse_xml(text):
    stack = [XmlNode("", {})]

    def start_element(name, attributes):
        node = XmlNode(
            name,
            {
                key: value
                for key, value in attributes.items()
                if not re.match("xmlns(:|$)", key)
            },
        )
        stack[-1].children.append(node)
        stack.append(node)

    def append_text(data):
        if not stack[-1].children:
            stack[-1].text += data

    def reject_entity(*_):
        raise ValueError("entity")

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = (
        start_element,
        lambda _: stack.pop(),
    )
    parser.CharacterDataHandler, parser.EntityDeclHandler = append_text, reject_entity
    parser.Parse(text, True)
    return stack[0].children[0]


@dataclass
class Page:
    error: str | None = None
    records: list | None = None
    envelope: dict | None = None
    channel: XmlNode | None = None


def parse_page(kind, row, content, **options):
    try:
        text = (content or b"").decode()
        document = _parse_xml(text) if kind == "rss" else load_json(text, **options)
    except (ValueError, expat.ExpatError):
        return Page("format_error")
    if "html" in (get_header(row, "content-type") or "").lower():
        return Page("format_error")
    if kind == "rss":
        if document.name != "rss" or not document.named("channel"):
            return Page("schema_error")
        channel = document.named("channel")[0]
        return Page(
            records=[item.members() for item in channel.named("item")], channel=channel
        )
    records = (
        document
        if kind == "array"
        else document.get("jobs") if type(document) is dict else None
    )
    if type(records) is not list or any(type(record) is not dict for record in records):
        return Page("schema_error")
    if kind != "array":
        return Page(records=records, envelope=document)
    has_legal_notice = records and "legal" in records[0]
    return (
        Page(records=records[1:], envelope=records[0])
        if has_legal_notice
        else Page(records=records)
    )


def job_id(source, record):
    if source["kind"] == "rss":
        values = [record.get("guid"), record.get("link")]
        candidate_ids = [
            trim_to_none(value.get("#text") if type(value) is dict else value)
            for value in values
        ]
        return candidate_ids[0] or candidate_ids[1]
    value = record.get(source["id_field"])
    return (
        value if trim_to_none(value) else None if integer(value) is None else str(value)
    )


def count_missing(records, name):
    return sum(record.get(name) is None or record[name] == "" for record in records)


def exceeds_missing_threshold(source, records):
    missing_counts = [
        count_missing(records, name)
        for name in source["required_fields"]
        if name is not None
    ]
    return max(
        sum(job_id(source, record) is None for record in records), *missing_counts, 0
    ) * 20 > len(records)


def has_reserved_fields(records):
    return any(RESERVED_NAMES & record.keys() for record in records)
