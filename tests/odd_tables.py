"""Generate small random tables with a high rate of edge cases and malformed data.

All boards, jobs, headers and corrupted bodies are synthetic test data.
"""

from __future__ import annotations

import base64
import json
import random
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

from tests.naive.terms import (
    KINDS,
    parse_json_object,
    canonical_json,
    job_id,
    parse_page,
    sha256_hex,
)

START = datetime(2026, 9, 1, 23, 59, 30, tzinfo=UTC)
NOW = int(START.timestamp())
STAGES = ["extract", "validate", "load_bronze", "commit_state"]
COUNTERS = ["requests_made", "records_written", "records_received", "bytes_written"]
REPORTED_STATUSES = [
    "succeeded",
    "succeeded",
    "not_modified",
    "up_for_retry",
    "failed",
    None,
    1,
]

# Field names for the ID, title, company, publish time and expiry time, by source kind.
FIELDS = {
    "cursor": ("guid", "title", "companyName", "pubDate", "expiryDate"),
    "array": ("id", "position", "company", "date", None),
    "counted": ("id", "title", "company_name", "publication_date", None),
    "rss": ("guid", "title", None, "pubDate", "expires_at"),
}
EDGE_CASE_TITLES = [
    *(
        "Data Engineer",
        "data  engineer!",
        "Senior Data Engineer",
        "Engineer, Data (Senior)",
        "Nurse",
        "ΟΔΟΣ İş",
    ),
    *("Senior Data Platform Engineer", "Mecánico", "MecÃ¡nico", "Ã\x83Â¡ twice"),
    *("Chef 🍳", "\u2003Pilot\x85", "A: B: C"),
]
EDGE_CASE_COMPANIES = [
    "Acme",
    "ACME, ",
    "Émile & Co",
    "Ã\x89mile & Co",
    "Zed",
    "٣ Labs",
    "***",
]
EDGE_CASE_TIMESTAMPS = [
    *("2026-09-01T10:00:00", " 2026-09-06T23:30:00.1234567-05:30\u3000"),
    *("2026-08-30T00:00:00Z", "2027-01-01T00:00:00Z"),
    *(
        "Tue, 1 Sep 2026 06:00:00 +0200",
        "07 Oct 2026 06:00:00 GMT",
        "Xyz, 31 Dec 9999 23:59:59",
        NOW + 0.25,
        NOW,
        -1,
    ),
    *(
        "2026-02-30T00:00:00",
        "31 Apr 2026 00:00:00",
        "1899-12-31T23:59:59",
        "2026-09-01 10:00:00",
        "2026-09-01",
    ),
    *(
        "2026-09-01T23:59:60",
        "1 sep 2026 06:00:00",
        "1 Sep 2026 06:00:00 EST",
        str(NOW),
        1e15,
    ),
]
# Strings wrapped in double angle brackets are serialized as raw JSON literals.
EDGE_CASE_VALUES = [
    *(None, "", " ", "\u2028", "7", "null", 'q"\\\x1f\x7f/'),
    *(0, 7, 7.0, "<<7.50>>", "<<7e0>>", -(2**63), 2**63, True, False),
    *(
        [],
        [None],
        [1, 2],
        [1, 2.5],
        ["a", 1, " b ", None],
        [[1], []],
        [{"a": 1}, {"b": "x"}],
        [2**70],
    ),
    *({}, {"b": 1, "a": {"é": [1.0]}}, {"a": "x"}, {"a": 1, "A": 2}, {"x y`": None}),
]
EDGE_CASE_FIELD_NAMES = [
    "extra",
    "Extra",
    "a.b",
    "x`y z",
    "",
    "legal",
    "load_id",
    "_note",
    "_SOURCE",
    "extra__2",
]
RETRY_AFTER = [
    *("0", "120", " 121 ", "9" * 30, "-5", "1.5", "", "soon", "١٢", None),
    *("Wed, 2 Sep 2026 00:00:00 GMT", "1 Jan 2027 00:00:00"),
]
RSS_EXTRAS = [
    "<state/>",
    "<category>Ops</category><category> Data </category>",
    '<media:content url="u" xmlns:x="n" medium="image"/>',
    "<description><![CDATA[<p>a &amp; b</p>]]> &#233;\u2028</description>",
    '<place kind="a">before<city>X</city>after<city>Y</city></place>',
    '<note xmlns="n">plain</note><gap a="1"> </gap>',
    "<skills>b, a,,b </skills><region> North </region>",
    "<Title>other case</Title><!-- remark -->",
]
MALFORMED_BODIES = [
    *(b"", None, b"\xff\xfe{}", b"<html><body>blocked</body></html>"),
    *(b"null", b"[]", b"{}", b'"jobs"', b"[[]]", b"1,2"),
    *(
        b'{"jobs":[]}',
        b'{"jobs":[{},null]}',
        b'{"jobs":[{},"x"]}',
        b'{"jobs":{}}',
        b'{"jobs":""}',
        b'{"jobs":[""]}',
    ),
    *(
        b'{"jobs":[{"a":NaN}]}',
        b"{'jobs':[]}",
        b'{"JOBS":[{}]}',
        b'[{"legal":null}]',
        b'[{"jobs":[{}]}]',
        b" \n",
    ),
    *(b'{"jobs":1,"jobs":[{}]}', b'\xef\xbb\xbf{"jobs":[{}]}', b'{"jobs":[{}],}'),
    *(b"<rss/>", b"<feed><channel/></feed>"),
    b'<!DOCTYPE rss [<!ENTITY a "b">]><rss><channel><item><title>&a;</title></item></channel></rss>',
    b"<!DOCTYPE rss><rss><channel><item/></channel><channel><item/><item/></channel></rss>",
]


def _to_json(value, **options):
    return re.sub(r'"<<(.*?)>>"', r"\1", json.dumps(value, **options))


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.tables = defaultdict(list)
        self.bodies = defaultdict(list)

    def chance(self, probability):
        return self.random.random() < probability

    def mostly(self, default, *alternatives, odds=0.1):
        return self.pick(alternatives) if self.chance(odds) else default

    def record(self, kind, fault_rate, published_at):
        id_field, title_field, company_field, published_field, expiry_field = FIELDS[
            kind
        ]
        job_number = self.random.randrange(40)
        link = f" https://jobs.example/{self.random.randrange(400)}{self.pick(['', '?ref=1', ' #top'])}"
        record = {
            id_field: (
                job_number
                if kind == "counted"
                else f"{job_number}{self.mostly('', ' ')}"
            ),
            title_field: self.pick(EDGE_CASE_TITLES)
            + self.pick(["", f" {job_number}"]),
            company_field: self.pick(EDGE_CASE_COMPANIES),
            published_field: (
                published_at if kind == "cursor" else self.pick(EDGE_CASE_TIMESTAMPS)
            ),
            expiry_field or "epoch": self.pick(EDGE_CASE_TIMESTAMPS),
            self.pick(["applicationLink", "apply_url", "url"]): link,
            self.pick(["tags", "categories", "locationRestrictions"]): [
                "b",
                " a",
                "",
                "b",
            ],
            self.pick(
                ["location", "candidate_required_location", "category"]
            ): self.pick([" Oslo ", "Ops"]),
            self.pick(["minSalary", "salary_min"]): self.pick([0, 50_000, 72.5, 93.0]),
        }
        for name in list(record):
            if self.chance(fault_rate):
                record[name] = self.pick(EDGE_CASE_VALUES)
            elif self.chance(fault_rate / 3):
                del record[name]
        if self.chance(0.4):
            record[
                self.mostly(
                    self.pick(EDGE_CASE_FIELD_NAMES), "_source", "_run_id", odds=0.02
                )
            ] = self.pick(EDGE_CASE_VALUES)
        return record

    def item(self, fault_rate):
        job_number = self.random.randrange(40)
        title = escape(
            self.pick(EDGE_CASE_COMPANIES)
            + self.mostly(": ", ":", " :  ", ":\xa0")
            + self.pick(EDGE_CASE_TITLES)
        )
        parts = [
            self.pick(
                [
                    f"<guid> {job_number}\n</guid>",
                    f'<guid isPermaLink="false">{job_number}</guid>',
                ]
            ),
            f"<link>https://jobs.example/{job_number}</link>",
            f"<title>{title}</title>",
            f"<pubDate>{self.pick(EDGE_CASE_TIMESTAMPS)}</pubDate>",
            f"<expires_at>{self.pick(EDGE_CASE_TIMESTAMPS)}</expires_at>",
        ]
        parts = [
            self.mostly(
                part,
                "",
                part * 2,
                re.sub(">.*</", "></", part, flags=re.S),
                odds=fault_rate,
            )
            for part in parts
        ]
        reserved_element = self.mostly("", "<_source/>", odds=0.01)
        return f"<item>{''.join(parts + self.random.sample(RSS_EXTRAS, 2))}{reserved_element}</item>"

    def fresh_body(self, kind, fault_rate, latest_published_at):
        count = self.mostly(self.random.randint(1, 6), 0, 20)
        if kind == "rss":
            items = "".join(self.item(fault_rate) for _ in range(count))
            metadata = self.pick(
                ["<title> Jobs </title><ttl>60</ttl><ttl>5</ttl>", "<title/>", ""]
            )
            return f'<?xml version="1.0"?><rss xmlns:media="m"><channel>{metadata}{items}</channel></rss>'.encode()
        publish_times = [
            latest_published_at - 500 * index + self.mostly(0, 0.5, -90_000)
            for index in range(count)
        ]
        jobs = [
            self.record(kind, fault_rate, published_at)
            for published_at in publish_times
        ]
        reported_count = self.mostly(
            count, count + 1, str(count), float(count), odds=0.3
        )
        if kind == "array":
            document = (
                self.mostly(
                    [{"legal": "Name us", "last_updated": reported_count}],
                    [],
                    [{"legal": None}],
                )
                + jobs
            )
        elif kind == "counted":
            document = {
                "job-count": reported_count,
                "total-job-count": reported_count,
                "jobs": jobs,
            }
        else:
            cursor = self.mostly(self.pick(["c1", "c2"]), "", None, 5)
            document = {
                "jobs": jobs,
                "nextCursor": cursor,
                "totalCount": reported_count,
                "updatedAt": latest_published_at,
            }
        text = _to_json(
            document, ensure_ascii=self.chance(0.5), indent=self.mostly(None, 1)
        )
        return self.mostly(
            text, text.replace('"title":', '"title": "first", "title":')
        ).encode()

    def body(self, source, feed, fault_rate, latest_published_at):
        body_history = self.bodies[source["source"], feed]
        if not body_history or source["kind"] == "cursor" or self.chance(0.4):
            body_history.append(
                self.fresh_body(
                    source["kind"] if source["kind"] in KINDS else "array",
                    fault_rate,
                    latest_published_at,
                )
            )
        body = self.mostly(body_history[-1], self.pick(body_history))
        corrupted_bodies = (
            self.pick(MALFORMED_BODIES),
            body[:-3],
            body + self.pick([b" x", b"]", b"{}", b"\n"]),
        )
        return self.mostly(body, *corrupted_bodies, odds=0.07)

    def headers(self):
        entries = [
            (
                self.pick(["Content-Type", "content-type"]),
                self.mostly("text/json", "text/HTML", None, odds=0.02),
            ),
            *self.random.sample(
                [
                    *[("ETag", self.pick("abc")), ("etag", self.pick(["d", "", None]))],
                    ("Last-Modified", self.pick("ef")),
                    *[
                        ("Retry-After", self.pick(RETRY_AFTER)),
                        ("RETRY-AFTER", self.pick(RETRY_AFTER)),
                        (None, "x"),
                    ],
                    *[
                        ("Set-Cookie", "made=up"),
                        ("X-RateLimit-Left", "3"),
                        ("RateLimit", "9"),
                        ("age ", "1"),
                    ],
                ],
                4,
            ),
        ]
        headers = [{"name": name, "value": value} for name, value in entries]
        return self.mostly(headers, None, [], [*headers, None])

    def requests(self, source, run):
        """Yield HTTP 200 responses for a run, with occasional gaps in seq."""
        kind = source["kind"]
        fault_rate = self.pick([0, 0, 0, 0.01, 0.2])
        seq = 0
        latest_published_at = int(run["run_after"].timestamp())
        count = self.random.randint(1, 5) if kind == "cursor" else self.mostly(1, 2)
        feeds = [None] * count
        if kind == "rss":
            feeds = self.mostly(
                ["a", "b"], ["a"], ["a", None], ["a", "b", "a"], odds=0.3
            )
        for index, feed in enumerate(feeds):
            seq += self.mostly(1, 2, 5000)
            yield {
                "source": source["source"],
                "run_id": run["run_id"],
                "seq": seq,
                "url": f"https://board.example/{seq}",
                "feed": feed,
                "page_cursor": (
                    self.pick(["c1", "c2"])
                    if kind == "cursor" and (index or self.chance(0.5))
                    else None
                ),
                "fetched_at": run["run_after"]
                + timedelta(seconds=index * self.pick([0, 0.999999, 1, 30, 60])),
                "ingestion_date": run["run_after"].date(),
                "elapsed_ms": self.random.randrange(900),
                "status": 200,
                "headers": self.headers(),
                "body": self.body(
                    source,
                    feed,
                    fault_rate,
                    latest_published_at - index * self.pick([3_000, 60_000]),
                ),
            }

    def log(self, source, run):
        for index, response in enumerate(self.requests(source, run)):
            last_attempt = self.mostly(1, 2, 3, odds=0.2)
            for attempt in range(1, last_attempt + 1):
                row = {**response, "attempt": attempt}
                if attempt < last_attempt or self.chance(0.07):
                    row["status"] = self.pick(
                        [200, 304, 400, 404, 408, 429, 429, 503, 599, 600, None]
                    )
                elif index == 0 and self.chance(0.2):
                    row["status"] = {"cursor": 400, "counted": 304}.get(
                        source["kind"], 200
                    )
                if row["status"] is None:
                    row |= dict.fromkeys(["elapsed_ms", "headers", "body"])
                    row["error_name"] = self.pick(["Timeout", None])
                self.tables["fetch_log"] += [row] * self.mostly(1, 2)

    def archive(self, source, run):
        requests, record_count = [], 0
        for response in self.requests(source, run):
            body = response["body"] or b""
            is_text = body.decode(errors="ignore").encode() == body and self.chance(0.8)
            text = body.decode() if is_text else base64.b64encode(body).decode()
            row = {
                **response,
                "context": self.mostly(_to_json({"feed": response["feed"]}), None),
                "status": self.mostly(200, 206, odds=0.02),
                "attempts": 1,
                "body_bytes": len(body) + self.mostly(0, 1),
                "body_sha256": sha256_hex(body),
                "body_encoding": (
                    self.mostly("utf-8", "UTF-8", odds=0.01) if is_text else "base64"
                ),
                "body": self.mostly(
                    text, text + "\n", text[:-1], text + "====", odds=0.03
                ),
            }
            self.tables["archived_responses"] += [row] * self.mostly(1, 0, odds=0.03)
            entry = {"seq": response["seq"], "body_sha256": sha256_hex(body)}
            requests += self.mostly(
                [entry], [], [None], [{**entry, "body_sha256": None}], odds=0.04
            )
            record_count += len(
                parse_page(source["kind"], response, body).records or []
            )
        return {
            "requests": requests,
            "records_received": record_count + self.mostly(0, 1, odds=0.05),
        }

    def load(self, source, run):
        record_count = 0
        for response in self.requests(source, run):
            for index, record in enumerate(
                parse_page(source["kind"], response, response["body"]).records or []
            ):
                text = json.dumps(record, ensure_ascii=self.chance(0.5))
                text = text.replace("7.5,", "7.50,").replace("7.0,", "7e0,")
                text = self.mostly(
                    text, "[1]", text[:-1], '{"extra": 1, "extra": "x"}', odds=0.02
                )
                record_count += 1
                self.tables["job_records"].append(
                    {
                        **response,
                        "source_job_id": self.mostly(
                            job_id(source, record), None, "", odds=0.03
                        ),
                        "extracted_at": response["fetched_at"]
                        + timedelta(days=self.mostly(0, -3, 9, odds=0.03)),
                        "request_seq": response["seq"],
                        "request_url": response["url"],
                        "request_context": self.mostly(
                            _to_json({"feed": response["feed"]}),
                            None,
                            "{",
                            '{"feed": 1}',
                            "[]",
                        ),
                        "record_index": index,
                        "record_sha256": sha256_hex(
                            canonical_json(parse_json_object(text)).encode()
                        ),
                        "record_json": text,
                    }
                )
        return record_count

    def events(self, source, run):
        event_at = run["run_after"]
        for stage in self.mostly(STAGES, STAGES[:1], STAGES[:3], ["notify"], odds=0.4):
            for try_number in range(1, self.mostly(2, 3, 5, odds=0.2)):
                outcome = self.mostly(
                    "success",
                    "up_for_retry",
                    "failed",
                    "skipped_already_committed",
                    odds=0.25,
                )
                for status in self.mostly(
                    ["running", outcome],
                    [outcome],
                    ["running"],
                    [outcome, "running", outcome],
                ):
                    event_at += timedelta(
                        seconds=self.pick([0, 1.5, 20, 300, 600, 901])
                    )
                    patch = {
                        name: self.mostly(self.random.randrange(50), "3", 2.0, None)
                        for name in COUNTERS
                    }
                    patch["status"] = self.pick(REPORTED_STATUSES)
                    patch["not_modified_reason"] = self.pick(["same", 1])
                    patch[self.pick(EDGE_CASE_FIELD_NAMES)] = self.pick(
                        EDGE_CASE_VALUES
                    )
                    text = _to_json(dict(self.random.sample(list(patch.items()), 3)))
                    row = {
                        "event_id": self.random.getrandbits(48),
                        "source": source["source"],
                        "run_id": run["run_id"],
                        "stage": stage,
                        "try_number": try_number,
                        "status": status,
                        "event_at": event_at,
                        "logged_at": event_at,
                        "error_type": self.pick(
                            [None, "Unknown", "OSError", "ValidationError"]
                        ),
                        "error_message": self.pick([None, "", "broke", "🙂" * 2001]),
                        "patch": self.mostly(text, None, "{}", "[1]", "{", odds=0.4),
                    }
                    self.tables["stage_events"] += [row] * self.mostly(1, 2)

    def state_text(self, source):
        def hash_latest_body(feed):
            return sha256_hex((self.bodies[source["source"], feed] or [b""])[-1])

        state = {
            "last_seen_published_at": NOW + 86_400 * self.random.randint(10, 16),
            "last_cursor": "c1",
            "sweep_high_watermark": NOW + 86_400 * 17,
            "content_sha256": hash_latest_body(None),
            "last_updated": 5,
            "last_modified": "yesterday",
            "etag": "v1",
            "feed_sha256": {
                "a": hash_latest_body("a"),
                "b": self.mostly(hash_latest_body("b"), None, 1),
                "retired": "0",
            },
        }
        state = {
            name: self.mostly(value, None, "", [], True, odds=0.15)
            for name, value in state.items()
        }
        return self.mostly(_to_json({**state, "unknown": 1}), "{}", "[]", "{")

    def history(self, source, runs):
        """Generate a source's run history: older runs are loaded, newer ones archived and the latest only logged."""
        version = 0
        for day, run in enumerate(runs):
            if day == 15 and self.chance(0.85):
                last_run = self.pick(runs[:9])
                self.tables["source_states"].append(
                    {
                        "source": source["source"],
                        "state_version": max(
                            runs.index(last_run) + self.pick([0, 1]), 0
                        ),
                        "status": self.pick(["succeeded", "failed"]),
                        "last_successful_run_id": last_run["run_id"],
                        "last_error": self.pick([None, "older error"]),
                        "incremental": self.state_text(source),
                        "updated_at": self.pick(runs)["run_after"],
                    }
                )
            if day > 22 or self.chance(0.08):
                continue
            self.events(source, run)
            finished_at = run["run_after"] + timedelta(days=self.mostly(0, 1, 11))
            common_fields = {
                "source": source["source"],
                "run_id": run["run_id"],
                "ingestion_date": run["run_after"].date(),
                "try_number": self.pick([1, 1, 2]),
                "state_version_before": version + self.mostly(0, -1, 1),
                "state_after": _to_json({"day": day}),
            }
            extraction = {
                **common_fields,
                "started_at": finished_at,
                "completed_at": finished_at,
            }
            extraction |= {"records_received": 0, "requests": []}
            extraction["status"] = self.mostly("fetched", "not_modified", odds=0.15)
            version += common_fields["state_version_before"] == version
            if day >= 15 or self.chance(0.05):
                self.log(source, run)
            if 9 <= day < 15 or self.chance(0.05):
                extraction |= self.archive(source, run)
            records_written = (
                self.load(source, run) if self.chance(0.9 if day < 9 else 0.1) else 0
            )
            if day < 15 and self.chance(0.95):
                self.tables["extractions"].append(extraction)
            if day < 9 and self.chance(
                0.95 if extraction["status"] == "fetched" else 0.2
            ):
                sizes = {
                    name: self.pick([None, 10])
                    for name in ("records_bytes", "responses_bytes", "manifest_bytes")
                }
                counts = {
                    "records_written": records_written + self.mostly(0, 1, odds=0.3),
                    "request_count": 2,
                }
                self.tables["manifests"].append(
                    {
                        **common_fields,
                        **counts,
                        "committed_at": finished_at,
                        "files": sizes,
                    }
                )

    def source(self, name, kind):
        id_field, title_field, company_field, published_field, expiry_field = (
            FIELDS.get(kind, FIELDS["array"])
        )
        required_fields = [id_field, title_field, published_field]
        return {
            "source": name,
            "kind": kind,
            "ingest_mode": "incremental" if kind == "cursor" else "snapshot",
            "base_url": "https://board.example/feeds" + self.pick(["", "//"]),
            "id_field": id_field,
            "required_fields": self.mostly(
                required_fields, [], [title_field, None, title_field], odds=0.3
            ),
            "title_field": title_field,
            "company_field": company_field,
            "published_field": published_field,
            "expiry_field": expiry_field,
            "feeds": (
                self.mostly(["a", "b", None, "a"], [], None) if kind == "rss" else None
            ),
            "max_pages": self.pick([1, 2, 3, 200]),
            "lookback_hours": self.pick([24, 48]),
            "overlap_seconds": self.pick([0, 3600]),
            "min_interval_ms": self.pick([0, 1000]),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return shuffled rows for all input tables, including references to an unconfigured source and unknown runs."""
    generator = _TableGenerator(seed)
    names = ["plain", "Ünï/code =1", "third", "x.y", "fifth"]
    sources = [
        generator.source(f"{kind}_{name}", kind) for kind in KINDS for name in names
    ] + [generator.source("odd", "atom")]
    run_ids = [f"run {generator.random.randrange(100)}/{day}" for day in range(25)]
    run_ids[2:4] = ["再実行一", "再実行二"]
    runs = [
        {
            "run_id": run_id,
            "run_after": START
            + timedelta(days=day - (day in (3, 18)), microseconds=500),
            "full_refresh": generator.chance(0.15),
            "sources": generator.mostly(
                [source["source"] for source in sources * 2 if generator.chance(0.7)],
                [],
                [None, "unlisted"],
                ["rss_plain"],
            ),
        }
        for day, run_id in enumerate(run_ids)
    ]
    for source in [*sources, generator.source("unlisted", "array")]:
        generator.history(source, runs)
    known_runs = [run for day, run in enumerate(runs) if day not in (6, 20)]
    generator.tables |= {"feed_sources": sources, "ingest_runs": known_runs}
    for rows in generator.tables.values():
        generator.random.shuffle(rows)
    return dict(generator.tables)
