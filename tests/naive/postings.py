from __future__ import annotations

import re
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

from tests.naive.terms import (
    parse_json_object,
    trim_to_none,
    fetch_order,
    group_by,
    match_form,
    number,
    pick,
    repair,
    string,
    string_list,
    parse_time_and_format,
    parse_time_field,
    extract_title_and_company,
)

# URL, location and tag field names for each source kind.
UNIFIED_FIELDS = {
    "cursor": ("applicationLink", "locationRestrictions", "categories"),
    "array": ("url", "location", "tags"),
    "counted": ("url", "candidate_required_location", "tags"),
    "rss": ("link", "region", "skills"),
}


def unified_postings(data):
    def to_strings(value):
        return [value] if type(value) is str else string_list(value) or []

    def normalize_values(items):
        return sorted({trim_to_none(item) for item in items} - {None})

    for key, source, record, rows in data.latest():
        url, locations, tags = (
            record.get(name) for name in UNIFIED_FIELDS[source["kind"]]
        )
        tags = [
            part
            for tag in to_strings(tags)
            for part in (tag.split(",") if source["kind"] == "rss" else [tag])
        ]
        timestamps = parse_time_field(
            record, source["published_field"]
        ), parse_time_field(record, source["expiry_field"])
        seen_range = rows[0]["extracted_at"], rows[-1]["extracted_at"]
        arrays = normalize_values(to_strings(locations)), normalize_values(tags)
        yield (
            *key,
            *extract_title_and_company(source, record, repair),
            trim_to_none(url),
            *arrays,
            *timestamps,
            *seen_range,
        )


def newest_postings(data):
    rows = [
        (*key, *extract_title_and_company(source, record), published_at)
        for key, source, record, _ in data.latest()
        if (published_at := parse_time_field(record, source["published_field"]))
    ]
    sorted_rows = sorted(
        sorted(rows, key=lambda row: row[1]), key=lambda row: row[-1], reverse=True
    )
    for source, source_rows in group_by(sorted_rows, lambda row: row[0]).items():
        for rank, row in enumerate(source_rows[:20], 1):
            yield source, rank, *row[1:]


def active_postings(data):
    as_of = max((row["committed_at"] for row in data.manifests.values()), default=None)
    eligible_rows = [
        row
        for row in data.committed
        if row["source"] in data.sources and row["run_id"] in data.runs
    ]
    for source_name, rows in group_by(eligible_rows, lambda row: row["source"]).items():
        source, latest_run_id = data.sources[source_name], max(
            {row["run_id"] for row in rows}, key=data.run_order
        )
        for job_id, job_rows in group_by(
            rows, lambda row: row["source_job_id"]
        ).items():
            record = parse_json_object(job_rows[-1]["record_json"])
            expiry = parse_time_field(record, source["expiry_field"])
            is_listed = source["kind"] in ("cursor", "array") or any(
                row["run_id"] == latest_run_id for row in job_rows
            )
            if job_id is not None and is_listed and (expiry is None or expiry > as_of):
                yield source_name, job_id, extract_title_and_company(source, record)[
                    0
                ], expiry, job_rows[-1]["extracted_at"]


def publish_times(data):
    for row in data.committed:
        if source := data.sources.get(row["source"]):
            record = parse_json_object(row["record_json"])
            record_key = pick(row, "source", "run_id", "request_seq", "record_index")
            published = parse_time_and_format(record.get(source["published_field"]))
            yield (
                *record_key,
                *published,
                parse_time_field(record, source["expiry_field"]),
            )


def repair_double_encoding(data):
    for key, source, record, _ in data.latest():
        raw_title = string(record.get(source["title_field"]))
        yield (*key, raw_title, repair(raw_title), repair(raw_title) != raw_title)


def split_company_title(data):
    for key, source, record, _ in data.latest():
        if source["kind"] == "rss":
            title, company = extract_title_and_company(
                {**source, "company_field": None}, record
            )
            yield (*key, string(record.get(source["title_field"])), company, title)


def record_changes(data):
    def parse_fields(row):
        return parse_json_object(
            row["record_json"],
            parse_float=lambda n: {Fraction(n)},
            parse_int=lambda n: {Fraction(n)},
        )

    for key, rows in data.postings().items():
        for before, after in pairwise(
            sorted({row["run_id"]: row for row in rows}.values(), key=fetch_order)
        ):
            if before["record_sha256"] != after["record_sha256"]:
                old, new = parse_fields(before), parse_fields(after)
                changed_fields = sorted(
                    name
                    for name in old | new
                    if old.get(name, ...) != new.get(name, ...)
                )
                hashes = before["record_sha256"], after["record_sha256"]
                yield (*key, after["run_id"], before["run_id"], *hashes, changed_fields)


def late_published_postings(data):
    cursor_sources = {
        name for name, source in data.sources.items() if source["kind"] == "cursor"
    }
    eligible_rows = [
        row
        for row in data.committed
        if row["source"] in cursor_sources and row["run_id"] in data.runs
    ]
    eligible_rows.sort(
        key=lambda row: (
            data.run_order(row["run_id"]),
            row["request_seq"],
            row["record_index"],
        )
    )
    for source, rows in group_by(eligible_rows, lambda row: row["source"]).items():
        seen_ids, dates = {None}, []
        for run_id, run_rows in group_by(rows, lambda row: row["run_id"]).items():
            watermark = max(dates, default=None)
            for row in run_rows:
                if (
                    date := number(parse_json_object(row["record_json"]).get("pubDate"))
                ) is None:
                    continue
                if (
                    row["source_job_id"] not in seen_ids
                    and watermark is not None
                    and date < watermark
                ):
                    lag_seconds = watermark - date
                    yield source, row[
                        "source_job_id"
                    ], run_id, lag_seconds, lag_seconds > data.sources[source][
                        "overlap_seconds"
                    ]
                seen_ids.add(row["source_job_id"])
                dates.append(date)


def _opening_key(source, record):
    title, company = map(match_form, extract_title_and_company(source, record))
    return title and company and (company, title)


def _postings_by_opening(data):
    """Group (source, job ID, publish time) tuples by normalized company and title."""
    rows = [
        (_opening_key(s, record), *key, parse_time_field(record, s["published_field"]))
        for key, s, record, _ in data.latest()
    ]
    return {
        key: [row[1:] for row in group]
        for key, group in group_by(rows, lambda row: row[0]).items()
        if key
    }


def cross_source_duplicates(data):
    for opening, postings in _postings_by_opening(data).items():
        sources = {source for source, _, _ in postings}
        primary = min(postings, key=lambda row: (row[2] is None, row[2] or 0, row[:2]))
        for row in postings if len(sources) > 1 else []:
            yield (*row[:2], *opening, len(postings), len(sources), row == primary)


def source_overlap(data):
    listings = []
    for postings in _postings_by_opening(data).values():
        earliest = min((time for _, _, time in postings if time), default=None)
        by_source = group_by(postings, lambda row: row[0])
        for source, source_rows in by_source.items():
            is_first = (
                len(by_source) > 1
                and earliest is not None
                and any(time == earliest for _, _, time in source_rows)
            )
            listings.append((source, len(by_source) == 1, is_first))
    for source, rows in group_by(listings, lambda row: row[0]).items():
        exclusive_count = sum(row[1] for row in rows)
        yield source, len(rows), exclusive_count, exclusive_count / len(rows), sum(
            row[2] for row in rows
        )


def company_hiring_by_week(data):
    openings = []
    for (company, _), postings in _postings_by_opening(data).items():
        if dated_rows := [row for row in postings if row[2]]:
            first_date = min(row[2] for row in dated_rows).date()
            openings.append(
                (
                    company,
                    first_date - timedelta(days=first_date.weekday()),
                    [row[0] for row in dated_rows],
                )
            )
    for company, company_rows in group_by(openings, lambda row: row[0]).items():
        for week, rows in group_by(company_rows, lambda row: row[1]).items():
            sources = [source for row in rows for source in row[2]]
            yield company, week, len(rows), len(sources), len(set(sources)), sum(
                row[1] <= week for row in company_rows
            )


def duplicate_clusters(data):
    match_keys = {}
    for key, source, record, _ in data.latest():
        apply_url = string(
            record.get(
                {"cursor": "applicationLink", "array": "apply_url"}.get(source["kind"])
            )
        )
        match_keys[key] = {
            _opening_key(source, record),
            trim_to_none(re.split("[?#]", apply_url or "")[0]),
        } - {None}
    index = group_by(
        [(match_key, key) for key in match_keys for match_key in match_keys[key]],
        lambda pair: pair[0],
    )
    visited = set()
    for root_key in sorted(match_keys):
        members, frontier = set(), {root_key} - visited
        while frontier:
            members |= frontier
            frontier = {
                key
                for member in frontier
                for match_key in match_keys[member]
                for _, key in index[match_key]
            } - members
        visited |= members
        yield from ((*member, *root_key, len(members)) for member in members)


def publish_job_catalog(data):
    clusters = {row[:2]: row[2:4] for row in duplicate_clusters(data)}
    active_keys = {row[:2] for row in active_postings(data)}
    members = [row for row in unified_postings(data) if row[:2] in active_keys]
    members.sort(key=lambda row: (row[7] is None, row[7] or 0, row[:2]))
    for cluster, rows in group_by(members, lambda row: clusters[row[:2]]).items():
        coalesced = [
            next((row[index] for row in rows if row[index] is not None), None)
            for index in (2, 3, 7)
        ]
        arrays = [
            sorted({item for row in rows for item in row[index]}) for index in (5, 6)
        ]
        yield (
            *cluster,
            *coalesced,
            *arrays,
            max(row[-1] for row in rows),
            [(*row[:2], row[4]) for row in rows],
        )


def similar_title_pairs(openings):
    for company, group in group_by(
        sorted(openings), lambda opening: opening[0]
    ).items():
        for (title_a, tokens_a), (title_b, tokens_b) in combinations(
            [(title, set(title.split())) for _, title in group], 2
        ):
            if len(tokens_a & tokens_b) / len(tokens_a | tokens_b) >= 0.75:
                yield company, title_a, title_b, len(tokens_a & tokens_b) / len(
                    tokens_a | tokens_b
                )


def similar_titles(data):
    return similar_title_pairs(_postings_by_opening(data))
