"""Response parsing must match a strict reference parser and never fail the job on bad input."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from feedloom.functions.json_values import parse_json_fields
from feedloom.operators import pages
from feedloom.operators.fields import infer_types
from feedloom.sources.schemas import INPUT_TABLES
from tests.boards import archived
from tests.naive.terms import parse_json_object, canonical_json, parse_page, sha256_hex
from tests.support import assert_same_rows

RECORD = '{"id": 1, "title": "a\\u00e9\\n", "pay": -2.50, "on": true, "tags": ["x", null], "at": {"k": {}}}'
PAGES = {
    "cursor": f'{{"jobs": [{RECORD}, {{"id": 2}}], "nextCursor": "c", "note": [1, {{"a": "b"}}]}}',
    "array": f'[{{"legal": "x"}}, {RECORD}]',
    "rss": '<rss a="1"><channel><item><guid b="2">1&amp;</guid><x:y/></item></channel></rss>',
}


def generate_corrupted_copies(text, count):
    """Return distinct fuzzed copies of the text, with a few characters deleted, inserted or replaced."""
    rng = random.Random(len(text))
    tokens = [
        "",
        "",
        *'{}[]<>",:\\/ 0e-.\t&',
        "null",
        "NaN",
        '"jobs":',
        ',"jobs":1',
        "],",
        ",{}]",
    ]
    copies = set()
    while len(copies) < count:
        copy = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(copy) + 1)
            copy = (
                copy[:position]
                + rng.choice(tokens)
                + copy[position + rng.randrange(2) :]
            )
        copies.add(copy)
    return sorted(copies)


def replay_bodies(spark, bodies):
    rows = [
        {**archived(kind, 0, body.encode(), seq), "kind": kind}
        for seq, (kind, body) in enumerate(bodies)
    ]
    responses_df = spark.createDataFrame(
        rows, f"{INPUT_TABLES['archived_responses']}, kind string"
    )
    records_df, rejected_df = pages.replay_responses(
        responses_df.withColumn("id_field", F.lit("id"))
    )
    return records_df, rejected_df.select("seq", "reason")


def test_corrupted_page_parsing_matches_strict_parser(spark):
    bodies = [
        (kind, copy)
        for kind, text in PAGES.items()
        for copy in generate_corrupted_copies(text, 2500)
    ]
    bodies += [
        ("cursor", '{"jobs":[{}],"jobs":1}'),
        ("cursor", '{"jobs":[{}]},{}]'),
        ("array", '[{}],"x":1'),
    ]
    bodies += [
        ("cursor", '{"jobs":[{"id":1}]},{"feedloom end of text":true}' + suffix)
        for suffix in ("", "]")
    ]
    expected = [
        parse_page(kind, {"headers": None}, body.encode()) for kind, body in bodies
    ]
    records_df, rejected_df = replay_bodies(spark, bodies)
    assert_same_rows(
        rejected_df,
        [(seq, page.error) for seq, page in enumerate(expected) if page.error],
    )
    hashes = [
        (seq, sha256_hex(canonical_json(record).encode()))
        for seq, page in enumerate(expected)
        for record in page.records or []
    ]
    assert_same_rows(records_df.select("request_seq", "record_sha256"), hashes)


def test_malformed_json_columns_parse_as_empty_objects(spark):
    texts = generate_corrupted_copies(RECORD, 4000)
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    field_names_df = df.select(
        "text", F.array_sort(F.map_keys(parse_json_fields("text")))
    )
    assert_same_rows(
        field_names_df, [(text, sorted(parse_json_object(text))) for text in texts]
    )


def test_malicious_pages_do_not_fail_job(spark):
    # Synthetic payloads that try to exhaust the parser (e.g. billion laughs) or read external entities (XXE).
    entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(12)
    )
    rejected_bodies = [
        (
            "rss",
            f'<!DOCTYPE rss [<!ENTITY e0 "ha">{entities}]><rss><channel>&e12;</channel></rss>',
        ),
        (
            "rss",
            '<!DOCTYPE rss [<!ENTITY x SYSTEM "file:///nowhere">]><rss><channel>&x;</channel></rss>',
        ),
        ("array", f'[{{"a":{"[" * 5000}{"]" * 5000}}}]'),
        ("array", f'[{{"a":{"9" * 5000}}}]'),
    ]
    accepted_bodies = [
        (
            "rss",
            f"<rss><channel><item>{'<a><a/>' * 5000}{'</a>' * 5000}</item></channel></rss>",
        ),
        ("array", '[{"half a pair":"\\ud83d"}]'),
        ("array", '[{"beyond doubles":1e999}]'),
        ("array", f'[{{"deep":{"[" * 200}{"]" * 200}}}]'),
        ("array", json.dumps([{"long": "é" * 2_000_000}], ensure_ascii=False)),
    ]
    records_df, rejected_df = replay_bodies(spark, rejected_bodies + accepted_bodies)
    assert_same_rows(
        rejected_df, [(seq, "format_error") for seq in range(len(rejected_bodies))]
    )
    field_names_df = records_df.select(F.map_keys(parse_json_fields("record_json"))[0])
    assert_same_rows(
        field_names_df,
        [("a",), ("half a pair",), ("beyond doubles",), ("deep",), ("long",)],
    )


def test_record_hash_uses_canonical_json(spark):
    variants = [
        '{"b":[2.0,"é"],"a":2.5}',
        '{ "a" : 2.50, "b" : [2e0, "\\u00e9"] }',
        '{"a":2.5,"b":[2,"é"]}',
    ]
    records_df, _ = replay_bodies(spark, [("array", f"[{','.join(variants)}]")])
    first, second, third = (
        row.record_sha256 for row in records_df.orderBy("record_index").collect()
    )
    assert first == second == sha256_hex('{"a":2.5,"b":[2.0,"é"]}'.encode()) != third


def test_record_json_preserves_numeric_literals(spark):
    record = '{"a":1e999,"b":[2.50,2.0,7E0,0.1000000000000000000001],"c":123456789012345678901234567890}'
    records_df, _ = replay_bodies(spark, [("array", f"[{record}]")])
    assert records_df.first().record_json == record


def test_infers_numeric_types_from_literals_at_any_depth(spark):
    expected = {
        "[1, 2.0]": "array<double>",
        "1000000000000000000.0": "double",
        "1e30": "double",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "json_text",
        "[99999999999999999999, 1.5]": "json_text",
        '{"a": [1e2, %s]}' % ("9" * 40): "json_text",
        "9" * 40: "json_text",
        "[" * 600 + "1" + "]" * 600: "array<" * 600 + "bigint" + ">" * 600,
    }
    rows = [("a", value, 1, 0, f'{{"x": {value}}}') for value in expected]
    records_df = spark.createDataFrame(
        rows, ["source", "run_id", "request_seq", "record_index", "record_json"]
    )
    assert_same_rows(
        infer_types(records_df).select("run_id", "column_type"), expected.items()
    )
