"""Example-based tests for the column functions. The mojibake samples are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from feedloom.functions import http, json_values, text, times
from feedloom.functions.column_types import (
    infer_common_shape,
    is_parquet_compatible,
    to_type_name,
)
from feedloom.functions.json_text import changed_fields
from feedloom.functions.records import extract_job_id
from feedloom.functions.rss import rss_as_json
from tests.support import assert_same_rows

SIX_O_CLOCK = datetime(2026, 9, 25, 6, tzinfo=UTC)


@pytest.fixture
def check(spark):
    def assert_cases(func, cases):
        df = spark.createDataFrame([(value,) for value in cases], "given string")
        assert_same_rows(
            df.select("given", func(F.col("given")).alias("result")), cases.items()
        )

    return assert_cases


def test_match_form_ignores_case_and_punctuation_but_not_accents(check):
    check(
        text.match_form,
        {"  C++ / Señor_Dev 2 ": "c señor dev 2", "?!": None, None: None},
    )


def test_repairs_one_layer_of_double_encoding_and_preserves_valid_text(check):
    unchanged = {value: value for value in ("plain", "Mecánico", "Ã¡ 🍳", None)}
    check(text.repaired, {"MecÃ¡nico": "Mecánico", "Ã\x83Â¡": "Ã¡", **unchanged})


def test_headline_splits_on_first_colon_and_space(check):
    cases = {
        "Acme: Lead: Data": ["Acme", "Lead: Data"],
        "Acme:Lead": [None, "Acme:Lead"],
        " : 　": [None, None],
    }
    check(
        lambda headline: F.array(
            text.extract_headline_company(headline),
            text.extract_headline_title(headline),
        ),
        cases,
    )


def test_run_slug_is_path_safe(check):
    check(
        text.run_slug,
        {
            "manual 06:12+00:00": "manual_06_12_00_00",
            "_redo / x_": "redo_x",
            "再実行": "run",
        },
    )


def test_json_values_are_never_coerced(check):
    def read_typed_values(col):
        value = json_values.json_value(col)
        readers = {
            "s": json_values.as_string,
            "i": json_values.as_integer,
            "n": json_values.as_number,
        }
        return F.struct(*(read(value).alias(name) for name, read in readers.items()))

    all_null = (None, None, None)
    numeric_cases = {
        "7": (None, 7, 7.0),
        "7.0": (None, None, 7.0),
        str(2**63): (None, None, 2.0**63),
    }
    check(
        read_typed_values,
        {
            '"7"': ("7", None, None),
            "true": all_null,
            "[7]": all_null,
            "7 x": all_null,
            **numeric_cases,
        },
    )


def test_supported_timestamp_formats_parse_to_same_instant(check):
    valid_inputs = [
        "1790316000",
        '"2026-09-25T06:00:00"',
        '" 2026-09-25T11:30:00+05:30 "',
        '"25 Sep 2026 08:00:00 +0200"',
    ]
    invalid_inputs = [
        '"1790316000"',
        '"2026-09-31T06:00:00"',
        '"2026-09-25"',
        "1e300",
        "true",
    ]
    cases = {
        **dict.fromkeys(valid_inputs, SIX_O_CLOCK),
        **dict.fromkeys(invalid_inputs),
    }
    check(lambda col: times.parse_json_timestamp(F.parse_json(col)), cases)


def test_weeks_start_on_monday_in_utc(check):
    cases = {
        "2026-09-27T23:59:59Z": date(2026, 9, 21),
        "2026-09-28T00:00:00Z": date(2026, 9, 28),
    }
    check(lambda col: times.utc_week_start(col.cast("timestamp")), cases)


def test_retry_after_accepts_integer_seconds_or_http_date(check):
    date_cases = {
        "Fri, 25 Sep 2026 06:00:30 GMT": 30.0,
        "Fri, 25 Sep 2026 05:00:00": 0.0,
    }
    cases = {
        " 12 ": 12.0,
        **date_cases,
        **dict.fromkeys(["", "-5", "1.5", "soon", None]),
    }
    check(lambda col: http.retry_wait_seconds(col, F.lit(SIX_O_CLOCK)), cases)


def test_only_strict_base64_is_decoded(check):
    cases = {
        "YQ==": b"a",
        "": b"",
        **dict.fromkeys(["YQ", "YQ==\n", "Y Q=", "YQ-_", "===="]),
    }
    check(lambda col: http.decode_body(col, F.lit("base64")), cases)


def test_job_id_is_extracted_verbatim_and_rss_falls_back_to_link(check):
    def make_extractor(kind):
        return lambda col: extract_job_id(
            json_values.parse_json_fields(col), F.lit(kind), F.lit("id")
        )

    check(
        make_extractor("array"),
        {
            '{"id": 7}': "7",
            '{"id": " a"}': " a",
            '{"id": " "}': None,
            '{"id": 7.0}': None,
        },
    )
    check(
        make_extractor("rss"),
        {
            '{"guid": {"#text": " g "}}': "g",
            '{"guid": "", "link": "l"}': "l",
            "{}": None,
        },
    )


def test_rss_preserves_prefixes_attributes_and_repeated_or_empty_elements(check):
    feed = '<rss><channel><ttl>5</ttl><item><a/><m:b c="1">t</m:b><d>1</d><d> 2</d></item></channel></rss>'
    expected = '{"jobs": [{"a": "", "m:b": {"@c": "1", "#text": "t"}, "d": ["1", " 2"]}], "title": null, "ttl": "5"}'
    check(rss_as_json, {feed: expected, "<feed/>": "{}", "<rss>": None})


def test_changed_fields_compares_parsed_json_values(check):
    before = F.lit('{"n": 100, "on": true, "at": {"a": 1, "b": null}}')
    cases = {
        '{"at": {"b": null, "a": 1.0}, "on": true, "n": 1e2}': [],
        '{"n": "100", "on": 1, "at": {"a": 1}, "new": null}': ["at", "n", "new", "on"],
    }
    check(lambda after: changed_fields(before, after), cases)


@pytest.mark.parametrize(
    ("types", "expected", "writable"),
    [
        (["VOID"], "string", True),
        (["BIGINT", "DECIMAL(2,1)"], "double", True),
        (["ARRAY<VOID>", "ARRAY<BOOLEAN>"], "array<boolean>", True),
        (
            ["OBJECT<b: BIGINT>", "OBJECT<`a b`: VOID, b: STRING>"],
            "struct<`a b`:string,`b`:string>",
            True,
        ),
        (["ARRAY<BIGINT>", "BIGINT"], "string", True),
        (["ARRAY<OBJECT<>>"], "array<struct<>>", False),
    ],
)
def test_types_merge_and_fall_back_to_string_on_conflict(types, expected, writable):
    shape = infer_common_shape(types)
    assert (to_type_name(shape), is_parquet_compatible(shape)) == (expected, writable)
    assert to_type_name(infer_common_shape([expected])) == expected
