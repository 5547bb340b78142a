from __future__ import annotations

import base64
import gzip
import hashlib
from random import Random

import pytest

from feedloom.llm import warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, count_shuffled_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, record_type: bytes = b"resource") -> bytes:
    """Build a WARC record with a folded header field, as a third-party writer might produce."""
    header = (
        b"WARC/1.0\r\nwarc-type: %s\r\nNote: one\r\n two\r\ncontent-length: %d\r\n\r\n"
        % (record_type, len(block))
    )
    return header + block + b"\r\n\r\n"


def expected_warc_records(pages):
    min_id_by_html = {}
    for page_id, _, html in sorted(
        (page for page in pages if page[0] is not None), key=lambda page: page[0]
    ):
        min_id_by_html.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min_id_by_html.get(html or "")
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.fixture(scope="module")
def pages():
    rng = Random(6)
    # Synthetic pages that embed entire WARC archives. In the truncated copy, the last embedded record shares the outer record's terminator.
    embedded = (record(b"inner") * 200).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        embedded,
        embedded[:-4],
        "WARC/1.1\r\n" * 500,
        "WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n",
    ]
    texts += [generate_text(rng, rng.choice((5, 50, 5000))) for _ in range(40)]
    pages = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts + texts[::3])
    ]
    edge_cases = [
        (None, None, texts[21]),
        (None, "a b\r\nWARC-Type: x", "alone"),
        (-5, "é" * 9000, texts[22]),
    ]
    return [*pages, pages[20], *edge_cases]


@pytest.mark.parametrize(
    "compress, split_bytes", [(False, 9000), (True, 4000), (False, 1 << 20)]
)
def test_round_trip_preserves_pages_with_embedded_warc_records(
    spark, tmp_path, pages, compress, split_bytes
):
    archive_dir = str(tmp_path / "new archives")
    warc.write_archives(table(spark, pages, PAGE_SCHEMA), archive_dir, compress)
    records_df = warc.read_archives(spark, archive_dir, split_bytes)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    expected = list(expected_warc_records(pages))
    assert_same_rows(warc.resolve_revisits(records_df).select(*columns), expected)
    payloads = [
        ((page[2] or "").encode(),)
        for page, row in zip(pages, expected)
        if row[3] == "response"
    ]
    assert_same_rows(
        records_df.filter("record_type = 'response'").select("payload"), payloads
    )


def test_nested_gzip_members_are_not_parsed_as_records(spark, tmp_path):
    blocks = [b"first", gzip.compress(record(b"inner")) * 40, b"last"]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path), 600).select("payload"),
        [(block,) for block in blocks],
    )


def test_reports_offset_of_first_corrupt_record(spark, tmp_path):
    # Deliberately corrupted archives.
    valid_record = record(b"x" * 100)
    (tmp_path / "cut.warc").write_bytes((valid_record * 4)[:-9])
    (tmp_path / "garbled.warc").write_bytes(valid_record + b"noise" + valid_record * 3)
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = warc.read_archives(spark, str(tmp_path), len(valid_record)).select(
        "offset", "record_type"
    )
    valid_rows = [(i * len(valid_record), "resource") for i in (0, 1, 2, 0)]
    assert_same_rows(
        records_df,
        [
            *valid_rows,
            (3 * len(valid_record), warc.DAMAGED),
            (len(valid_record), warc.DAMAGED),
        ],
    )


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    archive_dir = str(tmp_path / "none")
    assert warc.write_archives(table(spark, [], PAGE_SCHEMA), archive_dir).count() == 0
    assert warc.resolve_revisits(warc.read_archives(spark, archive_dir)).count() == 0
    (tmp_path / "other").write_text("kept")
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_response_payloads_are_not_shuffled_when_revisits_cannot_be_broadcast(spark):
    pages_df = spark.range(2000).selectExpr(
        "id AS page_id", "'' AS url", "concat('<p>', id % 1900) AS html"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records_df = warc.deduplicate_pages(pages_df)
        refers_to = sorted((row.page_id, row.refers_to) for row in records_df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert refers_to == [
        (page_id, page_id - 1900 if page_id >= 1900 else None)
        for page_id in range(2000)
    ]
    assert count_shuffled_rows("payload", records_df) <= 110
