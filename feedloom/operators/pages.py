"""Parse response bodies into records.

RSS is converted to JSON first, then all four feed kinds are parsed by the same expressions in a
single pass. A malformed body is flagged with a parse error and never fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.execution import checkpoint
from feedloom.functions import http
from feedloom.functions.binding import let, with_computed_column
from feedloom.functions.json_text import record_texts
from feedloom.functions.json_values import (
    FIELDS_TYPE,
    as_integer,
    as_number,
    as_string,
    as_strings,
    field,
    json_value,
    get_value_at_path,
)
from feedloom.functions.records import extract_job_id
from feedloom.functions.rss import rss_as_json, parse_rss_elements, parse_body_records
from feedloom.functions.text import null_if_empty
from feedloom.model import SOURCE_KINDS, METADATA_COLUMNS, REQUEST_KEY, RUN_KEY
from feedloom.operators.skew import join_lookup
from feedloom.sources.shapes import SHAPE_TYPE

# Source settings required for parsing.
PARSE_SETTINGS = ["source", "kind", "shape", "id_field", "required_fields"]

# Page columns required by `explode_entries`, and their names in the record metadata.
LINEAGE_COLUMNS = {
    "fetched_at": "extracted_at",
    "seq": "request_seq",
    "url": "request_url",
    "context": "request_context",
}
ENTRY_COLUMNS = [*RUN_KEY, "ingestion_date", *LINEAGE_COLUMNS, "entries"]

RECORDS_TYPE = f"array<{FIELDS_TYPE}>"
ENVELOPE_TYPE = f"""struct<
    jobs: {RECORDS_TYPE}, nextCursor: variant, totalCount: variant, updatedAt: variant,
    `job-count`: variant, `total-job-count`: variant, title: variant, ttl: variant>"""

# Typed columns for each JSON feed kind: column name -> (provider field, converter).
TYPED_COLUMNS: Mapping[str, Mapping[str, tuple[str, Callable[[Column], Column]]]] = {
    "cursor": {
        "guid": ("guid", as_string),
        "title": ("title", as_string),
        "company_name": ("companyName", as_string),
        "pub_date": ("pubDate", as_number),
        "expiry_date": ("expiryDate", as_number),
        "min_salary": ("minSalary", as_number),
        "max_salary": ("maxSalary", as_number),
        "currency": ("currency", as_string),
        "categories": ("categories", as_strings),
    },
    "array": {
        "position": ("position", as_string),
        "company": ("company", as_string),
        "location": ("location", as_string),
        "epoch": ("epoch", as_integer),
        "salary_min": ("salary_min", as_integer),
        "salary_max": ("salary_max", as_integer),
        "tags": ("tags", as_strings),
    },
    "counted": {
        "id": ("id", as_integer),
        "title": ("title", as_string),
        "company_name": ("company_name", as_string),
        "category": ("category", as_string),
        "publication_date": ("publication_date", as_string),
        "url": ("url", as_string),
        "tags": ("tags", as_strings),
    },
}


def _decode_body(content: Column) -> Column:
    """Decode a body as UTF-8. An HTML content type indicates a block or challenge page and always yields null."""
    is_html = http.get_header("headers", "content-type").rlike("(?i)html")
    return F.when(
        ~is_html.eqNullSafe(True), F.try_validate_utf8(content.cast("string"))
    )


def _records_path() -> Column:
    """Return the key path from the document root to its array of entries."""
    return F.coalesce(
        "shape.records",
        F.when(F.col("kind") != "array", F.array(F.lit("jobs"))),
        F.array(),
    )


def _parse_document(document: Column) -> Column:
    """Return a body's JSON validity flag, envelope, cursor and entries (null unless an array of objects)."""
    has_shape = F.isnotnull("shape")
    has_envelope = ~has_shape & (F.col("kind") != "array")

    def validate_entries(entries: Column) -> Column:
        return F.when(F.forall(entries, F.isnotnull), entries)

    def unpack_envelope(envelope: Column) -> Column:
        entries_at_path = get_value_at_path(document, _records_path()).try_cast(
            RECORDS_TYPE
        )
        entries = F.when(has_envelope, envelope["jobs"]).otherwise(entries_at_path)
        cursor = F.when(
            has_shape, get_value_at_path(document, F.col("shape.next_cursor"))
        ).otherwise(envelope["nextCursor"])
        return F.struct(
            document.isNotNull().alias("is_json"),
            envelope.dropFields("jobs").alias("envelope"),
            cursor.alias("cursor"),
            let(entries, validate_entries).alias("entries"),
        )

    return let(F.when(has_envelope, document).try_cast(ENVELOPE_TYPE), unpack_envelope)


def _page_metadata(page: Column) -> Column:
    kind, entries = F.col("kind"), page["entries"]

    def get_envelope_field(name: str, source_kind: str) -> Column:
        return F.when(
            (kind == source_kind) & entries.isNotNull(), page["envelope"][name]
        )

    first_entry = F.get(entries, 0)
    has_notice = (kind == "array") & field(first_entry, "legal").isNotNull()
    record_count = (F.array_size(entries) - has_notice.cast("int")).cast("bigint")
    declared_count = as_integer(get_envelope_field("job-count", "counted"))
    total_count = F.coalesce(
        get_envelope_field("totalCount", "cursor"),
        get_envelope_field("total-job-count", "counted"),
    )
    updated_at = F.when(has_notice, field(first_entry, "last_updated")).otherwise(
        get_envelope_field("updatedAt", "cursor")
    )
    warning = (
        F.when(entries.isNull(), None)
        .when((kind == "array") & ~has_notice, "notice_missing")
        .when(declared_count != record_count, "count_differs")
        .when((kind == "rss") & (record_count == 0), "feed_empty")
    )
    return F.struct(
        F.when(~page["is_json"], "format_error")
        .when(entries.isNull(), "schema_error")
        .alias("parse_error"),
        F.slice(entries, has_notice.cast("int") + 1, record_count).alias("records"),
        record_count.alias("record_count"),
        has_notice.alias("has_notice"),
        declared_count.alias("declared_count"),
        null_if_empty(
            as_string(F.when((kind == "cursor") & entries.isNotNull(), page["cursor"]))
        ).alias("next_cursor"),
        as_integer(total_count).alias("total_count"),
        as_integer(updated_at).alias("updated_epoch"),
        as_string(get_envelope_field("title", "rss")).alias("channel_title"),
        as_string(get_envelope_field("ttl", "rss")).alias("ttl"),
        warning.alias("warning"),
    )


@lru_cache(maxsize=1)
def _read_page_json(_: SparkSession) -> Column:
    """Build the page parsing expression. Cached per session because it takes hundreds of JVM calls."""
    return let(let(json_value("page_json"), _parse_document), _page_metadata)


def parse_pages(
    responses: DataFrame,
    content: Column,
    with_rss: bool = True,
    with_texts: bool = False,
) -> DataFrame:
    """Parse the `content` bytes of responses that have `kind` and `headers` columns.

    Adds `parse_error` (format_error, schema_error or null) and, for valid pages, `records`,
    `record_count`, envelope metadata and a `warning`. Only RSS bodies are sent to a Python worker, and
    callers with none can disable that step. `with_texts` sends all bodies through that step and also
    adds `record_texts`, so `with_entries` does not need a separate Python worker.
    """
    if "shape" not in responses.columns:
        responses = responses.withColumn("shape", F.lit(None).cast(SHAPE_TYPE))
    page_json = _decode_body(content)
    is_rss = F.col("kind") == "rss"
    if with_texts:
        parsed_body = parse_body_records(page_json, is_rss & with_rss, _records_path())
        responses = responses.select("*", F.inline(F.array(parsed_body)))
        page_json = F.when(is_rss & with_rss, F.col("rss_json")).otherwise(page_json)
    elif with_rss:
        page_json = F.when(is_rss, rss_as_json(F.when(is_rss, page_json))).otherwise(
            page_json
        )
    parsed_page = _read_page_json(responses.sparkSession)
    return (
        with_computed_column(responses, "page_json", page_json)
        .drop("rss_json")
        .select("*", F.inline(F.array(parsed_page)))
    )


def with_decoded_content(archived: DataFrame) -> DataFrame:
    """Add each archived response's decoded `content`, its `actual_sha256` and whether it matches the stored hash."""
    decoded = with_computed_column(
        archived, "content", http.decode_body(F.col("body"), F.col("body_encoding"))
    )
    hashed = with_computed_column(decoded, "actual_sha256", F.sha2("content", 256))
    return hashed.withColumn(
        "intact", F.col("actual_sha256").eqNullSafe(F.col("body_sha256"))
    )


def parse_archived(
    archived: DataFrame, with_rss: bool = True, with_texts: bool = False
) -> DataFrame:
    """Parse archived responses that include their source settings. Corrupt responses are treated as unparseable."""
    return parse_pages(
        with_decoded_content(archived),
        F.when(F.col("intact"), F.col("content")),
        with_rss,
        with_texts,
    )


def with_parse_settings(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Join responses or attempts to the `PARSE_SETTINGS` of the given sources."""
    return join_lookup(
        responses, sources.select(*PARSE_SETTINGS), ["source"], ["run_id", "seq"]
    )


def get_valid_pages(
    archived: DataFrame,
    sources: DataFrame,
    kinds: tuple[str, ...] = SOURCE_KINDS,
    with_texts: bool = False,
) -> DataFrame:
    """Return archived responses of the given kinds that pass the integrity check and parse successfully."""
    responses = with_parse_settings(
        archived, sources.filter(F.col("kind").isin(*kinds))
    )
    return parse_archived(responses, "rss" in kinds, with_texts).filter(
        F.col("parse_error").isNull()
    )


def page_job_id(fields: Column) -> Column:
    """Extract a record's job id using the source settings in its page's row."""
    return extract_job_id(fields, F.col("kind"), F.col("id_field"))


def with_job_ids(pages: DataFrame) -> DataFrame:
    """Add `job_ids`, one per record, to parsed pages unless the column already exists."""
    return (
        pages
        if "job_ids" in pages.columns
        else pages.withColumn("job_ids", F.transform("records", page_job_id))
    )


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with `record_index`, `fields` and `source_job_id`."""
    records = pages.select("*", F.posexplode("records").alias("record_index", "fields"))
    return records.withColumn("source_job_id", page_job_id(F.col("fields")))


def extract_typed_records(
    archived: DataFrame, sources: DataFrame, kind: str
) -> DataFrame:
    """Return the records of one JSON feed kind, with their page columns and `TYPED_COLUMNS`."""
    records = explode_records(get_valid_pages(archived, sources, (kind,)))
    return records.withColumns(
        {
            column: convert(field(F.col("fields"), name))
            for column, (name, convert) in TYPED_COLUMNS[kind].items()
        }
    )


def extract_rss_item_elements(archived: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per child element of each RSS item, preserved verbatim."""
    feeds = with_parse_settings(archived, sources.filter(F.col("kind") == "rss"))
    intact_feeds = with_decoded_content(feeds).filter("intact")
    return intact_feeds.select(
        *REQUEST_KEY, F.inline(parse_rss_elements(_decode_body(F.col("content"))))
    )


def _loadable_records(has_texts: bool) -> Column:
    is_valid = F.col("parse_error").isNull()
    if has_texts:
        texts = F.when(is_valid, F.col("record_texts"))
    else:
        texts = record_texts(F.when(is_valid, F.col("page_json")), _records_path())
    return F.arrays_zip(
        F.col("job_ids").alias("source_job_id"),
        F.slice(
            texts, F.col("has_notice").cast("int") + 1, F.col("record_count")
        ).alias("text"),
    )


def with_entries(pages: DataFrame) -> DataFrame:
    """Add `entries` (each record's id, JSON and hash) to parsed archive pages, flagging failures as format_error."""
    entry_pages = with_computed_column(
        with_job_ids(pages),
        "entries",
        _loadable_records("record_texts" in pages.columns),
    )
    return entry_pages.withColumn(
        "parse_error",
        F.coalesce("parse_error", F.when(F.isnull("entries"), "format_error")),
    )


def explode_entries(pages: DataFrame) -> DataFrame:
    """Explode `with_entries` output into rows for loading: ten metadata columns and the record's JSON."""
    rows = pages.select(
        *ENTRY_COLUMNS, F.posexplode("entries").alias("record_index", "entry")
    )
    rows = rows.withColumnsRenamed(LINEAGE_COLUMNS).select(
        "*", "entry.source_job_id", "entry.text.*"
    )
    return rows.select(*METADATA_COLUMNS, "record_json")


def build_record_rows(pages: DataFrame) -> DataFrame:
    """Convert parsed archive pages to record rows using `explode_entries`."""
    return explode_entries(with_entries(pages))


def integrity_status() -> Column:
    """Classify `with_decoded_content` rows as ok, hash_mismatch or undecodable."""
    return (
        F.when(F.col("content").isNull(), "undecodable")
        .when(F.col("intact"), "ok")
        .otherwise("hash_mismatch")
    )


def rejection_reason() -> Column:
    """Return the reason a `parse_archived` row was rejected, or null if it is valid."""
    return (
        F.when(F.col("intact"), F.col("parse_error"))
        .otherwise(integrity_status())
        .alias("reason")
    )


def replay_responses(archived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse archived responses in one pass, returning the record rows and the rejected responses with reasons."""
    parsed = parse_archived(archived, with_texts=True)
    entries = checkpoint(
        with_entries(parsed).select(*ENTRY_COLUMNS, rejection_reason())
    )
    return explode_entries(entries), entries.dropna(subset="reason").select(
        *REQUEST_KEY, "reason"
    )
