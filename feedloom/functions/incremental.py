"""Column expressions for a source's incremental state, a struct that tracks progress between runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.binding import let
from feedloom.functions.json_values import (
    as_fields,
    as_integer,
    as_string,
    field,
    parse_json_fields,
)

# Keys of the stored JSON. The first three apply to cursor sources and the last to RSS sources.
STATE_FIELDS = {
    "last_seen_published_at": "bigint",
    "last_cursor": "string",
    "sweep_high_watermark": "bigint",
    "content_sha256": "string",
    "last_updated": "bigint",
    "last_modified": "string",
    "etag": "string",
    "feed_sha256": "map<string,string>",
}


def _as_string_map(value: Column) -> Column:
    string_map = F.transform_values(
        as_fields(value), lambda _, field_value: as_string(field_value)
    )
    return F.map_filter(string_map, lambda _, text: text.isNotNull())


def parse_state(state_json: Column | str) -> Column:
    """Parse stored JSON into a state struct. Null and mistyped values count as absent; `text` keeps the raw JSON."""
    converters = {
        "bigint": as_integer,
        "string": as_string,
        "map<string,string>": _as_string_map,
    }

    def to_struct(fields: Column) -> Column:
        values = [
            converters[type_name](field(fields, name)).alias(name)
            for name, type_name in STATE_FIELDS.items()
        ]
        return F.struct(*values, F.coalesce(state_json, F.lit("{}")).alias("text"))

    return let(parse_json_fields(state_json), to_struct)


def build_state(**values: Column) -> Column:
    """Build a state struct from the given values, leaving all other fields null."""
    fields_ddl = ",".join(
        f"{name}:{type_name}"
        for name, type_name in {**STATE_FIELDS, "text": "string"}.items()
    )
    null_value = F.lit(None)
    return F.struct(
        *(values.get(name, null_value) for name in STATE_FIELDS), null_value
    ).cast(f"struct<{fields_ddl}>")


def serialize_state(state: Column) -> Column:
    """Serialize a state to JSON. A state that no run has replaced keeps its original JSON, including unknown keys."""
    return F.coalesce(state["text"], F.to_json(state, {"ignoreNullFields": "true"}))


def resumes_from_watermark(run: Column, state: Column) -> Column:
    """Return whether a sweep resumes from its source's watermark instead of starting from scratch."""
    return ~run["full_refresh"] & state["last_seen_published_at"].isNotNull()


def sweep_watermark(run: Column, state: Column) -> Column:
    """Return the publish time, in Unix seconds, that a sweep must paginate back to."""
    lookback_start = (
        F.unix_seconds(run["run_after"]) - run["lookback_hours"].cast("bigint") * 3600
    )
    return F.when(
        resumes_from_watermark(run, state), state["last_seen_published_at"]
    ).otherwise(lookback_start)
