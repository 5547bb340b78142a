"""Parse JSON without type coercion.

An object is represented as a map from keys to VARIANT values. This distinguishes a missing key from a null value,
and allows the lookup key to come from another column. The `as_*` functions return null for a value of any
other JSON type: the string "12" is not a number.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.binding import let

FIELDS_TYPE = "map<string,variant>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark stops parsing after the first JSON value and ignores trailing content. To detect this, the input is wrapped
# in an array, followed by a sentinel object with this key, and is valid only if the sentinel is the second element.
# The key is randomly generated per process and never persisted, so no job board can send it.
END_SENTINEL = secrets.token_hex(12)


def _wrap_with_sentinel(text: Column | str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_SENTINEL}":true}}]'))


def json_value(text: Column | str) -> Column:
    """Parse a string into a VARIANT. Return SQL null unless the entire string is valid JSON."""

    def unwrap_if_complete(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, f'$[1]["{END_SENTINEL}"]', "boolean")
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    return let(F.try_parse_json(_wrap_with_sentinel(text)), unwrap_if_complete)


def parse_json_fields(text: Column | str) -> Column:
    """Parse a JSON object's top-level fields, in order. Nulls, malformed JSON and non-objects yield an empty map."""

    def unwrap_if_complete(parsed: Column) -> Column:
        # Rebuilding the map deduplicates keys, keeping the last value of each.
        fields = F.when(
            field(F.get(parsed, 1), END_SENTINEL).isNotNull(),
            F.map_concat(F.get(parsed, 0)),
        )
        return F.coalesce(fields, F.create_map().cast(FIELDS_TYPE))

    return let(
        F.from_json(
            _wrap_with_sentinel(text), f"array<{FIELDS_TYPE}>", STRICT_JSON_OPTIONS
        ),
        unwrap_if_complete,
    )


def field(fields: Column, name: Column | str) -> Column:
    """Return a field's value: SQL null if the field is absent, or a VARIANT null if its value is JSON null."""
    return F.try_element_at(fields, F.lit(name))


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value).try_cast("string")


def as_integer(value: Column) -> Column:
    """Return a number as a bigint if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value).try_cast("bigint")


def as_number(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value
    ).try_cast("double")


def as_list(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_fields(value: Column) -> Column:
    return value.try_cast(FIELDS_TYPE)


def get_value_at_path(value: Column, path: Column) -> Column:
    """Return the value at a key path in nested objects, or null if the path does not exist."""
    return F.aggregate(path, value, lambda acc, key: field(as_fields(acc), key))


def as_strings(value: Column) -> Column:
    """Return the string elements of a JSON array in order, dropping all other elements."""
    return F.array_compact(F.transform(as_list(value), as_string))


def is_missing(value: Column) -> Column:
    """Return whether a value is absent, null or an empty string. Whitespace, 0, false and [] count as present."""
    return F.coalesce(value.try_cast("string"), F.lit("")) == ""


def json_type(variant_type: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name, or to null for a null value."""
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "list")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type != "VOID", "number")
    )
