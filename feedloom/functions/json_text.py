"""JSON serialization and comparison for cases where the exact number literals matter.

Spark serializes 2.0 as 2 and 1e2 as 100.0, which would change a record's types and its fingerprint.
These few operations therefore run in Python, as Arrow UDFs.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from json.encoder import encode_basestring
from operator import getitem

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from feedloom.functions.json_values import as_integer
from feedloom.functions.slices import map_rows
from feedloom.functions.walking import Trampoline, run_trampoline

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum nesting depth, and maximum digits per number, that Spark's JSON parser accepts.
PARSER_LIMIT = 1000
COMPACT, SPACED = (",", ":"), (", ", ": ")
RECORD_TEXTS_TYPE = pa.list_(
    pa.struct([("record_json", pa.string()), ("record_sha256", pa.string())])
)


def _encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8. Lone surrogates cannot be encoded, so they are kept as JSON escapes."""
    return text.encode("utf-8", "backslashreplace")


def _serialize_scalar(value: object) -> str:
    if isinstance(value, str):
        return encode_basestring(value)
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def _write(
    value: list | dict,
    item_separator: str,
    key_separator: str,
    sort: bool,
    with_nulls: bool,
) -> Trampoline:
    if isinstance(value, list):
        entries = [("", item) for item in value]
    else:
        keys = (
            key
            for key in (sorted(value) if sort else value)
            if with_nulls or value[key] is not None
        )
        entries = [(encode_basestring(key) + key_separator, value[key]) for key in keys]
    parts = []
    for prefix, child in entries:
        is_nested = isinstance(child, list | dict)
        text = (
            (yield _write(child, item_separator, key_separator, sort, with_nulls))
            if is_nested
            else _serialize_scalar(child)
        )
        parts.append(prefix + text)
    return (
        f"[{item_separator.join(parts)}]"
        if isinstance(value, list)
        else f"{{{item_separator.join(parts)}}}"
    )


def serialize_json(
    value: object,
    separators: tuple[str, str],
    sort: bool = True,
    with_nulls: bool = True,
) -> str:
    """Serialize a value of any nesting depth to JSON. Bytes are written verbatim as number literals."""
    if isinstance(value, list | dict):
        return run_trampoline(_write(value, *separators, sort, with_nulls))
    return _serialize_scalar(value)


def to_spaced_json(value: object, with_nulls: bool = True) -> str:
    """Serialize a value for storage as text, with sorted keys and a space after each comma and colon."""
    return serialize_json(value, SPACED, with_nulls=with_nulls)


def _reject_literal(spelling: str) -> None:
    raise ValueError(f"not JSON that Spark reads: {spelling[:20]}")


def _parse_raw_number(number: str) -> bytes:
    return (
        number.encode()
        if sum(map(str.isdigit, number)) <= PARSER_LIMIT
        else _reject_literal(number)
    )


def _is_within_parser_limits(text: str) -> bool:
    """Check JSON against Spark's parser limits. Most inputs have too few brackets and digits to need a full parse."""
    encoded = text.encode()
    if (
        len(encoded) <= PARSER_LIMIT
        or len(encoded) - len(encoded.translate(None, b"[{0123456789")) <= PARSER_LIMIT
    ):
        return True
    level = [
        json.loads(text, parse_float=_parse_raw_number, parse_int=_parse_raw_number)
    ]
    for _ in range(PARSER_LIMIT):
        children = (
            item
            for value in level
            for item in (value.values() if isinstance(value, dict) else value)
        )
        if not (level := [item for item in children if isinstance(item, list | dict)]):
            return True
    return False


def make_object_parser(spelled: bool = False) -> Callable[[str | None], dict]:
    """Build a parser that matches `parse_json_fields`: anything but a valid JSON object yields an empty dict.

    If `spelled` is true, numbers are kept as their original literals, in bytes.
    """
    number_hooks = (
        {"parse_float": str.encode, "parse_int": str.encode} if spelled else {}
    )
    decode = json.JSONDecoder(parse_constant=_reject_literal, **number_hooks).decode

    def parse_object(text: str | None) -> dict:
        try:
            value = decode(text or "")
            return (
                value
                if isinstance(value, dict) and _is_within_parser_limits(text)
                else {}
            )
        except (ValueError, RecursionError):
            return {}

    return parse_object


def make_page_splitter() -> (
    Callable[[str | None, list[str]], list[tuple[bytes, str]] | None]
):
    """Build a function that computes `record_texts` for a single page and key path."""
    encoder_options = {
        "separators": COMPACT,
        "ensure_ascii": False,
        "check_circular": False,
    }
    encode_compact = json.JSONEncoder(**encoder_options).encode
    encode_canonical = json.JSONEncoder(sort_keys=True, **encoder_options).encode
    non_roundtrip_literals = []

    def parse_double(spelling: str) -> float:
        # JSON cannot represent infinity, so clamp out-of-range numbers to the nearest finite double for hashing.
        value = max(-sys.float_info.max, min(float(spelling), sys.float_info.max))
        if repr(value) != spelling:
            non_roundtrip_literals.append(spelling)
        return value

    def split_page(page: str | None, path: list[str]) -> list[tuple[bytes, str]] | None:
        non_roundtrip_literals.clear()
        try:
            records = page and reduce(
                getitem, path, json.loads(page, parse_float=parse_double)
            )
            if not isinstance(records, list) or not all(
                isinstance(record, dict) for record in records
            ):
                return None
            texts = map(encode_compact, records)
            if non_roundtrip_literals:
                raw_records = reduce(
                    getitem, path, json.loads(page, parse_float=str.encode)
                )
                texts = (
                    serialize_json(record, COMPACT, sort=False)
                    for record in raw_records
                )
            hashes = (
                hashlib.sha256(_encode_utf8(encode_canonical(record))).hexdigest()
                for record in records
            )
            return list(zip(map(_encode_utf8, texts), hashes))
        except (ValueError, LookupError, TypeError, RecursionError):
            return None

    return split_page


def record_texts(page_json: Column, path: Column) -> Column:
    """Return the compact JSON and the canonical JSON's SHA-256 for each object in the array at the key `path`.

    The compact JSON preserves the original number literals. The canonical form has sorted keys, no whitespace and
    only the escapes that JSON requires, so the hash depends only on a record's content. The result is null for a
    page that cannot be parsed.
    """

    @F.arrow_udf(from_arrow_type(RECORD_TEXTS_TYPE))
    def split_page(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return map_rows(make_page_splitter(), RECORD_TEXTS_TYPE, pages, paths)

    return split_page(page_json, path)


def _has_huge_integer(value: object) -> bool:
    stack = [value]
    while stack:
        value = stack.pop()
        if isinstance(value, list | dict):
            stack += value.values() if isinstance(value, dict) else value
        elif isinstance(value, int) and not -(2**63) <= value < 2**63:
            return True
    return False


def find_int64_overflow_fields(document: Column) -> Column:
    """Return the top-level keys of a JSON object that contain, at any depth, an integer outside the int64 range.

    Spark parses such integers like fractional numbers, so only the original literal distinguishes them.
    """

    @F.arrow_udf("array<string>")
    def find_overflow_fields(documents: pa.Array) -> pa.Array:
        parse_object = make_object_parser()

        def get_overflow_keys(text: str) -> list[bytes]:
            return [
                _encode_utf8(key)
                for key, value in parse_object(text).items()
                if _has_huge_integer(value)
            ]

        return map_rows(
            lambda text: text and get_overflow_keys(text),
            pa.list_(pa.string()),
            documents,
        )

    return find_overflow_fields(F.when(document.rlike("[0-9]{19}"), document))


def serialize_field(
    document: Column, name: Column, value: Column, spaced: bool
) -> Column:
    """Serialize the `value` of a JSON object's field `name`, with sorted keys and the original number literals.

    Only values that Spark might serialize differently are re-parsed from `document`.
    """
    separators = SPACED if spaced else COMPACT

    @F.arrow_udf("string")
    def write_field(documents: pa.Array, names: pa.Array) -> pa.Array:
        parse_object = make_object_parser(spelled=True)
        pairs = zip(documents.to_pylist(), names.to_pylist())
        texts = [
            text
            and _encode_utf8(serialize_json(parse_object(text).get(key), separators))
            for text, key in pairs
        ]
        return pa.array(texts, pa.string())

    # Zero needs the UDF because it is the only integer with two literals (0 and -0).
    can_skip_udf = F.schema_of_variant(value).isin("STRING", "BOOLEAN", "VOID") | (
        F.zeroifnull(as_integer(value)) != 0
    )
    return F.coalesce(
        write_field(F.when(~can_skip_udf, document), name), F.to_json(value)
    )


def _parse_comparable_fields(text: str) -> dict[str, object]:
    def parse_number(spelling: str) -> tuple[Decimal]:
        # Wrap numbers in a tuple because 1 == True in Python.
        return (Decimal(spelling),)

    try:
        value = json.loads(text, parse_float=parse_number, parse_int=parse_number)
    except (ValueError, ArithmeticError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _diff_fields(old_text: str, new_text: str) -> list[bytes]:
    old_fields = _parse_comparable_fields(old_text)
    new_fields = _parse_comparable_fields(new_text)
    changed_keys = {
        key
        for key in old_fields.keys() & new_fields.keys()
        if old_fields[key] != new_fields[key]
    }
    return [
        _encode_utf8(key)
        for key in sorted(changed_keys | (old_fields.keys() ^ new_fields.keys()))
    ]


def changed_fields(old_json: Column | str, new_json: Column | str) -> Column:
    """Return the sorted top-level keys that were added, removed or changed in value between two JSON objects."""

    @F.arrow_udf("array<string>")
    def compare_records(old: pa.Array, new: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_diff_fields, old.to_pylist(), new.to_pylist())),
            pa.list_(pa.string()),
        )

    return compare_records(old_json, new_json)
