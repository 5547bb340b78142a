"""Convert records to and from typed Arrow columns using a layout: the field names and types of a run."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa

from feedloom.functions.column_types import (
    JSON_TEXT,
    Shape,
    infer_common_shape,
    is_parquet_compatible,
    is_valid_column_shape,
)
from feedloom.functions.json_text import make_object_parser, to_spaced_json
from feedloom.functions.slices import iter_slices
from feedloom.model import RESERVED_NAMES

PARTITION_COLUMNS = ["load_id", "layout_id", "ingestion_date"]
INTERNAL_COLUMNS = [*RESERVED_NAMES, "_record_json", *PARTITION_COLUMNS]
ARROW_SCALARS = {"boolean": pa.bool_(), "bigint": pa.int64(), "double": pa.float64()}


def column_names(fields: Sequence[str], reserved: Iterable[str]) -> list[str]:
    """Return a unique column name for each field, comparing case-insensitively as Spark does.

    Only names that are empty or collide with a reserved or earlier name change, to `<name>__2` or the next free suffix.
    """
    used = {"", *(name.lower() for name in reserved)}
    names = {}
    for name in fields:
        if name.lower() not in used:
            names[name] = name
            used.add(name.lower())
    for name in (name for name in fields if name not in names):
        names[name] = next(
            candidate
            for suffix in count(2)
            if (candidate := f"{name}__{suffix}").lower() not in used
        )
        used.add(names[name].lower())
    return [names[name] for name in fields]


def to_arrow_type(shape: Shape) -> pa.DataType:
    if isinstance(shape, list):
        return pa.list_(to_arrow_type(shape[0]))
    if isinstance(shape, dict):
        return pa.struct(
            [(name, to_arrow_type(field_shape)) for name, field_shape in shape.items()]
        )
    return ARROW_SCALARS.get(shape, pa.string())


def coerce_value(value: object, shape: Shape) -> object:
    """Coerce a stored value to a wider shape. For text targets, strings are unchanged and other values become JSON."""
    if value is None or isinstance(value, str) or shape in ("boolean", "bigint"):
        return value
    if isinstance(shape, list):
        return [coerce_value(item, shape[0]) for item in value]
    if isinstance(shape, dict):
        return {
            name: coerce_value(member, shape[name])
            for name, member in value.items()
            if name in shape
        }
    return (
        float(value) if shape == "double" else to_spaced_json(value, with_nulls=False)
    )


def _to_arrow_array(values: list, shape: Shape) -> pa.Array:
    try:
        return pa.array(values, to_arrow_type(shape))
    except (UnicodeError, pa.ArrowInvalid):
        # Arrow rejects large integers that need rounding in a float column, and lone surrogates, which cannot be
        # encoded as UTF-8. The record's raw JSON preserves the original values in both cases.
        encodable = json.loads(
            json.dumps(values, ensure_ascii=False).encode(errors="replace")
        )
        return pa.array(
            [coerce_value(value, shape) for value in encodable], to_arrow_type(shape)
        )


@dataclass(frozen=True)
class StoredField:
    """A provider field as stored in one layout's files. `as_json` is set when Parquet cannot represent its shape."""

    name: str
    column: str
    column_type: str
    shape: Shape
    as_json: bool

    @property
    def stored_shape(self) -> Shape:
        return "string" if self.as_json else self.shape

    def encode(self, records: list[dict], json_strings: list[str]) -> pa.Array:
        """Build this field's Arrow array from parsed records and their raw JSON strings."""
        values = [record.get(self.name) for record in records]
        if self.column_type == JSON_TEXT:
            parse_verbatim = make_object_parser(spelled=True)
            for index, value in enumerate(values):
                if value is not None and not isinstance(value, str):
                    values[index] = to_spaced_json(
                        parse_verbatim(json_strings[index])[self.name]
                    )
        elif self.as_json:
            values = [
                None if value is None else self.json_of(value) for value in values
            ]
        return _to_arrow_array(values, self.stored_shape)

    def json_of(self, value: object) -> str:
        coerced = (
            coerce_value(value, self.shape)
            if is_valid_column_shape(self.shape)
            else value
        )
        return to_spaced_json(coerced, with_nulls=False)


class Layout:
    """A run's schema, parsed from `text`: a JSON array with each field's `name` and `column_type`."""

    def __init__(self, text: str | bytes) -> None:
        self.text = text
        types = {entry["name"]: entry["column_type"] for entry in json.loads(text)}
        lower_case_first = sorted(types, reverse=True)
        columns = dict(
            zip(lower_case_first, column_names(lower_case_first, INTERNAL_COLUMNS))
        )
        shapes = {
            col_type: infer_common_shape([col_type]) for col_type in set(types.values())
        }
        self.fields = [
            StoredField(
                name,
                columns[name],
                col_type,
                shapes[col_type],
                not is_parquet_compatible(shapes[col_type]),
            )
            for name, col_type in types.items()
        ]

    def columns(self, record_json: pa.Array) -> dict[str, pa.Array]:
        """Parse JSON records with this layout into typed Arrow arrays, keyed by column name."""
        parse_record, chunks = make_object_parser(), []
        for (chunk,) in iter_slices(record_json):
            json_strings = chunk.to_pylist()
            records = list(map(parse_record, json_strings))
            chunks.append(
                [field.encode(records, json_strings) for field in self.fields]
            )
        return {
            field.column: pa.concat_arrays(arrays)
            for field, arrays in zip(self.fields, zip(*chunks))
        }
