"""Infer a common column type from all the value types observed for a field.

Spark infers the type of each value (`schema_of_variant`) and aggregates these into a few distinct type names per
run and field. This module processes only those short lists.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.walking import Trampoline, run_trampoline

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A shape is a scalar type name, a single-element list (array), or a dict of field names to shapes (struct).
Shape = str | list | dict

# Fallback for columns with no common type: strings are stored unchanged and all other values as JSON.
JSON_TEXT = "json_text"
TYPE_TOKEN_PATTERN = re.compile(r"(?:`(?:[^`]|``)*`|\w+):|\w+(?:\(\d+,\d+\))?|>")
SCALAR_SHAPES = {"variant": "mixed", "decimal": "double", JSON_TEXT: "string"}
SCALAR_TYPES = {"void": "string", "mixed": "string"}
# Arrow and Parquet reject schemas nested much deeper than this, so deeper columns are stored as JSON.
MAX_SCHEMA_DEPTH = 30


def _parse_shape(tokens: Iterator[str]) -> Trampoline:
    token = next(tokens).lower().partition("(")[0]
    if token == "array":
        element_shape, _closing_token = (yield _parse_shape(tokens)), next(tokens)
        return [element_shape]
    if token in ("object", "struct"):
        fields = {}
        while (label := next(tokens)) != ">":
            fields[
                label[1:-2].replace("``", "`") if label[0] == "`" else label[:-1]
            ] = yield _parse_shape(tokens)
        return fields
    return SCALAR_SHAPES.get(token, token)


def _merge_shapes(shapes: list[Shape]) -> Trampoline:
    shapes = [shape for shape in shapes if shape != "void"]
    if not shapes:
        return "void"
    if all(isinstance(shape, list) for shape in shapes):
        return [(yield _merge_shapes([shape[0] for shape in shapes]))]
    if all(isinstance(shape, dict) for shape in shapes):
        fields = {}
        for name in sorted({name for shape in shapes for name in shape}):
            fields[name] = yield _merge_shapes(
                [shape[name] for shape in shapes if name in shape]
            )
        return fields
    scalars = {shape if isinstance(shape, str) else "mixed" for shape in shapes}
    return (
        "double"
        if scalars == {"bigint", "double"}
        else scalars.pop() if len(scalars) == 1 else "mixed"
    )


def infer_common_shape(type_names: Iterable[str]) -> Shape:
    """Merge type names from `schema_of_variant` or `to_type_name` into one shape that covers them all."""
    return run_trampoline(
        _merge_shapes(
            [
                run_trampoline(_parse_shape(iter(TYPE_TOKEN_PATTERN.findall(name))))
                for name in type_names
            ]
        )
    )


def _iter_levels(shape: Shape) -> Iterator[list[Shape]]:
    """Traverse a shape breadth-first, yielding the shapes at each nesting level."""
    level = [shape]
    while level:
        yield level
        child_groups = (
            node.values() if isinstance(node, dict) else node
            for node in level
            if not isinstance(node, str)
        )
        level = [child for children in child_groups for child in children]


def _format_type(shape: Shape, quoted: bool) -> Trampoline:
    if isinstance(shape, list):
        return f"array<{(yield _format_type(shape[0], quoted))}>"
    if isinstance(shape, dict):
        fields = []
        for name, field_shape in shape.items():
            label = "`" + name.replace("`", "``") + "`" if quoted else name
            fields.append(f"{label}:{(yield _format_type(field_shape, quoted))}")
        return f"struct<{','.join(fields)}>"
    return SCALAR_TYPES.get(shape, shape)


def to_type_name(shape: Shape, quoted: bool = True) -> str:
    """Return the Spark type name for a shape. Conflicting types at any depth fall back to string."""
    return run_trampoline(_format_type(shape, quoted))


def is_valid_column_shape(shape: Shape) -> bool:
    """Return whether a shape is within the maximum nesting depth for a column."""
    return sum(1 for _ in _iter_levels(shape)) <= MAX_SCHEMA_DEPTH


def is_parquet_compatible(shape: Shape) -> bool:
    """Return whether a shape can be written to Parquet and read back.

    Parquet does not support empty structs, and Spark cannot read structs whose field names differ only in case.
    """
    structs = [
        node
        for level in _iter_levels(shape)
        for node in level
        if isinstance(node, dict)
    ]
    has_valid_names = (
        struct and len({name.lower() for name in struct} - {""}) == len(struct)
        for struct in structs
    )
    return is_valid_column_shape(shape) and all(has_valid_names)


def _describe_common_type(type_names: tuple[str, ...]) -> tuple[bool, str, str]:
    shape = infer_common_shape(type_names)
    return (
        not any("mixed" in level for level in _iter_levels(shape)),
        to_type_name(shape, quoted=False),
        to_type_name(shape),
    )


def infer_common_type(type_names: Column | str) -> Column:
    """Return the common type of an array of types, as a struct of a `lossless` flag and `plain` and `quoted` names."""

    @F.arrow_udf("struct<lossless:boolean,plain:string,quoted:string>")
    def merge_types(type_lists: pa.Array) -> pa.Array:
        keys = [tuple(types) for types in type_lists.to_pylist()]
        common_types = {key: _describe_common_type(key) for key in set(keys)}
        result_type = pa.struct(
            [("lossless", pa.bool_()), ("plain", pa.string()), ("quoted", pa.string())]
        )
        return pa.array([common_types[key] for key in keys], result_type)

    return merge_types(type_names)
