from __future__ import annotations

import json
import re
from collections import defaultdict
from itertools import pairwise

from tests.naive.terms import (
    RESERVED_NAMES,
    parse_json_object,
    group_by,
    integer,
    json_type,
    pick,
    run_of,
)


def _field_values_by_run(data):
    """Per committed run, each field's values in record order, nulls included."""
    runs = {}
    for run, rows in group_by(data.committed, run_of).items():
        runs[run] = defaultdict(list)
        for row in sorted(
            rows, key=lambda row: pick(row, "request_seq", "record_index")
        ):
            for name, value in parse_json_object(row["record_json"]).items():
                runs[run][name].append(value)
    return runs


def _drop_nulls(values):
    return [value for value in values if value is not None]


def _json_types(values):
    return sorted({json_type(value) for value in _drop_nulls(values)})


def _infer_column_type(values):
    """Raises TypeError where the values cannot share a type."""
    values, types = _drop_nulls(values), _json_types(values)
    if len(types) > 1 or any(
        type(value) is int and integer(value) is None for value in values
    ):
        raise TypeError(types)
    if types == ["list"]:
        return (
            f"array<{_infer_column_type([item for value in values for item in value])}>"
        )
    if types == ["object"]:
        names = sorted({name for value in values for name in value})
        return f"struct<{','.join(f'{name}:{_infer_column_type([value.get(name) for value in values])}' for name in names)}>"
    return _infer_top_level_type(values)


def _infer_top_level_type(values):
    types = _json_types(values)
    if types == ["number"]:
        return (
            "bigint"
            if all(integer(value) is not None for value in _drop_nulls(values))
            else "double"
        )
    return {("boolean",): "boolean", ("list",): "array", ("object",): "struct"}.get(
        tuple(types), "string"
    )


def field_discovery(data):
    for run, columns in _field_values_by_run(data).items():
        for ordinal, (name, values) in enumerate(columns.items(), 1):
            yield (*run, name, ordinal, len(values), len(_drop_nulls(values)))


def column_type_inference(data):
    for run, columns in _field_values_by_run(data).items():
        for name, values in columns.items():
            try:
                yield (*run, name, _infer_column_type(values))
            except TypeError:
                yield (*run, name, "json_text")


def extract_field_json(document, name, separators):
    """One field of a JSON text with sorted keys and its numbers as they were written."""
    marked = parse_json_object(
        document, parse_float="<<{}>>".format, parse_int="<<{}>>".format
    )[name]
    return re.sub(
        r'"<<(.*?)>>"',
        r"\1",
        json.dumps(marked, sort_keys=True, ensure_ascii=False, separators=separators),
    )


def mixed_type_fallback(data):
    runs = _field_values_by_run(data).items()
    mixed = {
        (run, name)
        for run, columns in runs
        for name, values in columns.items()
        if len(_json_types(values)) > 1
    }
    for row in data.committed:
        for name, value in parse_json_object(row["record_json"]).items():
            if value is not None and (run_of(row), name) in mixed:
                text = (
                    value
                    if type(value) is str
                    else extract_field_json(row["record_json"], name, (", ", ": "))
                )
                yield (
                    *pick(row, "source", "run_id", "request_seq", "record_index"),
                    name,
                    json_type(value),
                    text,
                )


def source_view_union_by_name(data):
    rows = group_by(data.committed, lambda row: row["source"])
    uses = [
        ((run[0], name), values)
        for run, columns in _field_values_by_run(data).items()
        for name, values in columns.items()
    ]
    for key, runs in group_by(uses, lambda use: use[0]).items():
        types = {_infer_top_level_type(values) for _, values in runs}
        view_type = (
            min(types)
            if len(types) == 1
            else "double" if types == {"bigint", "double"} else "string"
        )
        yield (
            *key,
            view_type,
            len(runs),
            len(rows[key[0]]),
            sum(len(_drop_nulls(values)) for _, values in runs),
        )


def _infer_shape(values):
    """A scalar's name, a list of one shape or a dict of shapes, for values that share a type."""
    outer, values = _infer_top_level_type(values), _drop_nulls(values)
    if outer == "array":
        return [_infer_shape([item for value in values for item in value])]
    if outer == "struct":
        return {
            name: _infer_shape([value.get(name) for value in values])
            for value in values
            for name in value
        }
    return outer


def _merge_shapes(shapes):
    if all(type(shape) is list for shape in shapes):
        return [_merge_shapes([shape[0] for shape in shapes])]
    if all(type(shape) is dict for shape in shapes):
        return {
            name: _merge_shapes([other[name] for other in shapes if name in other])
            for shape in shapes
            for name in shape
        }
    if all(shape == shapes[0] for shape in shapes):
        return shapes[0]
    return (
        "double" if all(shape in ("bigint", "double") for shape in shapes) else "string"
    )


def _to_text(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def _coerce_value(value, shape):
    if value is None or type(value) is str:
        return value
    if type(shape) is list:
        return [_coerce_value(item, shape[0]) for item in value]
    if type(shape) is dict:
        return {
            name: _coerce_value(member, shape[name])
            for name, member in value.items()
            if member is not None
        }
    return {"double": float, "string": _to_text}.get(shape, lambda same: same)(value)


def view_values(data):
    """Place, field, the view's shape and the value shown, for each non-null value of a committed record."""
    run_shapes = {}
    for run, columns in _field_values_by_run(data).items():
        for name, values in columns.items():
            try:
                run_shapes[run, name] = _infer_column_type(values) and _infer_shape(
                    values
                )
            except TypeError:
                run_shapes[run, name] = None
    uses = group_by(run_shapes.items(), lambda use: (use[0][0][0], use[0][1]))
    views = {
        key: _merge_shapes(["string" if shape is None else shape for _, shape in own])
        for key, own in uses.items()
    }
    for row in data.committed:
        for name, value in parse_json_object(row["record_json"]).items():
            shape, view = run_shapes[run_of(row), name], views[row["source"], name]
            if value is not None:
                if shape is None and type(value) is not str:
                    value = extract_field_json(row["record_json"], name, (", ", ": "))
                place = pick(row, "source", "run_id", "request_seq", "record_index")
                yield place, name, view, _coerce_value(
                    _coerce_value(value, shape), view
                )


def source_view_rows(data):
    for place, name, view, value in view_values(data):
        if place[0] in data.sources and name not in RESERVED_NAMES:
            outer = {list: "array", dict: "struct"}.get(type(view), view)
            scalars = [
                value if outer == kind else None
                for kind in ("boolean", "bigint", "double", "string")
            ]
            yield (
                *place,
                name,
                outer,
                *scalars,
                None if outer == view else _to_text(value),
            )


def schema_drift(data):
    columns = _field_values_by_run(data)
    in_order = sorted(
        (run for run in columns if run[1] in data.runs),
        key=lambda run: data.run_order(run[1]),
    )
    for runs in group_by(in_order, lambda run: run[0]).values():
        for before, run in pairwise(runs):
            for name in {*columns[before], *columns[run]}:
                sides = columns[before], columns[run]
                old, new = (
                    _json_types(side[name]) if name in side else None for side in sides
                )
                drift = (
                    "added" if old is None else "removed" if new is None else "retyped"
                )
                if drift != "retyped" or (old and new and old != new):
                    yield (*run, name, before[1], drift, old, new)
