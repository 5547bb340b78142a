"""Read record files with different layouts as a single typed table.

Fields are merged by exact name at every nesting level. Mixed integers and floats widen to double; any other type
conflict falls back to string, so no value is lost. Compatible layouts are read in a single Parquet scan.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField

from feedloom.functions.column_types import (
    Shape,
    infer_common_shape,
    infer_common_type,
    is_parquet_compatible,
    is_valid_column_shape,
    to_type_name,
)
from feedloom.model import RECORD_KEY, RESERVED_NAMES
from feedloom.sources.layouts import (
    PARTITION_COLUMNS,
    Layout,
    StoredField,
    to_arrow_type,
    column_names,
    coerce_value,
)
from feedloom.sources.record_files import RecordFiles, layout_id, layout_json
from feedloom.sources.task_files import ensure_package_shipped

SCALARS = ("boolean", "bigint", "double", "string")


class ColumnReadSpec(NamedTuple):
    """Maps a stored column to its field name and read type."""

    column: str
    field_name: str
    shape: Shape
    is_json: bool


@dataclass
class ScanGroup:
    """Folders that can share a scan, with their read specs keyed by lowercase column name."""

    folders: list[str] = field(default_factory=list)
    readings: dict[str, ColumnReadSpec] = field(default_factory=dict)


def _is_subschema(stored_shape: Shape, view_shape: Shape) -> bool:
    if isinstance(stored_shape, list) and isinstance(view_shape, list):
        return _is_subschema(stored_shape[0], view_shape[0])
    if isinstance(stored_shape, dict) and isinstance(view_shape, dict):
        return all(
            _is_subschema(field_shape, view_shape[name])
            for name, field_shape in stored_shape.items()
        )
    return stored_shape == view_shape


def _get_read_spec(stored: StoredField, view_shape: Shape) -> ColumnReadSpec:
    """Build a read spec, using the view type where possible since the Parquet reader null-fills missing struct fields."""
    use_view_type = (
        not stored.as_json
        and is_parquet_compatible(view_shape)
        and _is_subschema(stored.shape, view_shape)
    )
    return ColumnReadSpec(
        stored.column,
        stored.name,
        view_shape if use_view_type else stored.stored_shape,
        stored.as_json,
    )


def _resolve_view_shape(column_types: set[str]) -> Shape:
    shape = infer_common_shape([to_type_name(infer_common_shape(column_types))])
    return shape if is_valid_column_shape(shape) else "string"


def _cast_to_view_type(
    column: Column, spec: ColumnReadSpec, view_shape: Shape
) -> Column:
    if spec.shape in ("boolean", "bigint"):
        return column.cast(view_shape)

    @F.arrow_udf(from_arrow_type(to_arrow_type(view_shape)))
    def widen(stored: pa.Array) -> pa.Array:
        values = (
            [text and json.loads(text) for text in stored.to_pylist()]
            if spec.is_json
            else stored.to_pylist()
        )
        return pa.array(
            [coerce_value(value, view_shape) for value in values],
            to_arrow_type(view_shape),
        )

    return widen(column)


def _read_scan(
    files: RecordFiles,
    scan: ScanGroup,
    shapes: dict[str, Shape],
    aliases: dict[str, str],
) -> DataFrame:
    """Read a scan group and cast to the view types. Fields use `aliases` because provider names can be arbitrary."""
    specs = list(scan.readings.values())
    schema = [
        StructField(spec.column, from_arrow_type(to_arrow_type(spec.shape)))
        for spec in specs
    ]
    names = [aliases[spec.field_name] for spec in specs]
    stored = files.read_folders(scan.folders, schema).toDF(
        *RESERVED_NAMES, "json", *names, *PARTITION_COLUMNS
    )
    conversions = {
        name: _cast_to_view_type(F.col(name), spec, shapes[spec.field_name])
        for name, spec in zip(names, specs)
        if spec.shape != shapes[spec.field_name]
    }
    return ensure_package_shipped(stored).withColumns(conversions)


def _filter_manifests_with_records(manifests: DataFrame) -> DataFrame:
    return manifests.dropna(subset=["load_id", "checksum"])


def collect_layout_usage(manifests: DataFrame, *keys: str) -> list[Row]:
    """Collect the ID, JSON, load IDs and field order of each layout in `manifests`, grouped by `keys`."""
    load_columns = (
        _filter_manifests_with_records(manifests)
        .select(*keys, "load_id", "columns")
        .distinct()
    )
    by_layout = load_columns.groupBy(*keys, layout_id(), layout_json())
    return by_layout.agg(F.collect_set("load_id"), F.min("columns.name")).collect()


def read_typed_records(
    files: RecordFiles,
    manifests: DataFrame,
    layout_usage: Sequence[tuple] | None = None,
) -> DataFrame:
    """Read the rows committed by `manifests`: metadata columns, then every listed field in first-seen order.

    Only the distinct layouts of those runs are collected to the driver, where they determine the table schema.
    Pass a precomputed `collect_layout_usage` result as `layout_usage` to skip that scan.
    """
    non_empty_manifests = _filter_manifests_with_records(manifests)
    layout_usage = (
        collect_layout_usage(manifests) if layout_usage is None else layout_usage
    )
    layouts = []
    types = defaultdict(set)
    positions = {}
    for layout_hash, layout_text, load_ids, field_order in sorted(layout_usage):
        layouts.append(
            (
                Layout(layout_text),
                [f"load_id={load_id}/layout_id={layout_hash}" for load_id in load_ids],
            )
        )
        for stored_field in layouts[-1][0].fields:
            types[stored_field.name].add(stored_field.column_type)
        for position, field_name in enumerate(field_order or []):
            positions[field_name] = min(position, positions.get(field_name, position))
    shapes = {
        name: _resolve_view_shape(types[name])
        for name in sorted(types, key=lambda name: (positions[name], name))
    }
    aliases = {name: f"field_{index}" for index, name in enumerate(shapes)}

    scans = [ScanGroup()]
    for layout, folders in layouts:
        specs = {
            stored.column.lower(): _get_read_spec(stored, shapes[stored.name])
            for stored in layout.fields
        }
        compatible_scans = (
            scan
            for scan in scans
            if all(scan.readings.get(key, spec) == spec for key, spec in specs.items())
        )
        if not (scan := next(compatible_scans, None)):
            scans.append(scan := ScanGroup())
        scan.folders += folders
        scan.readings |= specs

    scan_dfs = (_read_scan(files, scan, shapes, aliases) for scan in scans)
    records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scan_dfs
    )
    committed_keys = non_empty_manifests.selectExpr(
        "source AS _source", "run_id AS _run_id", "load_id"
    )
    committed = records.join(
        committed_keys, committed_keys.columns, "left_semi"
    ).selectExpr(*RESERVED_NAMES, *aliases.values())
    return committed.toDF(*RESERVED_NAMES, *column_names(list(shapes), RESERVED_NAMES))


def read_view_values(
    files: RecordFiles, load_ids: list[str], manifests: DataFrame
) -> DataFrame:
    """Read committed provider values for any number of sources, coerced to each source's view types."""
    by_field = manifests.select("source", F.inline("columns")).groupBy(
        "source", F.col("name").alias("field_name")
    )
    types = by_field.agg(F.sort_array(F.collect_set("column_type")).alias("types"))
    widened = types.withColumn("united", infer_common_type("types")["quoted"]).where(
        F.col("types") != F.array("united")
    )
    merged_types = F.map_from_entries(
        F.collect_list(F.struct("field_name", "united"))
    ).alias("united_types")
    values = files.values(
        load_ids, manifests, widened.groupBy("source").agg(merged_types)
    )
    view_type = F.col("view_type")
    string_casts = [
        F.col(f"{name}_value").cast("string")
        for name in ("string", "json", "bigint", "boolean")
    ]
    return values.where(~F.col("field_name").isin(RESERVED_NAMES)).select(
        *RECORD_KEY,
        "field_name",
        view_type.alias("view_type"),
        F.when(view_type == "boolean", F.col("boolean_value")).alias("boolean_value"),
        F.when(view_type == "bigint", F.col("bigint_value")).alias("bigint_value"),
        F.when(view_type == "double", F.coalesce("double_value", "bigint_value")).alias(
            "double_value"
        ),
        F.when(view_type == "string", F.coalesce(*string_casts)).alias("string_value"),
        F.when(~view_type.isin(*SCALARS), F.col("json_value")).alias("json_value"),
    )
