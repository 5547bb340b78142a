"""Field discovery, type inference and schema drift detection for job board records.

Records are profiled map-side, and uncommitted runs are filtered out of the much smaller profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.execution import task_count, with_known_size
from feedloom.functions.binding import lookup, with_computed_column
from feedloom.functions.column_types import JSON_TEXT, infer_common_type
from feedloom.functions.json_text import serialize_field, find_int64_overflow_fields
from feedloom.functions.json_values import as_string, json_type
from feedloom.model import RECORD_KEY, RUN_KEY
from feedloom.operators.history import pair_consecutive_runs
from feedloom.operators.inventory import committed, with_fields

RECORDS_PER_TASK = 150_000
TYPE_BITS = {
    "boolean": 1,
    "bigint": 2,
    "double": 4,
    "string": 8,
    "array": 16,
    "struct": 32,
}


def profile_fields(
    records: DataFrame, exact: bool = False, record_count: int | None = None
) -> DataFrame:
    """Return one row per run and top-level field with its value `types`, counts and first position.

    A run has few distinct record schemas, so records are aggregated by schema before fields are exploded.
    Only schemas are shuffled, and the partition count scales with the record count. `exact` also flags
    int64 overflow in `has_huge`. Pass `record_count`, if known, to avoid an extra scan.
    """
    record_position = F.shiftleft(F.col("request_seq").cast("bigint"), 32) + F.col(
        "record_index"
    )
    typed = with_computed_column(
        with_fields(records),
        "type",
        F.transform(F.map_values("fields"), F.schema_of_variant),
    )
    overflow_fields = F.lit(None).cast("array<string>")
    if exact:
        has_wide_number = F.array_join("type", ",").rlike(r"DOUBLE|DECIMAL\(\d\d")
        overflow_fields = find_int64_overflow_fields(
            F.when(has_wide_number, F.col("record_json"))
        )
    # Serialize to JSON for the shuffle: arrays of short strings take more space in offsets and padding than in data.
    json_columns = [
        F.to_json(F.map_keys("fields")).alias("name"),
        F.to_json("type").alias("type"),
    ]
    array_columns = {
        column: F.from_json(column, "array<string>") for column in ("name", "type")
    }
    schema_counts = (
        typed.select(
            *RUN_KEY,
            *json_columns,
            overflow_fields.alias("huge"),
            record_position.alias("place"),
        )
        .groupBy(*RUN_KEY, "name", "type", "huge")
        .agg(F.count("*").alias("records"), F.min("place").alias("place"))
    )
    count = records.count() if record_count is None else record_count
    partitioned = schema_counts.repartition(
        task_count(records.sparkSession, count, RECORDS_PER_TASK), *RUN_KEY
    )
    # Pack the position into one number, because min() on a struct forces a sort aggregate. Null positions sort first.
    record_offset = F.coalesce("place", F.lit(-(2**63))).cast("decimal(19,0)") * 2**32
    return (
        partitioned.withColumns({"start": record_offset, **array_columns})
        .select(
            "*", F.posexplode(F.arrays_zip("name", "type")).alias("position", "field")
        )
        .groupBy(
            *RUN_KEY,
            F.col("field.name").alias("field_name"),
            F.col("field.type").alias("field_type"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min(F.col("start") + F.col("position")).alias("first_seen"),
            (F.count_if(F.array_contains("huge", F.col("field.name"))) > 0).alias(
                "has_huge"
            ),
        )
        .groupBy(*RUN_KEY, "field_name")
        .agg(
            F.sort_array(F.collect_set("field_type")).alias("types"),
            F.sum("records").alias("present"),
            F.sum(
                F.when(F.col("field_type") != "VOID", F.col("records")).otherwise(0)
            ).alias("filled"),
            F.min("first_seen").alias("first_seen"),
            F.bool_or("has_huge").alias("has_huge"),
        )
    )


def _json_types() -> Column:
    return F.array_sort(
        F.array_distinct(F.array_compact(F.transform("types", json_type)))
    )


def discover_fields(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each committed run's fields, numbered in first-seen order, with presence and non-null counts."""
    ordinal = F.row_number().over(Window.partitionBy(*RUN_KEY).orderBy("first_seen"))
    fields = committed(profile_fields(records), manifests)
    return fields.select(
        *RUN_KEY, "field_name", ordinal.alias("ordinal"), "present", "filled"
    )


def infer_types(records: DataFrame, record_count: int | None = None) -> DataFrame:
    """Return the output of `profile_fields` with each field's inferred type per run.

    `column_type` is json_text unless all values fit one type losslessly. `quoted_type` is the same type with quoted
    field names. `outer_type` omits the nested types of arrays and structs.
    """
    common_type = F.col("common")
    is_lossless = common_type["lossless"] & ~F.col("has_huge")
    type_columns = {
        "column_type": F.when(is_lossless, common_type["plain"]).otherwise(JSON_TEXT),
        "quoted_type": F.when(is_lossless, common_type["quoted"]).otherwise(JSON_TEXT),
        "outer_type": F.substring_index(common_type["plain"], "<", 1),
    }
    fields = profile_fields(records, exact=True, record_count=record_count)
    return (
        fields.withColumn("common", infer_common_type("types"))
        .withColumns(type_columns)
        .drop("common")
    )


def infer_run_columns(records: DataFrame, record_count: int | None = None) -> DataFrame:
    """Infer each run's `columns` from its provider fields, in first-seen order. Runs with no fields are omitted."""
    column = F.struct(
        F.col("field_name").alias("name"),
        F.col("quoted_type").alias("column_type"),
        "outer_type",
    )
    ordered_columns = F.sort_array(
        F.collect_list(F.struct("first_seen", column.alias("column")))
    )["column"]
    return (
        infer_types(records, record_count)
        .groupBy(*RUN_KEY)
        .agg(ordered_columns.alias("columns"))
    )


def get_mixed_type_values(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the non-null values of fields with mixed JSON types within a committed run, serialized losslessly."""
    mixed_fields = committed(profile_fields(records), manifests).filter(
        F.size(_json_types()) > 1
    )
    fields_by_run = mixed_fields.groupBy(*RUN_KEY).agg(
        F.collect_list("field_name").alias("mixed")
    )
    name, value = F.col("field_name"), F.col("value")
    mixed_values = F.map_filter(
        "fields", lambda k, v: F.array_contains("mixed", k) & ~F.is_variant_null(v)
    )
    text = F.coalesce(
        as_string(value),
        serialize_field(F.col("record_json"), name, value, spaced=True),
    )
    return (
        with_fields(records.join(with_known_size(fields_by_run), RUN_KEY))
        .select(
            *RECORD_KEY,
            "record_json",
            F.explode(mixed_values).alias("field_name", "value"),
        )
        .select(
            *RECORD_KEY,
            name,
            json_type(F.schema_of_variant(value)).alias("json_type"),
            text.alias("stored_text"),
        )
    )


def drift(
    records: DataFrame, manifests: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Return the fields added, removed or retyped between consecutive committed runs of a source.

    Each run is aggregated to one row before pairing. Spark greatly underestimates the profile's size, so the merge
    hint prevents a broadcast join.
    """

    def build_type_map(run_filter: Column) -> Column:
        return F.map_from_entries(
            F.coalesce(
                F.first(F.when(run_filter, F.col("fields")), ignorenulls=True),
                F.array(),
            )
        )

    def pair_types(_: Column, earlier: Column, later: Column) -> Column:
        return F.struct(earlier.alias("old_types"), later.alias("new_types"))

    old_types = F.col("old_types")
    new_types = F.col("new_types")
    is_later = F.col("run_id") == F.col("later_run_id")
    change_kind = (
        F.when(old_types.isNull(), "added")
        .when(new_types.isNull(), "removed")
        .when(
            (F.size(old_types) > 0)
            & (F.size(new_types) > 0)
            & (old_types != new_types),
            "retyped",
        )
    )
    return (
        profile_fields(records)
        .groupBy(*RUN_KEY)
        .agg(F.collect_list(F.struct("field_name", _json_types())).alias("fields"))
        .hint("merge")
        .join(pair_consecutive_runs(records, manifests, ingest_runs), RUN_KEY)
        .groupBy("source", "later_run_id", "previous_run_id")
        .agg(
            build_type_map(~is_later).alias("earlier"),
            build_type_map(is_later).alias("later"),
        )
        .select(
            "*",
            F.explode(F.map_zip_with("earlier", "later", pair_types)).alias(
                "field_name", "types"
            ),
        )
        .select("*", "types.*")
        .withColumnRenamed("later_run_id", "run_id")
        .select(
            *RUN_KEY,
            "field_name",
            "previous_run_id",
            change_kind.alias("drift"),
            old_types,
            new_types,
        )
        .dropna(subset="drift")
    )


def infer_view_columns(
    manifests: DataFrame, records: DataFrame, non_null_counts: DataFrame
) -> DataFrame:
    """Return each source's fields with their outer type across all runs, run count and non-null row count."""
    # Use a bitmask of types, because collecting sets would make Spark sort the fields of all runs.
    type_mask = F.bit_or(lookup(TYPE_BITS, F.col("outer_type")))
    view_type = F.coalesce(
        *(F.when(type_mask == bit, name) for name, bit in TYPE_BITS.items()),
        F.when(
            type_mask == TYPE_BITS["bigint"] + TYPE_BITS["double"], "double"
        ).otherwise("string"),
    )
    non_null_totals = non_null_counts.groupBy("source", "field_name").agg(
        F.sum("filled").alias("filled")
    )
    return (
        manifests.select("source", F.inline("columns"))
        .groupBy("source", F.col("name").alias("field_name"))
        .agg(view_type.alias("view_type"), F.count("*").alias("runs_with_field"))
        .join(records.groupBy("source").agg(F.count("*").alias("view_rows")), "source")
        .join(non_null_totals, ["source", "field_name"])
    )
