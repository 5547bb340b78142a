"""Record storage: zstd Parquet files with provider fields as typed columns alongside the metadata columns.

    <folder>/load_id=<name>/layout_id=<hash>/ingestion_date=<date>/part-*.zstd.parquet

Schemas are inferred per run, and runs with the same fields and types share files. Each file therefore has exactly the
columns of its records, under the provider's names, and no job board affects how another is stored. A single Spark job
writes all layouts. Files are range-partitioned by source and run, so Parquet statistics locate a run without a
per-run partition folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StringType, StructField, StructType

from feedloom.execution import get_broadcast_threshold, task_count, with_known_size
from feedloom.functions.column_types import infer_common_shape, is_valid_column_shape
from feedloom.functions.json_text import to_spaced_json
from feedloom.model import METADATA_COLUMNS, POSTING_KEY, RECORD_KEY, RUN_KEY
from feedloom.operators.fields import infer_run_columns
from feedloom.sources.layouts import (
    ARROW_SCALARS,
    PARTITION_COLUMNS,
    Layout,
    StoredField,
    coerce_value,
)
from feedloom.sources.schemas import INPUT_TABLES
from feedloom.sources.storage import Folder, create_empty_df, parsed_schema
from feedloom.sources.task_files import (
    Batches,
    ensure_package_shipped,
    new_file,
    open_file,
    write_file,
)

RECORD_COLUMNS = [*METADATA_COLUMNS, "record_json"]
LAYOUT_FILE = "_layout.json"

# Approximate sizes in bytes: in-memory sort per task, metadata per record (excluding JSON), and one broadcast run.
BYTES_PER_TASK = 128 << 20
METADATA_BYTES = 400
RUN_BYTES = 128
RECORDS_PER_STAGED_FILE = 100_000

# One row per stored value, with its field's outer type in the view. Doubles, lists and structs populate `json_value`.
FIELD_VALUES_SCHEMA = (
    "source string, run_id string, request_seq int, record_index int, field_name string, view_type string, "
    "boolean_value boolean, bigint_value bigint, double_value double, string_value string, json_value string"
)


def layout_json() -> Column:
    """Serialize a run's `columns` as layout JSON, independent of field order."""
    entries = F.transform("columns", lambda column: column.dropFields("outer_type"))
    return F.coalesce(F.to_json(F.sort_array(entries)), F.lit("[]")).alias("layout")


def layout_id() -> Column:
    return F.substring(F.sha2(layout_json(), 256), 1, 24).alias("layout_id")


def _join_by_file(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join records to a narrow runs table, shuffling only the runs.

    Records are staged as Parquet, which is far smaller than a shuffle, and each file is joined to its own runs.
    Output batches are sorted by posting key, because shuffle compression only benefits from nearby repetition.
    """
    staged = with_known_size(
        records, compression="zstd", maxRecordsPerFile=RECORDS_PER_STAGED_FILE
    )
    schema = staged.join(runs, RUN_KEY, "left").schema
    arrow_schema = to_arrow_schema(schema)
    sort_keys = [(name, "ascending") for name in POSTING_KEY]

    def join_files(batches: Batches) -> Batches:
        for file, file_runs in (
            pair for batch in batches for pair in zip(batch["file"], batch["runs"])
        ):
            lookup = pa.Table.from_struct_array(file_runs.values)
            parquet_file = pq.ParquetFile(
                open_file(unquote(file.as_py())), coerce_int96_timestamp_unit="us"
            )
            for rows in parquet_file.iter_batches(2048, use_threads=False):
                joined = pa.table(rows).join(
                    lookup, RUN_KEY, join_type="inner", use_threads=False
                )
                yield from joined.sort_by(sort_keys).select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    runs_by_file = (
        staged.select(F.col("_metadata.file_path").alias("file"), *RUN_KEY)
        .distinct()
        .join(runs.hint("merge"), RUN_KEY)
    )
    files = runs_by_file.groupBy("file").agg(
        F.collect_list(F.struct(*runs.columns)).alias("runs")
    )
    return ensure_package_shipped(
        files.repartition(max(1, len(staged.inputFiles())))
    ).mapInArrow(join_files, schema)


def _repartition_and_sort(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `layout_id` to the records of `runs` and shuffle once into sorted range partitions that fit in task memory."""
    spark = records.sparkSession
    layouts = runs.select(*RUN_KEY, layout_id())
    run_count, total_bytes = runs.agg(
        F.count("*"),
        F.sum(F.col("records_bytes") + F.col("rows_found") * METADATA_BYTES),
    ).first()
    if run_count * RUN_BYTES <= get_broadcast_threshold(spark):
        joined = records.join(F.broadcast(layouts), RUN_KEY)
    else:
        joined = _join_by_file(records.select(*RECORD_COLUMNS), layouts)
    sort_keys = ["layout_id", "ingestion_date", *RECORD_KEY]
    # Colocate a week of each source's runs so repeated content compresses, at the cost of up to 7x as many files.
    range_keys = ["layout_id", F.trunc("ingestion_date", "week"), *RECORD_KEY]
    return joined.repartitionByRange(
        task_count(spark, total_bytes or 0, BYTES_PER_TASK), *range_keys
    ).sortWithinPartitions(*sort_keys)


def _split_by_folder(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches wherever the `folder` column changes."""
    for batch in batches:
        folders = pc.run_end_encode(batch["folder"])
        rows = batch.drop_columns("folder")
        for folder, (start, end) in zip(
            folders.values.to_pylist(), pairwise([0, *folders.run_ends.to_pylist()])
        ):
            yield folder, rows.slice(start, end - start)


def write_typed_parquet(
    path: str,
    layout: Layout,
    batches: Batches,
    drop_columns: Sequence[str] = (),
    **options: object,
) -> None:
    """Write batches to one Parquet file, adding the layout's columns from `_record_json` and omitting `drop_columns`.

    `options` are passed to `pyarrow.parquet.ParquetWriter`.
    """

    def to_typed_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        base_columns = {
            name: rows[name] for name in rows.column_names if name not in drop_columns
        }
        base_columns["_extracted_at"] = rows["_extracted_at"].cast(
            pa.timestamp("us", "UTC")
        )
        return pa.record_batch(
            base_columns | layout.columns(rows["_record_json"]),
            metadata={"layout": layout.text},
        )

    first_batch = to_typed_batch(next(batches))
    with new_file(path) as stream, pq.ParquetWriter(
        stream, first_batch.schema, compression="zstd", **options
    ) as writer:
        for row_group in chain([first_batch], map(to_typed_batch, batches)):
            writer.write_batch(row_group)


def _read_typed_parquet(path: str) -> tuple[Layout, Batches]:
    layout = Layout(open_file(f"{path.rsplit('/', 2)[0]}/{LAYOUT_FILE}").read())
    return layout, pq.ParquetFile(open_file(path)).iter_batches(2048, use_threads=False)


def _to_json_strings(values: pa.Array) -> pa.Array:
    """Serialize values in `to_spaced_json` format. Lists are joined in Arrow because converting them to Python is slow."""

    def serialize(array: pa.Array) -> pa.Array:
        return pa.array(
            [to_spaced_json(value, with_nulls=False) for value in array.to_pylist()],
            pa.string(),
        )

    if pa.types.is_list(values.type):
        items = pc.binary_join(
            pa.ListArray.from_arrays(values.offsets, _to_json_strings(values.values)),
            ", ",
        )
        return pc.if_else(
            values.is_valid(), pc.binary_join_element_wise("[", items, "]", ""), "null"
        )
    if values.type in (pa.string(), pa.int64()):
        encoded = values.dictionary_encode(null_encoding="encode")
        return serialize(encoded.dictionary).take(encoded.indices)
    return serialize(values)


def _coerce_json(
    json_strings: pa.Array, column_type: str, merged_types: pa.DictionaryArray
) -> pa.Array:
    """Coerce JSON lists or structs of `column_type` to the wider view type given per row by `merged_types`."""
    shapes = {
        name: infer_common_shape([name])
        for name in merged_types.dictionary.to_pylist()
        if name != column_type
    }
    shapes = {
        name: shape
        for name, shape in shapes.items()
        if not isinstance(shape, str) and is_valid_column_shape(shape)
    }
    if not shapes:
        return json_strings

    @cache
    def widen_json(text: str, type_name: str) -> str:
        return (
            to_spaced_json(
                coerce_value(json.loads(text), shapes[type_name]), with_nulls=False
            )
            if type_name in shapes
            else text
        )

    return pa.array(
        map(
            widen_json,
            json_strings.to_pylist(),
            merged_types.dictionary_decode().to_pylist(),
        ),
        pa.string(),
    )


def _extract_field_values(
    field: StoredField, rows: pa.RecordBatch, merged_types: pa.DictionaryArray
) -> pa.RecordBatch:
    rows = rows.select([*(f"_{name}" for name in RECORD_KEY), field.column])
    if rows[field.column].null_count:
        is_not_null = rows[field.column].is_valid()
        rows, merged_types = rows.filter(is_not_null), merged_types.filter(is_not_null)
    values = rows[field.column]
    row_count = rows.num_rows
    arrow_types = {**ARROW_SCALARS, "string": pa.string(), "json": pa.string()}
    value_columns = {
        f"{name}_value": pa.nulls(row_count, arrow_type)
        for name, arrow_type in arrow_types.items()
    }
    if field.shape not in ("boolean", "bigint", "string"):
        json_strings = values if field.as_json else _to_json_strings(values)
        value_columns["json_value"] = _coerce_json(
            json_strings, field.column_type, merged_types
        )
    if isinstance(field.shape, str):
        value_columns[f"{field.shape}_value"] = values
    view_types = pa.array(
        [name.partition("<")[0] for name in merged_types.dictionary.to_pylist()],
        pa.string(),
    )
    field_columns = {
        "field_name": pa.repeat(field.name, row_count),
        "view_type": view_types.take(merged_types.indices),
    }
    key_columns = {name: rows[f"_{name}"] for name in RECORD_KEY}
    return pa.record_batch(key_columns | field_columns | value_columns)


def _read_file_values(batches: Batches) -> Batches:
    """Read field values from each `file`, applying the `run_ids` filter and `united_types` listed in its `sources`."""
    for file, file_sources in (
        pair for batch in batches for pair in zip(batch["file"], batch["sources"])
    ):
        (layout, file_batches), sources = (
            _read_typed_parquet(unquote(file.as_py())),
            file_sources.as_py(),
        )
        source_names = pa.array([source["source"] for source in sources])
        run_keys = {
            (source["source"], run_id)
            for source in sources
            for run_id in source["run_ids"]
        }
        type_overrides = [dict(source["united_types"] or ()) for source in sources]
        merged_types = [
            pa.array(
                [
                    overrides.get(field.name, field.column_type)
                    for overrides in type_overrides
                ]
            )
            for field in layout.fields
        ]
        merged_types = [types.dictionary_encode() for types in merged_types]
        for rows in file_batches:
            matched = rows.filter(
                [
                    key in run_keys
                    for key in zip(
                        rows["_source"].to_pylist(), rows["_run_id"].to_pylist()
                    )
                ]
            )
            source_indices = pc.index_in(matched["_source"], source_names)
            if parts := [
                _extract_field_values(field, matched, types.take(source_indices))
                for field, types in zip(layout.fields, merged_types)
            ]:
                yield pa.concat_batches(parts)


def _count_non_null_values(layout: Layout, rows: pa.RecordBatch) -> Batches:
    non_null_masks = {
        str(index): rows[field.column].is_valid()
        for index, field in enumerate(layout.fields)
    }
    by_run = pa.table(
        {name: rows[f"_{name}"] for name in RUN_KEY} | non_null_masks
    ).group_by(RUN_KEY, use_threads=False)
    for sums in by_run.aggregate(
        [(index, "sum") for index in non_null_masks]
    ).to_batches():
        for index, field in enumerate(layout.fields):
            counts = {
                "field_name": pa.repeat(field.name, len(sums)),
                "filled": sums[f"{index}_sum"].cast(pa.int64()),
            }
            yield pa.record_batch({name: sums[name] for name in RUN_KEY} | counts)


def _count_intact_records(layout: Layout, rows: pa.RecordBatch) -> Batches:
    is_intact = pa.repeat(True, len(rows))
    for name, expected_column in layout.columns(rows["_record_json"]).items():
        if not rows[name].equals(expected_column):
            pairs = zip(rows[name].to_pylist(), expected_column.to_pylist())
            is_intact = pc.and_(
                is_intact, pa.array([actual == expected for actual, expected in pairs])
            )
    by_run = (
        pa.table({name: rows[f"_{name}"] for name in RUN_KEY})
        .filter(is_intact)
        .group_by(RUN_KEY, use_threads=False)
    )
    yield from by_run.aggregate([([], "count_all")]).rename_columns(
        [*RUN_KEY, "intact"]
    ).to_batches()


class RecordFiles:
    """Reads and writes the loads in a folder. The lake is responsible for tracking which rows are committed."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def write(self, load_id: str, records: DataFrame, runs: DataFrame) -> None:
        """Write `job_records` rows using the per-run column types in `runs` (see `summarize_run_records`)."""
        load_folder = self.folder / f"load_id={load_id}"
        root = load_folder.absolute_path()

        def write_layouts(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_pylist():
                    write_file(
                        f"{root}/layout_id={row['layout_id']}/{LAYOUT_FILE}",
                        [row["layout"].encode()],
                    )
                yield batch.select(["layout_id"])

        def write_files(batches: Batches) -> Batches:
            for folder, folder_batches in groupby(
                _split_by_folder(batches), itemgetter(0)
            ):
                layout = Layout(
                    open_file(f"{root}/{folder.partition('/')[0]}/{LAYOUT_FILE}").read()
                )
                path = f"{root}/{folder}/part-{TaskContext.get().partitionId():05}.zstd.parquet"
                write_typed_parquet(path, layout, map(itemgetter(1), folder_batches))
                yield pa.record_batch({"path": [path]})

        # Write layout files first so each record is shuffled with a short layout ID instead of all its field names.
        load_folder.create()
        layouts = ensure_package_shipped(
            runs.select(layout_id(), layout_json()).distinct()
        )
        layouts.mapInArrow(write_layouts, "layout_id string").write.format("noop").mode(
            "append"
        ).save()

        folder = F.concat(
            F.lit("layout_id="),
            "layout_id",
            F.lit("/ingestion_date="),
            "ingestion_date",
        )
        sorted_records = _repartition_and_sort(records, runs)
        rows = sorted_records.select(
            *(F.col(name).alias(f"_{name}") for name in RECORD_COLUMNS),
            folder.alias("folder"),
        )
        rows.mapInArrow(write_files, "path string").write.format("noop").mode(
            "append"
        ).save()

    def read_folders(
        self,
        folders: Sequence[str],
        provider_fields: Sequence[StructField] = (),
        **options: str,
    ) -> DataFrame:
        """Read the metadata, `_record_json`, `provider_fields` and partition columns from load or layout folders."""
        base_fields = [
            StructField(f"_{field.name}", field.dataType)
            for field in parsed_schema(INPUT_TABLES["job_records"])
        ]
        partition_fields = map(
            StructField, PARTITION_COLUMNS, (StringType(), StringType(), DateType())
        )
        schema = StructType([*base_fields, *provider_fields, *partition_fields])
        if not folders:
            return create_empty_df(self.folder.spark, schema.toDDL())
        reader = self.folder.spark.read.schema(schema).options(
            basePath=self.folder.path, **options
        )
        stored = reader.parquet(*(f"{self.folder.path}/{folder}" for folder in folders))
        # Use the partition column so that date filters benefit from partition pruning.
        return stored.withColumn("_ingestion_date", F.col("ingestion_date"))

    def read(self, load_ids: Sequence[str], **options: str) -> DataFrame:
        """Read record metadata and JSON for the given loads in one scan, including uncommitted rows."""
        return self.read_folders(
            [f"load_id={load_id}" for load_id in load_ids], **options
        )

    def _scan(
        self,
        load_ids: Sequence[str],
        process_batch: Callable[[Layout, pa.RecordBatch], Batches],
        schema: str,
        tolerated: tuple[type[Exception], ...] = (),
    ) -> DataFrame:
        """Read each file of the given loads with its own layout, apply `process_batch` and append `load_id`."""
        spark = self.folder.spark
        schema = f"{schema}, load_id string"
        if not load_ids:
            return create_empty_df(spark, schema)

        def read_files(batches: Batches) -> Batches:
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                load_path = path.rsplit("/", 3)[0]
                try:
                    layout, file_batches = _read_typed_parquet(path)
                    for rows in file_batches:
                        if parts := list(process_batch(layout, rows)):
                            result = pa.concat_batches(parts)
                            yield result.append_column(
                                "load_id",
                                pa.repeat(load_path.rpartition("=")[2], len(result)),
                            )
                except tolerated:
                    continue

        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.load(
            [f"{self.folder.path}/load_id={load_id}" for load_id in load_ids]
        )
        return ensure_package_shipped(files.select("path")).mapInArrow(
            read_files, schema
        )

    def values(
        self, load_ids: Sequence[str], manifests: DataFrame, sources: DataFrame
    ) -> DataFrame:
        """Return one `FIELD_VALUES_SCHEMA` row per non-null typed value committed by `manifests`.

        `sources` provides a `united_types` map for fields whose merged type differs from their stored type.
        Values far outnumber runs, so committed runs and source types are grouped by file to avoid shuffling values.
        """
        spark = self.folder.spark
        stored = self.read(load_ids)
        if not (file_count := len(stored.inputFiles())):
            return create_empty_df(spark, FIELD_VALUES_SCHEMA)
        files = (
            stored.selectExpr(
                "_metadata.file_path AS file",
                "_source AS source",
                "_run_id AS run_id",
                "load_id",
            )
            .distinct()
            .join(manifests, [*RUN_KEY, "load_id"], "left_semi")
            .groupBy("file", "source")
            .agg(F.collect_list("run_id").alias("run_ids"))
            .join(sources.hint("merge"), "source", "left")
            .groupBy("file")
            .agg(
                F.collect_list(F.struct("source", "run_ids", "united_types")).alias(
                    "sources"
                )
            )
        )
        # File sizes are skewed, so schedule several tasks per core.
        num_partitions = min(file_count, 8 * spark.sparkContext.defaultParallelism)
        return ensure_package_shipped(files.repartition(num_partitions)).mapInArrow(
            _read_file_values, FIELD_VALUES_SCHEMA
        )

    def filled_counts(self, load_ids: Sequence[str]) -> DataFrame:
        """Count non-null typed values per run and field as `filled`. Counts are partial and must be summed."""
        return self._scan(
            load_ids,
            _count_non_null_values,
            "source string, run_id string, field_name string, filled long",
        )

    def intact_counts(self, load_ids: Sequence[str]) -> DataFrame:
        """Count each run's `intact` rows: those that are readable and whose typed columns match their JSON."""
        schema = "source string, run_id string, intact long"
        return self._scan(
            load_ids,
            _count_intact_records,
            schema,
            tolerated=(OSError, ValueError, TypeError, LookupError),
        )


def to_job_records(stored: DataFrame, *extra_columns: str) -> DataFrame:
    """Project stored rows to the `job_records` schema, followed by `extra_columns`."""
    return stored.selectExpr(
        *(f"_{name} AS {name}" for name in RECORD_COLUMNS), *extra_columns
    )


def compute_checksums(
    records: DataFrame, run_key: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute the row count, JSON byte size and order-independent checksum of `job_records` rows per run."""
    # xxhash64 skips nulls, so include explicit null flags for the two nullable columns.
    row_hash = F.xxhash64(
        *RECORD_COLUMNS, F.isnull("source_job_id"), F.isnull("request_context")
    )
    return records.groupBy(*run_key).agg(
        F.count("*").alias("rows_found"),
        F.sum(F.octet_length("record_json")).alias("records_bytes"),
        F.sum(row_hash.cast("decimal(20,0)")).cast("string").alias("checksum"),
    )


def summarize_run_records(records: DataFrame) -> DataFrame:
    """Return the `compute_checksums` results and inferred `columns` needed to write and commit each run's records."""
    checksums = with_known_size(compute_checksums(records))
    record_count = checksums.agg(F.sum("rows_found")).first()[0] or 0
    return checksums.join(
        infer_run_columns(records, record_count).hint("merge"), RUN_KEY, "left"
    )
