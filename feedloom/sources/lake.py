"""A data lake that overlays the output of the pipeline stages on the input tables.

Inputs are read in place and never modified, so creating a lake over a long history copies no data.
A lake exposes the same tables as its inputs, so every report can run against either.

Data is never overwritten or deleted. Each hand-off references its run's archive batch, and each manifest
references the load containing its records. Data that no current hand-off or manifest references is hidden
from readers, which lets a retry supersede the output of an earlier attempt.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.execution import filter_to_range_of
from feedloom.model import ATTEMPT_KEY, POSTING_KEY, RUN_KEY
from feedloom.sources import schemas
from feedloom.sources.archive import Archive
from feedloom.sources.keyed_table import KeyedTable, list_unused_versions
from feedloom.sources.record_files import RecordFiles, to_job_records
from feedloom.sources.shapes import FeedShape
from feedloom.sources.storage import (
    Folder,
    VersionedJsonStore,
    create_empty_df,
    create_scratch_folder,
)
from feedloom.sources.tables import Tables
from feedloom.sources.typed_view import read_typed_records

# Sentinel batch and archive location for hand-offs that come from the input tables.
FROM_INPUTS = "inputs"
# All other input tables are optional.
REQUIRED_INPUT_TABLES = ("feed_sources", "ingest_runs")


def _collect_folders(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct folders in `column`. The result grows with stage executions, not with row count."""
    return [row[0] for row in df.select(column).dropna().distinct().collect()]


def _is_lake(folder: Folder) -> bool:
    return (folder / "_settings").exists()


def _settings(
    root: Folder, inputs: str | None, document_format: str, **overrides: object
) -> dict:
    """Load the lake's settings and persist any overrides, initializing a new lake. The input path may change later."""
    store = VersionedJsonStore(root / "_settings")
    saved_settings = store.get({})
    settings = {
        "document_format": document_format,
        "shapes": [],
        "elsewhere": {},
        **saved_settings,
    }
    settings |= {
        name: json.loads(json.dumps(value))
        for name, value in overrides.items()
        if value is not None
    }
    if inputs is not None:
        settings["inputs"] = Folder(root.spark, inputs).absolute_path()
    if "inputs" not in settings:
        raise ValueError(
            f"{root.path} is not a lake yet; name the folder of its input tables"
        )
    if settings["inputs"] == root.absolute_path():
        raise ValueError("A lake needs a folder of its own, apart from its inputs")
    if settings != saved_settings:
        store.set(settings)
    return settings


class Lake(Tables):
    """A lake stored under `root`.

    `inputs` is a folder of input tables or a parent lake. `document_format` is the file format for manifests,
    state and metrics: "parquet", or "json" for human-readable files. `shapes` declares additional feed types.
    `elsewhere` maps input tables located outside `inputs` to their absolute paths, or to None to omit a table.
    All four settings are persisted, so they are only needed when creating a lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: str | None = None,
        document_format: str = "parquet",
        shapes: Sequence[FeedShape] | None = None,
        elsewhere: Mapping[str, str | None] | None = None,
    ) -> None:
        self.root = Folder(spark, root)
        shape_dicts = shapes and [asdict(shape) for shape in shapes]
        settings = _settings(
            self.root, inputs, document_format, shapes=shape_dicts, elsewhere=elsewhere
        )
        super().__init__(
            spark,
            settings["inputs"],
            [FeedShape(**shape) for shape in settings["shapes"]],
        )
        self._elsewhere = settings["elsewhere"]
        self._parent = Lake(spark, self.inputs.path) if _is_lake(self.inputs) else None
        if self._parent:
            self.shapes = [*self._parent.shapes, *self.shapes]

        doc_opts = {"file_format": settings["document_format"]}
        log_opts = {"append_only": True, "folds": False}
        self.archive = Archive(self.root / "archive")
        self.record_files = RecordFiles(self.root / "records")
        self.fetch_table = KeyedTable(
            self.root / "fetch_log", ATTEMPT_KEY, schemas.FETCH_LOG_SCHEMA, **log_opts
        )
        self.handoff_table = self._continue(
            "extractions", RUN_KEY, schemas.HANDOFFS_SCHEMA
        )
        self.report_table = KeyedTable(
            self.root / "validation_reports", RUN_KEY, schemas.VALIDATION_REPORTS_SCHEMA
        )
        self.manifest_table = self._continue(
            "manifests", RUN_KEY, schemas.MANIFESTS_SCHEMA, append_only=True, **doc_opts
        )
        self.seen_table = KeyedTable(
            self.root / "seen_ids",
            POSTING_KEY,
            schemas.SEEN_IDS_SCHEMA,
            append_only=True,
        )
        self.state_table = self._continue(
            "source_states", ["source"], schemas.STATES_SCHEMA, **doc_opts
        )
        self.event_table = KeyedTable(
            self.root / "stage_events",
            ["event_id"],
            schemas.STAGE_EVENTS_SCHEMA,
            **log_opts,
        )
        self.metrics_table = KeyedTable(
            self.root / "run_metrics", RUN_KEY, schemas.RUN_METRICS_SCHEMA, **doc_opts
        )
        self.catalog_table = KeyedTable(
            self.root / "postings" / "catalog",
            schemas.JOB_KEY,
            schemas.JOB_CATALOG_SCHEMA,
        )
        self.summary_table = KeyedTable(
            self.root / "run_summaries",
            ["run_id"],
            schemas.RUN_SUMMARIES_SCHEMA,
            "json",
            partition_by=["ingestion_date"],
        )

    def _continue(
        self, name: str, key: Sequence[str], schema: str, **options
    ) -> KeyedTable:
        return KeyedTable(
            self.root / name,
            key,
            schema,
            starting_rows=partial(self.read, name),
            **options,
        )

    def location(self, name: str) -> Folder:
        if name not in self._elsewhere:
            return super().location(name)
        return Folder(
            self.spark, self._elsewhere[name] or f"{self.root.path}/_absent/{name}"
        )

    def read(self, name: str) -> DataFrame:
        """Read an input table without this lake's writes. A missing optional table is read as empty."""
        if self._parent and name not in self._elsewhere:
            return getattr(self._parent, name).select(
                *create_empty_df(self.spark, schemas.INPUT_TABLES[name]).columns
            )
        if name in REQUIRED_INPUT_TABLES or self.location(name).exists():
            return super().read(name)
        return create_empty_df(self.spark, schemas.INPUT_TABLES[name])

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Stream an input table, including the rows this lake appends to `fetch_log` and `stage_events`.

        The `manifests` stream also emits an all-null row each time this lake commits its own manifests.
        """
        use_parent = self._parent and name not in self._elsewhere
        input_df = (self._parent if use_parent else super()).stream(
            name, files_per_batch
        )
        if name == "manifests":
            return input_df.unionByName(
                self.manifest_table.changes(), allowMissingColumns=True
            )
        log_table = {
            "fetch_log": self.fetch_table,
            "stage_events": self.event_table,
        }.get(name)
        return (
            input_df.union(log_table.stream(files_per_batch).select(*input_df.columns))
            if log_table
            else input_df
        )

    def commits_announced_by(self, batch_df: DataFrame) -> DataFrame:
        input_df = (
            (self._parent or super())
            .commits_announced_by(batch_df)
            .dropna(subset="source")
        )
        return self.manifest_table.written().select(*input_df.columns).union(input_df)

    def records_around(self, runs_df: DataFrame) -> DataFrame:
        manifests_df = filter_to_range_of(
            self.manifest_table.written(), runs_df, "run_id"
        ).join(runs_df, RUN_KEY, "left_semi")
        input_df = filter_to_range_of(self.read("job_records"), runs_df, "run_id").join(
            manifests_df, RUN_KEY, "left_anti"
        )
        return to_job_records(self.records_of(manifests_df)).unionByName(input_df)

    def fetch_log_by_file(self) -> DataFrame:
        """Return `fetch_log` with each row's file path in a `file` column. Filtering on it skips other files."""

        def add_file_column(df: DataFrame) -> DataFrame:
            return df.withColumn(
                "file", F.col("_metadata.file_path") if df.inputFiles() else F.lit("")
            )

        use_parent = self._parent and "fetch_log" not in self._elsewhere
        input_df = (
            self._parent.fetch_log_by_file()
            if use_parent
            else add_file_column(self.read("fetch_log"))
        )
        return input_df.unionByName(add_file_column(self.fetch_table.written()))

    @property
    def fetch_log(self) -> DataFrame:
        return self.read("fetch_log").unionByName(self.fetch_table.written())

    @property
    def source_states(self) -> DataFrame:
        return self.state_table.read()

    @property
    def extractions(self) -> DataFrame:
        return self.handoff_table.read().fillna(
            FROM_INPUTS, ["batch", "archive_location"]
        )

    @property
    def manifests(self) -> DataFrame:
        return self.manifest_table.read()

    @property
    def stage_events(self) -> DataFrame:
        return self.read("stage_events").unionByName(
            self.event_table.written().drop("batch")
        )

    @property
    def archived_responses(self) -> DataFrame:
        handoffs_df = self.handoff_table.written().select(
            *RUN_KEY, "batch", "archive_location"
        )
        input_df = self.read("archived_responses").join(
            handoffs_df, RUN_KEY, "left_anti"
        )
        return input_df.unionByName(
            self.responses_of(handoffs_df).select(*input_df.columns)
        )

    @property
    def job_records(self) -> DataFrame:
        if not self.manifest_table.was_written():
            return self.read("job_records")
        manifests_df = self.manifest_table.written()
        input_df = self.read("job_records").join(manifests_df, RUN_KEY, "left_anti")
        return to_job_records(self.records_of(manifests_df)).unionByName(input_df)

    def responses_of(self, handoffs_df: DataFrame) -> DataFrame:
        """Join the given hand-offs to their archived responses, reading only the referenced shards."""
        locations = _collect_folders(handoffs_df, "archive_location")
        responses_df = self.archive.read(
            [location for location in locations if location != FROM_INPUTS]
        )
        if FROM_INPUTS in locations:
            responses_df = responses_df.unionByName(
                self.read("archived_responses").withColumn("batch", F.lit(FROM_INPUTS))
            )
        return responses_df.join(handoffs_df, [*RUN_KEY, "batch"])

    def loads_of(self, manifests_df: DataFrame) -> list[str]:
        """Return the load IDs referenced by the given manifests, which this lake must have written."""
        return (
            _collect_folders(manifests_df, "load_id")
            if self.manifest_table.was_written()
            else []
        )

    def records_of(self, manifests_df: DataFrame) -> DataFrame:
        """Return the stored rows committed by the given manifests from this lake, reading only their loads."""
        keys_df = manifests_df.select(
            *(F.col(name).alias(f"_{name}") for name in RUN_KEY), "load_id"
        )
        return self.record_files.read(self.loads_of(manifests_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def find_records(self, source: str, run_id: str) -> DataFrame:
        """Return one run's typed rows, using its manifest to prune partitions and statistics to skip other runs."""
        manifest_df = self.manifest_table.written().filter(
            (F.col("source") == source) & (F.col("run_id") == run_id)
        )
        date_filter = F.col("_ingestion_date").isin(
            [row[0] for row in manifest_df.select("ingestion_date").collect()]
        )
        records_df = read_typed_records(self.record_files, manifest_df)
        return records_df.filter(
            date_filter & (F.col("_source") == source) & (F.col("_run_id") == run_id)
        )

    def unused_folders(self) -> list[str]:
        """List the folders that the lake no longer references. They are safe to delete while no job is running."""
        batches = _collect_folders(self.handoff_table.written(), "batch")
        load_ids = _collect_folders(self.manifest_table.written(), "load_id")
        return [
            *self.archive.folder.partitions_except("batch", batches),
            *self.record_files.folder.partitions_except("load_id", load_ids),
            *list_unused_versions(self.root),
        ]


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables at `path`, which may be a lake or a folder of input tables."""
    return Lake(spark, path) if _is_lake(Folder(spark, path)) else Tables(spark, path)


def create_scratch_lake(spark: SparkSession, inputs: str, **settings) -> Lake:
    """Create a lake in shared scratch storage, for running a stage without modifying a real lake."""
    return Lake(spark, create_scratch_folder(spark, "lake").path, inputs, **settings)
