"""Input tables stored in a folder, with one Parquet file or subfolder per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.execution import filter_to_range_of
from feedloom.model import RUN_KEY
from feedloom.session import configure_session
from feedloom.sources.schemas import INPUT_TABLES
from feedloom.sources.shapes import FeedShape, resolve_supported_sources
from feedloom.sources.storage import Folder


class Tables:
    """Read-only access to `<folder>/<table>.parquet`, with fixed schemas."""

    def __init__(
        self, spark: SparkSession, folder: str, shapes: Sequence[FeedShape] = ()
    ) -> None:
        self.spark = configure_session(spark)
        self.inputs = Folder(spark, folder)
        self.shapes = shapes

    def location(self, name: str) -> Folder:
        return self.inputs / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            self.location(name).path
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read an input table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        location = self.location(name)
        # The file source requires an existing folder or a glob, so wrap any other path in a single-alternative glob.
        parent, _, basename = location.path.rpartition("/")
        is_folder = location.exists() and not location.is_file()
        return reader.parquet(
            location.path if is_folder else f"{parent}/{{{basename}}}"
        )

    def commits_announced_by(self, batch: DataFrame) -> DataFrame:
        """Return the runs that a micro-batch of the manifest stream may have committed."""
        return batch.select(*RUN_KEY, "committed_at")

    def records_around(self, runs: DataFrame) -> DataFrame:
        """Return a superset of the `job_records` for `runs`, skipping files outside their `run_id` range."""
        return filter_to_range_of(self.job_records, runs, "run_id")

    @property
    def feed_sources(self) -> DataFrame:
        """The configured job boards, excluding unsupported kinds."""
        return resolve_supported_sources(self.read("feed_sources"), self.shapes)

    @property
    def ingest_runs(self) -> DataFrame:
        """The scheduler's runs, each with the sources it covers."""
        return self.read("ingest_runs")

    @property
    def fetch_log(self) -> DataFrame:
        """Every HTTP attempt. May contain duplicate rows."""
        return self.read("fetch_log")

    @property
    def source_states(self) -> DataFrame:
        """The incremental ingestion state of each source."""
        return self.read("source_states")

    @property
    def archived_responses(self) -> DataFrame:
        """The raw responses of fetched runs."""
        return self.read("archived_responses")

    @property
    def extractions(self) -> DataFrame:
        """The handoffs from the extract stage to downstream stages."""
        return self.read("extractions")

    @property
    def manifests(self) -> DataFrame:
        """One row per committed run."""
        return self.read("manifests")

    @property
    def job_records(self) -> DataFrame:
        """One row per loaded record, including orphaned rows from uncommitted loads."""
        return self.read("job_records")

    @property
    def stage_events(self) -> DataFrame:
        """Start and end events for stage attempts. May contain duplicate rows."""
        return self.read("stage_events")
