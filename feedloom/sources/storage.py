"""Folder access on any Spark-supported file system, and shared scratch storage for intermediate results."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default, Spark writes JSON timestamps in the session time zone and truncates them to milliseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "lineSep": "\n",
}


class Folder:
    """A folder on a Hadoop file system (local, HDFS, S3, etc.). Provides no delete operations."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute_path(self) -> str:
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.isFile(path)

    def size(self) -> int:
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def partitions_except(self, column: str, values: Iterable[object]) -> list[str]:
        """Return the paths of the `column=value` partition folders, excluding the given values."""
        excluded = {f"{column}={value}" for value in values}
        return [
            f"{self.path}/{name}"
            for name in self.names()
            if name.startswith(f"{column}=") and name not in excluded
        ]

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file without overwriting an existing one."""
        fs, path = (self / name)._locate()
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class VersionedJsonStore:
    """Stores a small JSON value in a folder. Each update creates a new numbered file to prevent partial writes."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def _number(self) -> int:
        """Return the latest version. Versions are contiguous from 1, so exponential search avoids a full listing."""
        upper_bound = next(
            2**power for power in count() if not (self.folder / str(2**power)).exists()
        )
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not (self.folder / str(version)).exists(),
        )

    def get(self, default: Any = None) -> Any:
        version = self._number()
        return json.loads(self.folder.read_text(str(version))) if version else default

    def set(self, value: Any) -> None:
        self.folder.create_text(str(self._number() + 1), json.dumps(value))


def generate_folder_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by spark.checkpoint.dir, which every executor can reach."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique folder for query output in shared scratch storage, and log its path."""
    folder = (
        get_checkpoint_folder(spark)
        / "feedloom"
        / f"{purpose}-{generate_folder_name()}"
    )
    logging.getLogger(__name__).info("writing %s to %s", purpose, folder.path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = folder._locate()
        fs.delete(path, True)


@cache
def parsed_schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions involving it."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
