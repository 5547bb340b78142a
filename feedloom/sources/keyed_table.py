"""Upserts on plain Parquet or JSON folders.

Overwriting a folder in place loses the table if the job fails midway. Instead, each write goes to a new
`version=N` folder and is committed by a small metadata file in `_versions` that lists the active folders.
Incomplete writes are never committed, and existing DataFrames keep reading the same snapshot.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import prepare_for_skew_join
from feedloom.sources.storage import (
    JSON_OPTIONS,
    Folder,
    VersionedJsonStore,
    create_empty_df,
    create_scratch_folder,
)

FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}, "json": JSON_OPTIONS}

# Number of same-generation versions that are compacted into one version of the next generation. This leaves
# few folders to merge on read, while each row is rewritten only a logarithmic number of times.
FOLD_WIDTH = 8


class TableVersion(NamedTuple):
    """A table's version folder and the number of times its rows have been compacted."""

    number: int
    generation: int


# Sentinel that represents the table's initial rows in a version list.
INITIAL_VERSION = TableVersion(0, -1)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, merge-on-read table with one row per key.

    Duplicate keys resolve to the row with the highest `precedence`, with ties going to the latest write.
    With `append_only`, the caller guarantees that no key is written twice, so reads skip deduplication.
    Log tables set `folds` to false to disable compaction, so files are never rewritten and `stream` can be used.
    `starting_rows` supplies the table's initial rows. They are read in place, never copied,
    and overridden by any written row with the same key.
    """

    folder: Folder
    key: Sequence[str]
    schema: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    precedence: Sequence[str] = ()
    append_only: bool = False
    folds: bool = True
    starting_rows: Callable[[], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return all current rows."""
        versions = self._versions()
        if self.starting_rows is None or INITIAL_VERSION not in versions:
            return self._merge(versions)
        initial_df = self._conform(self.starting_rows())
        if versions == [INITIAL_VERSION]:
            return initial_df
        written_df = self._merge(versions)
        return written_df.unionByName(
            initial_df.join(written_df, list(self.key), "left_anti")
        )

    def written(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows excluding the initial rows, optionally filtered to those matching `keys_df`.

        If `keys_df` includes a partition column, only the matching partitions are read.
        """
        return self._merge(self._versions(), keys_df)

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read a log table as a stream of the files that each write adds."""
        reader = self.folder.spark.readStream.format(self.file_format).schema(
            self.schema
        )
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, **FORMAT_OPTIONS[self.file_format]
        )
        return reader.load(f"{self.folder.path}/version=*")

    def changes(self) -> DataFrame:
        """Return a stream with no columns that emits one row per commit."""
        return self.folder.spark.readStream.text(
            f"{self.folder.path}/_versions/[0-9]*"
        ).select()

    def was_written(self) -> bool:
        return self._versions() != [INITIAL_VERSION]

    def progress(self) -> Any:
        """Return the latest `progress` checkpoint stored with an upsert."""
        return self._contents()["progress"]

    def upsert(self, rows: DataFrame, progress: Any = None) -> DataFrame:
        """Insert or update `rows` by writing only those rows to a new version, and return them as stored.

        `progress` is any JSON value that checkpoints how far the input has been read. It is stored in the same commit.
        """
        version = self._write(rows)
        versions = [*self._versions(), version]
        while (
            self.folds
            and [entry[1] for entry in versions[-FOLD_WIDTH:]]
            == [versions[-1].generation] * FOLD_WIDTH
        ):
            versions[-FOLD_WIDTH:] = [
                self._write(
                    self._merge(versions[-FOLD_WIDTH:]), versions[-1].generation + 1
                )
            ]
        self._publish(versions, progress)
        return self._merge([version])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the entire table with `rows` and return them as stored."""
        version = self._write(rows)
        self._publish([version])
        return self._merge([version])

    def rewrite(self, rows: DataFrame) -> None:
        """Replace all written rows with `rows`, keeping the initial rows."""
        self._publish(
            [
                *(
                    version
                    for version in self._versions()
                    if version == INITIAL_VERSION
                ),
                self._write(rows),
            ]
        )

    def withdraw(self, keys_df: DataFrame) -> None:
        """Delete the written rows with the given keys. If any match, the remaining written rows are rewritten."""
        if self.was_written() and not self.written(keys_df.select(*self.key)).isEmpty():
            self.rewrite(self.written().join(keys_df, list(self.key), "left_anti"))

    def unused_folders(self) -> list[str]:
        """List the version folders that were superseded or never committed."""
        return self.folder.partitions_except(
            "version", [version.number for version in self._versions()]
        )

    def _contents(self) -> dict:
        return VersionedJsonStore(self.folder / "_versions").get(
            {"versions": [INITIAL_VERSION], "progress": None}
        )

    def _versions(self) -> list[TableVersion]:
        return [TableVersion(*entry) for entry in self._contents()["versions"]]

    def _publish(self, versions: list[TableVersion], progress: Any = None) -> None:
        checkpoint = self.progress() if progress is None else progress
        VersionedJsonStore(self.folder / "_versions").set(
            {"versions": versions, "progress": checkpoint}
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Align `rows` to the table schema, dropping extra columns and filling missing ones with null."""
        empty_df = create_empty_df(rows.sparkSession, self.schema)
        return empty_df.unionByName(rows, allowMissingColumns=True).selectExpr(
            *empty_df.columns
        )

    def _write(self, rows: DataFrame, generation: int = 0) -> TableVersion:
        candidates = count(self._versions()[-1].number + 1)
        number = next(
            number
            for number in candidates
            if not (self.folder / f"version={number}").exists()
        )
        rows = self._conform(rows)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*self.partition_by).save(
            f"{self.folder.path}/version={number}"
        )
        return TableVersion(number, generation)

    def _merge(
        self, versions: list[TableVersion], keys_df: DataFrame | None = None
    ) -> DataFrame:
        empty_df = create_empty_df(self.folder.spark, self.schema)
        paths = [
            f"{self.folder.path}/version={version.number}"
            for version in versions
            if version != INITIAL_VERSION
        ]
        if not paths:
            return empty_df
        df = (
            self.folder.spark.read.format(self.file_format)
            .schema(f"{self.schema}, version int")
            .options(
                basePath=self.folder.path,
                mode="FAILFAST",
                **FORMAT_OPTIONS[self.file_format],
            )
            .load(paths)
        )
        if keys_df is not None:
            for name in set(self.partition_by).intersection(keys_df.columns):
                df = df.filter(
                    F.col(name).isin(
                        [row[0] for row in keys_df.select(name).distinct().collect()]
                    )
                )
            df = df.join(
                prepare_for_skew_join(keys_df.distinct()), keys_df.columns, "left_semi"
            )
        if self.append_only or len(paths) == 1:
            return df.selectExpr(*empty_df.columns)
        # Aggregate each column separately so that unselected columns are pruned instead of read and shuffled.
        ordering = F.struct(*self.precedence, "version")
        agg_exprs = [
            F.max_by(name, ordering).alias(name)
            for name in empty_df.columns
            if name not in self.key
        ]
        return (
            df.groupBy(*self.key)
            .agg(F.count("*"), *agg_exprs)
            .selectExpr(*empty_df.columns)
        )


def list_unused_versions(folder: Folder) -> list[str]:
    """Recursively list the `unused_folders` of every table at or below `folder`."""
    names = folder.names()
    unused = KeyedTable(folder, (), "").unused_folders() if "_versions" in names else []
    children = (
        folder / name
        for name in names
        if "=" not in name and not name.startswith(("_", "."))
    )
    return unused + [
        path
        for child in children
        if not child.is_file()
        for path in list_unused_versions(child)
    ]


def create_table_like(
    rows: DataFrame, folder: Folder, key: Sequence[str], **options
) -> KeyedTable:
    """Create a table with the schema of `rows`, which may be a streaming DataFrame."""
    return KeyedTable(
        folder,
        key,
        ", ".join(f"{name} {type_name}" for name, type_name in rows.dtypes),
        **options,
    )


def create_scratch_table(
    rows: DataFrame, purpose: str, key: Sequence[str], **options
) -> KeyedTable:
    """Create a table in shared scratch storage with the schema of `rows`."""
    return create_table_like(
        rows, create_scratch_folder(rows.sparkSession, purpose), key, **options
    )
