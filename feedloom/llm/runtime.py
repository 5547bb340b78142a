"""Helpers for running vectorized code in Spark tasks and materializing results so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.storage import create_scratch_folder, temporary_folder
from feedloom.sources.task_files import Batches, ensure_package_shipped

MAX_SLICE_BYTES = 2 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet buffers 100 rows, however large, before its first size check.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Spark's defaults suit narrow rows. A batch sent to Python is held off-heap twice: by the JVM and by the worker.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def set_small_batch_defaults(spark: SparkSession) -> None:
    """Apply the `SMALL_BATCH_CONF` settings that are not already set on the session. They do not affect results."""
    for name, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def iter_slices(batch: pa.RecordBatch, slice_bytes: int = MAX_SLICE_BYTES) -> Batches:
    """Split a batch on row boundaries into evenly sized slices of at most about `slice_bytes` bytes of text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64)
    if len(ends):
        targets = np.linspace(0, ends[-1], -(-ends[-1] // slice_bytes), endpoint=False)
        boundaries = np.unique(np.append(np.searchsorted(ends, targets), len(ends)))
        for start, end in pairwise(boundaries.tolist()):
            yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    columns_ddl: str,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the `columns_ddl` columns returned by `func`, one value per text."""
    other_fields = [field for field in rows.schema if field.name != "text"]
    other_names = [field.name for field in other_fields]
    schema = ", ".join(
        [
            *(
                f"{field.name} {field.dataType.simpleString()}"
                for field in other_fields
            ),
            columns_ddl,
        ]
    )

    def replace_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {name: batch[name] for name in other_names} | func(batch["text"])
        )

    return map_slices(rows, replace_text, schema, slice_bytes)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of whole rows, so its memory use scales with `slice_bytes` rather than partition size."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    return ensure_package_shipped(rows).mapInArrow(process_batches, schema)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for small but compute-heavy stages that must not be coalesced."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle files are not needed after the write, so Spark deletes them eagerly."""
    conf = rows.sparkSession.conf
    cleanup_was_disabled = conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    if cleanup_was_disabled:
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
    finally:
        if cleanup_was_disabled:
            conf.set(SHUFFLE_CLEANUP_CONF, "false")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute rows once, into a table under spark.checkpoint.dir. Spark then also knows their size."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose).path)


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data when the context exits. Intended for large intermediate tables."""
    with temporary_folder(rows.sparkSession, purpose) as folder:
        yield _write_and_read(rows, folder.path)
