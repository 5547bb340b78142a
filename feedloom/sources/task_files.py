"""Direct file I/O from tasks, needed because Spark's readers and writers require one schema across all files."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from feedloom.sources.storage import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def ensure_package_shipped(df: DataFrame) -> DataFrame:
    """Make this package importable on the executors and return `df` unchanged.

    The package is shipped once per SparkContext. When running from a zip, spark-submit has already distributed it.
    """
    context = df.sparkSession.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if context not in _shipped_contexts and package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source_file in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source_file.relative_to(package_dir.parent).as_posix(),
                        source_file.read_bytes(),
                    )
            folder = create_scratch_folder(df.sparkSession, "code")
            name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
            folder.create_bytes(name, buffer.getvalue())
            context.addPyFile((folder / name).absolute_path())
            _shipped_contexts.add(context)
    return df


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. Files on a locally mounted file system are memory-mapped."""
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a file for atomic writing. A retried task overwrites its previous output."""
    filesystem, target_path = resolve_filesystem(path)
    folder, _, name = target_path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 18
    ) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def write_file(path: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
    with new_file(path) as stream:
        for chunk in chunks:
            stream.write(chunk)
