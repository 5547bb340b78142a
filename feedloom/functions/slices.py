"""Process Arrow batches in slices to limit memory use, since rows are many times larger as Python objects."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SLICE_BYTES = 256 << 10


def iter_slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Yield row-aligned column slices of at most `MAX_SLICE_BYTES`. An oversized row gets its own slice."""
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > MAX_SLICE_BYTES:
        yield from iter_slices(*(column[:midpoint] for column in columns))
        yield from iter_slices(*(column[midpoint:] for column in columns))
    else:
        yield columns


def map_rows(
    func: Callable[..., object], return_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    """Apply `func` to each row, materializing only one slice of inputs and results as Python objects at a time."""
    results = (
        map(func, *(column.to_pylist() for column in chunk))
        for chunk in iter_slices(*columns)
    )
    return pa.concat_arrays([pa.array(list(values), return_type) for values in results])
