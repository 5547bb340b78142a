"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.sources.schemas import INPUT_TABLES


def append_rows(folder: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns are written as null."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, creating empty ones for any not provided."""
    for table in INPUT_TABLES:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def run_duckdb(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, Mapping):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return float(f"{value:.12g}") if isinstance(value, float) else value


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    return Counter(
        map(
            _normalize_value,
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = sorted((actual_rows - expected_rows).elements(), key=repr)
    missing = sorted((expected_rows - actual_rows).elements(), key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def count_shuffled_rows(column: str, executed_df: DataFrame) -> int:
    """Count the shuffle records written by exchanges that output the column. Collect the DataFrame first."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and f"{column}#" in node.output().toString()
        )
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return (
            shuffles_column and node.metrics().apply("shuffleRecordsWritten").value()
        ) + sum(map(count_in_subtree, children))

    return count_in_subtree(executed_df._jdf.queryExecution().executedPlan())
