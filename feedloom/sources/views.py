"""SQL views over a published lake. Each view is a snapshot of the runs committed when it was created."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import run_concurrently
from feedloom.model import SOURCE_KINDS, RESERVED_NAMES
from feedloom.sources.lake import Lake
from feedloom.sources.typed_view import (
    collect_layout_usage,
    read_view_values,
    read_typed_records,
)

VIEW_PREFIX = "bronze_"


def source_view(lake: Lake, source: str) -> DataFrame:
    """Return all committed records of a source as one typed table, reconciling any schema drift."""
    manifests = lake.manifests.filter(F.col("source") == source)
    return read_typed_records(lake.record_files, manifests).filter(
        F.col("_source") == source
    )


def source_view_values(lake: Lake) -> DataFrame:
    """Return one row per non-null provider value across all source views."""
    manifests = lake.manifest_table.written()
    return read_view_values(lake.record_files, lake.loads_of(manifests), manifests)


def _register_temp_view(name: str, view: DataFrame) -> None:
    view.createOrReplaceTempView("`" + name.replace("`", "``") + "`")


def _find_source_for_view(lake: Lake, view_name: str) -> str | None:
    """Resolve a view name to its source case-insensitively, preferring an exact match."""
    if not view_name.lower().startswith(VIEW_PREFIX):
        return None
    source_name = view_name[len(VIEW_PREFIX) :]
    source_col = F.col("source")
    sources = (
        lake.read("feed_sources")
        .select(source_col)
        .union(lake.manifests.select(source_col))
    )
    best = (
        sources.filter(F.lower(source_col) == F.lower(F.lit(source_name)))
        .orderBy(source_col != source_name, source_col)
        .first()
    )
    return best.source if best else None


def register_views(lake: Lake, sources: Iterable[str] = ()) -> dict[str, DataFrame]:
    """Register and return the standard temp views, plus `bronze_<source>` for each given source.

    Call again to pick up newer commits. This also refreshes previously registered source views.
    """
    manifests = lake.manifests
    layout_usage = collect_layout_usage(
        manifests.join(lake.feed_sources.select("source", "kind"), "source"), "kind"
    )

    def build_kind_view(kind: str) -> DataFrame:
        kind_sources = lake.feed_sources.filter(F.col("kind") == kind)
        kind_usage = [usage[1:] for usage in layout_usage if usage.kind == kind]
        return read_typed_records(
            lake.record_files,
            manifests.join(kind_sources, "source", "left_semi"),
            kind_usage,
        )

    builders = {"all": lambda: lake.records_of(manifests).select(*RESERVED_NAMES)}
    builders |= {kind: partial(build_kind_view, kind) for kind in SOURCE_KINDS}
    views = {
        **{
            VIEW_PREFIX + name: view
            for name, view in zip(
                builders, run_concurrently(lake.spark, *builders.values())
            )
        },
        "bronze_manifests": manifests,
        "ingestion_state": lake.source_states,
        "ingestion_metrics": lake.metrics_table.read(),
        "ingestion_runs": lake.summary_table.read(),
        **(
            {"job_catalog": lake.catalog_table.read()}
            if lake.catalog_table.was_written()
            else {}
        ),
    }
    for row in (
        lake.spark.sql(f"SHOW VIEWS LIKE '{VIEW_PREFIX}*'")
        .filter("isTemporary")
        .collect()
    ):
        if (
            row.viewName not in views
            and (source := _find_source_for_view(lake, row.viewName)) is not None
        ):
            _register_temp_view(row.viewName, source_view(lake, source))
    views = {
        VIEW_PREFIX + source: source_view(lake, source) for source in sources
    } | views
    for name, view in views.items():
        _register_temp_view(name, view)
    return views


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a SQL statement against the standard views and any `bronze_<source>` view.

    A lake may have millions of sources, so source views are registered lazily when Spark fails to resolve them.
    """
    register_views(lake)
    registered = set()
    while True:
        try:
            return lake.spark.sql(statement)
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            name = error.getMessageParameters()["relationName"][1:-1].replace("``", "`")
            if (
                name in registered
                or (source := _find_source_for_view(lake, name)) is None
            ):
                raise
            registered.add(name)
            _register_temp_view(name, source_view(lake, source))
