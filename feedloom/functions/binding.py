"""Helpers that prevent Spark from re-evaluating an expensive expression each time it is referenced."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not reuse subexpressions in lambdas or CASE branches."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but make downstream filters reuse it instead of re-parsing its input.

    Predicate pushdown inlines a projection's expressions into the filter, but cannot do so through a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def lookup(mapping: Mapping[str, int | str], key: Column) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )
