"""User-defined feed shapes that extend the four built-in kinds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.model import SOURCE_KINDS

SHAPE_TYPE = (
    "struct<records:array<string>,next_cursor:array<string>,published_field:string>"
)


@dataclass(frozen=True)
class FeedShape:
    """A custom `kind` of JSON feed that is fetched and validated as the built-in kind named by `like`.

    `records` and `next_cursor` are key paths from the root of the response body to the record list and the
    next-page cursor. ID and publish time fields are set in each source's configuration.
    """

    kind: str
    like: str
    records: Sequence[str]
    next_cursor: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.kind in SOURCE_KINDS or self.like not in ("cursor", "array", "counted"):
            raise ValueError(
                "A shape needs a new name, and must be like a cursor, array or counted feed"
            )


def resolve_supported_sources(
    sources: DataFrame, shapes: Iterable[FeedShape] = ()
) -> DataFrame:
    """Filter to supported sources, mapping each custom `kind` to its built-in kind and adding its `shape`."""
    kind = F.col("kind")
    shape = F.lit(None).cast(SHAPE_TYPE)
    for custom_shape in shapes:
        paths = (
            F.lit(None if path is None else list(path))
            for path in (custom_shape.records, custom_shape.next_cursor)
        )
        matches_kind = F.col("kind") == custom_shape.kind
        kind = F.when(matches_kind, custom_shape.like).otherwise(kind)
        shape = F.when(
            matches_kind, F.struct(*paths, "published_field").cast(SHAPE_TYPE)
        ).otherwise(shape)
    return sources.withColumns({"kind": kind, "shape": shape}).filter(
        F.col("kind").isin(*SOURCE_KINDS)
    )
