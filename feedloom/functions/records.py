"""Extract and validate the fields of a provider's record, based on its source's configuration."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.binding import lookup
from feedloom.functions.json_values import as_fields, as_integer, as_string, field
from feedloom.functions.text import (
    cleaned,
    extract_headline_company,
    extract_headline_title,
    trim_whitespace,
)
from feedloom.model import MISSING_TOLERANCE, RESERVED_NAMES


def extract_job_id(fields: Column, kind: Column, id_field: Column) -> Column:
    """Return the ID that the job board assigned to a record, or null. Synthetic IDs are never generated."""

    def get_element_text(name: str) -> Column:
        element = field(fields, name)
        return cleaned(
            as_string(F.coalesce(field(as_fields(element), "#text"), element))
        )

    id_value = field(fields, id_field)
    id_text = as_string(id_value)
    return (
        F.when(
            kind == "rss",
            F.coalesce(get_element_text("guid"), get_element_text("link")),
        )
        .when(trim_whitespace(id_text) != "", id_text)
        .otherwise(as_integer(id_value).cast("string"))
    )


def find_reserved_fields(fields: Column) -> Column:
    """Return the names of a record's fields that would overwrite a metadata column."""
    return F.filter(
        F.map_keys(fields),
        lambda name: name.startswith("_") & name.isin(RESERVED_NAMES),
    )


def exceeds_missing_tolerance(missing_count: Column, record_count: Column) -> Column:
    """Return whether the fraction of a run's records that are missing a field exceeds `MISSING_TOLERANCE`."""
    return F.coalesce(
        F.try_divide(missing_count, record_count) > MISSING_TOLERANCE, F.lit(False)
    )


def get_field_by_kind(fields: Column, kind: Column, **names_by_kind: str) -> Column:
    """Return the value of a field whose name depends on the feed kind, or null for unlisted kinds."""
    return field(fields, lookup(names_by_kind, kind))


def extract_title_and_company(
    fields: Column,
    title_field: Column,
    company_field: Column,
    mend: Callable[[Column], Column] = lambda text: text,
) -> tuple[Column, Column]:
    """Return a record's trimmed title and company. If the source has no company field, parse both from the title.

    `mend` is a cleanup function applied to the raw strings first.
    """
    headline = mend(as_string(field(fields, title_field)))
    company = mend(as_string(field(fields, company_field)))
    is_company_in_title = company_field.isNull()
    return (
        F.when(is_company_in_title, extract_headline_title(headline)).otherwise(
            cleaned(headline)
        ),
        F.when(is_company_in_title, extract_headline_company(headline)).otherwise(
            cleaned(company)
        ),
    )
