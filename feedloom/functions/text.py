"""Text cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    # Unlike `nullif`, this evaluates its argument only once inside a lambda or a CASE branch.
    return F.get(F.array_remove(F.array(text), ""), 0)


def cleaned(text: Column) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return null_if_empty(trim_whitespace(text))


def normalize_string_set(values: Column) -> Column:
    """Trim, deduplicate and sort a string array, dropping blanks and nulls. Null input returns an empty array."""
    entries = F.array_compact(F.transform(values, cleaned))
    return F.coalesce(
        F.array_sort(F.array_distinct(entries)), F.array().cast("array<string>")
    )


def match_form(text: Column) -> Column:
    """Normalize text to lowercase, single-spaced words so that matching ignores case and punctuation."""
    return null_if_empty(
        F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))
    )


def repaired(text: Column) -> Column:
    """Repair one level of mojibake caused by decoding UTF-8 as Latin-1. Other text is returned unchanged."""
    latin1_bytes = F.encode(F.when(~text.rlike(r"[^\x00-\xff]"), text), "ISO-8859-1")
    return F.coalesce(F.try_validate_utf8(latin1_bytes.cast("string")), text)


def extract_headline_company(headline: Column) -> Column:
    """Return the company from a "Company: Title" headline, or null if there is no company prefix."""
    return cleaned(F.left(headline, F.instr(headline, ": ") - 1))


def extract_headline_title(headline: Column) -> Column:
    """Return the title from a "Company: Title" headline, or the full headline if there is no company prefix."""
    return cleaned(F.element_at(F.split(headline, ": ", 2), -1))


def run_slug(run_id: Column) -> Column:
    """Convert a run ID to a path-safe slug. Different IDs can produce the same slug."""
    sanitized = F.btrim(F.regexp_replace(run_id, r"[^A-Za-z0-9._-]+", "_"), F.lit("_"))
    return F.coalesce(null_if_empty(sanitized), F.lit("run"))
