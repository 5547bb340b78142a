"""Column expressions for HTTP response headers, status codes and bodies."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.binding import let
from feedloom.functions.text import trim_whitespace
from feedloom.functions.times import parse_rfc822_timestamp, seconds_between

# Response headers that help to debug a feed. Cookies and tracking headers are never archived.
ARCHIVED_HEADERS = (
    "age",
    "cache-control",
    "cf-cache-status",
    "content-encoding",
    "content-length",
    "content-type",
    "date",
    "etag",
    "expires",
    "last-modified",
    "retry-after",
)
ARCHIVED_HEADER_PREFIXES = ("x-ratelimit", "ratelimit")

# Retryable status codes. A 429 or a missing response is also retryable.
TRANSIENT_CLIENT_ERRORS = (408, 425)
SERVER_ERRORS = range(500, 600)
# If a job board requests a longer delay than this, it is deferred to the stage's next attempt.
MAX_WAIT_SECONDS = 120


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the last header matching `name`, ignoring case."""
    matches = F.filter(headers, lambda header: header["name"].rlike(rf"(?i)^{name}\z"))
    return F.try_element_at(matches, F.lit(-1))["value"]


def select_archived_headers(headers: Column | str) -> Column:
    """Return the headers to archive, as a map from lowercase name to last value."""
    allowlist_pattern = (
        rf"^(({'|'.join(ARCHIVED_HEADERS)})\z|{'|'.join(ARCHIVED_HEADER_PREFIXES)})"
    )

    def lowercase_name(header: Column) -> Column:
        # Names are nearly always ASCII, and `lower` takes seconds to load Unicode tables on first use.
        name = F.translate(header["name"], ascii_uppercase, ascii_lowercase)
        return header.withField(
            "name",
            F.when(header["name"].rlike(r"\P{ASCII}"), F.lower(name)).otherwise(name),
        )

    return F.map_from_entries(
        F.filter(
            F.transform(headers, lowercase_name),
            lambda header: header["name"].rlike(allowlist_pattern),
        )
    )


def retry_wait_seconds(retry_after: Column, fetched_at: Column | str) -> Column:
    """Convert a Retry-After value, either a number of seconds or an HTTP date, to a delay in seconds."""

    def parse_delay(text: Column) -> Column:
        seconds_until_date = seconds_between(fetched_at, parse_rfc822_timestamp(text))
        clamped_seconds = let(
            seconds_until_date,
            lambda seconds: F.when(seconds < 0, 0.0).otherwise(seconds),
        )
        return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("double")).otherwise(
            clamped_seconds
        )

    return let(trim_whitespace(retry_after), parse_delay)


def is_deferred(status: Column, wait_seconds: Column) -> Column:
    """Return whether a response is rate limited for longer than `MAX_WAIT_SECONDS`."""
    return F.coalesce((status == 429) & (wait_seconds > MAX_WAIT_SECONDS), F.lit(False))


def is_accepted(status: Column, kind: Column) -> Column:
    """Return whether the status is 200, or 304 for a `counted` source, the only kind using conditional requests."""
    return (status == 200) | ((status == 304) & (kind == "counted"))


def is_server_error(status: Column) -> Column:
    return status.between(SERVER_ERRORS[0], SERVER_ERRORS[-1])


def classify_request_outcome(
    status: Column, kind: Column, wait_seconds: Column
) -> Column:
    """Classify a request outcome as accepted, deferred, rate_limited, transient or permanent."""
    return (
        F.when(is_accepted(status, kind), "accepted")
        .when(is_deferred(status, wait_seconds), "deferred")
        .when(status == 429, "rate_limited")
        .when(
            status.isNull()
            | status.isin(*TRANSIENT_CLIENT_ERRORS)
            | is_server_error(status),
            "transient",
        )
        .otherwise("permanent")
    )


def body_or_empty(body: Column | str) -> Column:
    return F.coalesce(body, F.lit(b""))


def body_encoding(body: Column) -> Column:
    """Choose the encoding for storing a body as text: utf-8 if it is valid UTF-8, otherwise base64."""
    return F.when(F.is_valid_utf8(body.cast("string")), "utf-8").otherwise("base64")


def encode_body(body: Column, encoding: Column) -> Column:
    """Encode a binary body as text for an archive line."""
    single_line_base64 = F.replace(F.base64(body), F.lit("\r\n"), F.lit(""))
    return F.when(encoding == "utf-8", body.cast("string")).otherwise(
        single_line_base64
    )


def decode_body(text: Column, encoding: Column) -> Column:
    """Decode an archived body to bytes. Return null if a base64 body fails strict validation."""
    is_valid_base64 = text.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z") & (
        F.octet_length(text) % 4 == 0
    )
    return F.when(encoding == "utf-8", text.cast("binary")).when(
        is_valid_base64, F.unbase64(text)
    )
