"""Parse job board timestamps. All results are independent of the session time zone."""

from __future__ import annotations

from time import time_ns

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.binding import let
from feedloom.functions.json_values import as_number, as_string
from feedloom.functions.text import trim_whitespace

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
RFC_822 = rf"^(?:[A-Za-z]{{3}}, )?(\d\d?) ({'|'.join(MONTHS)}) (\d{{4}}) (\d\d:\d\d:\d\d)(?: ([+-]\d{{4}})| GMT)?\z"
ISO_8601 = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
ZONE_SUFFIX = r"(Z|[+-]\d\d:?\d\d)\z"

# Epoch seconds at the start of 1900 and the end of 9999. Job timestamps outside this range are invalid.
MIN_EPOCH_SECONDS = -2_208_988_800
END_EPOCH_SECONDS = 253_402_300_800


def _parse_iso_timestamp(iso_text: Column) -> Column:
    def parse(text: Column) -> Column:
        zoned_text = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(
            F.concat(text, F.lit("Z"))
        )
        return zoned_text.try_cast("timestamp")

    def null_if_out_of_range(timestamp: Column) -> Column:
        return F.when(
            F.unix_seconds(timestamp).between(MIN_EPOCH_SECONDS, END_EPOCH_SECONDS - 1),
            timestamp,
        )

    return let(let(iso_text, parse), null_if_out_of_range)


def _rfc822_to_iso(text: Column) -> Column:
    month = F.regexp_extract(text, RFC_822, 2)
    month_number = F.find_in_set(month, F.lit(",".join(MONTHS))).cast("string")
    rearranged = F.regexp_replace(text, RFC_822, "$3-$2-$1T$4$5")
    return F.when(text.rlike(RFC_822), F.replace(rearranged, month, month_number))


def parse_rfc822_timestamp(text: Column) -> Column:
    """The instant of a date such as "Fri, 25 Sep 2026 06:00:00 +0200". No zone means UTC."""
    return _parse_iso_timestamp(_rfc822_to_iso(text))


def parse_json_timestamp(value: Column) -> Column:
    """Parse a timestamp from a JSON number (epoch seconds) or string (ISO 8601 or RFC 822)."""

    def parse_epoch_seconds(seconds: Column) -> Column:
        valid_seconds = F.when(
            (seconds >= MIN_EPOCH_SECONDS) & (seconds < END_EPOCH_SECONDS), seconds
        )
        return F.timestamp_seconds(valid_seconds.cast("decimal(18,6)"))

    def parse_text(text: Column) -> Column:
        return _parse_iso_timestamp(
            F.when(text.rlike(ISO_8601), text).otherwise(_rfc822_to_iso(text))
        )

    return F.coalesce(
        let(as_number(value), parse_epoch_seconds),
        let(trim_whitespace(as_string(value)), parse_text),
    )


def detect_time_format(value: Column, timestamp: Column) -> Column:
    """Return the format of the raw `value` that `timestamp` was parsed from, or "missing" or "invalid"."""

    def classify_format(text: Column) -> Column:
        return (
            F.when(value.isNull() | F.is_variant_null(value) | (text == ""), "missing")
            .when(timestamp.isNull(), "invalid")
            .when(text.isNull(), "unix")
            .when(text.contains(" "), "rfc822")
            .when(text.rlike(ZONE_SUFFIX), "iso_zoned")
            .otherwise("iso_plain")
        )

    return let(trim_whitespace(as_string(value)), classify_format)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, 86_400).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def current_time_micros() -> int:
    """Return the current time in microseconds since the Unix epoch."""
    return time_ns() // 1000
