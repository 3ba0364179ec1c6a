"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    struct,
    to_csv,
    unix_date,
    unix_micros,
    when,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# 1970-01-01 was a Thursday, three days after the Monday that starts week 0.
_EPOCH_WEEKDAY = 3
_ZONED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(floor(unix_micros(timestamp) / DAY_MICROS).cast("int"))


def week_number(timestamp: Column | str) -> Column:
    """Return the week index since the Unix epoch. Weeks start on Monday at 00:00 UTC."""
    return floor((unix_date(utc_date(timestamp)) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_start_date(week: Column) -> Column:
    """Convert a `week_number` to the start date of that week."""
    return date_from_unix_date(week * 7 - _EPOCH_WEEKDAY)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing `timestamp`."""
    return week_start_date(week_number(timestamp))


def format_utc(timestamp: Column | str, pattern: str = ISO_FORMAT) -> Column:
    """Format a timestamp in UTC. `date_format` would use the session time zone instead."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})


def run_id(timestamp: Column | str) -> Column:
    """Format a timestamp as a run id, such as 20250407_020312."""
    return format_utc(timestamp, "yyyyMMdd_HHmmss")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no time zone. Return null if invalid."""
    return coalesce(
        concat(text, lit("Z")).try_cast("timestamp"), text.try_cast("timestamp")
    )


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse a timestamp like 2025-01-06T09:30:00+05:30 or ...Z. Return null for any other format."""
    return when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
