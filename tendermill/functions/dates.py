"""Strict parsers for dates and times in notices. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
    year,
)

# Spark's casts accept padding and missing components, so validate the input against these patterns first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ANY_OFFSET_PATTERN = r"(Z|[+-]\d{1,2}:\d{2})"
_VALID_OFFSET_PATTERN = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"


def parse_date_sql(text: str) -> str:
    """Return SQL that parses ``2026-01-15``, ``2026-01-15Z`` or ``2026-01-15-5:00`` as a date, ignoring the offset."""
    return rf"if({text} RLIKE r'\A{_DATE_PATTERN}{_ANY_OFFSET_PATTERN}?\z', try_cast(left({text}, 10) AS date), NULL)"


def parse_timestamp_sql(date_text: str, time_text: str) -> str:
    """SQL for the moment named by a text that starts with a day and by a time such as ``12:00:00+01:00``."""
    is_valid = rf"{time_text} RLIKE r'\A{_TIME_PATTERN}{_VALID_OFFSET_PATTERN}\z' AND {date_text} RLIKE r'\A{_DATE_PATTERN}'"
    return f"if({is_valid}, try_cast(concat(left({date_text}, 10), 'T', {time_text}) AS timestamp_ltz), NULL)"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp such as ``2025-07-16T08:22:34`` as UTC, regardless of the session time zone."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp_ltz"),
    )


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year of a timestamp, regardless of the session time zone."""
    return year(
        date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
    )


def year_month(date: Column | str) -> Column:
    """Format a date as year and month, such as ``2026-01``."""
    return date_format(date, "yyyy-MM")
