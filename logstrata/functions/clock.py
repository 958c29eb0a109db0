"""Date and time expressions for wall-clock timestamps.

Log timestamps have no time zone and are stored as ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert such values through the session time zone, which shifts times in a daylight saving gap.
These expressions use seconds since 1970-01-01 00:00 instead, so results are the same in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.text import ColumnOrName, as_column, first_match

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

LOG_TIME = r"\d\d/[A-Za-z]{3}/\d{4}(?::\d\d){3}"
_LOG_TIME_WITH_OFFSET = rf"\[({LOG_TIME} [+-](?:0\d|1[0-4])[0-5]\d)\]"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(timestamp: ColumnOrName = "timestamp") -> Column:
    """Convert a timestamp to whole wall-clock seconds since the epoch."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since the epoch to a timestamp; the inverse of ``epoch_seconds``."""
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")


def time_bucket(width_seconds: int, timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / width_seconds)


def time_bucket_start(width_seconds: int, bucket: ColumnOrName) -> Column:
    """Return the start timestamp for a ``time_bucket`` index."""
    return from_epoch_seconds(as_column(bucket) * width_seconds)


def hour_start(timestamp: ColumnOrName = "timestamp") -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(HOUR, time_bucket(HOUR, timestamp))


def day_of(timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the start date (Monday) of a timestamp's week."""
    return F.trunc(day_of(timestamp), "week")


def day_hour_label(timestamp: ColumnOrName = "timestamp") -> Column:
    """Format a timestamp as its date and unpadded hour, e.g. ``2024-03-05 3``. Labels do not sort chronologically."""
    return F.concat(
        day_of(timestamp).cast("string"), F.lit(" "), F.hour(timestamp).cast("string")
    )


def day_of_label(label: ColumnOrName = "day_hour") -> Column:
    """Extract the date from a ``day_hour_label``."""
    return F.substring_index(label, " ", 1).cast("date")


def parse_log_time(text: ColumnOrName = "timestamp") -> Column:
    """Parse ``dd/MMM/yyyy:HH:mm:ss`` with a case-insensitive English month; null if malformed or out of range."""
    well_formed = first_match(text, rf"\A({LOG_TIME})\z")
    return from_epoch_seconds(_utc_seconds(F.concat(well_formed, F.lit(" +0000"))))


def format_log_time(timestamp: ColumnOrName = "timestamp") -> Column:
    """Format a timestamp as ``dd/MMM/yyyy:HH:mm:ss``; the inverse of ``parse_log_time``."""
    day = day_of(timestamp)
    parts = (
        F.day(day),
        F.monthname(day),
        F.year(day),
        F.hour(timestamp),
        F.minute(timestamp),
        F.second(timestamp),
    )
    return F.when(
        day.isNotNull(), F.format_string("%02d/%s/%04d:%02d:%02d:%02d", *parts)
    )


def line_utc_seconds(line: ColumnOrName) -> Column:
    """Extract a log line's timestamp as UTC epoch seconds; null without a valid timestamp and zone offset."""
    return _utc_seconds(first_match(line, _LOG_TIME_WITH_OFFSET))


def _utc_seconds(timestamp_with_offset: Column) -> Column:
    return F.unix_seconds(
        F.try_to_timestamp(timestamp_with_offset, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    )
