"""Field extraction and type conversion for Combined Log Format lines."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.clock import LOG_TIME
from logstrata.functions.text import ColumnOrName, as_column, first_match

# Group 1 of each pattern captures the field. Patterns are matched independently, so a malformed line still yields its
# intact fields. The referer is an https URL including its quotes; the user agent ends at its last closing parenthesis.
FIELD_PATTERNS = {
    "host": r"^(\S+) \S+ \S+ \[",
    "timestamp": rf"\[({LOG_TIME})[ \]]",
    "method": r'\] "([^ "]+)[ ]',
    "request": r'\] "[^ "]+ ([^ "]+)',
    "status_code": r'" (\d{3})[ ]',
    "size": r'" \d{3} (\d+)',
    "referer": r'" \d{3} \S+ ("https[^" ]+")',
    "user_agent": r'" "(\w+/\d[^"]*\))',
}


def line_field(name: str, line: ColumnOrName = "value") -> Column:
    """Extract one field from a log line, aliased to ``name``. A missing field is null, never an empty string."""
    return first_match(line, FIELD_PATTERNS[name]).alias(name)


def extract_log_fields(
    line: ColumnOrName = "value", patterns: Mapping[str, str] | None = None
) -> list[Column]:
    """Extract all eight fields. ``patterns`` overrides individual field patterns to support other log formats."""
    return [
        first_match(line, pattern).alias(name)
        for name, pattern in {**FIELD_PATTERNS, **(patterns or {})}.items()
    ]


def extract_auth_user(line: ColumnOrName = "value") -> Column:
    """Extract the authenticated user from a log line; null for anonymous requests."""
    return F.nullif(first_match(line, r"^\S+ \S+ (\S+) \["), F.lit("-"))


def strip_request_chars(request: ColumnOrName = "request") -> Column:
    """Remove every ``%``, ``-`` and ``?=`` present in the original request, without URL-decoding it."""
    # Literal replacement is three times as fast as a regex. Remove "?=" first so other removals cannot create matches.
    return F.replace(F.replace(F.replace(request, F.lit("?=")), F.lit("%")), F.lit("-"))


def parse_status_code(status: ColumnOrName = "status_code") -> Column:
    """Parse exactly three ASCII digits as an integer; null for any other input."""
    text = as_column(status)
    return F.when(text.rlike(r"\A\d{3}\z"), text.try_cast("int"))


def bytes_to_kb(size: ColumnOrName = "size") -> Column:
    """Convert a byte count in ASCII digits to KB, rounded half up to two decimals; null for any other input."""
    text = as_column(size)
    return F.when(text.rlike(r"\A\d+\z"), F.round(text.try_cast("double") / 1024, 2))
