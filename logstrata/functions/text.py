"""Small string helpers shared by the other expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match; null if there is none."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, as required for domain names."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def utf8_or_empty(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning an empty string for null or invalid input."""
    return F.coalesce(F.try_validate_utf8(as_column(payload).cast("string")), F.lit(""))


def form_decode(encoded: ColumnOrName) -> Column:
    """Decode ``+`` and percent escapes once; null if an escape is malformed or the bytes are not valid UTF-8."""
    has_malformed_escape = as_column(encoded).rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder replaces invalid bytes with U+FFFD, so mask any already in the input to avoid false positives.
    masked = F.regexp_replace(encoded, "(?i)%EF%BF%BD|\ufffd", "_")
    has_invalid_bytes = F.try_url_decode(masked).contains("\ufffd")
    return F.when(~has_malformed_escape & ~has_invalid_bytes, F.try_url_decode(encoded))
