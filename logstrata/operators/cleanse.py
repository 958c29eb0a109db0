"""Transform the raw layer into the cleansed and curated layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from logstrata.functions.clock import parse_log_time
from logstrata.functions.fields import (
    bytes_to_kb,
    parse_status_code,
    strip_request_chars,
)
from logstrata.functions.text import empty_to_null
from logstrata.operators.relational import deduplicate_by_rank
from logstrata.schemas import CLEANSED, LINE_FIELDS, MISSING, REQUEST_KEY


def cleanse(raw: DataFrame, key: Sequence[str] = REQUEST_KEY) -> DataFrame:
    """Build the cleansed layer in one shuffle: deduplicate requests, parse and clean fields, and fill null strings."""
    return apply_row_transforms(assign_row_id(dedup_requests(raw, key))).select(
        *CLEANSED.names
    )


def cleanse_with_null_counts(
    raw: DataFrame, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Like ``cleanse``, but add a ``missing`` struct with the ``null_profile`` of the raw rows for each key."""
    null_counts = F.struct(
        *[F.count_if(F.isnull(name)).alias(name) for name in raw.columns]
    ).alias("missing")
    deduplicated = deduplicate_by_rank(
        empty_fields_to_null(raw), key, ["id"], null_counts
    )
    return apply_row_transforms(assign_row_id(deduplicated)).select(
        *CLEANSED.names, "missing"
    )


def curate(cleansed: DataFrame) -> DataFrame:
    """Build the curated layer by dropping ``referer`` and keeping only its presence flag."""
    return cleansed.drop("referer")


def empty_fields_to_null(raw: DataFrame) -> DataFrame:
    """Normalize empty log fields to null. Raw data round-tripped through CSV has both nulls and empty strings."""
    return raw.withColumns(
        {name: empty_to_null(name) for name in raw.columns if name in LINE_FIELDS.names}
    )


def dedup_requests(
    raw: DataFrame, key: Sequence[str] = REQUEST_KEY, rank: Sequence[str] = ("id",)
) -> DataFrame:
    """Keep the row with the lowest ``rank`` per key. Keys are compared as raw strings, with missing values equal.

    The default key excludes ``request``, so different requests from a client in the same second are also merged.
    """
    return deduplicate_by_rank(empty_fields_to_null(raw), key, rank)


def assign_row_id(raw: DataFrame) -> DataFrame:
    """Reuse the source line's ``id`` as ``row_id``, so that ids are stable across runs."""
    return raw.withColumnRenamed("id", "row_id")


def apply_row_transforms(raw: DataFrame) -> DataFrame:
    """Apply the row-level cleansing steps. Columns other than the log fields pass through."""
    return fill_missing(flag_referer(convert_fields(raw)))


def convert_fields(raw: DataFrame) -> DataFrame:
    """Parse the timestamp, status code and size, and clean the request. Unparseable values become null."""
    return raw.withColumns(
        {
            "timestamp": parse_log_time(),
            "request": strip_request_chars(),
            "status_code": parse_status_code(),
            "size": bytes_to_kb(),
        }
    )


def flag_referer(df: DataFrame) -> DataFrame:
    """Add ``referer_present_y_n``. Must run before ``fill_missing``."""
    return df.withColumn(
        "referer_present_y_n", F.when(F.isnull("referer"), "N").otherwise("Y")
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null strings with ``N/A``. Numeric and timestamp columns stay null to preserve their types."""
    return df.fillna(MISSING)


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row with each column's count of missing values: nulls, empty strings and floating-point NaN."""
    return df.agg(
        *[F.count_if(_is_missing(field)).alias(field.name) for field in df.schema]
    )


def _is_missing(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return value.isNull() | (value == "")
    if isinstance(field.dataType, DoubleType | FloatType):
        return value.isNull() | F.isnan(value)
    return value.isNull()
