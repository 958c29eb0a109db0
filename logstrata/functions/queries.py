"""Queries that each apply one column function to a table in ``data_dir`` and return the result with the row id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions import clock, fields
from logstrata.sources.tables import load


def extract_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the client host from each log line."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("host")
    )


def extract_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp string from each log line, without its zone offset."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("timestamp")
    )


def extract_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTTP method from each log line."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("method")
    )


def extract_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the path and query string from each log line, still percent-encoded."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("request")
    )


def extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the status code from each log line as a string."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("status_code")
    )


def extract_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the response size in bytes from each log line as a string."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("size")
    )


def extract_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the https referer from each log line, including its quotes."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("referer")
    )


def extract_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user agent from each log line, up to its last closing parenthesis."""
    return load(spark, data_dir, "access_log").select(
        "line_id", fields.line_field("user_agent")
    )


def strip_request_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ``%``, ``-`` and ``?=`` from each raw request."""
    return load(spark, data_dir, "raw_requests").select(
        "id", fields.strip_request_chars().alias("request")
    )


def bytes_to_kb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw response size to KB."""
    return load(spark, data_dir, "raw_requests").select(
        "id", fields.bytes_to_kb().alias("size")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw timestamp string as a wall-clock timestamp."""
    return load(spark, data_dir, "raw_requests").select(
        "id", clock.parse_log_time().alias("timestamp")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date and hour of day from each cleansed request."""
    requests = load(spark, data_dir, "cleansed_requests")
    return requests.select(
        "row_id", clock.day_of().alias("day"), F.hour("timestamp").alias("hour")
    )


def day_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hourly aggregation key for each cleansed request."""
    return load(spark, data_dir, "cleansed_requests").select(
        "row_id", clock.day_hour_label().alias("day_hour")
    )
