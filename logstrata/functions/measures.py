"""Aggregate expressions shared across tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.web import missing_marker_to_null

# HTTP methods with a dedicated count column. Matching is case-sensitive; other methods only count towards totals.
METHOD_COLUMNS = {"no_get": "GET", "no_post": "POST", "no_head": "HEAD"}


def row_count(alias: str = "requests") -> Column:
    """Count all rows."""
    return F.count("*").alias(alias)


def method_counts() -> list[Column]:
    """Count requests by HTTP method as ``no_get``, ``no_post`` and ``no_head``."""
    return [
        F.count_if(F.col("method") == method).alias(alias)
        for alias, method in METHOD_COLUMNS.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Used to roll up partial counts."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match ``condition``; 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def total_kb() -> Column:
    """Sum the response sizes in KB; 0 if all are null."""
    return F.coalesce(F.sum("size"), F.lit(0.0)).alias("total_kb")


def count_distinct_hosts(alias: str = "hosts") -> Column:
    """Return the exact count of distinct hosts, excluding missing values."""
    return F.count_distinct(missing_marker_to_null("host")).alias(alias)


def first_and_last_seen() -> list[Column]:
    """Return the earliest and latest timestamps."""
    return [
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ]
