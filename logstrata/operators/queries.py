"""Queries that apply each operator to a table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logstrata.operators import amplify, cleanse, hourly, masking, parse
from logstrata.schemas import REQUEST_KEY
from logstrata.sources.tables import load


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its eight fields."""
    return parse.parse_lines(load(spark, data_dir, "access_log"))


def assign_line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log line a line number within its file and a new id that is unique across files."""
    return parse.assign_line_numbers(load(spark, data_dir, "access_log"))


def dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by host, timestamp and method, keeping the lowest id."""
    return cleanse.dedup_requests(load(spark, data_dir, "raw_requests"))


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each deduplicated raw row the ``row_id`` used in all downstream layers."""
    return cleanse.assign_row_id(dedup_requests(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row id and the cleansed columns required by the hourly aggregates."""
    return load(spark, data_dir, "cleansed_requests").select("row_id", *REQUEST_KEY)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the referer column from the cleansed rows."""
    return cleanse.curate(load(spark, data_dir, "cleansed_requests"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fields in the raw rows with ``N/A``."""
    return cleanse.fill_missing(
        cleanse.empty_fields_to_null(load(spark, data_dir, "raw_requests"))
    )


def flag_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row has a referer."""
    flagged = cleanse.flag_referer(
        cleanse.empty_fields_to_null(load(spark, data_dir, "raw_requests"))
    )
    return flagged.select("id", "referer", "referer_present_y_n")


def method_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each cleansed request's method into indicator columns for GET, POST and HEAD."""
    return hourly.with_method_indicators(
        load(spark, data_dir, "cleansed_requests").select("row_id", "method")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw column."""
    return cleanse.null_profile(load(spark, data_dir, "raw_requests"))


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct hosts in the cleansed layer."""
    return hourly.distinct_hosts(load(spark, data_dir, "cleansed_requests"))


def busiest_host_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all host-hours by request count."""
    return hourly.rank_host_hours(
        hourly.hourly_per_host(load(spark, data_dir, "cleansed_requests"))
    )


def mask_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each host in the cleansed requests with a network of at least ten hosts."""
    return masking.mask_clients(load(spark, data_dir, "cleansed_requests"))


def perturb_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a perturbed host, time and method for each line in 1,000 copies of the base log."""
    return amplify.perturb(
        load(spark, data_dir, "base_log"), amplify.COPIES_PER_UNIT
    ).drop("value")
