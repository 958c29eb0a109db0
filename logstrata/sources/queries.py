"""Queries that run each reader and writer on a table in ``data_dir``. Files go to a new path on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from logstrata.operators.cleanse import curate
from logstrata.operators.hourly import hourly_per_host, hourly_totals, totals_over_hosts
from logstrata.plans.publish import configured_destination
from logstrata.schemas import (
    CLEANSED,
    CLEANSED_TABLE,
    CURATED_TABLE,
    HOURLY_TOTALS,
    PER_HOST_TABLE,
    RAW,
    RAW_TABLE,
    TOTALS_TABLE,
)
from logstrata.sources import csv, text
from logstrata.sources.scratch import new_temp_path
from logstrata.sources.tables import count_tables, load, preview_table, scan_table
from logstrata.sources.warehouse import configured_warehouse


def scan_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the access log as text files and read back each line with its source file name."""
    path = new_temp_path(spark, "logs")
    text.write_log_files(load(spark, data_dir, "access_log"), path)
    return text.read_lines(spark, path).drop("position")


def scan_csv_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and count its non-empty values from a CSV export of the cleansed layer."""
    path = new_temp_path(spark, "csv")
    csv.write_csv(load(spark, data_dir, "cleansed_requests"), path)
    return csv.infer_column_types(spark, path)


def scan_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV files, including header lines, as nine string columns."""
    path = new_temp_path(spark, "csv")
    text.write_log_files(
        load(spark, data_dir, "raw_csv").withColumnRenamed("file_name", "source_file"),
        path,
    )
    return csv.read_csv_by_position(spark, path, len(RAW))


def scan_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleansed layer as a catalog table and query it by name."""
    return scan_table(
        spark, _save(load(spark, data_dir, "cleansed_requests"), CLEANSED_TABLE)
    )


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw table and return the ten rows with the lowest IDs."""
    return preview_table(
        spark, _save(load(spark, data_dir, "raw_requests"), RAW_TABLE), order_by="id"
    )


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both hourly aggregate tables and return their row counts."""
    per_host = _save(
        hourly_per_host(load(spark, data_dir, "cleansed_requests")), PER_HOST_TABLE
    )
    return count_tables(
        spark, [per_host, _save(totals_over_hosts(spark.table(per_host)), TOTALS_TABLE)]
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer to CSV and read it back. The round trip is lossless."""
    path = new_temp_path(spark, "csv")
    csv.write_csv(load(spark, data_dir, "raw_requests"), path)
    return csv.read_csv(spark, path, RAW)


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the curated layer as a catalog table and read it back."""
    return spark.table(
        _save(curate(load(spark, data_dir, "cleansed_requests")), CURATED_TABLE)
    )


def sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly totals to a single CSV file and read them back."""
    path = new_temp_path(spark, "csv")
    csv.write_single_csv(
        hourly_totals(load(spark, data_dir, "cleansed_requests")), path
    )
    return csv.read_csv(spark, path, HOURLY_TOTALS)


def sink_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse's cleansed table from CSV twice and read it back. The second load overwrites the first."""
    root = new_temp_path(spark, "load")
    warehouse = configured_warehouse(spark, default_folder=f"{root}/warehouse")
    csv.write_csv(load(spark, data_dir, "cleansed_requests"), f"{root}/csv")
    cleansed_df = csv.read_csv(spark, f"{root}/csv", CLEANSED)
    for _ in range(2):
        warehouse.load(cleansed_df, CLEANSED_TABLE)
    return warehouse.read(spark, CLEANSED_TABLE, CLEANSED)


def _save(rows: DataFrame, table: str) -> str:
    """Save a catalog table and return its qualified name."""
    catalog = configured_destination(rows.sparkSession).catalog
    catalog.load(rows, table)
    return catalog.name_of(table)
