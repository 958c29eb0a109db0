"""Tests for the layer jobs: published table copies, reports, failure handling and resuming."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logstrata.operators import sql as operators_sql
from logstrata.plans import sql
from logstrata.plans.audit import compare_copies
from logstrata.plans.intake import quarantine_lines
from logstrata.plans.layers import run_cleansed_job, run_curated_job, run_layers
from logstrata.plans.publish import Destination
from logstrata.schemas import (
    CLEANSED_TABLE,
    CURATED_TABLE,
    PUBLISHED_TABLES,
    RAW,
    RAW_TABLE,
    TOTALS_TABLE,
)
from logstrata.sources.csv import read_csv, write_csv
from logstrata.sources.locations import Source
from logstrata.sources.tables import input_path, load
from logstrata.sources.warehouse import FolderWarehouse
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.faults import SimulatedCrash, stopping_at
from tests.samples import LINE


@pytest.fixture
def destination(tmp_path) -> Destination:
    return Destination(f"{tmp_path}/out", FolderWarehouse(f"{tmp_path}/warehouse"))


@pytest.fixture
def log(awkward_dir) -> Source:
    return Source(input_path(awkward_dir, "access_log"))


def list_part_files(destination: Destination, table: str) -> set[Path]:
    return set(Path(destination.root).parent.glob(f"**/{table}/part-*"))


def test_run_on_text_source_overwrites_all_copies_of_published_tables(
    spark, tmp_path, log, destination
):
    run_layers(spark, log, destination)
    (tmp_path / "access.log").write_text(
        "\n".join([LINE, LINE, "", LINE.replace("GET", "HEAD")])
    )
    run_layers(spark, Source(f"{tmp_path}/access.log", "text"), destination)

    assert_rows_equal(
        destination.read(spark, TOTALS_TABLE),
        [("2024-03-05 3", 2, 1, 0, 1), (None, 1, 0, 0, 0)],
    )
    for (table, schema), expected_count in zip(
        PUBLISHED_TABLES.items(), [4, 3, 3, 2, 2]
    ):
        table_df = spark.table(table)
        assert (table_df.columns, table_df.count()) == (schema.names, expected_count)
        assert_rows_equal(
            read_csv(spark, destination.csv_path(table), schema), table_df
        )
        assert_rows_equal(destination.warehouse.read(spark, table, schema), table_df)


def test_cleansed_job_reads_csv_and_reports_missing_values(
    spark, data_dir, tmp_path, destination
):
    write_csv(load(spark, data_dir, "raw_requests"), f"{tmp_path}/raw")
    missing_counts = run_cleansed_job(
        spark, Source(f"{tmp_path}/raw", "csv"), destination
    )
    columns, (expected_counts,) = run_sql(data_dir, operators_sql.NULL_PROFILE)
    assert missing_counts == dict(zip(columns, expected_counts))
    assert (
        json.loads(Path(destination.root, "reports", "missing_values.json").read_text())
        == missing_counts
    )
    assert_matches_sql(spark.table(CLEANSED_TABLE), data_dir, sql.CLEANSED_LAYER)


def test_curated_job_reads_csv_and_reports_distinct_host_count(
    spark, awkward_dir, tmp_path
):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    write_csv(load(spark, awkward_dir, "cleansed_requests"), f"{tmp_path}/cleansed")
    destination = Destination(f"{tmp_path}/out", database="shop")
    host_count = run_curated_job(
        spark, Source(f"{tmp_path}/cleansed", "csv"), destination
    )
    assert [(host_count,)] == run_sql(awkward_dir, operators_sql.DISTINCT_HOSTS)[1]
    assert_matches_sql(
        spark.table(f"shop.{CURATED_TABLE}"), awkward_dir, sql.CURATED_LAYER
    )


@pytest.mark.parametrize(
    "damage",
    [
        "left(request, 3)",
        "coalesce(request, '')",
        "lead(request) OVER (PARTITION BY host ORDER BY id)",
    ],
    ids=["cut short", "null made empty", "moved to another row"],
)
def test_compare_copies_detects_corruption_when_row_counts_match(
    spark, log, destination, damage
):
    run_layers(spark, log, destination, stop_after="raw")
    raw_df = destination.read(spark, RAW_TABLE)
    destination.warehouse.load(raw_df.withColumn("request", F.expr(damage)), RAW_TABLE)
    expected = [
        (RAW_TABLE, copy, raw_df.count(), copy != "warehouse")
        for copy in ("parquet", "csv", "warehouse")
    ]
    assert_rows_equal(compare_copies(spark, destination, [RAW_TABLE]), expected)


def test_resume_skips_completed_layers(spark, log, destination):
    assert run_layers(spark, log, destination, stop_after="cleansed") == [
        "raw",
        "cleansed",
    ]
    original_files = list_part_files(destination, RAW_TABLE) | list_part_files(
        destination, CLEANSED_TABLE
    )
    spark.sql(f"DROP TABLE {RAW_TABLE}")
    assert run_layers(spark, log, destination, resume=True) == ["curated"]
    assert_rows_equal(spark.table(RAW_TABLE), destination.read(spark, RAW_TABLE))
    assert run_layers(spark, log, destination, resume=True) == []
    assert (
        list_part_files(destination, RAW_TABLE)
        | list_part_files(destination, CLEANSED_TABLE)
        == original_files
    )


def test_failed_job_blocks_downstream_jobs_and_reruns_on_resume(
    spark, log, destination
):
    with stopping_at(FolderWarehouse, "load", call=1), pytest.raises(SimulatedCrash):
        run_layers(spark, log, destination)
    assert not list_part_files(destination, CURATED_TABLE)
    assert run_layers(spark, log, destination, resume=True) == ["cleansed", "curated"]


def test_resume_reruns_layer_if_output_is_incomplete_or_source_differs(
    spark, log, empty_dir, destination
):
    run_layers(spark, log, destination, stop_after="raw")
    Path(destination.csv_path(RAW_TABLE), "_SUCCESS").unlink()
    assert run_layers(spark, log, destination, resume=True, stop_after="raw") == ["raw"]
    other_log = Source(input_path(empty_dir, "access_log"))
    assert run_layers(spark, other_log, destination, resume=True, stop_after="raw") == [
        "raw"
    ]


def test_output_path_can_be_relative(spark, log, tmp_path):
    destination = Destination(os.path.relpath(tmp_path / "an out+put"))
    run_layers(spark, log, destination, stop_after="cleansed")
    assert list(tmp_path.glob(f"an out+put/tables/{CLEANSED_TABLE}/part-*"))


def test_missing_input_raises(spark, tmp_path, destination):
    with pytest.raises(AnalysisException):
        run_layers(spark, Source(f"{tmp_path}/absent", "text"), destination)


def test_accepted_lines_are_readable_as_raw_layer(
    spark, awkward_dir, sample_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        quarantine_lines(load(spark, data_dir, "access_log"), str(tmp_path))
    accepted_sql = f"FROM ({sql.RAW_LAYER}) WHERE id NOT IN (SELECT line_id FROM ({sql.QUARANTINE_LOG_LINES}))"
    assert_matches_sql(
        Source(f"{tmp_path}/verdict=accepted").read(spark, RAW),
        awkward_dir,
        accepted_sql,
    )
