"""Tests for text, CSV and catalog round trips, and for the shared scratch directory."""

import csv
import gzip
import random
import re
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logstrata.operators.parse import parse_lines
from logstrata.plans.incremental import merge_arrivals
from logstrata.plans.intake import import_raw_csv
from logstrata.plans.layers import run_cleansed_job
from logstrata.plans.publish import Destination
from logstrata.plans.queries import scan_csv_header
from logstrata.schemas import CLEANSED, LONG, RAW, TEXT, build_schema
from logstrata.sources import csv as csv_folders
from logstrata.sources.locations import Source
from logstrata.sources.queries import scan_csv_headerless
from logstrata.sources.scratch import Scratch, shared_folder
from logstrata.sources.tables import input_path, load, save_table
from logstrata.sources.text import read_lines, read_log_files, write_log_files
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import LINE, make_dataframe, read_table


def parse_csv_files(data_dir: str) -> list[list[list[str | None]]]:
    """Parse the non-blank lines of each raw CSV file into fields using Python's CSV reader."""
    rows_by_file = defaultdict(list)
    for line in sorted(
        read_table(data_dir, "raw_csv"), key=lambda line: line["line_id"]
    ):
        if line["value"].strip(" "):
            fields = next(
                csv.reader([line["value"]], escapechar="\\", doublequote=False)
            )
            rows_by_file[line["file_name"]].append([field or None for field in fields])
    return list(rows_by_file.values())


def is_raw_row(fields: list[str | None]) -> bool:
    return (
        len(fields) == 9
        and bool(re.fullmatch("-?[0-9]+", fields[0] or ""))
        and -(2**63) <= int(fields[0]) < 2**63
    )


def test_csv_with_header_returns_only_valid_rows(spark, data_dir):
    lines = [fields for file in parse_csv_files(data_dir) for fields in file[1:]]
    assert_rows_equal(
        scan_csv_header(spark, data_dir),
        [(int(line[0]), *line[1:]) for line in lines if is_raw_row(line)],
    )


@pytest.fixture
def awkward_csv(spark, awkward_dir, tmp_path) -> str:
    lines = load(spark, awkward_dir, "raw_csv").withColumnRenamed(
        "file_name", "source_file"
    )
    write_log_files(lines, f"{tmp_path}/csv")
    return f"{tmp_path}/csv"


def test_malformed_csv_lines_are_quarantined(spark, awkward_dir, awkward_csv, tmp_path):
    valid_df = import_raw_csv(spark, awkward_csv, f"{tmp_path}/raw", f"{tmp_path}/bad")
    quarantine_df = spark.read.parquet(f"{tmp_path}/bad")
    assert valid_df.count() + quarantine_df.count() == sum(
        len(file) - 1 for file in parse_csv_files(awkward_dir)
    )
    assert {("bad_fields", "7,short"), ("no_id", ",,,,,,,,")} <= set(
        collect_rows(quarantine_df.select("reason", "value"))
    )


def test_validated_csv_row_count_is_unaffected_by_column_pruning(spark, awkward_csv):
    with Scratch(spark) as scratch:
        valid_df, _ = csv_folders.read_csv_checked(scratch, awkward_csv, RAW)
        assert (
            valid_df.count()
            == len(collect_rows(valid_df.select("host")))
            == len(collect_rows(valid_df))
        )


def test_headerless_csv_returns_all_lines_with_positional_columns(spark, data_dir):
    expected = [
        (fields + [None] * 9)[:9]
        for file in parse_csv_files(data_dir)
        for fields in file
    ]
    assert_rows_equal(scan_csv_headerless(spark, data_dir), expected)


def test_very_wide_line_is_quarantined_or_truncated_to_nine_fields(spark, tmp_path):
    commas = "," * 21_000
    (tmp_path / "wide.csv").write_text(
        f'header\n1,"a\\",b"{",x" * 20_999}\n2,"{commas}",,,,,,,\n'
    )
    valid_df = import_raw_csv(
        spark, f"{tmp_path}/wide.csv", f"{tmp_path}/raw", f"{tmp_path}/bad"
    )
    assert_rows_equal(valid_df.select("id", "host"), [(2, commas)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad").select("reason"), [("bad_fields",)]
    )
    positional_df = csv_folders.read_csv_by_position(spark, f"{tmp_path}/wide.csv", 9)
    assert_rows_equal(positional_df.filter("_c0 = '1'"), [("1", 'a",b', *"x" * 7)])


@pytest.mark.parametrize("csv_format", ["csv", "csv-lines"])
def test_reordered_csv_header_raises(spark, tmp_path, csv_format):
    header = "id,method,timestamp,host,request,status_code,size,referer,user_agent"
    (tmp_path / "raw.csv").write_text(f"{header}\n1,,,,,,,,\n")
    with pytest.raises(Exception, match="header does not conform"):
        run_cleansed_job(
            spark,
            Source(f"{tmp_path}/raw.csv", csv_format),
            Destination(f"{tmp_path}/out"),
        )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)

    def make_text() -> str | None:
        return (
            None
            if rng.random() < 0.05
            else "".join(rng.choices('\\", \t\n\raé#\x00﻿', k=rng.randrange(5)))
        )

    schema = build_schema(id=LONG, one=TEXT, other=TEXT)
    rows = [(i, make_text(), make_text()) for i in range(5000)]
    csv_folders.write_csv(make_dataframe(spark, schema, rows), str(tmp_path))
    assert_rows_equal(csv_folders.read_csv(spark, str(tmp_path), schema), rows)


def test_large_csv_file_is_split_across_partitions(spark, sample_dir, tmp_path):
    raw_df = load(spark, sample_dir, "raw_requests")
    session = spark.newSession()
    csv_folders.write_single_csv(raw_df, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    csv_df = Source(str(tmp_path), "csv-lines").read(session, RAW)
    assert csv_df.rdd.getNumPartitions() > 10
    assert_rows_equal(csv_df, raw_df)


def test_single_csv_file_is_overwritten(spark, tmp_path):
    for row_count in (50, 3):
        csv_folders.write_single_csv(spark.range(0, row_count, 1, 4), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert sorted(file.read_text().splitlines()) == ["0", "1", "2", "id"]


def test_column_types_are_inferred_across_all_files(spark, tmp_path):
    header = "whole,mixed,time,odd.name,nothing\n"
    (tmp_path / "a.csv").write_text(f'{header}-1,2,2024-03-10T02:30:00,1d,""\n')
    (tmp_path / "b.csv").write_text(f"{header},2.5E3,2024-03-10T02:30:00.5,7,\n")
    type_stats = [
        ("integer", 1),
        ("number", 2),
        ("timestamp", 2),
        ("string", 2),
        ("string", 0),
    ]
    expected = [
        (name, pos, *stats)
        for pos, (name, stats) in enumerate(
            zip(header.strip().split(","), type_stats), 1
        )
    ]
    assert_rows_equal(csv_folders.infer_column_types(spark, str(tmp_path)), expected)


def test_layer_round_trips_with_inferred_schema(spark, awkward_dir, tmp_path):
    requests = load(spark, awkward_dir, "cleansed_requests")
    csv_folders.write_csv(requests, str(tmp_path))
    schema = csv_folders.infer_csv_schema(spark, str(tmp_path))
    assert_rows_equal(csv_folders.read_csv(spark, str(tmp_path), schema), requests)


def test_log_lines_have_source_file_and_increasing_ids(spark, tmp_path):
    lines = [f"line {i:05}" for i in range(3000)]
    (tmp_path / "web 1+").mkdir()
    (tmp_path / "web 1+" / "a%20.log").write_text("\n".join(lines))
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"first\n\nlast\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)

    rows = sorted(collect_rows(read_log_files(session, str(tmp_path))))
    assert len({line_id for line_id, _, _ in rows}) == len(rows)
    assert [value for _, name, value in rows if name == "web 1+/a%20.log"] == lines
    assert [value for _, name, value in rows if name == "b.log.gz"] == [
        "first",
        "",
        "last",
    ]


def test_line_ids_are_stable_across_split_sizes_and_added_files(spark, tmp_path):
    (tmp_path / "a.log").write_text("\n".join(f"line {i}" for i in range(3000)))
    before = collect_rows(read_log_files(spark, str(tmp_path)))
    (tmp_path / "0.log").write_text("line 0\n" * 9000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    assert_rows_equal(
        read_log_files(session, str(tmp_path)).filter("source_file = 'a.log'"), before
    )


def test_line_ids_stay_unique_on_file_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.length("value").cast("long"))
    for name in ("a", "b", "cc"):
        (tmp_path / name).write_text(f"{name}\n" * 5)
    assert_rows_equal(
        read_log_files(spark, str(tmp_path)).select("line_id"),
        [(line_id,) for line_id in range(1, 16)],
    )


def test_read_lines_opens_only_requested_files(spark, tmp_path):
    (tmp_path / "new.log").write_text("line")
    # This file is deliberately invalid gzip, so reading it would raise an error.
    (tmp_path / "old.log.gz").write_text("not compressed")
    assert_rows_equal(
        read_lines(spark, str(tmp_path), ["new.log"]).drop("position"),
        [("new.log", "line")],
    )


def test_two_text_loads_merge_without_data_loss(spark, tmp_path):
    def write_and_parse_log(name: str):
        (tmp_path / name).mkdir()
        (tmp_path / name / "access.log").write_text(
            "\n".join(f"{name}{i}{LINE}" for i in range(100))
        )
        return parse_lines(read_log_files(spark, f"{tmp_path}/{name}"))

    merged_df = merge_arrivals(
        write_and_parse_log("first"),
        write_and_parse_log("second").withColumn("batch_no", F.lit(1)),
        f"{tmp_path}/layer",
    )
    assert merged_df.count() == 200


def test_save_table_supports_overwrite_and_append(spark):
    for mode, row_count in [("overwrite", 5), ("overwrite", 2), ("append", 1)]:
        save_table(spark.range(row_count), "numbers", mode=mode)
    assert Source("numbers", "table").read(spark, build_schema(id=LONG)).count() == 3


def test_source_schema_mismatch_raises(spark, sample_dir):
    with pytest.raises(AnalysisException):
        Source(input_path(sample_dir, "access_log")).read(spark, CLEANSED)


def test_scratch_cleans_up_only_its_own_tables(spark):
    shared_dir = Path(shared_folder(spark))
    before = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.store_counted(spark.range(9))[1] == 9
        assert len(set(shared_dir.iterdir()) - before) == 1
    assert set(shared_dir.iterdir()) == before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
