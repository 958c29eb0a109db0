"""Tests for published tables: catalog registration, maintenance, and nightly incremental loads."""

import gzip
from contextlib import suppress
from datetime import date
from pathlib import Path

import pytest

from logstrata.errors import DataCheckError
from logstrata.plans.audit import compare_copies, count_rows_by_day
from logstrata.plans.layers import attach_tables, run_curated_job, run_layers
from logstrata.plans.nightly import LogFileLoader
from logstrata.plans.publish import LIVE_FOLDER, Destination, configured_destination
from logstrata.plans.upkeep import compact_published, erase_published, expire_published
from logstrata.schemas import (
    CLEANSED_TABLE,
    CURATED_TABLE,
    NUMBERED_LINES,
    PUBLISHED_TABLES,
    RAW_TABLE,
)
from logstrata.session import default_setting
from logstrata.sources.copies import CsvFolders
from logstrata.sources.locations import Source
from logstrata.sources.partitioning import UNPARTITIONED
from logstrata.sources.queries import preview_limit
from logstrata.sources.versioned import VersionedTable
from logstrata.sources.warehouse import FolderWarehouse
from tests.compare import assert_rows_equal
from tests.faults import SimulatedCrash, stopping_at
from tests.plans import recorded_plans
from tests.samples import LINE, make_dataframe


def line(host: str, day: int) -> str:
    return LINE.replace("192.0.2.7", host).replace("05/Mar", f"{day:02}/Mar")


def published(
    spark, tmp_path, lines: list[str], by_day: bool = True, **options
) -> Destination:
    make_dataframe(spark, NUMBERED_LINES, list(enumerate(lines))).write.parquet(
        f"{tmp_path}/log", "overwrite"
    )
    destination = Destination(
        f"{tmp_path}/out", FolderWarehouse(f"{tmp_path}/out/warehouse"), by_day=by_day
    )
    run_layers(spark, Source(f"{tmp_path}/log"), destination, **options)
    return destination


def test_maintenance_updates_all_copies_skips_other_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    lines = [
        line("old", 1),
        line("gone", 1),
        line("stays", 20),
        line("gone", 21),
        line("gone", 22),
        line("stays", 22),
    ]
    destination = published(spark, tmp_path, [*lines, ""] * 2)
    output_dir = tmp_path / "out"
    unaffected_files = set(output_dir.glob("**/day=2024-03-20/part-*"))
    hosts = spark.sql(
        "SELECT explode(array('gone', 'gone', 'stays ', 'N/A', NULL)) AS host"
    )

    assert expire_published(spark, destination) == {"2024-03-01"}
    with stopping_at(CsvFolders, "refresh", call=1), pytest.raises(SimulatedCrash):
        erase_published(spark, destination, hosts)
    with pytest.raises(DataCheckError, match="half-written"):
        attach_tables(spark, destination.root, "halfway")
    erase_published(spark, destination, hosts)
    assert expire_published(spark, destination) == set()

    retained = [
        (day, 2, 1, 1, 1, 1) for day in (date(2024, 3, 20), date(2024, 3, 22), None)
    ]
    assert_rows_equal(
        count_rows_by_day(spark, destination, PUBLISHED_TABLES),
        [(date(2024, 3, 1), 0, 0, 0, 1, 1), *retained],
    )
    assert all(
        copy.matches
        for copy in compare_copies(spark, destination, PUBLISHED_TABLES).collect()
    )
    assert spark.table(RAW_TABLE).count() == 6
    assert set(output_dir.glob("**/day=2024-03-20/part-*")) == unaffected_files
    assert not [
        file for file in output_dir.glob("**/part-*") if b"gone" in file.read_bytes()
    ]
    assert not [
        file
        for file in output_dir.glob("**/part-*.gz")
        if b"gone" in gzip.decompress(file.read_bytes())
    ]


def test_new_run_supersedes_interrupted_maintenance_and_live_roots_are_rejected(
    spark, tmp_path
):
    destination = published(spark, tmp_path, [line("old", 1), line("new", 20)])
    with stopping_at(CsvFolders, "refresh"), pytest.raises(SimulatedCrash):
        expire_published(spark, destination)
    published(spark, tmp_path, [line("old", 1)])
    expire_published(spark, destination)
    assert_rows_equal(
        count_rows_by_day(spark, destination, PUBLISHED_TABLES),
        [(date(2024, 3, 1), 1, 1, 1, 1, 1)],
    )

    Path(destination.root, LIVE_FOLDER).mkdir()
    with pytest.raises(ValueError, match="live tables"):
        expire_published(spark, destination)


def test_compaction_meets_target_file_size_and_preserves_rows(spark, tmp_path):
    destination = published(
        spark, tmp_path, [line(f"host{i}", 5) for i in range(20_000)]
    )
    table_dir = Path(destination.table_path(RAW_TABLE))
    assert len(list(table_dir.glob("*/*.parquet"))) > 4
    compact_published(spark, destination, target_bytes=130_000)
    sizes = [file.stat().st_size for file in table_dir.glob("*/*.parquet")]
    assert len(sizes) == 2 and all(65_000 < size <= 130_000 for size in sizes)
    assert all(
        copy.matches
        for copy in compare_copies(spark, destination, [RAW_TABLE]).collect()
    )


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory) -> Destination:
    lines = [line(f"host{i}", 5 + i % 2) for i in range(4000)]
    return published(spark, tmp_path_factory.mktemp("two_days"), lines)


def test_partitioned_csv_exports_are_compressed_unless_disabled(spark, two_days):
    csv_dir = Path(two_days.csv_path(RAW_TABLE))
    compressed = [file.read_bytes() for file in csv_dir.glob("*/*.csv.gz")]
    with default_setting(spark, "spark.logstrata.csv.compression", "none"):
        two_days.export(two_days.read(spark, RAW_TABLE), RAW_TABLE)
    uncompressed = b"".join(file.read_bytes() for file in csv_dir.glob("*/*.csv"))
    assert 0 < sum(map(len, compressed)) < len(uncompressed) / 4
    assert set(gzip.decompress(b"".join(compressed)).splitlines()) == set(
        uncompressed.splitlines()
    )


def test_curated_job_avoids_shuffle_for_day_partitioned_input(spark, two_days):
    with recorded_plans() as plans:
        run_curated_job(spark, Source(two_days.table_path(CLEANSED_TABLE)), two_days)
    assert ["Exchange" in plan for plan in plans if "user_agent" in plan] == [False] * 3
    assert_rows_equal(
        two_days.read(spark, CURATED_TABLE),
        two_days.read(spark, CLEANSED_TABLE).drop("referer"),
    )
    assert len(list(Path(two_days.table_path(CURATED_TABLE)).glob("*/*.parquet"))) == 2


def test_compaction_shuffles_once(spark, tmp_path, two_days):
    destination = Destination(str(tmp_path), by_day=True)
    raw_df = two_days.read(spark, RAW_TABLE)
    for table in PUBLISHED_TABLES:
        destination.store(
            (
                raw_df.repartition(6)
                if table == RAW_TABLE
                else two_days.read(spark, table)
            ),
            table,
        )
    with recorded_plans() as plans:
        compact_published(spark, destination)
    assert sum("Exchange" in plan for plan in plans) == 1
    assert len(list(Path(destination.table_path(RAW_TABLE)).glob("*/*.parquet"))) == 2
    assert_rows_equal(destination.read(spark, RAW_TABLE), raw_df)


def test_partition_write_tasks_have_bounded_input_size(spark, tmp_path):
    spark.range(0, 1_000_000, 1, 4).selectExpr(
        "id", "rand(1) a", "rand(2) b", "rand(3) c", "rand(4) d"
    ).write.parquet(f"{tmp_path}/large")
    df = spark.read.parquet(f"{tmp_path}/large").select("id")
    with default_setting(spark, "spark.sql.files.minPartitionNum", 1):
        FolderWarehouse(str(tmp_path)).load(df, "copy", UNPARTITIONED)
    assert len(list(tmp_path.glob("copy/*/*.parquet"))) == 2


def test_attach_tables_copies_no_data_and_rejects_incomplete_output(spark, tmp_path):
    destination = published(spark, tmp_path, [LINE], by_day=False)
    files = set(tmp_path.glob("**/*"))
    for _ in range(2):
        attach_tables(spark, destination.root, "later")
    assert set(tmp_path.glob("**/*")) == files
    for table, schema in PUBLISHED_TABLES.items():
        attached_df = spark.sql(f"SELECT * FROM later.{table}")
        assert (attached_df.schema, attached_df.count()) == (schema, 1)
    with pytest.raises(ValueError, match="not published by day"):
        expire_published(spark, destination)

    spark.sql("DROP TABLE later.rawtable")
    spark.range(1).write.saveAsTable("later.rawtable")
    with pytest.raises(ValueError, match="another table"):
        attach_tables(spark, destination.root, "later")
    published(spark, tmp_path, [LINE], stop_after="raw")
    for root in (destination.root, f"{tmp_path}/absent"):
        with pytest.raises(DataCheckError):
            attach_tables(spark, root, "never")
    assert not spark.catalog.databaseExists("never")


def test_builtin_queries_can_publish_to_persistent_destination(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.logstrata.output", str(tmp_path))
    session.conf.set("spark.logstrata.database", "lasting")
    preview_limit(session, awkward_dir)
    assert all(
        str(tmp_path) in file for file in session.table("lasting.rawtable").inputFiles()
    )
    temp_destination = configured_destination(session, throwaway=True)
    assert (
        temp_destination.root != str(tmp_path)
        and temp_destination.database != "lasting"
    )


@pytest.mark.parametrize(
    "commit", [1, 3], ids=["after the register", "after the cleansed layer"]
)
def test_nightly_load_reads_only_new_files_and_resumes_interrupted_run(
    spark, tmp_path, commit
):
    def load_new_files() -> int:
        return LogFileLoader(spark, f"{tmp_path}/out").load(str(landing_dir))

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "b.log").write_text(f"\n{line('one', 1)}")
    (landing_dir / "empty.log").touch()
    with stopping_at(VersionedTable, "commit", commit), suppress(SimulatedCrash):
        load_new_files()
    assert load_new_files() == 0
    (landing_dir / "b.log").write_text(line("changed after it was loaded", 1))
    (landing_dir / "a.log").write_text(f"{line('one', 1)}\n{line('two', 1)}")
    assert load_new_files() == 1

    loader = LogFileLoader(spark, f"{tmp_path}/out")
    lineage_df = loader.traced(loader.layers.curated.read()).select(
        "source_file", "line_no", "host"
    )
    assert_rows_equal(
        lineage_df, [("b.log", 1, "N/A"), ("b.log", 2, "one"), ("a.log", 2, "two")]
    )
    assert loader.raw.read().count() == 4
    assert_rows_equal(
        loader.layers.totals.read(), [(None, 1, 0, 0, 0), ("2024-03-01 3", 2, 2, 0, 0)]
    )
