"""Tests for reconciliation, compaction, purging and retention."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from logstrata.errors import DataCheckError
from logstrata.functions.clock import DAY
from logstrata.operators.cleanse import cleanse
from logstrata.operators.hourly import hourly_per_host, hourly_totals
from logstrata.plans.audit import reconcile
from logstrata.plans.maintenance import (
    read_archived_totals,
    compact,
    expire_days,
    open_archive,
    purge_hosts,
    retention_report,
)
from logstrata.schemas import CURATED, RAW
from logstrata.sources.partitioning import by_day
from logstrata.sources.tables import load
from logstrata.sources.versioned import VersionedTable
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import SimulatedCrash, stopping_at
from tests.samples import make_dataframe, make_raw_row, request

CORRUPTION_CASES = {
    "repeated row_id": ("cleansed", lambda df: df.withColumn("row_id", F.lit(1))),
    "missing row_id": (
        "cleansed",
        lambda df: df.withColumn("row_id", F.nullif("row_id", F.lit(1))),
    ),
    "lost host": ("per_host", lambda df: df.filter("host = 'other'")),
    "doubled totals": ("totals", lambda df: df.union(df)),
    "rows from nowhere": ("raw", lambda df: df.filter("id = 1")),
}


@pytest.mark.parametrize(
    ("table", "damage"), CORRUPTION_CASES.values(), ids=CORRUPTION_CASES
)
def test_reconcile_raises_on_corrupted_layers(spark, table, damage):
    raw_df = make_dataframe(
        spark, RAW, [make_raw_row(1), make_raw_row(2, host="other")]
    )
    cleansed_df = cleanse(raw_df)
    per_host_df = hourly_per_host(cleansed_df)
    totals_df = hourly_totals(cleansed_df)
    tables = {
        "raw": raw_df,
        "cleansed": cleansed_df,
        "per_host": per_host_df,
        "totals": totals_df,
    }
    with pytest.raises(DataCheckError):
        reconcile(**tables | {table: damage(tables[table])})


@pytest.fixture
def fragmented(spark, sample_dir, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), RAW)
    table.commit(
        table.stage(
            load(spark, sample_dir, "raw_requests").repartition(4), rows_per_file=300
        )
    )
    return table


@pytest.mark.parametrize("order_by", ["id", None])
def test_compaction_writes_files_near_target_size_and_preserves_rows(
    spark, sample_dir, tmp_path, fragmented, order_by
):
    target_bytes = 100_000
    assert compact(fragmented, order_by, target_bytes)
    file_sizes = [file.stat().st_size for file in tmp_path.glob("**/*.parquet")]
    assert all(target_bytes / 2 < size < target_bytes * 2 for size in file_sizes)
    assert_rows_equal(fragmented.read(), load(spark, sample_dir, "raw_requests"))
    assert not compact(fragmented, order_by, target_bytes)


def test_compaction_sorts_fragmented_partitions_and_skips_others(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), CURATED, by_day())
    for row_id in (3, 1, 4, 2):
        table.write(
            make_dataframe(
                spark,
                CURATED,
                [
                    request(row_id),
                    request(-row_id, DAY),
                    request(0, (1 + row_id) * DAY),
                ],
            )
        )
    assert compact(table, "row_id") == {"2024-03-05", "2024-03-06"}
    assert collect_rows(table.read(["2024-03-05"]).select("row_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_rows(table.read(["2024-03-06"]).select("row_id")) == [
        (-4,),
        (-3,),
        (-2,),
        (-1,),
    ]


def test_interrupted_compaction_leaves_table_intact(spark, sample_dir, fragmented):
    with stopping_at(VersionedTable, "commit"), pytest.raises(SimulatedCrash):
        compact(fragmented, "id")
    assert_rows_equal(
        VersionedTable.open(spark, fragmented.path).read(),
        load(spark, sample_dir, "raw_requests"),
    )


def test_compaction_does_not_commit_if_rows_are_lost(fragmented, monkeypatch):
    original_stage = fragmented.stage
    original_folders = fragmented.folders_of()
    monkeypatch.setattr(
        fragmented,
        "stage",
        lambda df, **options: original_stage(df.limit(5), **options),
    )
    with pytest.raises(DataCheckError):
        compact(fragmented, "id")
    assert fragmented.folders_of() == original_folders


def test_purge_deletes_all_host_rows_and_skips_unaffected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), CURATED, by_day())
    rows = [
        request(1),
        request(2, host="gone"),
        request(3, DAY),
        request(4, 2 * DAY, host="gone"),
    ]
    table.write(make_dataframe(spark, CURATED, rows))
    unaffected_folders = table.folders["2024-03-06"]
    assert purge_hosts(table, make_dataframe(spark, CURATED, [rows[1]] * 2)) == {
        "2024-03-05",
        "2024-03-07",
    }
    assert purge_hosts(table, make_dataframe(spark, CURATED, [rows[1]])) == set()
    assert table.folders["2024-03-06"] == unaffected_folders
    assert_rows_equal(
        spark.read.parquet(*map(str, tmp_path.glob("**/*.parquet"))).select("row_id"),
        [(1,), (3,)],
    )


def open_retention_tables(spark, root) -> tuple[VersionedTable, VersionedTable]:
    return VersionedTable(spark, f"{root}/curated", CURATED, by_day()), open_archive(
        spark, f"{root}/old"
    )


def test_expiry_drops_old_partitions_and_preserves_others(spark, tmp_path):
    curated, archive = open_retention_tables(spark, tmp_path)
    rows = [
        request(1),
        request(2, DAY),
        request(3, 14 * DAY),
        request(4, timestamp=None),
    ]
    curated.write(make_dataframe(spark, CURATED, rows))
    retained_files = {
        file
        for file in tmp_path.glob("curated/**/*.parquet")
        if file.parent.name != "day=2024-03-05"
    }
    assert expire_days(curated, archive) == {"2024-03-05"}
    assert expire_days(curated, archive) == set()
    assert set(tmp_path.glob("curated/**/*.parquet")) == retained_files
    assert_rows_equal(read_archived_totals(archive), [("2024-03-05 12", 1, 1, 0, 0)])


@pytest.mark.parametrize("commit", [0, 1], ids=["before archiving", "before removing"])
def test_expiry_counts_rows_exactly_once_despite_crash_and_late_data(
    spark, tmp_path, commit
):
    curated, archive = open_retention_tables(spark, tmp_path)
    curated.write(make_dataframe(spark, CURATED, [request(1), request(2, 20 * DAY)]))
    with stopping_at(VersionedTable, "commit", commit), pytest.raises(SimulatedCrash):
        expire_days(curated, archive)
    for late_row in (request(3), request(4, 3600)):
        curated, archive = open_retention_tables(spark, tmp_path)
        curated.write(make_dataframe(spark, CURATED, [late_row]))
        expire_days(curated, archive)
    expected = [(date(2024, 3, 5), 0, 2, 3), (date(2024, 3, 25), 1, 0, 0)]
    assert_rows_equal(
        retention_report(curated.read(), read_archived_totals(archive)), expected
    )


@pytest.mark.parametrize(("keep_days", "old_day"), [(14, (0, 1, 1)), (30, (1, 0, 0))])
def test_interrupted_expiry_reruns_against_current_table_state(
    spark, tmp_path, keep_days, old_day
):
    curated, archive = open_retention_tables(spark, tmp_path)
    curated.write(make_dataframe(spark, CURATED, [request(1), request(2, 20 * DAY)]))
    with stopping_at(VersionedTable, "commit", call=1), pytest.raises(SimulatedCrash):
        expire_days(curated, archive)
    curated.write(curated.read(), replacing=curated.partitions)
    expire_days(curated, archive, keep_days)
    assert_rows_equal(
        retention_report(curated.read(), read_archived_totals(archive)).drop("day"),
        [old_day, (1, 0, 0)],
    )


def test_future_dated_partition_does_not_trigger_expiry(spark, tmp_path):
    curated, archive = open_retention_tables(spark, tmp_path)
    curated.write(make_dataframe(spark, CURATED, [request(1), request(2, 9000 * DAY)]))
    assert expire_days(curated, archive, today=date(2024, 6, 1)) == set()


def test_archive_cannot_be_shared_between_layers(spark, tmp_path):
    curated, archive = open_retention_tables(spark, tmp_path)
    curated.write(make_dataframe(spark, CURATED, [request(1), request(2, 20 * DAY)]))
    expire_days(curated, archive)
    with pytest.raises(ValueError, match="is the archive of"):
        expire_days(open_retention_tables(spark, tmp_path / "other")[0], archive)
