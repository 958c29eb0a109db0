"""Tests for versioned tables with atomic commits."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logstrata.functions.clock import DAY
from logstrata.plans import batches
from logstrata.schemas import CLEANSED, LONG, RAW, build_schema
from logstrata.sources.partitioning import UNDATED, by_day
from logstrata.sources.versioned import VersionedTable
from tests.compare import assert_rows_equal
from tests.plans import rows_written
from tests.samples import make_dataframe, request


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), CLEANSED, by_day())
    table.write(
        make_dataframe(
            spark, CLEANSED, [request(1), request(2, DAY), request(3, timestamp=None)]
        ),
        notes={"batch": 4},
    )
    return table


def test_rows_and_commit_metadata_persist_after_reopening(spark, table):
    reopened = VersionedTable.open(spark, table.path)
    assert reopened.notes == {"batch": 4}
    assert reopened.partitions == {"2024-03-05", "2024-03-06", UNDATED}
    assert_rows_equal(
        reopened.read(["2024-03-06", UNDATED, "1999-01-01"]).select("row_id"),
        [(2,), (3,)],
    )


def test_write_overwrites_specified_partitions_and_appends_to_others(spark, table):
    table.write(
        make_dataframe(spark, CLEANSED, [request(4), request(5, DAY)]),
        replacing=["2024-03-06", UNDATED],
    )
    assert_rows_equal(table.read().select("row_id"), [(1,), (4,), (5,)])


def test_staged_rows_are_not_visible_before_commit(spark, table):
    (staged_folder,) = table.stage(make_dataframe(spark, CLEANSED, [request(4)]))
    assert VersionedTable.open(spark, table.path).read().count() == 3
    assert table.unused_folders() == [f"{table.path}/{staged_folder}"]


def test_concurrent_commit_is_rejected(spark, table):
    VersionedTable.open(spark, table.path).commit(notes={"batch": 5})
    with pytest.raises(FileExistsError):
        table.commit(replacing=table.partitions)


def test_cleanup_preserves_folders_written_by_another_run(spark, table):
    later_writer = VersionedTable.open(spark, table.path)
    later_writer.write(make_dataframe(spark, CLEANSED, [request(4)]))
    existing_folder, new_folder = (
        Path(table.path, folder) for folder in later_writer.folders["2024-03-05"]
    )
    later_writer.commit(replacing=["2024-03-05"])
    later_writer.sweep()
    assert existing_folder.exists() and not new_folder.exists()
    assert later_writer.unused_folders() == [str(existing_folder)]


def test_stale_writer_is_rejected_after_conflicting_version_is_cleaned_up(spark, table):
    other_writer = VersionedTable.open(spark, table.path)
    for _ in range(3):
        other_writer.commit()
    other_writer.sweep()
    with pytest.raises(FileExistsError):
        table.commit()


def test_compaction_rewrites_each_row_at_most_once_and_leaves_no_stale_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_FOLDERS", 3)
    monkeypatch.setattr(batches, "KEPT_VERSIONS", 2)
    table = VersionedTable(
        spark, str(tmp_path), build_schema(CLEANSED, slot=LONG), by_day()
    )
    with rows_written() as written_counts:
        for batch_id in range(14):
            snapshot_df = table.read()
            batches.write_idempotent(
                table,
                make_dataframe(
                    spark, table.schema, [request(batch_id, slot=batch_id * 5 % 7)]
                ),
                batch_id,
            )
            assert snapshot_df.count() == batch_id
            assert batches.get_batch_change(table, batch_id).replaced == []
    assert_rows_equal(
        VersionedTable.open(spark, table.path).read().select("row_id"),
        [(row_id,) for row_id in range(14)],
    )
    assert written_counts.total() == 14 + 12
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("data-*/*/*.parquet")
    ]
    assert sorted(map(len, slots_per_file)) == [1, 1, 3, 3, 3, 3] and all(
        slots == sorted(slots) for slots in slots_per_file
    )
    assert len(list(tmp_path.glob("_versions/*.json"))) == 3


def test_opening_fails_on_schema_mismatch_or_missing_table(spark, table):
    with pytest.raises(ValueError, match="other columns"):
        VersionedTable(spark, table.path, RAW)
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, f"{table.path}/absent")
