"""Tests for incremental loads: idempotency, crash recovery and preserving unaffected partitions."""

from itertools import product

import pytest

from logstrata.operators.cleanse import cleanse
from logstrata.operators.hourly import totals_over_hosts
from logstrata.plans import sql
from logstrata.plans.incremental import (
    CleansedLayer,
    HourlyCounts,
    backfill_days,
    merge_arrivals,
    upsert_hourly_counts,
)
from logstrata.schemas import ARRIVALS, RAW
from logstrata.sources.partitioning import by_day
from logstrata.sources.tables import load
from logstrata.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import SimulatedCrash, stopping_at
from tests.plans import rows_written
from tests.samples import make_dataframe, make_raw_row

NEXT_DAY = "06/Mar/2024:12:00:00"


@pytest.fixture
def loads(spark, awkward_dir):
    return load(spark, awkward_dir, "raw_requests"), load(
        spark, awkward_dir, "raw_arrivals"
    )


def test_merge_recovers_from_crash_and_is_idempotent(awkward_dir, loads, tmp_path):
    with stopping_at(VersionedTable, "commit", call=2), pytest.raises(SimulatedCrash):
        merge_arrivals(*loads, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            merge_arrivals(*loads, str(tmp_path)),
            awkward_dir,
            sql.MERGE_CLEANSED_ARRIVALS,
        )


def test_partition_is_rewritten_only_when_a_row_is_replaced(spark, tmp_path):
    layer = CleansedLayer(spark, str(tmp_path))
    layer.start_from(
        make_dataframe(spark, RAW, [make_raw_row(10), make_raw_row(20, NEXT_DAY)])
    )
    (retained_folder,), (replaced_folder,) = layer.table.folders.values()

    batch_df = make_dataframe(
        spark,
        RAW,
        [make_raw_row(11), make_raw_row(12, method="POST"), make_raw_row(19, NEXT_DAY)],
    )
    assert (
        layer.merge(batch_df, 1).partitions
        == layer.merge(batch_df, 1).partitions
        == {"2024-03-05T12", "2024-03-06T12"}
    )
    assert (
        retained_folder in layer.table.folders_of()
        and replaced_folder not in layer.table.folders_of()
    )
    assert layer.merge(batch_df, 2).partitions == set()
    assert_rows_equal(
        layer.read().select("row_id", "outcome"),
        [(10, "kept"), (12, "inserted"), (19, "updated")],
    )

    layer.merge(
        make_dataframe(
            spark, RAW, [make_raw_row(2, method="POST"), make_raw_row(3, NEXT_DAY)]
        ),
        3,
    )
    assert_rows_equal(
        layer.read().select("row_id", "outcome"),
        [(10, "kept"), (2, "inserted"), (3, "updated")],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (merge_arrivals, sql.MERGE_CLEANSED_ARRIVALS),
        (upsert_hourly_counts, sql.UPSERT_HOURLY_PER_HOST),
    ],
    ids=["merge", "upsert"],
)
def test_out_of_order_batch_is_applied(awkward_dir, loads, tmp_path, job, statement):
    raw_df, arrivals_df = loads
    job(raw_df, arrivals_df.filter("batch_no != 2"), str(tmp_path))
    assert_matches_sql(job(raw_df, arrivals_df, str(tmp_path)), awkward_dir, statement)


@pytest.mark.parametrize(
    ("job", "table"),
    [(merge_arrivals, "layer"), (upsert_hourly_counts, "perdevicetable")],
)
def test_single_row_batch_rewrites_only_its_hourly_partition(
    spark, tmp_path, job, table
):
    raw_df = make_dataframe(
        spark,
        RAW,
        [make_raw_row(10 + hour, f"05/Mar/2024:{hour:02}:00:00") for hour in range(24)],
    )
    job(raw_df, make_dataframe(spark, ARRIVALS, []), f"{tmp_path}/layer")
    with rows_written() as row_counts:
        job(
            raw_df,
            make_dataframe(spark, ARRIVALS, [make_raw_row(1, batch_no=1)]),
            f"{tmp_path}/layer",
        )
    assert row_counts[table] == 1


def test_keys_that_collide_after_cleansing_stay_distinct_across_batches(
    spark, tmp_path
):
    times = [
        NEXT_DAY,
        NEXT_DAY.upper(),
        NEXT_DAY.lower(),
        "30/Feb/2024:12:00:00",
        "junk",
        None,
    ]
    keys = list(product([None, "N/A"], times, [None, "N/A"]))
    rows = [
        make_raw_row(row_id, time, host=host, method=method)
        for row_id, (host, time, method) in enumerate(keys * 2)
    ]
    layer = CleansedLayer(spark, str(tmp_path))
    for batch_no in range(5):
        layer.merge(make_dataframe(spark, RAW, rows[batch_no::5]), batch_no)
    assert layer.read().count() == len(keys)
    assert_rows_equal(
        layer.read().drop("outcome"), cleanse(make_dataframe(spark, RAW, rows))
    )


@pytest.mark.parametrize(
    "commit",
    [3, 4, 5],
    ids=["before the ledger", "before one aggregate", "before the other"],
)
def test_hourly_upsert_recovers_from_mid_batch_crash(
    spark, awkward_dir, loads, tmp_path, commit
):
    with stopping_at(VersionedTable, "commit", commit), pytest.raises(SimulatedCrash):
        upsert_hourly_counts(*loads, str(tmp_path))
    per_host_df = upsert_hourly_counts(*loads, str(tmp_path))
    assert_matches_sql(per_host_df, awkward_dir, sql.UPSERT_HOURLY_PER_HOST)
    assert_rows_equal(
        HourlyCounts(spark, str(tmp_path)).totals.read(), totals_over_hosts(per_host_df)
    )


def test_backfill_matches_full_rebuild(spark, awkward_dir, loads, tmp_path):
    for _ in range(2):
        backfill_days(*loads, str(tmp_path))
    assert_matches_sql(
        CleansedLayer(spark, str(tmp_path)).read(),
        awkward_dir,
        sql.MERGE_CLEANSED_ARRIVALS,
    )


def test_backfill_preserves_files_in_unaffected_partitions(spark, tmp_path):
    raw_df = make_dataframe(spark, RAW, [make_raw_row(1), make_raw_row(2, NEXT_DAY)])
    CleansedLayer(spark, str(tmp_path), partitioning=by_day()).start_from(raw_df)
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*/day=2024-03-05/*")
    }

    replayed_row = make_raw_row(1, method="POST", batch_no=1)
    late_row = make_raw_row(3, NEXT_DAY, method="POST", batch_no=1)
    report_df = backfill_days(
        raw_df, make_dataframe(spark, ARRIVALS, [replayed_row, late_row]), str(tmp_path)
    )
    assert_rows_equal(report_df.drop("day"), [(1, 1, False), (1, 2, True)])
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*/day=2024-03-05/*")
    } == original_mtimes
    assert [
        len(folders)
        for folders in VersionedTable.open(spark, str(tmp_path)).folders.values()
    ] == [1, 1]
