"""Maintenance jobs for versioned tables: compaction, host purging and data retention."""

import logging
from collections.abc import Set
from datetime import date, timedelta
from functools import partial
from itertools import chain
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.errors import check_row_count
from logstrata.functions.clock import day_of, day_of_label
from logstrata.functions.measures import METHOD_COLUMNS, row_count, sum_columns
from logstrata.operators.hourly import hourly_totals
from logstrata.operators.lookup import lookup_join
from logstrata.operators.relational import sum_counts_by_key
from logstrata.schemas import HOURLY_TOTALS, INT, build_schema
from logstrata.session import run_concurrently
from logstrata.sources.files import Folder
from logstrata.sources.partitioning import UNDATED, Partitioning, day_of_partition
from logstrata.sources.scratch import Scratch
from logstrata.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
RETENTION_DAYS = 14

_SAMPLE_BYTES = 16 * 2**20


def compact(
    table: VersionedTable,
    order_by: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[str]:
    """Compact partitions that have over twice the files needed at the target file size, and return those partitions.

    Files are coalesced without a shuffle, unless rows are sorted by ``order_by`` to enable data skipping on it. Tables
    with a ``slot`` column are sorted by it by default. Row counts are validated before the commit, and readers see
    the old files until then.
    """
    order_by = order_by or ("slot" if "slot" in table.schema.names else None)
    root = Folder(table.spark, table.path)
    partition_sizes = {}
    for partition, folders in table.folders.items():
        size = table.size_of(folders)
        if sum(root.count(f"{folder}/*.parquet") for folder in folders) > 2 * ceil(
            size / target_bytes
        ):
            partition_sizes[partition] = size
    if not partition_sizes:
        return set()

    compaction_ratio = _estimate_compaction_ratio(
        table,
        table.folders_of(partition_sizes),
        order_by,
        min(target_bytes, _SAMPLE_BYTES),
    )

    def compact_partition(partition: str) -> list[str]:
        df = table.read([partition])
        num_files = ceil(partition_sizes[partition] * compaction_ratio / target_bytes)
        expected_count = df.count()
        # Coalesce cannot increase the partition count, so cap the rows per file to split oversized output.
        staged_folders = table.stage(
            _in_files(table, df, num_files, order_by),
            rows_per_file=ceil(1.5 * expected_count / num_files),
        )
        check_row_count(
            f"compacted files of {table.path}",
            table.read_folders(staged_folders).count(),
            expected_count,
        )
        return staged_folders

    compacted_folders = run_concurrently(
        table.spark,
        *[partial(compact_partition, partition) for partition in partition_sizes],
    )
    table.commit(chain.from_iterable(compacted_folders), replacing=partition_sizes)
    table.sweep()
    return set(partition_sizes)


def _in_files(
    table: VersionedTable, df: DataFrame, num_files: int, order_by: str | None
) -> DataFrame:
    if order_by is None:
        return df.coalesce(num_files)
    # Salt with a row hash so that a skewed ``order_by`` value can be split across files.
    repartitioned_df = df.repartitionByRange(
        num_files, order_by, F.xxhash64(*df.columns)
    )
    return repartitioned_df.sortWithinPartitions(table.partitioning.of_row(), order_by)


def _estimate_compaction_ratio(
    table: VersionedTable, folders: list[str], order_by: str | None, sample_bytes: int
) -> float:
    """Estimate the output-to-input size ratio by compacting the first few files, as merged files compress better."""
    root = Folder(table.spark, table.path)
    sample_files = []
    input_bytes = 0
    files = (
        f"{folder}/{name}"
        for folder in folders
        for name in root.names("part-", within=folder)
    )
    while input_bytes < sample_bytes and (file := next(files, None)):
        sample_files.append(file)
        input_bytes += root.size(file)
    with Scratch(table.spark) as scratch:
        scratch.store(_in_files(table, table.read_folders(sample_files), 1, order_by))
        return scratch.size() / input_bytes


def purge_hosts(table: VersionedTable, hosts_df: DataFrame) -> set[str]:
    """Delete all rows for the given hosts from a table, and return the rewritten partitions.

    Partitions without matching rows are left untouched. Replaced folders written by an earlier run remain on disk as
    the table's ``unused_folders``; delete those too if the rows must be permanently erased.
    """
    should_purge = F.isnotnull("listed")
    with Scratch(table.spark) as scratch:
        purge_list_df = scratch.store(
            hosts_df.select("host", F.lit(True).alias("listed")).distinct()
        )
        host_partitions_df = (
            table.read()
            .select("host", table.partitioning.of_row().alias("partition"))
            .distinct()
        )
        affected_partitions = set(
            host_partitions_df.join(purge_list_df, "host")
            .agg(F.collect_set("partition"))
            .first()[0]
        )
        if affected_partitions:
            table.write(
                lookup_join(
                    table.read(affected_partitions), purge_list_df, ["host"]
                ).filter(~should_purge),
                replacing=affected_partitions,
            )
            table.sweep()
    return affected_partitions


def open_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of hourly totals for one layer's expired days, partitioned by expiry ``run``."""
    return VersionedTable(
        spark, path, build_schema(HOURLY_TOTALS, run=INT), Partitioning("expiry", "run")
    )


def read_archived_totals(archive: VersionedTable) -> DataFrame:
    """Return one row per archived hour, summed across runs because late-arriving rows are archived by a later run."""
    return (
        archive.read()
        .groupBy("day_hour")
        .agg(*sum_columns("no_of_clients", *METHOD_COLUMNS))
    )


def find_expired_partitions(
    partitions: Set[str], retention_days: int, today: date
) -> set[str]:
    """Return the partitions older than the latest ``retention_days`` calendar days in the data.

    Rows without a timestamp never expire. Days after ``today`` are retained but do not move the cutoff, so that a
    single future-dated row caused by clock skew cannot expire everything else.
    """
    if retention_days < 1:
        raise ValueError("keep_days must be at least 1")
    days = {
        day
        for day in map(day_of_partition, partitions - {UNDATED})
        if day <= str(today)
    }
    cutoff_date = (
        str(date.fromisoformat(max(days)) - timedelta(retention_days - 1))
        if days
        else ""
    )
    return {
        partition for partition in partitions - {UNDATED} if partition < cutoff_date
    }


def expire_days(
    curated: VersionedTable,
    archive: VersionedTable,
    retention_days: int = RETENTION_DAYS,
    today: date = date.max,
) -> set[str]:
    """Roll up data older than the latest ``retention_days`` days to hourly totals; drop and return its partitions.

    The archive is written first, and the run counter advances only in the commit that drops the partitions. If the job
    fails in between, the next run reuses the run ID and overwrites its totals. This prevents double counting even if
    the layer has changed in the meantime.
    """
    expired = find_expired_partitions(curated.partitions, retention_days, today)
    run_id = curated.notes.get("expiry_runs", 0) + 1
    layer_uri = Folder(curated.spark, curated.path).uri()
    if archive.notes.get("layer", layer_uri) != layer_uri:
        raise ValueError(f"{archive.path} is the archive of {archive.notes['layer']}")
    if expired or str(run_id) in archive.partitions:
        totals_df = hourly_totals(curated.read(expired)).withColumn(
            "run", F.lit(run_id)
        )
        archive.write(totals_df, replacing=[str(run_id)], notes={"layer": layer_uri})
        curated.commit(replacing=expired, notes={"expiry_runs": run_id})
        curated.sweep()
        log.info("archived and removed %d partitions", len(expired))
    return expired


def retention_report(curated_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return daily counts of retained detail rows, archived hours and archived requests."""
    return sum_counts_by_key(
        ["day"],
        curated_df.groupBy(day_of().alias("day")).agg(row_count("detail_rows")),
        archive_df.groupBy(day_of_label().alias("day")).agg(
            row_count("archived_hours"),
            F.sum("no_of_clients").alias("archived_requests"),
        ),
    )
