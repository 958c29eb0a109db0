"""Retention, erasure and compaction for the day-partitioned tables published by the layer jobs.

Each job opens a root independently and overwrites whole day partitions in every target. New rows are staged under
``root/_pending`` first, so an interrupted overwrite loses no data: the next job on that root completes it.
"""

import logging
from collections.abc import Mapping, Sequence, Set
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import chain
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.errors import check_row_count
from logstrata.operators.hourly import totals_over_hosts
from logstrata.operators.lookup import lookup_join
from logstrata.plans.maintenance import (
    RETENTION_DAYS,
    TARGET_FILE_BYTES,
    find_expired_partitions,
)
from logstrata.plans.publish import DAY_PARTITIONING, LIVE_FOLDER, Destination
from logstrata.schemas import (
    CLEANSED_TABLE,
    CURATED_TABLE,
    MISSING,
    PER_HOST_TABLE,
    PUBLISHED_TABLES,
    RAW_TABLE,
    TEXT,
    TOTALS_TABLE,
    build_schema,
)
from logstrata.session import run_concurrently, limit_listing_parallelism
from logstrata.sources.files import Folder
from logstrata.sources.partitioning import sortable_splits
from logstrata.sources.scratch import Scratch
from logstrata.sources.versioned import contains_versioned_tables

log = logging.getLogger(__name__)

_DETAIL_TABLES = (RAW_TABLE, CLEANSED_TABLE, CURATED_TABLE)

# Chunks of this size compress about as well as the final files, so they can be used to estimate a day's file count.
_CHUNK_BYTES = 32 * 2**20


class PublishedTable:
    """A published table that supports overwriting individual day partitions."""

    def __init__(self, spark: SparkSession, destination: Destination, name: str):
        root = Folder(spark, destination.root)
        if contains_versioned_tables(root) or root.has(LIVE_FOLDER):
            raise ValueError(
                f"{destination.root} holds copies of live tables, which would undo any upkeep"
            )
        self._spark = spark
        self._destination = destination
        self._name = name
        self._pending = destination.pending(spark, name)

    def read(self) -> DataFrame:
        """Complete any interrupted overwrite, then read the table with its ``day`` column for partition pruning."""
        self._finish()
        schema = build_schema(PUBLISHED_TABLES[self._name], day=TEXT)
        with limit_listing_parallelism(self._spark):
            df = self._spark.read.schema(schema).parquet(
                self._destination.table_path(self._name)
            )
        if (
            self._destination.catalog.partition_column(self._spark, self._name) != "day"
            and not df.isEmpty()
        ):
            raise ValueError(
                f"{self._destination.table_path(self._name)} was not published by day"
            )
        return df

    def replace(self, days: Set[str], rows: DataFrame) -> None:
        """Overwrite the partitions in ``days`` with the matching records from ``rows``."""
        if not days:
            return
        with sortable_splits(self._spark):
            staged_folders = self._pending.stage(rows.filter(F.col("day").isin(days)))
        self._switch(days, staged_folders)

    def compact(self, bytes_by_day: Mapping[str, int], target_bytes: int) -> None:
        """Compact day partitions, given with their current sizes, into Parquet files of about ``target_bytes``."""
        if not bytes_by_day:
            return
        df = self.read().filter(F.col("day").isin(*bytes_by_day))
        day_dfs = [
            df.filter(F.col("day") == day).coalesce(ceil(size / _CHUNK_BYTES))
            for day, size in bytes_by_day.items()
        ]
        with sortable_splits(self._spark):
            staged_folders = list(
                chain(
                    *run_concurrently(
                        self._spark,
                        *[partial(self._pending.stage, day_df) for day_df in day_dfs],
                    )
                )
            )
        check_row_count(
            f"compacted days of {self._name}",
            self._pending.read_folders(staged_folders).count(),
            df.count(),
        )
        self._switch(bytes_by_day.keys(), staged_folders, target_bytes)

    def _switch(
        self,
        days: Set[str],
        staged_folders: Sequence[str],
        target_bytes: int | None = None,
    ) -> None:
        self._pending.commit(
            staged_folders, notes={"days": sorted(days), "compact_to": target_bytes}
        )
        self._finish()
        log.info("replaced %d days of %s", len(days), self._name)

    def _finish(self) -> None:
        if not self._pending.notes.get("days"):
            return
        days = set(self._pending.notes["days"])
        target_bytes = self._pending.notes["compact_to"]
        targets = (
            [replace(self._destination.catalog, file_bytes=target_bytes)]
            if target_bytes
            else self._destination.targets
        )
        run_concurrently(
            self._spark,
            *[
                partial(target.refresh, self._pending, self._name, days)
                for target in targets
            ],
        )
        self._pending.commit(replacing=days, notes={"days": []})
        self._pending.sweep()


def expire_published(
    spark: SparkSession,
    destination: Destination,
    retention_days: int = RETENTION_DAYS,
    today: date = date.max,
) -> set[str]:
    """Delete expired days from the raw, cleansed and curated tables, and return those days.

    ``find_expired_partitions`` determines which days have expired. Both hourly aggregates retain all days.
    """
    tables = [PublishedTable(spark, destination, name) for name in _DETAIL_TABLES]
    days_per_table = run_concurrently(
        spark, *[partial(_collect_days, table.read()) for table in tables]
    )
    expired = find_expired_partitions(
        set().union(*days_per_table), retention_days, today
    )
    tasks = [
        partial(table.replace, expired & days, table.read().limit(0))
        for table, days in zip(tables, days_per_table)
    ]
    run_concurrently(spark, *tasks)
    return expired


def erase_published(
    spark: SparkSession, destination: Destination, hosts: DataFrame
) -> None:
    """Erase the hosts from all five tables by exact match. Null and ``N/A`` identify no client and are ignored."""

    def erase_from_table(name: str) -> None:
        table = PublishedTable(spark, destination, name)
        flagged_df = lookup_join(table.read(), hosts_to_erase, ["host"])
        table.replace(
            _collect_days(flagged_df.filter("listed")),
            flagged_df.filter("listed IS NULL"),
        )

    with Scratch(spark) as scratch:
        valid_hosts = hosts.filter(F.col("host") != MISSING).select(
            "host", F.lit(True).alias("listed")
        )
        hosts_to_erase = scratch.store(valid_hosts.distinct())
        run_concurrently(
            spark,
            *[
                partial(erase_from_table, name)
                for name in (*_DETAIL_TABLES, PER_HOST_TABLE)
            ],
        )

        # Diff against recomputed totals instead of tracking this run's deletes, so that an earlier run
        # interrupted before it updated the totals is also repaired.
        table = PublishedTable(spark, destination, TOTALS_TABLE)
        expected_df = scratch.store(
            DAY_PARTITIONING[TOTALS_TABLE].label(
                totals_over_hosts(destination.read(spark, PER_HOST_TABLE))
            )
        )
        table.replace(_collect_days(table.read().exceptAll(expected_df)), expected_df)


def compact_published(
    spark: SparkSession, destination: Destination, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each Parquet day partition that has more than twice the files it needs at the target file size."""

    def compact_table(name: str) -> None:
        table = PublishedTable(spark, destination, name)
        files = (
            table.read()
            .select("day", "_metadata.file_path", "_metadata.file_size")
            .distinct()
        )
        day_stats = files.groupBy("day").agg(F.count("*"), F.sum("file_size")).collect()
        table.compact(
            {
                day: size
                for day, count, size in day_stats
                if count > 2 * ceil(size / target_bytes)
            },
            target_bytes,
        )

    run_concurrently(
        spark, *[partial(compact_table, name) for name in PUBLISHED_TABLES]
    )


def _collect_days(rows: DataFrame) -> set[str]:
    return {day for (day,) in rows.select("day").distinct().collect()}
