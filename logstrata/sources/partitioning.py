"""Partitioning schemes for stored tables. A partition is the unit that jobs overwrite."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.clock import DAY, HOUR, QUARTER_HOUR
from logstrata.session import default_setting

# Default partition for rows whose partition value is null.
UNDATED = "none"


class Partitioning(NamedTuple):
    """A partition column name and the SQL expression that computes its value."""

    name: str
    expression: str

    def of_row(self) -> Column:
        """Return each row's partition value as a string column."""
        return F.expr(f"coalesce(cast({self.expression} AS string), '{UNDATED}')")

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.name, self.of_row())

    def gather(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, so a small partition gets one file and a large one many tasks."""
        return (
            self.label(df)
            if self == UNPARTITIONED
            else self.label(df).hint("rebalance", self.name)
        )


# Tables that are always read in full use a single constant partition.
UNPARTITIONED = Partitioning("part", "'all'")
SINGLE_PARTITION = frozenset({"all"})

# Daily partitioning for raw rows, whose timestamp is still a string.
_LOGGED_SECONDS = (
    "unix_seconds(try_to_timestamp(`timestamp` || ' +0000', 'dd/MMM/yyyy:HH:mm:ss Z'))"
)
BY_LOGGED_DAY = Partitioning(
    "day", f"date_from_unix_date(int(floor({_LOGGED_SECONDS} / {DAY})))"
)


def by_day(column: str = "timestamp") -> Partitioning:
    """Partition by the date of a timestamp, date or ``day_hour`` column."""
    return Partitioning("day", f"cast(`{column}` AS date)")


def by_hour(column: str = "timestamp") -> Partitioning:
    """Partition by the hour of a timestamp or ``day_hour`` column, e.g. ``2024-03-05T03``."""
    hour = f"hour(cast(`{column}` AS timestamp_ntz))"
    return Partitioning(
        "hour", f"concat(cast(`{column}` AS date), 'T', lpad({hour}, 2, '0'))"
    )


def by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for tables where a batch can update rows of any age."""
    return Partitioning("bucket", f"pmod(xxhash64(`{column}`), {num_buckets})")


def day_of_partition(partition: str) -> str:
    """Return the date of a daily or hourly partition."""
    return partition.partition("T")[0]


def slots_to_hour_partitions(slots: Iterable[int]) -> set[str]:
    """Return the hourly partitions that contain the given 15-minute slots."""
    return {str(np.datetime64(slot * QUARTER_HOUR // HOUR, "h")) for slot in slots}


def use_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Use all cores even for small inputs, where file count rather than size drives the cost of partitioned writes."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Limit the input split size so that the sort required by a partitioned write fits in each task's memory.

    Log rows take over ten times their on-disk size in memory. The number of small files per task matches the default.
    """
    with default_setting(spark, "spark.sql.files.openCostInBytes", "1m"):
        with default_setting(spark, "spark.sql.files.maxPartitionBytes", "32m"):
            yield
