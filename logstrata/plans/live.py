"""Incrementally maintain the tables derived from the raw layer and sync them to warehouse targets."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logstrata.operators.cleanse import curate
from logstrata.operators.hourly import hourly_per_host, hourly_totals
from logstrata.operators.relational import sum_counts_by_key
from logstrata.plans.batches import get_batch_change, is_applied, write_idempotent
from logstrata.plans.incremental import ROW_ID, CleansedLayer
from logstrata.schemas import (
    CLEANSED_TABLE,
    CURATED_TABLE,
    HOURLY_PER_HOST,
    HOURLY_TOTALS,
    PER_HOST_TABLE,
    TOTALS_TABLE,
    TYPED_FIELDS,
    build_schema,
    without,
)
from logstrata.session import run_concurrently
from logstrata.sources.partitioning import (
    Partitioning,
    by_day,
    by_hour,
    day_of_partition,
)
from logstrata.sources.versioned import VersionedTable, partition_of
from logstrata.sources.warehouse import Warehouse

# ``by_hour`` or ``by_day``: the partition granularity, which determines how much is rewritten when a row changes.
PartitioningFactory = Callable[[str], Partitioning]

# Internal columns that are not published to warehouse targets.
METADATA_COLUMNS = ("slot", "batch", "raw_key", "outcome")


class DerivedLayers:
    """The cleansed and curated layers and both hourly aggregates under ``root``, updated incrementally.

    Changes to the cleansed layer propagate downstream: added rows are applied incrementally, and a partition is
    recomputed only if it was rewritten upstream. See ``CleansedLayer`` for ``id_schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        id_schema: StructType = ROW_ID,
        unit: PartitioningFactory = by_hour,
    ):
        self.cleansed = CleansedLayer(
            spark, f"{root}/{CLEANSED_TABLE}", id_schema, unit("timestamp")
        )
        curated_schema = without(
            build_schema(id_schema, TYPED_FIELDS), "broker_time", "referer"
        )
        self.curated = VersionedTable(
            spark, f"{root}/{CURATED_TABLE}", curated_schema, unit("timestamp")
        )
        self.per_host = VersionedTable(
            spark, f"{root}/{PER_HOST_TABLE}", HOURLY_PER_HOST, unit("day_hour")
        )
        self.totals = VersionedTable(
            spark, f"{root}/{TOTALS_TABLE}", HOURLY_TOTALS, by_day("day_hour")
        )
        self.tables = {
            CLEANSED_TABLE: self.cleansed.table,
            CURATED_TABLE: self.curated,
            PER_HOST_TABLE: self.per_host,
            TOTALS_TABLE: self.totals,
        }

    def apply(self, raw_df: DataFrame, batch: int) -> None:
        """Idempotently apply a batch of raw rows to all four tables."""
        change = self.cleansed.merge(raw_df, batch)
        added_df = self.cleansed.table.read_folders(change.added)
        replaced_partitions = set(change.replaced)
        per_host_df = sum_counts_by_key(
            ["day_hour", "host"],
            self.per_host.read(change.extended),
            hourly_per_host(added_df),
        )
        affected_days = set(map(day_of_partition, change.partitions))
        retained_totals_df = self.totals.read(affected_days).filter(
            ~self.per_host.partitioning.of_row().isin(replaced_partitions)
        )
        totals_df = sum_counts_by_key(
            ["day_hour"], retained_totals_df, hourly_totals(added_df)
        )
        run_concurrently(
            self.totals.spark,
            lambda: write_idempotent(
                self.curated, curate(added_df), batch, replacing=replaced_partitions
            ),
            lambda: write_idempotent(
                self.per_host, per_host_df, batch, replacing=change.partitions
            ),
            lambda: write_idempotent(
                self.totals, totals_df, batch, replacing=affected_days
            ),
        )


@contextmanager
def publishing(
    tables: Mapping[str, VersionedTable], targets: Sequence[Warehouse], batch: int
) -> Iterator[None]:
    """Wrap a block that applies a batch to the tables, then publish the batch's changes to each target."""
    already_applied = {name: is_applied(table, batch) for name, table in tables.items()}
    yield
    tasks = [
        partial(_send, target, name, tables[name], batch, already_applied[name])
        for name in tables
        for target in targets
    ]
    run_concurrently(next(iter(tables.values())).spark, *tasks)


def _send(
    target: Warehouse, name: str, table: VersionedTable, batch: int, is_repeat: bool
) -> None:
    change = get_batch_change(table, batch)
    layer = table.without(*METADATA_COLUMNS)
    if change.is_first:
        target.load(layer.read(), name, layer.partitioning)
        return
    # The target's state is unknown after a mid-batch failure, so appending on retry could create duplicates.
    append_partitions = set() if is_repeat else change.extended
    if change.partitions - append_partitions:
        target.refresh(layer, name, change.partitions - append_partitions)
    if append_partitions:
        target.extend(
            layer,
            name,
            [
                folder
                for folder in change.added
                if partition_of(folder) in append_partitions
            ],
        )
