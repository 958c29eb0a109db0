"""Idempotent batch writes to versioned tables.

A table commits the batch ID atomically with the batch's rows. A job that updates several tables can therefore safely
retry a batch after a failure: tables that have already committed it skip the write.
"""

from collections.abc import Sequence, Set
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.functions.slots import may_overlap_buckets
from logstrata.operators.relational import sum_counts_by_key, anti_join, unseen
from logstrata.sources.scratch import Scratch
from logstrata.sources.versioned import VersionedTable, partition_of

# Compact a partition's small folders each time it gains this many folders. Each folder is compacted at most once.
MAX_FOLDERS = 32
SMALL_FOLDER_BYTES = 32 * 2**20
_MERGED = "data-merged"

# Retain replaced files for this many batches so that readers of older snapshots can finish.
KEPT_VERSIONS = 10


class LoadId(int):
    """A batch ID that may arrive out of order. Plain integer IDs, such as streaming batch IDs, always increase."""


class StagedBatch(NamedTuple):
    """Materialized rows with their target partitions and, if the target table uses them, their time slots."""

    rows: DataFrame
    partitions: Set[str]
    slots: Set[int] = frozenset()


class TableChange(NamedTuple):
    """The folders that a batch ``added`` to a table and the partitions that it ``replaced``."""

    added: Sequence[str] = ()
    replaced: Sequence[str] = ()
    is_first: bool = False

    @property
    def partitions(self) -> set[str]:
        """All partitions modified by the batch."""
        return {*map(partition_of, self.added), *self.replaced}

    @property
    def extended(self) -> set[str]:
        """The partitions that were only appended to."""
        return self.partitions.difference(self.replaced)


def stage(scratch: Scratch, rows: DataFrame, table: VersionedTable) -> StagedBatch:
    """Materialize rows for ``table``, collecting the affected partitions and time slots in the same pass."""
    exprs = {"partitions": table.partitioning.of_row()} | (
        {"slots": "slot"} if "slot" in table.schema.names else {}
    )
    staged_df, metrics = scratch.store_measured(
        rows, *[F.collect_set(expr).alias(name) for name, expr in exprs.items()]
    )
    return StagedBatch(
        staged_df, **{name: set(values) for name, values in metrics.items()}
    )


def read_overlapping_rows(table: VersionedTable, staged: StagedBatch) -> DataFrame:
    """Read the rows that could share a timestamp with a staged row. The table must have a ``slot`` column."""
    return table.read(staged.partitions).filter(may_overlap_buckets(staged.slots))


def is_applied(table: VersionedTable, batch: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    if isinstance(batch, LoadId):
        return batch in table.notes.get("loads", [])
    return "batch" in table.notes and table.notes["batch"] >= batch


def get_batch_change(table: VersionedTable, batch: int) -> TableChange:
    """Return the batch's change if it is the table's latest, otherwise an empty one. Persists across restarts."""
    return (
        TableChange(*table.notes["change"])
        if table.notes.get("batch") == batch
        else TableChange()
    )


def read_added_rows(table: VersionedTable, batch: int) -> DataFrame:
    """Read the rows written by the batch, if it is the table's latest."""
    return table.read_folders(get_batch_change(table, batch).added)


def write_idempotent(
    table: VersionedTable,
    rows: DataFrame,
    batch: int,
    replacing: Set[str] = frozenset(),
    arrange: bool = True,
    **notes: Any,
) -> None:
    """Write rows, overwriting the partitions in ``replacing``, unless the batch is already committed.

    Also compacts small folders and vacuums replaced ones, so that neither accumulates in a long-lived table.
    """
    if is_applied(table, batch):
        return
    for partition in TableChange(*table.notes.get("change", ())).extended - replacing:
        _merge_small_folders(table, partition)
    if isinstance(batch, LoadId):
        notes["loads"] = [*table.notes.get("loads", []), batch]
    change = TableChange(
        table.stage(rows, arrange=arrange),
        sorted(replacing),
        "batch" not in table.notes,
    )
    table.commit(
        change.added, change.replaced, {"batch": batch, "change": change, **notes}
    )
    table.sweep(KEPT_VERSIONS)


def _merge_small_folders(table: VersionedTable, partition: str) -> None:
    """Compact small folders only once, so an appended row is written at most twice. Replicas need no update."""
    folders = table.folders_of([partition])
    appended = list(
        takewhile(lambda folder: not folder.startswith(_MERGED), reversed(folders))
    )
    if len(appended) % MAX_FOLDERS:
        return
    small_folders = [
        folder
        for folder in appended[:MAX_FOLDERS]
        if table.size_of([folder]) < SMALL_FOLDER_BYTES
    ]
    if len(small_folders) > 1:
        compacted = table.stage(
            table.read_folders(small_folders), arrange=True, label=_MERGED
        )
        table.commit(
            [folder for folder in folders if folder not in small_folders] + compacted,
            replacing=[partition],
        )


def insert_new_keys(
    ledger: VersionedTable, staged: StagedBatch, key: Sequence[str], batch: int
) -> None:
    """Append the rows whose key is not yet in the ledger, tagged with their ``batch`` ID.

    Keys must be unique within the batch, and a key must always have the same timestamp. Only the ledger's key columns
    within the batch's time slots are read.
    """
    if is_applied(ledger, batch):
        return
    new_df = unseen(staged.rows, read_overlapping_rows(ledger, staged), key)
    write_idempotent(
        ledger, new_df.withColumn("batch", F.lit(int(batch)).cast("long")), batch
    )


def read_inserted_rows(
    ledger: VersionedTable, partitions: Set[str], batch: int
) -> DataFrame:
    """Read the rows that ``insert_new_keys`` appended for a batch. The result is stable across retries."""
    return ledger.read(partitions).filter(F.col("batch") == int(batch))


def upsert_counts(
    table: VersionedTable, staged: StagedBatch, key: Sequence[str], batch: int
) -> None:
    """Upsert a batch's counts (one row per key), incrementing existing keys and inserting new ones."""
    if is_applied(table, batch):
        return
    overlap = table.partitions & staged.partitions
    counts_df = (
        sum_counts_by_key(key, table.read(overlap), staged.rows)
        if overlap
        else staged.rows
    )
    write_idempotent(table, counts_df, batch, replacing=overlap)


def replace_rows(
    table: VersionedTable,
    deletes: StagedBatch,
    inserts_df: DataFrame,
    key: Sequence[str],
    batch: int,
) -> None:
    """Delete the keys in ``deletes`` and insert ``inserts_df``. Only partitions with deletions are rewritten."""
    write_idempotent(
        table,
        build_replacement_rows(table, deletes, inserts_df, key),
        batch,
        replacing=deletes.partitions,
    )


def build_replacement_rows(
    table: VersionedTable,
    deletes: StagedBatch,
    inserts_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return the rows in the partitions of ``deletes``, excluding its keys, unioned with ``inserts_df``."""
    if not deletes.partitions:
        return inserts_df
    return anti_join(table.read(deletes.partitions), deletes.rows, key).unionByName(
        inserts_df.select(*table.schema.names)
    )
