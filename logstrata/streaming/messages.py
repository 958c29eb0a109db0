"""Deduplicate redelivered broker messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logstrata.functions.slots import may_overlap_buckets, slot
from logstrata.operators.relational import unseen
from logstrata.plans.batches import read_added_rows, is_applied, write_idempotent
from logstrata.schemas import LONG, MESSAGE_ID, MESSAGE_KEY, TIME, build_schema
from logstrata.sources.partitioning import (
    by_day,
    day_of_partition,
    slots_to_hour_partitions,
)
from logstrata.sources.versioned import VersionedTable

_MESSAGE_ORDER = ["broker_time", *MESSAGE_KEY]


def open_message_table(
    spark: SparkSession, path: str, payload_schema: StructType
) -> VersionedTable:
    """Open a table with one row per message, partitioned by the day of ``broker_time``."""
    return VersionedTable(
        spark,
        path,
        build_schema(MESSAGE_ID, payload_schema, broker_time=TIME, slot=LONG),
        by_day("broker_time"),
    )


def append_new_messages(
    table: VersionedTable,
    messages_df: DataFrame,
    batch_id: int,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append and return the messages not yet in the table. Replaying a batch is idempotent and returns the same rows.

    A redelivered message keeps its broker time, so however late it arrives, its key only needs to be checked against
    the same 15-minute bucket. A single range shuffle by time both deduplicates the batch and partitions the rows for
    their only write. ``transform`` then maps only the new messages to the table's columns.
    """
    if not is_applied(table, batch_id):
        if table.partitions:
            slots = [
                slot_id
                for (slot_id,) in messages_df.select(slot("broker_time"))
                .distinct()
                .collect()
            ]
            existing_df = table.read(
                set(map(day_of_partition, slots_to_hour_partitions(slots)))
            ).filter(may_overlap_buckets(slots))
            messages_df = unseen(messages_df, existing_df, MESSAGE_KEY)
        new_df = messages_df.repartitionByRange(*_MESSAGE_ORDER).dropDuplicates(
            _MESSAGE_ORDER
        )
        transformed_df = transform(new_df) if transform else new_df
        write_idempotent(
            table,
            transformed_df.select("*", slot("broker_time")),
            batch_id,
            arrange=False,
        )
    return read_added_rows(table, batch_id)
