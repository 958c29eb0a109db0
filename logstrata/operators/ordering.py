"""Row numbering, lag and forward fill over a global sort order, without shuffling any group to a single task.

A window processes each partition in one task, which fails when there is no partition key or when one client accounts
for a third of the log. These operators range-partition on the full sort key instead, so even one client's rows within
one second can span many partitions (``_block``). The partitions are materialized so that recomputation cannot change
them, and only a few statistics per partition are collected to the driver to link them.

The sort order must be total: ties are not allowed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.text import ColumnOrName
from logstrata.sources.scratch import materialize

_ROWS_PER_WINDOW = 4096


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive global row numbers starting at 1."""
    sorted_df = _sort_into_blocks(df, order_by)
    offsets, next_row_number = {}, 1
    for partition_id, min_id, num_rows in sorted(
        sorted_df.groupBy("_block").agg(F.min("_slot"), F.count("*")).collect()
    ):
        offsets[partition_id] = next_row_number - min_id
        next_row_number += num_rows
    offset = _long_array(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )[F.col("_block")]
    return sorted_df.select(*df.columns, (F.col("_slot") + offset).alias(output_col))


def with_lag_values(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: Column, depth: int = 1
) -> DataFrame:
    """Add ``previous``, an array of ``value`` at lags 1 to ``depth``. Lags before the first row are null.

    To lag within a key, sort by that key first, include it in ``value`` and compare it afterwards.
    """
    window_size = max(_ROWS_PER_WINDOW, depth)
    position = F.col("_position")
    window_id = F.floor(position / window_size)
    # Replicate the last rows of each window partition into the next, so that lags work across the boundary.
    target_window_ids = F.explode(
        F.sequence(window_id, F.floor((position + depth) / window_size))
    )
    replicated = with_global_row_number(df, order_by, "_position").withColumn(
        "_window", target_window_ids
    )
    window = Window.partitionBy("_window").orderBy("_position")
    lags = F.array(
        *[F.lag(value, offset).over(window) for offset in range(1, depth + 1)]
    )
    return (
        replicated.withColumn("previous", lags)
        .filter(F.col("_window") == window_id)
        .drop("_window", "_position")
    )


def forward_fill(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` at or before each row, with unbounded lookback."""
    sorted_df = _sort_into_blocks(df, order_by)
    last_non_null_ids = dict(
        sorted_df.groupBy("_block")
        .agg(F.max(F.when(value.isNotNull(), F.col("_slot"))))
        .collect()
    )
    seed_ids = []
    target_partitions = []
    seed_id = None
    for partition_id, last_id in sorted(last_non_null_ids.items()):
        if seed_id is not None:
            seed_ids.append(seed_id)
            target_partitions.append(partition_id)
        seed_id = seed_id if last_id is None else last_id

    # Seed each partition with a copy of the last non-null row before it. This adds at most one row per partition.
    pairs = F.arrays_zip(
        _long_array(seed_ids).alias("_slot"),
        _long_array(target_partitions).cast("array<int>").alias("_window"),
    )
    seed_lookup = F.broadcast(df.sparkSession.range(1).select(F.inline(pairs)))
    seeded = sorted_df.withColumn("_window", F.col("_block")).unionByName(
        sorted_df.join(seed_lookup, "_slot")
    )
    # Hash partitioning on so few keys would give some tasks several window partitions and others none.
    seeded = seeded.repartitionById(max(last_non_null_ids, default=0) + 1, "_window")
    window = (
        Window.partitionBy("_window")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = seeded.withColumn(output_col, F.last(value, ignorenulls=True).over(window))
    return filled.filter(F.col("_window") == F.col("_block")).select(
        *df.columns, output_col
    )


def _sort_into_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize rows with a partition id (``_block``) and an increasing id (``_slot``), gapless per partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_block": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )


def _long_array(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<bigint>")
