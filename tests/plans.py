"""Helpers for inspecting a job's physical plans, including intermediate writes, and its output row counts."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from logstrata.operators import lookup
from logstrata.session import default_setting
from logstrata.sources.versioned import VersionedTable

# Matches Python UDFs, Cartesian or nested-loop joins, and windows or sorts that shuffle to a single partition.
UNSCALABLE_PLAN_PATTERN = r"EvalPython|InPandas|InArrow|Cartesian|NestedLoop|Sort \[.*\n.*Exchange SinglePartition"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every ``parquet`` or ``save`` write within the block."""
    plans = []

    def wrap_write(original_write: Callable) -> Callable:
        def record_and_write(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            original_write(writer, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield plans


@contextmanager
def rows_written() -> Iterator[Counter]:
    """Count the rows written to each versioned table within the block, keyed by table name."""
    row_counts = Counter()
    original_stage = VersionedTable.stage

    def stage_and_count(table, *args, **kwargs):
        folders = original_stage(table, *args, **kwargs)
        row_counts[table.path.rpartition("/")[2]] += table.read_folders(folders).count()
        return folders

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "stage", stage_and_count)
        yield row_counts


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        (count for _, count in df.groupBy(F.spark_partition_id()).count().collect()),
        default=0,
    )


@contextmanager
def largest_join_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Record ``max_rows_per_task`` for every join within the block, with size-based broadcasting disabled."""
    dataframe_cls = type(spark.range(0))
    max_row_counts = []
    original_join = dataframe_cls.join

    def join_and_measure(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        max_row_counts.append(max_rows_per_task(joined_df))
        return joined_df

    with pytest.MonkeyPatch.context() as patch, default_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        patch.setattr(lookup, "BROADCAST_BYTES", 0)
        patch.setattr(dataframe_cls, "join", join_and_measure)
        yield max_row_counts
