"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logstrata.errors import DataCheckError
from logstrata.session import default_setting
from logstrata.sources.files import Folder
from logstrata.sources.versioned import contains_versioned_tables

_CHECKPOINT = "checkpoint"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root`` and resumes from there on restart."""

    # Required input columns. No other columns are read.
    input_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run indefinitely at ``trigger_interval`` (e.g. ``"1 minute"``) or, if unset, process available input only."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(stream_df)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.root}/{_CHECKPOINT}")
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


class TableJob(StreamJob):
    """A job that applies each micro-batch to its tables. Spark may replay the last batch after a restart."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Filters and projections here are pushed down to the source."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows. Implementations must be idempotent."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(self.apply)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Without the checkpoint, batch IDs restart at 0 and new batches would be skipped as already applied.
        root = Folder(self.spark, self.root)
        if contains_versioned_tables(root) and not root.has(_CHECKPOINT):
            raise DataCheckError(
                f"{self.root} has tables but no checkpoint; restore it or start in a new folder"
            )
        return super().start(stream_df, trigger_interval)


class AggregateJob(TableJob):
    """A job whose ``prepare`` runs a stateful aggregation. Each micro-batch contains only the updated groups."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(stream_df).outputMode("update")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Each state store partition writes files on every batch, so default to one partition per core.
        with default_setting(
            self.spark,
            "spark.sql.shuffle.partitions",
            self.spark.sparkContext.defaultParallelism,
        ):
            return super().start(stream_df, trigger_interval)
