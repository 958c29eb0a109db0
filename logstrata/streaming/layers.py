"""Structured Streaming versions of the layer jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logstrata.functions.fields import extract_log_fields
from logstrata.operators.parse import parse_messages
from logstrata.plans.incremental import CleansedLayer
from logstrata.plans.live import DerivedLayers, PartitioningFactory, publishing
from logstrata.schemas import (
    CLEANSED,
    CLEANSED_TABLE,
    CURATED_TABLE,
    FEED,
    LINE_FIELDS,
    LOG_LINES,
    MESSAGE_ID,
    MESSAGE_KEY,
    PER_HOST_TABLE,
    PUBLISHED_TABLES,
    RAW,
    RAW_TABLE,
    TEXT,
    TIME,
    TOTALS_TABLE,
    build_schema,
    without,
)
from logstrata.sources.files import Folder
from logstrata.sources.partitioning import by_hour
from logstrata.sources.warehouse import Warehouse
from logstrata.streaming.job import StreamJob, TableJob
from logstrata.streaming.messages import open_message_table, append_new_messages


class LogFileIngest(StreamJob):
    """Ingest each new log file into the raw layer exactly once.

    Spark's file sink records committed files in its metadata log, so rows from an incomplete batch are not visible.
    """

    input_schema = without(LOG_LINES, "line_id")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._layer = Folder(spark, f"{root}/{RAW_TABLE}")
        self._layer.create()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        raw_df = stream_df.select("source_file", *extract_log_fields())
        return raw_df.writeStream.format("parquet").option("path", self._layer.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(
            build_schema(build_schema(source_file=TEXT), LINE_FIELDS)
        ).parquet(self._layer.path)


class FeedIngest(TableJob):
    """Ingest an at-least-once feed into the raw layer exactly once, deduplicating redeliveries regardless of delay."""

    input_schema = without(FEED, "server_name")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.raw = open_message_table(spark, f"{root}/{RAW_TABLE}", LINE_FIELDS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_messages(self.raw, batch_df, batch_id, parse_messages)

    def result(self) -> DataFrame:
        return self.raw.read().select(*MESSAGE_KEY, *LINE_FIELDS.names)


class StreamingCleansedLayer(TableJob):
    """Merge a raw stream into the cleansed layer, keeping the lowest-ID row per request even if it arrives last."""

    input_schema = RAW

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.cleansed = CleansedLayer(spark, f"{root}/{CLEANSED_TABLE}")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cleansed.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.cleansed.read().select(*CLEANSED.names)


class FeedToTables(FeedIngest):
    """Update all five tables from the feed and sync them to ``targets``.

    Deduplication keeps the message with the earliest broker timestamp. Publishing is incremental: each target receives
    only the rows a batch appended and the hourly partitions it modified.
    """

    published: Sequence[str] = tuple(PUBLISHED_TABLES)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        targets: Sequence[Warehouse],
        unit: PartitioningFactory = by_hour,
    ):
        super().__init__(spark, root)
        self.targets = targets
        self.layers = DerivedLayers(
            spark, root, build_schema(build_schema(broker_time=TIME), MESSAGE_ID), unit
        )
        self.tables = {RAW_TABLE: self.raw, **self.layers.tables}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with publishing(
            {name: self.tables[name] for name in self.published}, self.targets, batch_id
        ):
            self.layers.apply(
                append_new_messages(self.raw, batch_df, batch_id, parse_messages),
                batch_id,
            )


class FeedToWarehouse(FeedToTables):
    """Update all five tables from the feed and sync the curated table and both aggregate tables to a warehouse."""

    published = (CURATED_TABLE, PER_HOST_TABLE, TOTALS_TABLE)

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse):
        super().__init__(spark, root, [warehouse])

    def result(self) -> DataFrame:
        """Read the curated table from the warehouse, falling back to the job's own table before the first batch."""
        curated = self.layers.curated
        return (
            self.targets[0].read(self.spark, CURATED_TABLE, curated.schema)
            if curated.version
            else curated.read()
        )
