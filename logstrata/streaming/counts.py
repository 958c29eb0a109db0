"""Streaming hourly counts that are updated as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.clock import hour_start
from logstrata.functions.fields import line_field
from logstrata.functions.measures import row_count, sum_columns
from logstrata.operators.hourly import hourly_per_host
from logstrata.operators.parse import decode_messages
from logstrata.plans.batches import upsert_counts, stage
from logstrata.plans.incremental import HourlyCounts
from logstrata.schemas import (
    CLEANSED,
    FEED,
    HOURLY_PER_HOST,
    INT,
    LONG,
    PER_HOST_TABLE,
    REQUEST_KEY,
    TEXT,
    TIME,
    only,
    build_schema,
)
from logstrata.sources.partitioning import by_day, by_hour
from logstrata.sources.scratch import Scratch
from logstrata.sources.versioned import VersionedTable
from logstrata.streaming.job import TableJob
from logstrata.streaming.messages import open_message_table, append_new_messages


class LiveHourlyTotals(TableJob):
    """Compute hourly totals directly from the feed, deduplicating requests that appear in multiple messages."""

    input_schema = only(FEED, "value")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.counts = HourlyCounts(spark, root, with_hosts=False)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_messages(stream_df).select(*map(line_field, REQUEST_KEY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.totals.read()


class LiveHourlyPerHost(TableJob):
    """Count requests per hour and host from cleansed rows, adding each batch's counts to the stored totals."""

    input_schema = only(CLEANSED, "host", "timestamp", "method")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.per_host = VersionedTable(
            spark, f"{root}/{PER_HOST_TABLE}", HOURLY_PER_HOST, by_hour("day_hour")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            upsert_counts(
                self.per_host,
                stage(scratch, hourly_per_host(batch_df), self.per_host),
                ["day_hour", "host"],
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.per_host.read()


class FeedThroughput(TableJob):
    """Track the messages and bytes each server sends to the broker per hour, to detect outages and traffic spikes.

    Each message is counted exactly once, regardless of consumer lag on its partition.
    """

    input_schema = FEED

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._seen = open_message_table(
            spark, f"{root}/seen", build_schema(server_name=TEXT, bytes=INT)
        )
        schema = build_schema(
            hour_start=TIME, server_name=TEXT, messages=LONG, bytes=LONG
        )
        self.hours = VersionedTable(
            spark, f"{root}/throughput", schema, by_day("hour_start")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "bytes", F.coalesce(F.octet_length("value"), F.lit(0))
        ).drop("value")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_messages_df = append_new_messages(self._seen, batch_df, batch_id)
        grouped = new_messages_df.groupBy(
            hour_start("broker_time").alias("hour_start"), "server_name"
        )
        with Scratch(self.spark) as scratch:
            staged_counts = stage(
                scratch,
                grouped.agg(row_count("messages"), *sum_columns("bytes")),
                self.hours,
            )
            upsert_counts(
                self.hours, staged_counts, ["hour_start", "server_name"], batch_id
            )

    def result(self) -> DataFrame:
        return self.hours.read()
