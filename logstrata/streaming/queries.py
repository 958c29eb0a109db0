"""Run each streaming job by replaying an input table in chunks, restarting the job between chunks.

Outputs are written to a new path in the shared directory. Each function returns the job's final persisted table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.clock import epoch_seconds
from logstrata.operators.relational import union_all
from logstrata.plans.audit import count_rows_by_hour
from logstrata.plans.live import METADATA_COLUMNS
from logstrata.plans.publish import LIVE_FOLDER, configured_destination
from logstrata.sources.partitioning import by_day
from logstrata.sources.scratch import new_temp_path
from logstrata.sources.tables import load
from logstrata.sources.warehouse import configured_warehouse
from logstrata.streaming.clients import LiveHostState, LiveSessions
from logstrata.streaming.counts import (
    FeedThroughput,
    LiveHourlyPerHost,
    LiveHourlyTotals,
)
from logstrata.streaming.faults import ErrorAlerts, RetryMatches
from logstrata.streaming.feeds import replay, replay_log_files
from logstrata.streaming.lateness import FinalizedHourlyCounts, LateMessageRouter
from logstrata.streaming.layers import (
    FeedIngest,
    FeedToTables,
    FeedToWarehouse,
    StreamingCleansedLayer,
    LogFileIngest,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the broker feed into the raw layer, with one row per message."""
    job = FeedIngest(spark, new_temp_path(spark, "feed"))
    replay(job, load(spark, data_dir, "log_feed"), epoch_seconds("broker_time"))
    return job.result()


def feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the broker feed through all layers and return the curated warehouse table."""
    root = new_temp_path(spark, "feed")
    job = FeedToWarehouse(
        spark, root, configured_warehouse(spark, default_folder=f"{root}/warehouse")
    )
    replay(job, load(spark, data_dir, "log_feed"), epoch_seconds("broker_time"))
    return job.result()


def feed_to_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker feed into all five tables and return hourly counts for the CSV, catalog and warehouse targets."""
    destination = configured_destination(spark, throwaway=True)
    # Each replay chunk spans many days, so overwriting hourly partitions would only create more files.
    job = FeedToTables(
        spark, f"{destination.root}/{LIVE_FOLDER}", destination.targets, unit=by_day
    )
    replay(job, load(spark, data_dir, "log_feed"), epoch_seconds("broker_time"))
    schemas = {
        name: table.without(*METADATA_COLUMNS).schema
        for name, table in job.tables.items()
    }
    tables_by_target = {
        "catalog": {
            name: spark.table(destination.catalog.name_of(name)) for name in schemas
        }
    }
    for kind, target in destination.exports.items():
        tables_by_target[kind] = {
            name: target.read(spark, name, schema) for name, schema in schemas.items()
        }
    return union_all(
        *[
            count_rows_by_hour(tables).select(F.lit(kind).alias("target"), "*")
            for kind, tables in tables_by_target.items()
        ]
    )


def stream_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest log files into the raw layer."""
    job = LogFileIngest(spark, new_temp_path(spark, "log-files"))
    replay_log_files(job, load(spark, data_dir, "access_log"))
    return job.result()


def stream_cleansed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleansed layer from a stream of raw rows."""
    job = StreamingCleansedLayer(spark, new_temp_path(spark, "cleansed"))
    replay(job, load(spark, data_dir, "raw_requests"), "id")
    return job.result()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the broker feed into hourly totals."""
    job = LiveHourlyTotals(spark, new_temp_path(spark, "totals"))
    replay(job, load(spark, data_dir, "log_feed"), epoch_seconds("broker_time"))
    return job.result()


def stream_hourly_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour and client in a stream of cleansed rows."""
    job = LiveHourlyPerHost(spark, new_temp_path(spark, "per-host"))
    replay(job, load(spark, data_dir, "cleansed_requests"), "row_id")
    return job.result()


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and bytes each server sent to the broker per hour, deduplicating redeliveries."""
    job = FeedThroughput(spark, new_temp_path(spark, "throughput"))
    replay(job, load(spark, data_dir, "log_feed"), epoch_seconds("broker_time"))
    return job.result()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published count and the late-message count for each UTC hour of the broker feed."""
    job = FinalizedHourlyCounts(spark, new_temp_path(spark, "hours"))
    replay(job, load(spark, data_dir, "log_feed"), epoch_seconds("broker_time"))
    job.close()
    return job.result()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than an hour behind the latest event time seen in their feed partition."""
    job = LateMessageRouter(spark, new_temp_path(spark, "lateness"))
    replay(job, load(spark, data_dir, "log_feed"), "feed_offset")
    return job.result()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of cleansed rows by client."""
    job = LiveSessions(spark, new_temp_path(spark, "sessions"))
    replay(job, load(spark, data_dir, "cleansed_requests"), "row_id")
    return job.result()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15-minute sliding windows with a high server error rate in a stream of cleansed rows."""
    job = ErrorAlerts(spark, new_temp_path(spark, "alerts"))
    replay(job, load(spark, data_dir, "cleansed_requests"), "row_id")
    return job.result()


def stream_host_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each client's running count, latest request and label over a stream of cleansed rows."""
    job = LiveHostState(
        spark, new_temp_path(spark, "hosts"), load(spark, data_dir, "host_labels")
    )
    replay(job, load(spark, data_dir, "cleansed_requests"), "row_id")
    return job.result()


def stream_retry_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each server error in a stream of cleansed rows to its successful retry, if any."""
    job = RetryMatches(spark, new_temp_path(spark, "retries"))
    replay(job, load(spark, data_dir, "cleansed_requests"), "row_id")
    return job.result()
