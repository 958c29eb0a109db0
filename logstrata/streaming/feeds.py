"""Streaming sources: Kafka topics, Parquet landing directories and replays of stored tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstrata.functions.text import ColumnOrName
from logstrata.operators.relational import split_by_range
from logstrata.session import run_concurrently, limit_listing_parallelism
from logstrata.sources.files import Folder
from logstrata.sources.text import watch_log_files, write_log_files
from logstrata.streaming.job import StreamJob

_MIN_ROWS_PER_FILE = 10_000


def kafka_feed(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream log lines from a topic. ``options`` are passed to the Kafka connector, which must be on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return kafka_records_to_feed(spark.readStream.load(format="kafka", **kafka_options))


def kafka_records_to_feed(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the feed schema. The record key is the name of the producing server."""
    utc_time = F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(timestamp) * INTERVAL '0.000001' SECOND"
    )
    return records_df.select(
        F.col("partition").cast("long").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        utc_time.alias("broker_time"),
        F.col("key").cast("string").alias("server_name"),
        "value",
    )


def watch_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive under ``path``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    job: StreamJob, df: DataFrame, order_by: ColumnOrName, num_batches: int = 3
) -> None:
    """Replay a stored table through a new job in roughly equal batches, restarting the job between batches.

    ``order_by`` is an integer column that defines arrival order. Each batch is split into enough files to use all
    cores.
    """
    parallelism = job.spark.sparkContext.defaultParallelism
    rows_per_file = max(_MIN_ROWS_PER_FILE, df.count() // (num_batches * parallelism))

    def write_batch(batch_df: DataFrame, path: str) -> None:
        batch_df.select(*job.input_schema.names).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)

    _land_batches(
        job,
        split_by_range(df, order_by, num_batches),
        write_batch,
        partial(watch_parquet, schema=job.input_schema),
    )


def replay_log_files(job: StreamJob, lines_df: DataFrame, num_batches: int = 2) -> None:
    """Replay log lines through a new job as batches of text files, restarting the job between batches."""
    with limit_listing_parallelism(job.spark):
        _land_batches(
            job,
            split_by_range(lines_df, F.hash("source_file"), num_batches),
            write_log_files,
            watch_log_files,
        )


def _land_batches(
    job: StreamJob,
    batches: list[DataFrame],
    write_batch: Callable[[DataFrame, str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
) -> None:
    """Stage all batches, then move them into the landing directory one at a time, running the job after each."""
    root = Folder(job.spark, job.root)
    landing = Folder(job.spark, f"{job.root}/landing")
    dir_names = [f"wave={index}" for index in range(len(batches))]
    run_concurrently(
        job.spark,
        *[
            partial(write_batch, df, f"{job.root}/waiting/{name}")
            for df, name in zip(batches, dir_names)
        ],
    )
    landing.create()
    for name in dir_names:
        root.move(f"waiting/{name}", f"landing/{name}")
        job.catch_up(read_stream(job.spark, landing.path))
