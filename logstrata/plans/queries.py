"""Queries that run each batch job on the tables in a data folder.

Output is written to ``configured_destination`` and to the warehouse set in the session config.
"""

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.operators import hourly
from logstrata.operators.cleanse import cleanse, curate
from logstrata.operators.lookup import lookup_join
from logstrata.operators.ordering import with_global_row_number
from logstrata.operators.relational import sum_counts_by_key, split_by_range, union_all
from logstrata.plans import audit, incremental, intake, layers, maintenance, upkeep
from logstrata.plans.nightly import LogFileLoader, file_load_order
from logstrata.plans.publish import configured_destination
from logstrata.schemas import (
    CLEANSED_TABLE,
    CURATED,
    CURATED_TABLE,
    PER_HOST_TABLE,
    PUBLISHED_TABLES,
    RAW,
    RAW_TABLE,
    REQUEST_KEY,
    TOTALS_TABLE,
)
from logstrata.session import run_concurrently
from logstrata.sources.files import Folder
from logstrata.sources.locations import Source
from logstrata.sources.partitioning import by_day
from logstrata.sources.scratch import materialize, new_temp_path
from logstrata.sources.tables import (
    count_tables,
    input_path,
    load,
    preview_table,
    write_parquet,
)
from logstrata.sources.text import write_log_files
from logstrata.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_NIGHTS = 3


def raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw layer from the landed log lines and return it."""
    destination = configured_destination(spark)
    layers.run_raw_job(spark, Source(input_path(data_dir, "access_log")), destination)
    return destination.read(spark, RAW_TABLE)


def cleansed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleansed layer from the raw requests and return it."""
    destination = configured_destination(spark)
    layers.run_cleansed_job(
        spark, Source(input_path(data_dir, "raw_requests")), destination
    )
    return destination.read(spark, CLEANSED_TABLE)


def curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated layer and both hourly aggregates from the cleansed requests, and return the layer."""
    destination = configured_destination(spark)
    layers.run_curated_job(
        spark, Source(input_path(data_dir, "cleansed_requests")), destination
    )
    return destination.read(spark, CURATED_TABLE)


def hourly_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return hourly request counts per host."""
    requests = load(spark, data_dir, "cleansed_requests")
    return configured_destination(spark).publish(
        hourly.hourly_per_host(requests), PER_HOST_TABLE
    )


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return hourly request totals."""
    requests = load(spark, data_dir, "cleansed_requests")
    return configured_destination(spark).publish(
        hourly.hourly_totals(requests), TOTALS_TABLE
    )


def all_layers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five tables from the landed log lines and return the hourly totals."""
    destination = configured_destination(spark)
    layers.run_layers(spark, Source(input_path(data_dir, "access_log")), destination)
    return destination.read(spark, TOTALS_TABLE)


def resume_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the cleansed layer, resume it, and return the row counts of all five tables."""
    source = Source(input_path(data_dir, "access_log"))
    destination = configured_destination(spark)
    layers.run_layers(spark, source, destination, stop_after="cleansed")
    layers.run_layers(spark, source, destination, resume=True)
    return count_tables(
        spark, [destination.catalog.name_of(table) for table in PUBLISHED_TABLES]
    )


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid log lines into a raw layer, quarantine the rest, and return the quarantined lines."""
    return intake.quarantine_lines(
        load(spark, data_dir, "access_log"), new_temp_path(spark, "intake")
    )


def scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files with the raw schema, quarantine malformed lines, and return the loaded rows."""
    root = new_temp_path(spark, "intake")
    write_log_files(
        load(spark, data_dir, "raw_csv").withColumnRenamed("file_name", "source_file"),
        f"{root}/csv",
    )
    return intake.import_raw_csv(
        spark, f"{root}/csv", f"{root}/raw", f"{root}/quarantine"
    )


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a thousand exact copies of the base log as text files, and return their lines."""
    return intake.replicate_log(
        load(spark, data_dir, "base_log"), new_temp_path(spark, "inflated")
    )


def merge_cleansed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all incremental batches into the cleansed layer and return it with each row's ``outcome``."""
    raw = load(spark, data_dir, "raw_requests")
    arrivals = load(spark, data_dir, "raw_arrivals")
    return incremental.merge_arrivals(
        raw, arrivals, new_temp_path(spark, CLEANSED_TABLE)
    )


def upsert_hourly_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incremental batches into the hourly per-host counts and return them with the delta in ``added``."""
    raw = load(spark, data_dir, "raw_requests")
    arrivals = load(spark, data_dir, "raw_arrivals")
    return incremental.upsert_hourly_counts(
        raw, arrivals, new_temp_path(spark, "counts")
    )


def backfill_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the days affected by incremental batches and return daily cleansed row counts before and after."""
    raw = load(spark, data_dir, "raw_requests")
    arrivals = load(spark, data_dir, "raw_arrivals")
    return incremental.backfill_days(
        raw, arrivals, new_temp_path(spark, CLEANSED_TABLE)
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleansed layer and both aggregates from the raw requests, and reconcile their daily counts."""
    raw = load(spark, data_dir, "raw_requests")
    root = new_temp_path(spark, "layers")
    cleansed = write_parquet(cleanse(raw), f"{root}/{CLEANSED_TABLE}")
    per_host, totals = run_concurrently(
        spark,
        lambda: write_parquet(
            hourly.hourly_per_host(cleansed), f"{root}/{PER_HOST_TABLE}"
        ),
        lambda: write_parquet(hourly.hourly_totals(cleansed), f"{root}/{TOTALS_TABLE}"),
    )
    return audit.reconcile(raw, cleansed, per_host, totals)


def verify_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated layer and both aggregates, and report whether the copies of each table match."""
    job = layers.JOBS["curated"]
    destination = configured_destination(spark)
    job.run(spark, Source(input_path(data_dir, "cleansed_requests")), destination)
    return audit.compare_copies(spark, destination, job.publishes)


def compact_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw requests as four batches of small files, compact them to about 128 MB, and return the layer."""
    raw = load(spark, data_dir, "raw_requests")
    table = VersionedTable(spark, new_temp_path(spark, RAW_TABLE), RAW)
    batches = split_by_range(raw, "id", 4)
    parallelism = spark.sparkContext.defaultParallelism
    rows_per_file = min(100_000, raw.count() // (len(batches) * parallelism) + 1)
    for folders in run_concurrently(
        spark, *[partial(table.stage, batch, rows_per_file) for batch in batches]
    ):
        table.commit(folders)
    maintenance.compact(table, target_bytes=maintenance.TARGET_FILE_BYTES)
    return table.read()


def expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated layer partitioned by day, enforce retention, and report daily retained and archived counts."""
    root = new_temp_path(spark, "retention")
    curated = VersionedTable(spark, f"{root}/{CURATED_TABLE}", CURATED, by_day())
    archive = maintenance.open_archive(spark, f"{root}/archive")
    curated.write(curate(load(spark, data_dir, "cleansed_requests")))
    maintenance.expire_days(curated, archive)
    return maintenance.retention_report(
        curated.read(), maintenance.read_archived_totals(archive)
    )


def purge_labelled_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated layer partitioned by day, purge hosts labelled as bots, and return daily row counts."""
    requests = load(spark, data_dir, "cleansed_requests")
    curated = VersionedTable(
        spark, new_temp_path(spark, CURATED_TABLE), CURATED, by_day()
    )
    curated.write(curate(requests))
    rewritten_days = maintenance.purge_hosts(
        curated, load(spark, data_dir, "host_labels").filter("is_bot")
    )
    return audit.summarize_rewritten_days(requests, curated.read(), rewritten_days)


def attach_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five tables, register them in a new database, and query their summary counts with SQL."""
    destination = configured_destination(spark)
    database = f"logstrata_attached_{uuid4().hex[:8]}"
    layers.run_layers(spark, Source(input_path(data_dir, "access_log")), destination)
    layers.attach_tables(spark, destination.root, database)
    for table, sort_key, limit in (
        (RAW_TABLE, "id", 10),
        (CLEANSED_TABLE, "row_id", 10),
        (CURATED_TABLE, "row_id", 5),
    ):
        log.info(
            "%s begins with %s",
            table,
            preview_table(spark, f"{database}.{table}", sort_key, limit).collect(),
        )

    def summarize_table(table: str) -> DataFrame:
        columns = PUBLISHED_TABLES[table].names
        host_count_expr = (
            "count(DISTINCT host)" if "host" in columns else "bigint(NULL)"
        )
        get_count_expr = (
            "count_if(method = 'GET')"
            if "method" in columns
            else "coalesce(sum(no_get), 0)"
        )
        select_list = f"'{table}' AS table_name, count(*) AS row_count, {host_count_expr} AS hosts, {get_count_expr} AS no_get"
        return spark.sql(f"SELECT {select_list} FROM {database}.{table}")

    summaries = materialize(union_all(*map(summarize_table, PUBLISHED_TABLES)))
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return summaries


def maintain_published_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five tables partitioned by day, run retention, erasure and compaction, and return daily counts."""
    destination = configured_destination(spark, by_day=True, throwaway=True)
    layers.run_layers(spark, Source(input_path(data_dir, "access_log")), destination)
    days = materialize(
        audit.count_rows_by_day(spark, destination, [TOTALS_TABLE]).select("day")
    )
    upkeep.expire_published(spark, destination)
    upkeep.erase_published(
        spark, destination, load(spark, data_dir, "erasure_requests")
    )
    upkeep.compact_published(spark, destination, maintenance.TARGET_FILE_BYTES)
    return sum_counts_by_key(
        ["day"], days, audit.count_rows_by_day(spark, destination, PUBLISHED_TABLES)
    )


def load_new_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the log as three nightly batches of text files, and trace each request to its first source line."""
    root, lines = Folder(spark, new_temp_path(spark, "nightly")), load(
        spark, data_dir, "access_log"
    )
    files = with_global_row_number(
        lines.select("source_file").distinct(), file_load_order(), "place"
    )
    file_batches = files.select(
        "source_file",
        F.floor((F.col("place") - 1) * _NIGHTS / files.count()).alias("night"),
    )
    lines = lookup_join(lines, file_batches, ["source_file"], spread_by=["line_id"])
    batch_names = [f"night={night}" for night in range(_NIGHTS)]
    run_concurrently(
        spark,
        *[
            partial(write_log_files, lines.filter(name), f"{root.path}/waiting/{name}")
            for name in batch_names
        ],
    )

    Folder(spark, f"{root.path}/landing").create()
    for name in batch_names:
        root.move(f"waiting/{name}", f"landing/{name}")
        loader = LogFileLoader(spark, root.path)
        loader.load(f"{root.path}/landing")
    requests = loader.layers.cleansed.read().select("row_id", *REQUEST_KEY)
    return loader.traced(requests).select("source_file", "line_no", *requests.columns)
