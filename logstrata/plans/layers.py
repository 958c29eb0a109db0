"""The three batch jobs that transform log text into five published tables.

::

    log lines -> raw -> cleansed -> curated
                                 -> requests per hour and host -> requests per hour

Each job overwrites all of its outputs and propagates any read or write error.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logstrata.errors import DataCheckError
from logstrata.operators.cleanse import cleanse_with_null_counts, curate
from logstrata.operators.hourly import (
    distinct_hosts,
    hourly_per_host,
    totals_over_hosts,
)
from logstrata.operators.parse import parse_lines, repartition_if_needed
from logstrata.plans.publish import Destination
from logstrata.schemas import (
    CLEANSED,
    CLEANSED_TABLE,
    CURATED_TABLE,
    NUMBERED_LINES,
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

_PROGRESS_FILE = "_finished_jobs.txt"


def run_raw_job(
    spark: SparkSession,
    source: Source,
    destination: Destination,
    patterns: Mapping[str, str] | None = None,
) -> None:
    """Parse log lines into fields and publish the raw layer."""
    lines_df = repartition_if_needed(source.read(spark, NUMBERED_LINES))
    destination.publish(parse_lines(lines_df, patterns), RAW_TABLE)


def run_cleansed_job(
    spark: SparkSession,
    source: Source,
    destination: Destination,
    key: Sequence[str] = REQUEST_KEY,
) -> dict[str, int]:
    """Publish the cleansed layer from a raw layer, and report the number of missing values per raw column.

    Missing values are counted in the same pass, before deduplication and null filling. The counts are aggregated in
    the write tasks, whose metrics Spark counts once even if a task is retried.
    """
    observation = Observation()
    agg_exprs = [
        F.coalesce(F.sum(f"missing.{name}"), F.lit(0)).alias(name) for name in RAW.names
    ]

    def observe_null_counts(df: DataFrame) -> DataFrame:
        return df.observe(observation, *agg_exprs).drop("missing")

    cleansed_df = destination.store(
        cleanse_with_null_counts(source.read(spark, RAW), key),
        CLEANSED_TABLE,
        observe_null_counts,
    )
    destination.export(cleansed_df, CLEANSED_TABLE)
    null_counts = observation.get
    destination.report(spark, "missing_values", null_counts)
    return null_counts


def run_curated_job(
    spark: SparkSession, source: Source, destination: Destination
) -> int:
    """Publish the curated layer and both hourly aggregates from a cleansed layer; report its distinct host count."""
    cleansed_df = source.read(spark, CLEANSED)

    def publish_aggregates() -> int:
        per_host_df = destination.store(hourly_per_host(cleansed_df), PER_HOST_TABLE)
        return run_concurrently(
            spark,
            lambda: distinct_hosts(per_host_df).first().distinct_hosts,
            lambda: destination.export(per_host_df, PER_HOST_TABLE),
            lambda: destination.publish(totals_over_hosts(per_host_df), TOTALS_TABLE),
        )[0]

    def publish_curated() -> None:
        destination.publish(
            curate(cleansed_df),
            CURATED_TABLE,
            in_days=destination.by_day and source.is_in_days(spark),
        )

    host_count, _ = run_concurrently(spark, publish_aggregates, publish_curated)
    destination.report(spark, "clients", {"distinct_hosts": host_count})
    return host_count


class Job(NamedTuple):
    """A layer job with its input table (``None`` if it reads the source log) and its output tables."""

    run: Callable[[SparkSession, Source, Destination], object]
    reads: str | None
    publishes: list[str]


JOBS = {
    "raw": Job(run_raw_job, None, [RAW_TABLE]),
    "cleansed": Job(run_cleansed_job, RAW_TABLE, [CLEANSED_TABLE]),
    "curated": Job(
        run_curated_job, CLEANSED_TABLE, [CURATED_TABLE, PER_HOST_TABLE, TOTALS_TABLE]
    ),
}


def run_layers(
    spark: SparkSession,
    source: Source,
    destination: Destination,
    resume: bool = False,
    stop_after: str = "curated",
) -> list[str]:
    """Run the jobs in order, each on the previous job's persisted output, and return the names of those that ran.

    A job is marked finished once all copies of its tables are written. With ``resume``, jobs finished by an earlier
    run on the same source are skipped; otherwise all outputs are overwritten.
    """
    job_names = list(JOBS)[: list(JOBS).index(stop_after) + 1]
    root = Folder(spark, destination.root)
    finished = _finished_jobs(spark, source, destination) if resume else []
    pending = [name for name in job_names if name not in finished]
    for name in finished:
        for table in JOBS[name].publishes:
            if not spark.catalog.tableExists(destination.catalog.name_of(table)):
                destination.catalog.attach(spark, table, PUBLISHED_TABLES[table])
    for name in pending:
        root.write_text(_PROGRESS_FILE, "\n".join([source.location, *finished]))
        job = JOBS[name]
        job.run(
            spark,
            Source(destination.table_path(job.reads)) if job.reads else source,
            destination,
        )
        finished.append(name)
    root.write_text(_PROGRESS_FILE, "\n".join([source.location, *finished]))
    return pending


def attach_tables(spark: SparkSession, root: str, database: str | None = None) -> None:
    """Register the five published tables under ``root`` in the catalog from their files, without copying data.

    This is idempotent. If any table is missing or partially written, none is registered.
    """
    destination = Destination(root, database=database)
    folder = Folder(spark, root)
    recorded_jobs = (
        folder.read_text(_PROGRESS_FILE).split("\n")[1:]
        if folder.has(_PROGRESS_FILE)
        else JOBS
    )
    for name, job in JOBS.items():
        for table in job.publishes:
            is_complete = name in recorded_jobs and Folder(
                spark, destination.table_path(table)
            ).has("_SUCCESS")
            if not is_complete or destination.has_pending_days(spark, table):
                raise DataCheckError(
                    f"{destination.table_path(table)} is missing or half-written"
                )
    for table, schema in PUBLISHED_TABLES.items():
        destination.catalog.attach(spark, table, schema)


def _finished_jobs(
    spark: SparkSession, source: Source, destination: Destination
) -> list[str]:
    """Return the leading jobs that are marked finished for this source and whose outputs are still complete."""
    root = Folder(spark, destination.root)
    recorded_source, *recorded_jobs = (
        root.read_text(_PROGRESS_FILE).split("\n")
        if root.has(_PROGRESS_FILE)
        else [None]
    )
    finished = []
    for name, job in JOBS.items():
        is_recorded = recorded_source == source.location and name in recorded_jobs
        if not (
            is_recorded
            and all(destination.holds(spark, table) for table in job.publishes)
        ):
            break
        finished.append(name)
    return finished
