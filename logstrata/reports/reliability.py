"""Reliability reports on server error incidents and logging gaps. Rows without a timestamp are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import (
    QUARTER_HOUR,
    epoch_seconds,
    time_bucket,
    time_bucket_start,
)
from logstrata.functions.measures import count_distinct_hosts, row_count, sum_columns
from logstrata.functions.web import has_time, is_server_error
from logstrata.operators.ordering import with_global_row_number, with_lag_values


def exceeds_error_threshold() -> Column:
    """Check whether a period has at least three ``errors`` and they make up at least 20% of its ``requests``."""
    return (F.col("errors") >= 3) & (5 * F.col("errors") >= F.col("requests"))


def error_incidents(
    requests: DataFrame, bucket_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Detect server error incidents and count their requests, errors and affected clients.

    Requests are grouped into time buckets of ``bucket_seconds``. An incident is a sequence of consecutive buckets that
    satisfy ``exceeds_error_threshold``. It ends at an empty or below-threshold bucket and can span midnight.
    """
    requests = requests.filter(has_time()).withColumn(
        "slot", time_bucket(bucket_seconds)
    )
    buckets = requests.groupBy("slot").agg(
        row_count(), F.count_if(is_server_error()).alias("errors")
    )
    # Gaps and islands: bucket index minus row number is constant across consecutive buckets and identifies the run.
    error_buckets = with_global_row_number(
        buckets.filter(exceeds_error_threshold()), ["slot"], "position"
    ).withColumn("run", F.expr("slot - position"))
    incidents = error_buckets.groupBy("run").agg(
        time_bucket_start(bucket_seconds, F.min("slot")).alias("incident_start"),
        time_bucket_start(bucket_seconds, F.max("slot") + 1).alias("incident_end"),
        *sum_columns("requests", "errors"),
    )
    affected_hosts = (
        requests.filter(is_server_error()).select("slot", "host").distinct()
    )
    return incidents.join(
        affected_hosts.join(error_buckets, "slot")
        .groupBy("run")
        .agg(count_distinct_hosts("hosts_hit")),
        "run",
    ).drop("run")


def logging_gaps(
    requests: DataFrame, threshold_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Find periods longer than ``threshold_seconds`` with no requests, which suggest an outage or lost logs.

    A gap runs from one logged request to the next. A qualifying gap cannot fit inside a time bucket of
    ``threshold_seconds``, so only the first and last timestamps of each bucket need sorting.
    """
    by_bucket = requests.filter(has_time()).groupBy(
        time_bucket(threshold_seconds).alias("slot")
    )
    bucket_bounds = by_bucket.agg(
        F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last")
    )
    gap_bounds = with_lag_values(bucket_bounds, ["slot"], F.col("last")).select(
        F.col("previous")[0].alias("gap_start"), "gap_end"
    )
    gaps = gap_bounds.withColumn(
        "gap_seconds", epoch_seconds("gap_end") - epoch_seconds("gap_start")
    )
    return gaps.filter(F.col("gap_seconds") > threshold_seconds)
