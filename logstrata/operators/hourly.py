"""The two hourly aggregates of the cleansed layer. Rows with a null timestamp are grouped under a null hour label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import (
    HOUR,
    day_hour_label,
    time_bucket,
    time_bucket_start,
)
from logstrata.functions.measures import (
    METHOD_COLUMNS,
    method_counts,
    row_count,
    sum_columns,
)
from logstrata.functions.web import has_time
from logstrata.operators.ordering import with_global_row_number


def hourly_per_host(requests: DataFrame) -> DataFrame:
    """Count requests per hour and host, in total and by method."""
    return _count_by_hour(requests, ["host"], row_count("count_of_records"))


def hourly_totals(requests: DataFrame) -> DataFrame:
    """Count requests per hour, in total and by method. Despite its name, ``no_of_clients`` counts requests."""
    return _count_by_hour(requests, [], row_count("no_of_clients"))


def totals_over_hosts(per_host: DataFrame) -> DataFrame:
    """Roll up ``hourly_per_host`` into ``hourly_totals``, avoiding a second scan of the requests."""
    return per_host.groupBy("day_hour").agg(
        F.sum("count_of_records").alias("no_of_clients"), *sum_columns(*METHOD_COLUMNS)
    )


def rank_host_hours(per_host: DataFrame) -> DataFrame:
    """Add ``place``, each host-hour's global rank by descending request count. Break ties by hour label, then host."""
    return with_global_row_number(
        per_host,
        [F.desc("count_of_records"), F.asc_nulls_last("day_hour"), "host"],
        "place",
    )


def distinct_hosts(requests: DataFrame) -> DataFrame:
    """Return one row with the exact count of distinct hosts. Null counts as one host."""
    return requests.select("host").distinct().agg(row_count("distinct_hosts"))


def with_method_indicators(requests: DataFrame) -> DataFrame:
    """Add one column per counted method, containing the method name in matching rows and null otherwise."""
    method = F.col("method")
    return requests.withColumns(
        {
            name: F.when(method == value, method)
            for name, value in METHOD_COLUMNS.items()
        }
    )


def aggregate_by_hour(
    requests: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``hour_start`` and ``keys``. Unlike the published aggregates, this excludes null timestamps."""
    aggregated = (
        requests.filter(has_time())
        .groupBy(time_bucket(HOUR).alias("hour_start"), *keys)
        .agg(*agg_exprs)
    )
    return aggregated.withColumn("hour_start", time_bucket_start(HOUR, "hour_start"))


def _count_by_hour(
    requests: DataFrame, keys: list[str], total_expr: Column
) -> DataFrame:
    # Group by the numeric hour bucket so that the label is formatted only once per group.
    counts = requests.groupBy(time_bucket(HOUR).alias("day_hour"), *keys).agg(
        total_expr, *method_counts()
    )
    return counts.withColumn(
        "day_hour", day_hour_label(time_bucket_start(HOUR, "day_hour"))
    )
