"""Security reports on suspicious client activity. Rows without a host or timestamp are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import MINUTE, day_of, epoch_seconds, from_epoch_seconds
from logstrata.functions.measures import first_and_last_seen, row_count
from logstrata.functions.web import (
    has_host_and_time,
    matches_endpoint,
    is_refused,
    is_success,
    missing_marker_to_null,
    extract_path,
)
from logstrata.operators.timeline import with_rolling_aggregates


def rate_limit_breaches(
    requests: DataFrame, max_requests: int = 30, window_seconds: int = MINUTE
) -> DataFrame:
    """Find clients that exceed ``max_requests`` in any sliding window of ``window_seconds``.

    A request's load is its client's request count in the window ending at, and including, the request's second.
    ``breaching_requests`` counts requests whose load exceeds the limit, and ``peak_load`` is the maximum load.
    """
    counts_per_second = (
        requests.filter(has_host_and_time())
        .groupBy("host", epoch_seconds().alias("second"))
        .agg(row_count())
    )
    rolling_counts = with_rolling_aggregates(
        counts_per_second, "host", (1 - window_seconds, 0), {"load": F.sum("requests")}
    )
    breaches = rolling_counts.filter(F.col("load") > max_requests)
    return breaches.groupBy("host").agg(
        F.sum("requests").alias("breaching_requests"),
        F.max("load").alias("peak_load"),
        from_epoch_seconds(F.min("second")).alias("first_breach"),
        from_epoch_seconds(F.max("second")).alias("last_breach"),
    )


def scanner_hosts(requests: DataFrame, min_missing_paths: int = 10) -> DataFrame:
    """Detect clients that scan for nonexistent paths, with one row per client and day.

    A client is flagged for a day if at least ``min_missing_paths`` distinct paths returned 404 and at least half of its
    requests were ``refused`` with a 4xx status. The second condition avoids false positives from busy gateways.
    """
    not_found_path = F.when(
        F.col("status_code") == 404, missing_marker_to_null(extract_path())
    )
    by_host_and_day = requests.filter(has_host_and_time()).groupBy(
        "host", day_of().alias("day")
    )
    return by_host_and_day.agg(
        row_count(),
        F.count_if(is_refused()).alias("refused"),
        F.count_distinct(not_found_path).alias("missing_paths"),
        *first_and_last_seen(),
    ).filter(
        (F.col("missing_paths") >= min_missing_paths)
        & (2 * F.col("refused") >= F.col("requests"))
    )


def login_guessing(
    requests: DataFrame, min_failures: int = 5, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Detect possible brute-force logins: successes that closely follow repeated failures from the same client.

    A ``POST /login`` fails with 401 or 403 and succeeds with 200 to 399. A success is flagged if at least
    ``min_failures`` failures strictly precede it within ``window_seconds``. An intervening success does not reset
    the count.
    """
    is_failure = F.col("status_code").isin(401, 403)
    attempts = requests.filter(
        has_host_and_time()
        & matches_endpoint("POST", "/login")
        & (is_failure | is_success())
    )
    attempts = attempts.withColumn("second", epoch_seconds())
    failures_per_second = attempts.groupBy("host", "second").agg(
        F.count_if(is_failure).alias("failed"),
        F.min(F.when(is_failure, F.col("timestamp"))).alias("failed_at"),
    )
    failure_aggregates = {
        "failures": F.sum("failed"),
        "first_failure": F.min("failed_at"),
    }
    rolling_failures = with_rolling_aggregates(
        failures_per_second, "host", (-window_seconds, -1), failure_aggregates
    )
    suspicious_logins = attempts.filter(is_success()).join(
        rolling_failures.filter(F.col("failures") >= min_failures), ["host", "second"]
    )
    return suspicious_logins.select(
        "row_id", "host", "timestamp", "failures", "first_failure"
    )
