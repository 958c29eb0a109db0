"""Time-series traffic reports. Rows without a timestamp are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import (
    HOUR,
    MINUTE,
    day_of,
    line_utc_seconds,
    time_bucket,
    time_bucket_start,
)
from logstrata.functions.fields import line_field
from logstrata.functions.measures import (
    METHOD_COLUMNS,
    count_distinct_hosts,
    method_counts,
    row_count,
    sum_if,
    sum_columns,
    total_kb,
)
from logstrata.functions.web import has_host, has_time
from logstrata.operators.hourly import aggregate_by_hour

HOURS_PER_DAY, HOURS_PER_WEEK = 24, 168


def utc_hourly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate log lines into hourly UTC totals, for servers that log in different time zones.

    Requests are deduplicated by host, UTC time and method. Lines without a valid timestamp and offset are excluded.
    """
    requests = lines.select(
        line_field("host"),
        line_utc_seconds("value").alias("second"),
        line_field("method"),
    )
    by_hour = requests.distinct().groupBy(
        time_bucket_start(HOUR, F.floor(F.col("second") / HOUR)).alias("hour_start")
    )
    # Drop the null-timestamp group after aggregating; filtering first would parse each timestamp twice.
    return by_hour.agg(F.count("second").alias("requests"), *method_counts()).filter(
        F.col("requests") > 0
    )


def hourly_distinct_clients(requests: DataFrame) -> DataFrame:
    """Count distinct clients per hour. Despite its name, ``no_of_clients`` in the hourly totals is not this count.

    ``get_hosts``, ``post_hosts`` and ``head_hosts`` count the clients that used the method at least once.
    ``top_host_share`` is the busiest client's share of the hour's requests, which shows whether one client dominates.
    Requests without a host are excluded.
    """
    hourly_per_host = aggregate_by_hour(
        requests.filter(has_host()), ["host"], row_count(), *method_counts()
    )
    return hourly_per_host.groupBy("hour_start").agg(
        *sum_columns("requests"),
        row_count("hosts"),
        *[
            F.count_if(F.col(name) > 0).alias(f"{method.lower()}_hosts")
            for name, method in METHOD_COLUMNS.items()
        ],
        (F.max("requests") / F.sum("requests")).alias("top_host_share"),
    )


def hourly_series_filled(requests: DataFrame) -> DataFrame:
    """Build a gap-filled hourly series for charts, covering all 24 hours of each date that has traffic.

    Each row has the hour's ``requests``, the rolling ``last_24h`` total including that hour, and the count for the same
    hour a ``week_before``. Missing hours are filled with 0. Each hourly count is exploded to the target hours it
    contributes to, which avoids an unpartitioned window over the whole series.
    """
    hour, target = F.col("hour"), F.col("target")
    midnight = hour - F.pmod(hour, F.lit(HOURS_PER_DAY))
    target_hours = F.array_append(
        F.sequence(midnight, hour + HOURS_PER_DAY - 1), hour + HOURS_PER_WEEK
    )
    counts = (
        requests.filter(has_time())
        .groupBy(time_bucket(HOUR).alias("hour"))
        .agg(row_count("count"))
    )
    by_target = counts.withColumn("target", F.explode(target_hours)).groupBy(
        time_bucket_start(HOUR, target).alias("hour_start")
    )
    series = by_target.agg(
        sum_if(target == hour, "count").alias("requests"),
        sum_if((target - hour).between(0, HOURS_PER_DAY - 1), "count").alias(
            "last_24h"
        ),
        sum_if(target - hour == HOURS_PER_WEEK, "count").alias("week_before"),
        F.bool_or(target - midnight < HOURS_PER_DAY).alias("date_has_traffic"),
    )
    return series.filter("date_has_traffic").drop("date_has_traffic")


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Roll up requests, exact distinct clients and volume by hour, day, month and grand total in a single scan.

    ``grain`` is ``hour``, ``day``, ``month`` or ``all``; ``period_start`` is null for ``all``. Every measure except
    ``hosts`` is additive across grains. Requests are pre-aggregated by host and hour before the rollup.
    """
    hourly_per_host = aggregate_by_hour(
        requests, ["host"], row_count(), *method_counts(), total_kb()
    )
    day = day_of("hour_start")
    by_period = hourly_per_host.withColumns(
        {"month": F.trunc(day, "month"), "day": day}
    ).rollup("month", "day", "hour_start")
    grain = F.array(*map(F.lit, ["hour", "day", "month", "all"]))[
        F.bit_count(F.grouping_id())
    ]
    totals = by_period.agg(
        grain.alias("grain"),
        *sum_columns("requests", *METHOD_COLUMNS),
        count_distinct_hosts(),
        *sum_columns("total_kb"),
    )
    period_start = F.coalesce(
        "hour_start", F.coalesce("day", "month").cast("timestamp_ntz")
    )
    return totals.select(
        "grain",
        period_start.alias("period_start"),
        "requests",
        *METHOD_COLUMNS,
        "hosts",
        "total_kb",
    )


def hourly_status_classes(requests: DataFrame) -> DataFrame:
    """Count responses by HTTP status class per hour and method, to show when and for which methods the site failed.

    ``no_other`` counts missing statuses and those outside 200 to 599. ``error_rate`` is the share of 5xx responses.
    """
    status = F.col("status_code")
    status_classes = {
        f"no_{digit}xx": status.between(digit * 100, digit * 100 + 99)
        for digit in range(2, 6)
    }
    class_counts = [
        F.count_if(condition).alias(name) for name, condition in status_classes.items()
    ]
    hourly = aggregate_by_hour(requests, ["method"], row_count(), *class_counts)
    total = F.col("requests")
    return hourly.withColumns(
        {
            "no_other": total - sum(map(F.col, status_classes)),
            "error_rate": F.col("no_5xx") / total,
        }
    )


def weekday_hour_profile(requests: DataFrame) -> DataFrame:
    """Compute the mean and peak load for each hour of the week, for capacity planning. ``weekday`` 1 is Monday.

    ``mean_requests`` averages over the dates of that weekday that have traffic. ``peak_hour``, ``peak_minute`` and
    ``peak_second`` are the maximum request counts in one clock hour, minute and second of that hour of the week.
    """
    per_second = (
        requests.filter(has_time())
        .groupBy(time_bucket(1).alias("second"))
        .agg(row_count())
    )
    per_minute = per_second.groupBy(
        F.floor(F.col("second") / MINUTE).alias("minute")
    ).agg(*sum_columns("requests"), F.max("requests").alias("peak_second"))
    minute_start = time_bucket_start(MINUTE, "minute")
    per_hour = per_minute.groupBy(
        day_of(minute_start).alias("day"), F.hour(minute_start).alias("hour_of_day")
    ).agg(
        *sum_columns("requests"),
        F.max("requests").alias("peak_minute"),
        F.max("peak_second").alias("peak_second"),
    )
    date_count = F.size(F.collect_set("day").over(Window.partitionBy("weekday")))
    with_weekday = per_hour.withColumn("weekday", F.weekday("day") + 1).withColumn(
        "dates", date_count
    )
    return with_weekday.groupBy("weekday", "hour_of_day").agg(
        *sum_columns("requests"),
        (F.sum("requests") / F.max("dates")).alias("mean_requests"),
        F.max("requests").alias("peak_hour"),
        F.max("peak_minute").alias("peak_minute"),
        F.max("peak_second").alias("peak_second"),
    )


def traffic_anomalies(requests: DataFrame, tolerance: float = 4) -> DataFrame:
    """Classify each hour as ``spike``, ``drop`` or ``normal`` relative to the same hour of day across all dates.

    ``usual`` is the median and ``spread`` the median absolute deviation (MAD), so the baseline is robust to outliers.
    An hour is anomalous if it is over ``tolerance`` MADs from the median. Each window partition has one row per date.
    """
    hour_of_day_window = Window.partitionBy(F.hour("hour_start"))
    deviation = F.col("requests") - F.col("usual")
    threshold = tolerance * F.col("spread")
    return (
        hourly_series_filled(requests)
        .select(
            "hour_start",
            "requests",
            F.median("requests").over(hour_of_day_window).alias("usual"),
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(hour_of_day_window))
        .withColumn(
            "verdict",
            F.when(deviation > threshold, "spike")
            .when(-deviation > threshold, "drop")
            .otherwise("normal"),
        )
    )
