"""Client profile, activity and retention reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import day_of, week_of
from logstrata.functions.measures import (
    METHOD_COLUMNS,
    first_and_last_seen,
    count_distinct_hosts,
    method_counts,
    row_count,
    sum_if,
    sum_columns,
    total_kb,
)
from logstrata.functions.web import (
    agent_kind,
    agent_product,
    has_host,
    has_host_and_time,
    has_time,
    ipv4_network,
    is_error,
    is_ipv4,
    missing_marker_to_null,
    extract_path,
)
from logstrata.operators.lookup import with_share


def host_profile(requests: DataFrame) -> DataFrame:
    """Return one summary row per known host over the whole log, as a starting point for drill-down analysis.

    ``active_days`` and ``paths`` count distinct dates and paths, and ``errors`` counts statuses from 400 to 599.
    ``top_agent`` is the most frequent user agent, with ties broken by the lowest value. Requests without a timestamp
    are included.
    """
    requests = requests.filter(has_host())
    agent_stats = requests.groupBy("host", "user_agent").agg(
        row_count(),
        *method_counts(),
        *first_and_last_seen(),
        F.count_if(is_error()).alias("errors"),
        total_kb(),
    )
    host_stats = agent_stats.groupBy("host").agg(
        *sum_columns("requests", *METHOD_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_columns("errors", "total_kb"),
        _most_used_agent().alias("top_agent"),
    )
    distinct_counts = requests.groupBy("host").agg(
        F.count_distinct(day_of()).alias("active_days"),
        F.count_distinct(missing_marker_to_null(extract_path())).alias("paths"),
    )
    leading_cols = host_stats.columns[:-3]
    trailing_cols = host_stats.columns[-3:]
    return host_stats.join(distinct_counts, "host").select(
        *leading_cols, "active_days", "paths", *trailing_cols
    )


def host_agent_history(requests: DataFrame) -> DataFrame:
    """Build each host's user agent history as a type 2 slowly changing dimension for the warehouse.

    A host's ``user_agent`` for a day is its most frequent one. A new ``version`` starts whenever that differs from the
    previous active day. It is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the
    current version. ``requests`` counts all of the host's requests in that interval.
    """
    agent_counts = (
        requests.filter(has_host_and_time())
        .groupBy("host", day_of().alias("day"), "user_agent")
        .agg(row_count())
    )
    daily_agents = agent_counts.groupBy("host", "day").agg(
        _most_used_agent().alias("user_agent"), *sum_columns("requests")
    )
    host_window = Window.partitionBy("host").orderBy("day")
    flagged_df = daily_agents.withColumn(
        "changed",
        ~F.col("user_agent").eqNullSafe(F.lag("user_agent").over(host_window)),
    )
    versioned_df = flagged_df.withColumn(
        "version", F.count_if("changed").over(host_window)
    )
    versions = versioned_df.groupBy("host", "version", "user_agent").agg(
        F.min("day").alias("valid_from"),
        row_count("active_days"),
        *sum_columns("requests"),
    )
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy("host").orderBy("version"))
        .alias("valid_to")
    )
    return versions.select(
        "host",
        "version",
        "user_agent",
        "valid_from",
        valid_to,
        "active_days",
        "requests",
    )


def _most_used_agent() -> Column:
    """Return an aggregate for the ``user_agent`` with the most ``requests``, breaking ties by the lowest value."""
    return F.min(F.struct(-F.col("requests"), "user_agent"))["user_agent"]


def subnet_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic by subnet to reveal load that is spread across neighbouring addresses.

    An IPv4 address counts towards both its /16 and its /24 network. All other hosts are grouped under ``other``.
    """
    host_stats = requests.groupBy("host").agg(
        row_count(), F.count_if(is_error()).alias("errors"), total_kb()
    )
    networks = F.when(is_ipv4(), F.array(ipv4_network(16), ipv4_network(24))).otherwise(
        F.array(F.lit("other"))
    )
    exploded_df = host_stats.withColumn("network", F.explode(networks))
    return exploded_df.groupBy("network").agg(
        *sum_columns("requests"), row_count("hosts"), *sum_columns("errors", "total_kb")
    )


def agent_breakdown(requests: DataFrame) -> DataFrame:
    """Aggregate daily traffic by user agent product, distinguishing self-declared crawlers and mobile devices.

    ``kind`` is ``unknown``, ``crawler``, ``mobile`` or ``other``, and ``product`` is the user agent up to its first
    slash. ``day_share`` is the row's share of that day's requests.
    """
    # Hosts repeat their user agent in every request, so pre-aggregate to match patterns per group instead of per row.
    agent_counts = (
        requests.filter(has_time())
        .groupBy(day_of().alias("day"), "host", "user_agent")
        .agg(row_count())
    )
    by_product = agent_counts.groupBy(
        "day", agent_kind().alias("kind"), agent_product().alias("product")
    )
    return with_share(
        by_product.agg(*sum_columns("requests"), count_distinct_hosts()),
        "requests",
        "day",
        "day_share",
    )


def daily_active_hosts(requests: DataFrame) -> DataFrame:
    """Count active, new and returning hosts per day, with exact rolling 7-day and 28-day distinct counts.

    A host contributes to a rolling count only through its latest active day, so each active day defines an interval
    that ends before the host's next one. Identical intervals are aggregated before being exploded into days.
    """
    max_window_days = 28
    host_days = (
        requests.filter(has_host_and_time())
        .select("host", day_of().alias("active_day"))
        .distinct()
    )
    host_window = Window.partitionBy("host").orderBy("active_day")
    intervals = host_days.select(
        "active_day",
        F.lag("active_day").over(host_window).isNull().alias("is_new"),
        F.least(
            F.datediff(F.lead("active_day").over(host_window), "active_day"),
            F.lit(max_window_days),
        ).alias("days"),
    )
    interval_counts = intervals.groupBy(*intervals.columns).agg(row_count("hosts"))
    age, is_new = F.col("age"), F.col("is_new")
    exploded_df = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    daily_counts = exploded_df.groupBy(F.date_add("active_day", age).alias("day")).agg(
        sum_if(age == 0, "hosts").alias("active_hosts"),
        sum_if((age == 0) & is_new, "hosts").alias("new_hosts"),
        sum_if((age == 0) & ~is_new, "hosts").alias("returning_hosts"),
        sum_if(age < 7, "hosts").alias("hosts_7d"),
        sum_if(age < max_window_days, "hosts").alias("hosts_28d"),
    )
    return daily_counts.filter(F.col("active_hosts") > 0)


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Compute host retention by weekly cohort. Weeks start on Monday.

    A host's ``cohort_week`` is the week of its first request. ``retention`` is the share of ``cohort_hosts`` that are
    active ``week_no`` weeks later. Weeks in which a cohort has no active hosts are omitted.
    """
    host_weeks = (
        requests.filter(has_host_and_time())
        .select("host", week_of().alias("week"))
        .distinct()
    )
    cohorts = host_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("host"))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    active_counts = cohorts.groupBy("cohort_week", week_no.alias("week_no")).agg(
        row_count("active_hosts")
    )
    cohort_stats = active_counts.withColumn(
        "cohort_hosts", F.max("active_hosts").over(Window.partitionBy("cohort_week"))
    )
    return cohort_stats.withColumn(
        "retention", F.col("active_hosts") / F.col("cohort_hosts")
    )
