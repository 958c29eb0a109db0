"""Entry points that run each report on the tables in a data directory. See the wrapped functions for output details."""

from pyspark.sql import DataFrame, SparkSession

from logstrata.reports import (
    clients,
    content,
    estimates,
    navigation,
    orders,
    quality,
    reliability,
    security,
    traffic,
    visits,
)
from logstrata.sources.scratch import new_temp_path
from logstrata.sources.tables import load, write_parquet


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check log files for parse failures and duplicate deliveries."""
    return quality.log_file_quality(load(spark, data_dir, "access_log"))


def feed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost and redelivered messages in each feed partition."""
    return quality.feed_offset_audit(load(spark, data_dir, "log_feed"))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise broker delivery lag per server and day."""
    return quality.feed_delivery_lag(load(spark, data_dir, "log_feed"))


def dedup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct requests lost to deduplication per client."""
    return quality.dedup_loss_report(load(spark, data_dir, "raw_requests"))


def utc_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log lines into hourly totals in UTC."""
    return traffic.utc_hourly_totals(load(spark, data_dir, "access_log"))


def hourly_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct client count per hour."""
    return traffic.hourly_distinct_clients(load(spark, data_dir, "cleansed_requests"))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series with a rolling total and prior-week values."""
    return traffic.hourly_series_filled(load(spark, data_dir, "cleansed_requests"))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, clients and volume by hour, day and month, with a grand total."""
    return traffic.traffic_rollup(load(spark, data_dir, "cleansed_requests"))


def hourly_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by hour, method and status class."""
    return traffic.hourly_status_classes(load(spark, data_dir, "cleansed_requests"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and peak load for each hour of the week."""
    return traffic.weekday_hour_profile(load(spark, data_dir, "cleansed_requests"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours whose traffic is an outlier for their time of day."""
    return traffic.traffic_anomalies(load(spark, data_dir, "cleansed_requests"))


def host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per client."""
    return clients.host_profile(load(spark, data_dir, "cleansed_requests"))


def host_agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each client's primary user agent over time, with effective date ranges."""
    return clients.host_agent_history(load(spark, data_dir, "cleansed_requests"))


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by client subnet."""
    return clients.subnet_traffic(load(spark, data_dir, "cleansed_requests"))


def agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by user agent."""
    return clients.agent_breakdown(load(spark, data_dir, "cleansed_requests"))


def daily_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning clients per day, with rolling counts."""
    return clients.daily_active_hosts(load(spark, data_dir, "cleansed_requests"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each weekly cohort of new clients."""
    return clients.weekly_retention(load(spark, data_dir, "cleansed_requests"))


def top_paths_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per day."""
    return content.top_paths_per_day(load(spark, data_dir, "cleansed_requests"))


def trending_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each path's traffic in the latest week with the previous week."""
    return content.trending_paths(load(spark, data_dir, "cleansed_requests"))


def section_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date bandwidth usage by section."""
    return content.section_bandwidth(load(spark, data_dir, "cleansed_requests"))


def size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response-size percentiles by section."""
    return content.size_percentiles(load(spark, data_dir, "cleansed_requests"))


def referer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate referral and embedded-file traffic by referring domain."""
    return content.referer_domains(
        load(spark, data_dir, "cleansed_requests"), _get_site_domain(spark)
    )


def page_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transfer size per view of each page, including the files it loads."""
    return content.page_weight(
        load(spark, data_dir, "cleansed_requests"), _get_site_domain(spark)
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing paths and the pages that link to them."""
    return content.broken_links(load(spark, data_dir, "cleansed_requests"))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per search term."""
    return content.search_terms(load(spark, data_dir, "raw_requests"))


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise query parameter usage per section."""
    return content.query_parameter_usage(load(spark, data_dir, "raw_requests"))


def repeat_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bandwidth spent on downloads repeated within an hour, by path."""
    return content.repeat_fetches(load(spark, data_dir, "cleansed_requests"))


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's requests into sessions."""
    return visits.host_sessions(load(spark, data_dir, "cleansed_requests"))


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise session entries, exits and bounces per page."""
    return visits.landing_pages(load(spark, data_dir, "cleansed_requests"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transitions between consecutive page views."""
    return visits.page_transitions(load(spark, data_dir, "cleansed_requests"))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day."""
    return visits.peak_open_sessions(load(spark, data_dir, "cleansed_requests"))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed products for each product."""
    return visits.co_viewed_products(load(spark, data_dir, "cleansed_requests"))


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from product view to order."""
    return orders.order_funnel(load(spark, data_dir, "cleansed_requests"))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the client's latest external referral."""
    return orders.order_attribution(
        load(spark, data_dir, "cleansed_requests"), _get_site_domain(spark)
    )


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that exceed 30 requests in a 60-second sliding window."""
    return security.rate_limit_breaches(load(spark, data_dir, "cleansed_requests"))


def scanner_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients that scan for many nonexistent paths."""
    return security.scanner_hosts(load(spark, data_dir, "cleansed_requests"))


def login_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins that closely follow repeated failures."""
    return security.login_guessing(load(spark, data_dir, "cleansed_requests"))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with a high server error rate."""
    return reliability.error_incidents(load(spark, data_dir, "cleansed_requests"))


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no logged requests."""
    return reliability.logging_gaps(load(spark, data_dir, "cleansed_requests"))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the graph of followed links."""
    return navigation.page_rank(
        load(spark, data_dir, "cleansed_requests"), _get_site_domain(spark)
    )


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return navigation.click_depth(
        load(spark, data_dir, "cleansed_requests"), _get_site_domain(spark)
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each page view to the root of its referral chain."""
    return navigation.referral_chains(
        load(spark, data_dir, "cleansed_requests"), _get_site_domain(spark)
    )


def linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that share authenticated users."""
    return navigation.linked_hosts(load(spark, data_dir, "access_log"))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients by hour, day, week and overall from stored hourly sketches."""
    sketches = estimates.hourly_host_sketches(
        load(spark, data_dir, "cleansed_requests")
    )
    return estimates.estimate_distinct_hosts(
        write_parquet(sketches, new_temp_path(spark, "host-sketches"))
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-size percentiles by day."""
    return estimates.approx_size_quantiles(load(spark, data_dir, "cleansed_requests"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients and paths that account for at least 0.5% of all requests."""
    return estimates.approx_heavy_hitters(load(spark, data_dir, "cleansed_requests"))


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming rows that may be duplicates, using a stored Bloom filter of the raw layer's keys."""
    bloom_filter = estimates.build_key_bloom_filter(
        load(spark, data_dir, "raw_requests")
    )
    stored_filter = write_parquet(bloom_filter, new_temp_path(spark, "key-filter"))
    return estimates.flag_possible_duplicates(
        load(spark, data_dir, "raw_arrivals"), stored_filter
    )


def _get_site_domain(spark: SparkSession) -> str:
    """Read the domain of the site that produced the logs from the ``spark.logstrata.site`` config."""
    return spark.conf.get("spark.logstrata.site", "shop.example.com")
