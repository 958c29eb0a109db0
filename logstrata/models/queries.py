"""Entry points that fit each model on a data directory's tables. Artifacts go to a new path in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from logstrata.models import bots, clusters, forecast, outliers, routes
from logstrata.sources.scratch import new_temp_path
from logstrata.sources.tables import load


def classify_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each host is to be a bot."""
    requests = load(spark, data_dir, "cleansed_requests")
    labels = load(spark, data_dir, "host_labels")
    return bots.classify_bots(requests, labels, new_temp_path(spark, "bots"))


def cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each host to one of five behavioural clusters."""
    return clusters.cluster_hosts(
        load(spark, data_dir, "cleansed_requests"), new_temp_path(spark, "clusters")
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest week's hourly request counts with a forecast from the preceding weeks."""
    return forecast.backtest_latest_week(load(spark, data_dir, "cleansed_requests"))


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly request counts for the week after the log ends."""
    return forecast.forecast_next_week(load(spark, data_dir, "cleansed_requests"))


def unusual_host_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each host-hour deviates from the typical volume and method mix."""
    return outliers.score_host_hour_outliers(load(spark, data_dir, "cleansed_requests"))


def learn_path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates, with placeholders for ids and slugs, and aggregate their traffic."""
    return routes.learn_path_templates(load(spark, data_dir, "raw_requests"))
