"""Tests for model accuracy on holdout data, agreement with NumPy, and reproducibility."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from logstrata.functions.clock import DAY, HOUR
from logstrata.models import bots, clusters, forecast, queries, routes
from logstrata.schemas import CLEANSED, RAW
from logstrata.sources.tables import load
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import NOON, make_dataframe, make_raw_row, read_table, request


def requests_by_host(data_dir: str) -> dict[str, list[dict]]:
    rows_by_host = defaultdict(list)
    for row in read_table(data_dir, "cleansed_requests"):
        if row["host"] != "N/A":
            rows_by_host[row["host"]].append(row)
    return rows_by_host


def truncate_to_hour(row: dict) -> datetime:
    return row["timestamp"].replace(minute=0, second=0)


def test_every_host_gets_a_bot_score(spark, data_dir):
    scores = collect_rows(queries.classify_bots(spark, data_dir))
    assert sorted(host for host, _, _ in scores) == sorted(requests_by_host(data_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )


def test_bot_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, large_dir, tmp_path
):
    requests = load(spark, large_dir, "cleansed_requests")
    labels = load(spark, large_dir, "host_labels")
    predicted = dict(
        collect_rows(
            bots.classify_bots(requests, labels, str(tmp_path)).drop("bot_score")
        )
    )
    holdout = [
        row
        for row in read_table(large_dir, "host_labels")
        if row["holdout"] and row["host"] in predicted
    ]
    recalls = [
        mean(
            predicted[row["host"]] == label for row in holdout if row["is_bot"] is label
        )
        for label in (True, False)
    ]
    assert mean(recalls) >= 0.9
    assert json.loads((tmp_path / "quality.json").read_text())[
        "balanced_accuracy"
    ] == pytest.approx(mean(recalls))

    flipped_labels = labels.withColumn("is_bot", F.col("is_bot") != F.col("holdout"))
    rerun_df = bots.classify_bots(
        requests.repartition(3), flipped_labels, str(tmp_path)
    )
    assert_rows_equal(rerun_df.drop("bot_score"), predicted.items())


def test_cluster_features_match_python_reference(spark, data_dir):
    def compute_features(rows: list[dict]) -> list[float]:
        indicators = [
            (
                row["method"] == "POST",
                row["referer_present_y_n"] == "Y",
                400 <= (row["status_code"] or 0) <= 499,
            )
            for row in rows
        ]
        return [
            math.log(len(rows)),
            *[sum(indicator) / len(rows) for indicator in zip(*indicators)],
        ]

    expected = [
        (host, *compute_features(rows))
        for host, rows in requests_by_host(data_dir).items()
    ]
    assert_rows_equal(
        queries.cluster_hosts(spark, data_dir).drop("cluster_no"), expected
    )


def test_clusters_are_compact_saved_and_reproducible(spark, large_dir, tmp_path):
    requests = load(spark, large_dir, "cleansed_requests")
    hosts = collect_rows(clusters.cluster_hosts(requests, str(tmp_path)))
    features = np.array([row[1:5] for row in hosts])
    labels = np.array([row[5] for row in hosts])
    centroids = np.array(
        [features[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    distances = (((features[:, None] - centroids) / features.std(axis=0)) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].mean() <= 0.6 * features.shape[1]

    summary = [
        (
            cluster_no,
            int((labels == cluster_no).sum()),
            *map(float, centroids[cluster_no]),
        )
        for cluster_no in range(5)
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path)), summary)
    assert_rows_equal(
        clusters.cluster_hosts(requests.repartition(3), str(tmp_path)), hosts
    )


@pytest.mark.parametrize(
    ("methods", "groups"),
    [(["GET"], 1), (["GET"] * 3, 1), (["GET", "POST", "POST"], 2)],
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, methods, groups
):
    df = make_dataframe(
        spark,
        CLEANSED,
        [
            request(n, host=f"host{n}", method=method)
            for n, method in enumerate(methods)
        ],
    )
    assert (
        clusters.cluster_hosts(df, str(tmp_path))
        .select("cluster_no")
        .distinct()
        .count()
        == groups
    )


def test_backtest_covers_the_latest_week(spark, data_dir):
    counts = Counter(
        truncate_to_hour(row)
        for row in read_table(data_dir, "cleansed_requests")
        if row["timestamp"]
    )
    test_hours = (
        [
            max(counts).replace(hour=23) - timedelta(hours=offset)
            for offset in range(168)
        ]
        if counts
        else []
    )
    train_counts = {
        hour: count for hour, count in counts.items() if hour < test_hours[-1]
    }
    baseline = sum(train_counts.values()) / max(
        1, 24 * len({hour.date() for hour in train_counts})
    )
    backtest_rows = collect_rows(queries.forecast_hourly_traffic(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in backtest_rows],
        [(hour, counts[hour], baseline) for hour in test_hours],
    )
    assert all(0 <= row[3] < math.inf for row in backtest_rows)


def test_forecast_beats_baseline_without_data_leakage(spark, large_dir):
    requests = load(spark, large_dir, "cleansed_requests")
    backtest_df = forecast.backtest_latest_week(requests)
    errors = forecast.forecast_errors(backtest_df)
    assert errors["forecast"] <= 0.5 * errors["baseline"]

    doubled_week_df = requests.union(
        requests.filter(
            F.col("timestamp") >= backtest_df.agg(F.min("hour_start")).scalar()
        )
    )
    assert_rows_equal(
        forecast.backtest_latest_week(doubled_week_df).drop("actual"),
        backtest_df.drop("actual"),
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    daily_counts = [100 if day == 9 else 4 if day % 7 == 0 else 2 for day in range(21)]
    rows = [
        request(0, day * DAY)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    forecast_df = forecast.forecast_next_week(make_dataframe(spark, CLEANSED, rows))
    assert forecast_df.count() == 168
    assert_rows_equal(
        forecast_df.filter("forecast > 0"),
        [(NOON + timedelta(21 + day), 2.0 if day else 4.0) for day in range(7)],
    )


def test_backtest_without_history_forecasts_zero(spark):
    backtest_df = forecast.backtest_latest_week(
        make_dataframe(spark, CLEANSED, [request(1), request(2, HOUR)])
    )
    assert_rows_equal(
        backtest_df.agg(
            F.count("*"), F.sum("actual"), F.max("baseline"), F.max("forecast")
        ),
        [(168, 2, 0.0, 0.0)],
    )


def test_outlier_scores_match_squared_mahalanobis_distance(spark, data_dir):
    method_counts = defaultdict(Counter)
    for host, rows in requests_by_host(data_dir).items():
        for row in filter(lambda row: row["timestamp"], rows):
            method_counts[truncate_to_hour(row), host][row["method"]] += 1
    expected = [
        (*key, counts.total(), counts["GET"], counts["POST"], counts["HEAD"])
        for key, counts in method_counts.items()
    ]
    if expected:
        vectors = np.log1p([row[2:] for row in expected])
        centred = vectors - vectors.mean(axis=0)
        precision = np.linalg.inv(np.cov(vectors.T, ddof=0) + 0.001 * np.eye(4))
        scores = ((centred @ precision) * centred).sum(axis=1).tolist()
        expected = [(*row, score, score > 20) for row, score in zip(expected, scores)]
    assert_rows_equal(queries.unusual_host_hours(spark, data_dir), expected)


def test_templates_account_for_every_request(spark, data_dir):
    requests = [row["request"] or "" for row in read_table(data_dir, "raw_requests")]
    paths = [target.split("?")[0] for target in requests if target.startswith("/")]
    templates = collect_rows(
        queries.learn_path_templates(spark, data_dir).select("requests", "paths")
    )
    assert (sum(row[0] for row in templates), sum(row[1] for row in templates)) == (
        len(paths),
        len(set(paths)),
    )


def test_learned_templates_recover_original_routes(spark):
    rng = random.Random(2)
    site_routes = [
        "/",
        "/cart",
        "/cart/add",
        "/cart/line",
        "/product/{id}/{slug}",
        "/tag/{slug}/page/{id}",
    ]
    site_routes += [
        "/static/{name}.js",
        "/media/{id}/thumb.jpg",
        "/media/{id}/full.jpg",
    ]

    def make_slug() -> str:
        return "".join(rng.choices("ghijklmnop", k=8))

    targets = [
        route.format(id=rng.randrange(9999), slug=make_slug(), name=make_slug())
        for route in site_routes
        for _ in range(40)
    ]
    rows = [
        make_raw_row(0, request=f"{target}?x=1")
        for target in [*targets, *["/product/7/bestseller"] * 500]
    ]
    rows += [
        make_raw_row(0, request=f"/{make_slug()}/.env", status_code="404")
        for _ in range(20)
    ]
    templates = routes.learn_path_templates(make_dataframe(spark, RAW, rows))
    assert_rows_equal(
        templates.select("template"),
        [(route,) for route in (*site_routes, "/{slug}/.env")],
    )
