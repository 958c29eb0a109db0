"""Tests for physical plan properties that affect scalability but do not show up in results on small datasets."""

import re
from collections.abc import Iterator
from pathlib import Path

import pytest

from logstrata.operators.cleanse import cleanse
from logstrata.operators.hourly import hourly_totals
from logstrata.registry import get_queries
from logstrata.sources.tables import load
from logstrata.streaming.layers import FeedIngest
from tests.plans import UNSCALABLE_PLAN_PATTERN, get_physical_plan, recorded_plans
from tests.test_against_sql import STATEMENTS

SINGLE_PASS_QUERIES = """
agent_breakdown daily_active_hosts dedup_loss_report feed_delivery_lag feed_offset_audit host_agent_history
host_sessions hourly_series_filled order_funnel page_weight peak_open_sessions rate_limit_breaches repeat_fetches
scanner_hosts section_bandwidth size_percentiles subnet_traffic top_paths_per_day traffic_anomalies traffic_rollup
weekly_retention
""".split()


@pytest.fixture
def written_plans() -> Iterator[list[str]]:
    with recorded_plans() as plans:
        yield plans


# Queries with a reference SQL statement have their plans checked in test_against_sql.
@pytest.mark.parametrize(
    "name", [name for name in get_queries() if name not in STATEMENTS]
)
def test_plans_have_no_unscalable_operators(spark, awkward_dir, written_plans, name):
    final_plan = get_physical_plan(get_queries()[name](spark, awkward_dir))
    assert [
        plan
        for plan in (*written_plans, final_plan)
        if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ] == []


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT rank() OVER (ORDER BY id) FROM range(0, 9, 1, 2)",
        "SELECT * FROM range(9), range(9)",
    ],
)
def test_unscalable_operators_are_detected(spark, statement):
    assert re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(spark.sql(statement)))


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_source_layer_is_scanned_once(spark, sample_dir, written_plans, name):
    result = get_queries()[name](spark, sample_dir)
    result.collect()
    executed_plan, _ = get_physical_plan(result).split("== Initial Plan ==")
    # Match on a prefix because Spark truncates long paths in plan output.
    assert (
        "".join([*written_plans, executed_plan]).count(
            f"[file:{Path(sample_dir).absolute()}"[:50]
        )
        == 1
    )


def test_host_profile_uses_two_scans_and_one_join(spark, sample_dir):
    plan = get_physical_plan(get_queries()["host_profile"](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)


def test_lines_are_parsed_before_replication(spark, awkward_dir):
    assert "regexp_extract" not in get_physical_plan(
        get_queries()["perturb_rows"](spark, awkward_dir)
    )


def test_quarantined_and_accepted_lines_are_written_once(
    spark, awkward_dir, written_plans
):
    get_queries()["quarantine_log_lines"](spark, awkward_dir)
    assert len(written_plans) == 1


def test_cleansing_counts_missing_values_in_same_pass(
    spark, awkward_dir, written_plans
):
    get_queries()["cleansed_layer"](spark, awkward_dir)
    cleanse_plan = written_plans[0]
    assert (
        cleanse_plan.count("FileScan")
        == cleanse_plan.count("Exchange")
        == cleanse_plan.count("CollectMetrics")
        == 1
    )


def test_micro_batch_is_shuffled_and_written_once(
    spark, awkward_dir, tmp_path, written_plans
):
    FeedIngest(spark, str(tmp_path)).apply(load(spark, awkward_dir, "log_feed"), 0)
    (plan,) = written_plans
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "regexp_extract" in after_shuffle and "regexp_extract" not in before_shuffle


def test_cleansing_deduplicates_map_side_before_single_shuffle(spark, sample_dir):
    _, before_shuffle = get_physical_plan(
        cleanse(load(spark, sample_dir, "raw_requests"))
    ).split("Exchange")
    assert "partial_min" in before_shuffle


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    totals_plan = get_physical_plan(
        hourly_totals(load(spark, sample_dir, "cleansed_requests"))
    )
    assert "ReadSchema: struct<timestamp:timestamp_ntz,method:string>" in totals_plan
    assert "EqualTo(status_code,200)" in get_physical_plan(
        get_queries()["size_percentiles"](spark, sample_dir)
    )
