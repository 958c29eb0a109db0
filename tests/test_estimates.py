"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from logstrata.reports import estimates, queries
from logstrata.schemas import REQUEST_KEY
from logstrata.sources.tables import load
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import read_table


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def key_of(row: dict) -> tuple:
    return tuple(row[name] or None for name in REQUEST_KEY)


def test_approx_distinct_hosts_is_within_error_bound(spark, data_dir):
    hosts_by_period = defaultdict(list)
    for row in read_table(data_dir, "cleansed_requests"):
        if (time := row["timestamp"]) and row["host"] != "N/A":
            day = datetime(time.year, time.month, time.day)
            week_start = day - timedelta(day.weekday())
            period_starts = {
                "hour": day.replace(hour=time.hour),
                "day": day,
                "week": week_start,
                "all": None,
            }
            for period in period_starts.items():
                hosts_by_period[period].append(row["host"])

    result = collect_rows(queries.approx_distinct_hosts(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in result],
        [(*period, len(hosts)) for period, hosts in hosts_by_period.items()],
    )
    for grain, start, _, estimate in result:
        exact = len(set(hosts_by_period[grain, start]))
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_approx_size_quantiles_are_within_rank_error_bound(spark, data_dir):
    sizes_by_day = defaultdict(list)
    for row in read_table(data_dir, "cleansed_requests"):
        if row["timestamp"] and row["size"] is not None:
            sizes_by_day[row["timestamp"].date()].append(row["size"])

    result = collect_rows(queries.approx_size_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in result],
        [(day, len(sizes)) for day, sizes in sizes_by_day.items()],
    )
    for day, response_count, *quantiles in result:
        sorted_sizes = sorted(sizes_by_day[day])
        tolerance = 0.005 * response_count + 1
        for fraction, size in zip((0.5, 0.95, 0.99), quantiles):
            assert size in sorted_sizes
            assert (
                bisect_left(sorted_sizes, size) + 1 - tolerance
                <= fraction * response_count
                <= bisect_right(sorted_sizes, size) + tolerance
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_keys = set(map(key_of, read_table(data_dir, "raw_requests")))
    arrivals = {
        (row["id"], row["batch_no"]): key_of(row)
        for row in read_table(data_dir, "raw_arrivals")
    }
    result = collect_rows(queries.approx_seen_before(spark, data_dir))
    assert_rows_equal([row[:2] for row in result], arrivals)

    positives = {
        arrivals[line_id, batch_no]
        for line_id, batch_no, maybe_seen in result
        if maybe_seen is True
    }
    negatives = {
        arrivals[line_id, batch_no]
        for line_id, batch_no, maybe_seen in result
        if maybe_seen is False
    }
    assert (
        positives ^ negatives == set(arrivals.values()) and not negatives & stored_keys
    )
    assert (
        len(positives - stored_keys)
        <= 0.02 * len(set(arrivals.values()) - stored_keys) + 5
    )


def test_bloom_filter_uses_under_four_bytes_per_key(spark, large_dir, tmp_path):
    estimates.build_key_bloom_filter(
        load(spark, large_dir, "raw_requests")
    ).write.parquet(f"{tmp_path}/filter")
    keys = set(map(key_of, read_table(large_dir, "raw_requests")))
    assert sum(
        file.stat().st_size for file in tmp_path.glob("filter/*.parquet")
    ) < 4 * len(keys)
