"""Tests for log amplification: replication, field perturbation and round-trip parsing."""

from collections import Counter, defaultdict

import pytest

from logstrata.functions.clock import parse_log_time
from logstrata.functions.sql import HOST, METHOD, TIME_TEXT, parse_log_time_sql
from logstrata.operators.amplify import perturb, replicate
from logstrata.operators.parse import parse_lines
from logstrata.operators.queries import perturb_rows
from logstrata.plans.intake import replicate_log
from logstrata.schemas import NUMBERED_LINES, REQUEST_KEY
from logstrata.sources.tables import load
from logstrata.sources.text import read_log_files
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.samples import LINE, make_dataframe


@pytest.fixture
def february_log(spark):
    line = LINE.replace("Mar/2024:03", "Feb/2024:15")
    return make_dataframe(spark, NUMBERED_LINES, [(3 * i, line) for i in range(11)])


@pytest.mark.parametrize("copies", [1, 2, 9, 10])
def test_replicate_includes_every_line_in_each_copy(february_log, copies):
    expected = [
        (copy_no, line_no)
        for copy_no in range(1, copies + 1)
        for line_no in range(1, 12)
    ]
    assert_rows_equal(replicate(february_log, copies).drop("value"), expected)


def test_perturb_changes_only_eligible_fields(spark, data_dir):
    _, base_rows = run_sql(
        data_dir,
        f"SELECT {HOST}, {parse_log_time_sql(TIME_TEXT)}, {METHOD} FROM base_log ORDER BY line_id",
    )
    rows = collect_rows(perturb_rows(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 1000 * len(base_rows)
    for line_no, host, time, method in {row[1:] for row in rows}:
        base_host, expected_time, base_method = base_rows[line_no - 1]
        is_ninth, is_tenth, is_eleventh = (
            line_no <= 300 and line_no % interval == 0 for interval in (9, 10, 11)
        )
        assert method == ("POST" if is_ninth and base_method == "GET" else base_method)
        assert host == base_host or (
            is_tenth
            and host.count(".") == 3
            and host.split(".")[:3] == base_host.split(".")[:3]
        )
        if expected_time and (is_ninth or is_tenth):
            expected_time = expected_time.replace(hour=min(time.hour, 11))
        if expected_time and is_eleventh:
            expected_time = expected_time.replace(day=max(time.day, 10))
        assert time == expected_time


def test_perturb_samples_uniformly_and_clamps_days_to_month_end(february_log):
    samples_by_line = defaultdict(list)
    for _, line_no, _, host, time, _ in collect_rows(perturb(february_log, 6600)):
        samples_by_line[line_no].append((int(host.split(".")[3]), time))
    assert {octet for octet, _ in samples_by_line[10]} == set(range(255))
    hour_counts = Counter(time.hour for _, time in samples_by_line[9])
    day_counts = Counter(time.day for _, time in samples_by_line[11])
    assert hour_counts == pytest.approx(dict.fromkeys(range(12), 550), rel=0.2)
    assert day_counts == pytest.approx(
        dict.fromkeys(range(10, 29), 300) | {29: 900}, rel=0.2
    )


def test_perturb_depends_on_seed_not_partitioning(february_log):
    perturbed_df = perturb(february_log, 20, seed=1)
    assert_rows_equal(
        perturb(february_log.repartition(3), 50, seed=1).filter("copy_no <= 20"),
        perturbed_df,
    )
    assert set(collect_rows(perturb(february_log, 20, seed=2))) != set(
        collect_rows(perturbed_df)
    )


def test_replicated_log_parses_to_perturbed_fields(spark, awkward_dir, tmp_path):
    base_df = load(spark, awkward_dir, "base_log")
    replicate_log(base_df, str(tmp_path), units=2, seed=4)
    raw_df = parse_lines(read_log_files(spark, str(tmp_path)))
    perturbed_df = perturb(base_df, 2000, seed=4)
    assert_rows_equal(
        raw_df.select("host", parse_log_time(), "method"),
        perturbed_df.select(*REQUEST_KEY),
    )
    assert_rows_equal(
        raw_df.drop("id", *REQUEST_KEY).distinct(),
        parse_lines(base_df).drop("id", *REQUEST_KEY).distinct(),
    )
