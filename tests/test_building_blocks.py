"""Tests comparing the skew-resistant operators with naive reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from logstrata.functions.slots import may_overlap_buckets
from logstrata.operators import lookup
from logstrata.operators.ordering import (
    forward_fill,
    with_global_row_number,
    with_lag_values,
)
from logstrata.operators.relational import split_by_range, union_all, unseen
from logstrata.operators.timeline import join_nearest, with_rolling_aggregates
from logstrata.registry import get_queries
from logstrata.schemas import LONG, TEXT, build_schema
from logstrata.session import default_setting
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import make_dataframe

NUM_ROWS = 10_000
EVENTS_SCHEMA = build_schema(key=TEXT, second=LONG, id=LONG)


@pytest.fixture
def numbers(spark):
    return spark.range(NUM_ROWS).repartition(5)


def test_global_row_numbers_are_ordered_and_contiguous(numbers):
    assert_rows_equal(
        with_global_row_number(numbers, [F.desc("id")], "place"),
        [(n, NUM_ROWS - n) for n in range(NUM_ROWS)],
    )


def test_lag_values_cross_window_boundaries(numbers):
    expected = [
        (n, [n - offset if n >= offset else None for offset in (1, 2, 3)])
        for n in range(NUM_ROWS)
    ]
    assert_rows_equal(with_lag_values(numbers, ["id"], F.col("id"), depth=3), expected)


@pytest.mark.parametrize(
    "filled", [[], [10], [0, 2499, 2500, 9000], list(range(0, NUM_ROWS, 97))]
)
def test_forward_fill_crosses_all_null_blocks(numbers, filled):
    result_df = forward_fill(
        numbers, ["id"], F.when(F.col("id").isin(filled), F.col("id")), "last"
    )
    assert_rows_equal(
        result_df,
        [
            (n, max((f for f in filled if f <= n), default=None))
            for n in range(NUM_ROWS)
        ],
    )


def test_single_hot_key_is_distributed_across_tasks(numbers):
    ordered_df = with_global_row_number(
        numbers.withColumn("host", F.lit("gateway")), ["host", "id"], "place"
    )
    assert len(ordered_df.inputFiles()) > 1


def generate_events(seed: int, span: int, step: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice("aab"), rng.randrange(-span, span, step), event_id)
        for event_id in range(150)
    ]


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize(
    ("span", "step", "within"),
    [(300, 10, 20), (500_000, 21_600, 43_200), (9**8, 43_200, 604_800)],
)
def test_join_nearest_excludes_exact_matches_and_respects_tolerance(
    spark, span, step, within, later
):
    rows = generate_events(1, span, step)
    events = generate_events(2, span, step)

    def find_nearest(key, second):
        direction = 1 if later else -1
        candidates = [
            (ts, n)
            for k, ts, n in events
            if k == key and 0 < (ts - second) * direction <= within
        ]
        return (min if later else max)(candidates, default=(None, None))

    joined_df = join_nearest(
        make_dataframe(spark, EVENTS_SCHEMA, rows),
        make_dataframe(spark, EVENTS_SCHEMA, events),
        ["key"],
        within,
        later,
    )
    assert_rows_equal(
        joined_df.select("id", "nearest.*"),
        [(n, *find_nearest(key, second)) for key, second, n in rows],
    )


@pytest.mark.parametrize(("first", "last"), [(-60, 0), (-600, -1), (-5400, -60)])
def test_rolling_windows_cross_hour_boundaries(spark, first, last):
    events = {(key, second): n for key, second, n in generate_events(3, 9000, 60)}

    def sum_over_window(key, second):
        values = [
            n
            for (k, ts), n in events.items()
            if k == key and first <= ts - second <= last
        ]
        return sum(values) if values else None

    events_df = make_dataframe(
        spark, EVENTS_SCHEMA, [(*event_key, n) for event_key, n in events.items()]
    )
    rolling_df = with_rolling_aggregates(
        events_df, "key", (first, last), {"total": F.sum("id")}
    )
    assert_rows_equal(
        rolling_df.drop("id"),
        [(*event_key, sum_over_window(*event_key)) for event_key in events],
    )


@pytest.mark.parametrize("column", ["id", "greatest(id, 7000)", "0"])
def test_range_splits_are_ordered_and_contain_each_row_once(numbers, column):
    splits = split_by_range(numbers, F.expr(column), 3)
    assert_rows_equal(union_all(*splits), numbers)
    bounds = [
        bound
        for split_df in splits
        for bound in split_df.agg(F.min("id"), F.max("id")).first()
        if bound is not None
    ]
    assert bounds == sorted(bounds)


@pytest.mark.parametrize(
    "limit", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_left_join_and_distributes_hot_keys(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup.lookup_join(skewed_df, lookup_df, ["key"])
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < NUM_ROWS / 3
    )


@pytest.mark.parametrize(
    "name",
    ["approx_seen_before", "learn_path_templates", "mask_clients", "page_transitions"],
)
def test_query_results_match_for_salted_and_broadcast_lookups(
    spark, awkward_dir, monkeypatch, name
):
    broadcast_result_df = get_queries()[name](spark, awkward_dir)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert_rows_equal(get_queries()[name](spark, awkward_dir), broadcast_result_df)


@pytest.mark.parametrize("wanted", [0, 1, 20, 500])
def test_bucket_filter_has_no_false_negatives_and_is_exact_for_few_ranges(
    spark, wanted
):
    buckets = set(random.Random(wanted).sample(range(-2000, 2000), wanted))
    df = make_dataframe(
        spark,
        build_schema(slot=LONG),
        [(bucket,) for bucket in (None, *range(-2000, 2000))],
    )
    matched = {
        bucket for (bucket,) in collect_rows(df.filter(may_overlap_buckets(buckets)))
    }
    assert matched == buckets | {None} if wanted <= 20 else buckets | {None} < matched


def test_default_setting_respects_user_value_and_reverts_on_exit(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(session, conf_key, 5):
        assert session.conf.get(conf_key) == "5"
    assert session.conf.get(conf_key) == "0"
    session.conf.set(conf_key, "7")
    with default_setting(session, conf_key, 5):
        assert session.conf.get(conf_key) == "7"
    assert session.conf.get(conf_key) == "7"


def test_unseen_treats_null_keys_as_equal(spark):
    history_df = make_dataframe(spark, EVENTS_SCHEMA, [(None, 1, 0), ("a", None, 0)])
    batch_df = make_dataframe(
        spark,
        EVENTS_SCHEMA,
        [(None, 1, 1), (None, None, 2), ("a", None, 3), ("a", 1, 4)],
    )
    assert_rows_equal(
        unseen(batch_df, history_df, ["key", "second"]).select("id"), [(2,), (4,)]
    )
