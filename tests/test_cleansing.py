"""Hand-worked cases for parsing and cleansing. The lines are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logstrata.functions.clock import (
    day_hour_label,
    format_log_time,
    hour_start,
    parse_log_time,
)
from logstrata.operators.cleanse import cleanse, dedup_requests, null_profile
from logstrata.operators.hourly import hourly_per_host, hourly_totals, totals_over_hosts
from logstrata.operators.parse import parse_lines
from logstrata.schemas import DOUBLE, NUMBERED_LINES, REQUEST_KEY, TEXT, build_schema
from logstrata.sources.tables import load
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import LINE, make_dataframe

# Each case is (substring of LINE, replacement, cleansed column to check, expected value).
SINGLE_EDIT_CASES = {
    "midnight": (":03:15", ":00:15", "day_hour", "2024-03-05 0"),
    "noon": (":03:15", ":12:15", "day_hour", "2024-03-05 12"),
    "evening": (":03:15", ":23:15", "day_hour", "2024-03-05 23"),
    "hour skipped by daylight saving": (
        "05/Mar/2024:03",
        "10/Mar/2024:02",
        "day_hour",
        "2024-03-10 2",
    ),
    "offset is ignored": (
        "+0330",
        "-0800",
        "timestamp",
        datetime(2024, 3, 5, 3, 15, 9),
    ),
    "upper-case month": ("Mar", "MAR", "timestamp", datetime(2024, 3, 5, 3, 15, 9)),
    "impossible date": ("05/Mar", "31/Feb", "timestamp", None),
    "impossible second": ("15:09", "15:60", "timestamp", None),
    "octet out of range": ("192.0.2.7", "192.0.2.900", "host", "192.0.2.900"),
    "IPv6 client": ("192.0.2.7", "2001:db8::1", "host", "2001:db8::1"),
    "other method": ("GET", "PUT", "method", "PUT"),
    "no protocol": ("/item/7 HTTP/1.1", "/item/7", "request", "/item/7"),
    "empty request line": ("GET /item/7 HTTP/1.1", "-", "method", "N/A"),
    "percent and hyphen": ("/item/7", "/a-b/%D8%B3", "request", "/ab/D8B3"),
    "ordinary query": ("/item/7", "/img?name=x-1.jpg", "request", "/img?name=x1.jpg"),
    "the deleted pair": ("/item/7", "/q?=z,1", "request", "/qz,1"),
    "pair made by deleting stays": ("/item/7", "/q?-=z", "request", "/q?=z"),
    "rounding tie": ("2048", "128", "size", 0.13),
    "empty body": ("2048", "0", "size", 0.0),
    "no size": ("2048", "-", "size", None),
    "no size keeps the status": ("2048", "-", "status_code", 200),
    "referer keeps its quotes": ("/a", "/b", "referer", '"https://example.com/b"'),
    "no referer": ("https://example.com/a", "-", "referer_present_y_n", "N"),
    "plain-HTTP referer": ("https://", "http://", "referer_present_y_n", "N"),
    "text after the last parenthesis": (
        "(test)",
        "(test) View/9.0",
        "user_agent",
        "Bot/2.1 (test)",
    ),
    "agent without parentheses": ("Bot/2.1 (test)", "curl/8.0", "user_agent", "N/A"),
    "extra last field": ('(test)"', '(test)" "-"', "user_agent", "Bot/2.1 (test)"),
}


def parse_raw_lines(spark, *lines, **options):
    return parse_lines(
        make_dataframe(spark, NUMBERED_LINES, list(enumerate(lines))), **options
    )


@pytest.mark.parametrize(
    ("old", "new", "column", "expected"),
    SINGLE_EDIT_CASES.values(),
    ids=SINGLE_EDIT_CASES,
)
def test_single_edit_produces_expected_cleansed_value(
    spark, old, new, column, expected
):
    cleansed_df = cleanse(parse_raw_lines(spark, LINE.replace(old, new))).withColumn(
        "day_hour", day_hour_label()
    )
    assert collect_rows(cleansed_df.select(column)) == [(expected,)]


def test_default_dedup_key_includes_method_but_not_request_target(spark):
    raw_df = parse_raw_lines(
        spark, LINE, LINE.replace("/item/7", "/item/8"), LINE.replace("GET", "POST")
    )
    assert_rows_equal(cleanse(raw_df).select("row_id"), [(0,), (2,)])
    assert cleanse(raw_df, key=[*REQUEST_KEY, "request"]).count() == 3


def test_malformed_lines_stay_in_raw_layer_and_deduplicate_to_one_request(spark):
    raw_df = parse_raw_lines(spark, "", "junk", "more junk")
    assert raw_df.count() == 3
    assert_rows_equal(hourly_per_host(cleanse(raw_df)), [(None, "N/A", 1, 0, 0, 0)])


def test_hourly_totals_count_requests_not_clients(spark):
    cleansed_df = cleanse(
        parse_raw_lines(
            spark, LINE, LINE.replace("15:09", "15:10"), LINE.replace("GET", "get")
        )
    )
    assert_rows_equal(hourly_totals(cleansed_df), [("2024-03-05 3", 3, 2, 0, 0)])


def test_field_pattern_can_be_overridden(spark):
    raw_df = parse_raw_lines(
        spark,
        LINE.replace("Bot/2.1 (test)", "curl/8.0"),
        patterns={"user_agent": r'"([^"]*)"$'},
    )
    assert_rows_equal(raw_df.select("host", "user_agent"), [("192.0.2.7", "curl/8.0")])


def test_deduplication_is_idempotent_and_independent_of_partitioning(
    spark, awkward_dir
):
    raw_df = load(spark, awkward_dir, "raw_requests")
    assert_rows_equal(
        dedup_requests(dedup_requests(raw_df.repartition(7))), dedup_requests(raw_df)
    )


def test_hourly_totals_equal_sum_of_per_host_counts(spark, awkward_dir):
    requests_df = load(spark, awkward_dir, "cleansed_requests")
    assert_rows_equal(
        totals_over_hosts(hourly_per_host(requests_df)), hourly_totals(requests_df)
    )


def test_null_profile_counts_nan_only_in_numeric_columns(spark):
    df = make_dataframe(
        spark,
        build_schema(text=TEXT, number=DOUBLE),
        [("NaN", float("nan")), ("", 1.0), (" ", None), (None, 0.0)],
    )
    assert_rows_equal(null_profile(df), [(2, 2)])


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Asia/Kathmandu", "Pacific/Apia"]
)
def test_timestamps_are_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    expected_hours = {
        "10/Mar/2024:02:30:00": datetime(2024, 3, 10, 2),
        "30/Dec/2011:23:59:59": datetime(2011, 12, 30, 23),
    }
    text_df = session.range(1).select(
        F.explode(F.lit(list(expected_hours))).alias("text")
    )
    parsed_df = text_df.select(parse_log_time("text").alias("t"))
    assert_rows_equal(
        parsed_df.select(format_log_time("t"), hour_start("t")), expected_hours.items()
    )
