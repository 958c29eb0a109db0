"""Tests for streaming jobs under out-of-order delivery, redelivery, and mid-batch crashes."""

import random
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logstrata.errors import DataCheckError
from logstrata.operators.hourly import hourly_per_host
from logstrata.plans.layers import attach_tables
from logstrata.plans.live import METADATA_COLUMNS
from logstrata.plans.publish import Destination
from logstrata.reports.sql import TIMED_MESSAGES
from logstrata.schemas import CLEANSED, FEED, INPUT_TABLES, MESSAGE_KEY
from logstrata.sources.tables import load
from logstrata.sources.text import watch_log_files
from logstrata.sources.versioned import VersionedTable
from logstrata.sources.warehouse import FolderWarehouse, JdbcWarehouse
from logstrata.streaming import sql
from logstrata.streaming.clients import LiveHostState, LiveSessions
from logstrata.streaming.counts import (
    FeedThroughput,
    LiveHourlyPerHost,
    LiveHourlyTotals,
)
from logstrata.streaming.faults import ErrorAlerts, RetryMatches
from logstrata.streaming.feeds import kafka_records_to_feed, watch_parquet
from logstrata.streaming.lateness import FinalizedHourlyCounts, LateMessageRouter
from logstrata.streaming.layers import (
    FeedIngest,
    FeedToTables,
    FeedToWarehouse,
    StreamingCleansedLayer,
    LogFileIngest,
)
from logstrata.streaming.queries import stream_closed_hours
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.faults import SimulatedCrash, stopping_at
from tests.plans import rows_written
from tests.samples import (
    LINE,
    NOON,
    make_arrow_table,
    make_dataframe,
    make_message,
    make_raw_row,
    read_table,
    request,
)

ORDER_INDEPENDENT_JOBS = {
    FeedIngest: ("log_feed", sql.STREAM_INGEST),
    FeedThroughput: ("log_feed", sql.STREAM_FEED_THROUGHPUT),
    LiveHourlyTotals: ("log_feed", sql.STREAM_HOURLY_TOTALS),
    StreamingCleansedLayer: ("raw_requests", sql.STREAM_CLEANSED_LAYER),
    LiveHourlyPerHost: ("cleansed_requests", sql.STREAM_HOURLY_PER_HOST),
    LiveSessions: ("cleansed_requests", sql.STREAM_SESSIONS),
    RetryMatches: ("cleansed_requests", sql.STREAM_RETRY_MATCHES),
}


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def make_shuffled_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_table(data_dir, table)
    return split_into_three_batches(random.Random(3).sample(rows, len(rows)))


def make_ordered_batches_with_redeliveries(
    data_dir: str, sort_column: str
) -> list[list[dict]]:
    first, second, third = split_into_three_batches(
        sorted(read_table(data_dir, "log_feed"), key=lambda row: row[sort_column])
    )
    return [first, second + first[-20:], third + first[:20] + second]


def apply_batches_with_crashes(spark, job_factory, schema, batches):
    """Apply the batches, replay the last one, and return a restarted job.

    The second batch crashes and is retried repeatedly, committing one more table on each attempt.
    """
    for batch_id, rows in enumerate(batches):
        for attempt in count():
            job = job_factory()
            crash_at = min(attempt, 1) if batch_id == 1 else -1
            with stopping_at(VersionedTable, "commit", crash_at), suppress(
                SimulatedCrash
            ):
                job.apply(job.prepare(make_dataframe(spark, schema, rows)), batch_id)
                break
    job.apply(job.prepare(make_dataframe(spark, schema, batches[-1])), len(batches) - 1)
    return job_factory()


def write_and_process_file(job, schema, rows):
    """Write a new Parquet file to the landing directory and process all pending input."""
    landing_dir = Path(job.root, "landing")
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    job.catch_up(watch_parquet(job.spark, str(landing_dir), schema))


@pytest.mark.parametrize("job_class", ORDER_INDEPENDENT_JOBS)
def test_result_is_unaffected_by_input_order_and_crashes(
    spark, awkward_dir, tmp_path, job_class
):
    table, expected_sql = ORDER_INDEPENDENT_JOBS[job_class]
    batches = make_shuffled_batches(awkward_dir, table)
    job = apply_batches_with_crashes(
        spark,
        lambda: job_class(spark, str(tmp_path)),
        INPUT_TABLES[table],
        [*batches, []],
    )
    assert_matches_sql(job.result(), awkward_dir, expected_sql)


def test_stored_host_state_has_one_row_per_host_after_small_batch(
    spark, awkward_dir, tmp_path
):
    labels_df = load(spark, awkward_dir, "host_labels")
    batches = make_shuffled_batches(awkward_dir, "cleansed_requests")
    batches[2:] = batches[2][:-3], batches[2][-3:]
    job = apply_batches_with_crashes(
        spark, lambda: LiveHostState(spark, str(tmp_path), labels_df), CLEANSED, batches
    )
    stored_df = VersionedTable.open(spark, job.hosts.path).read()
    assert_matches_sql(
        stored_df.drop("last_row_id"), awkward_dir, sql.STREAM_HOST_STATE
    )


@pytest.mark.parametrize("max_folders", [100, 2], ids=["appending", "merging folders"])
def test_all_feed_layers_tolerate_out_of_order_input_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, max_folders
):
    monkeypatch.setattr("logstrata.plans.batches.MAX_FOLDERS", max_folders)
    warehouse = FolderWarehouse(f"{tmp_path}/warehouse")
    batches = make_shuffled_batches(awkward_dir, "log_feed")
    batches.append(batches[0])
    job = apply_batches_with_crashes(
        spark, lambda: FeedToWarehouse(spark, str(tmp_path), warehouse), FEED, batches
    )
    assert_matches_sql(job.result(), awkward_dir, sql.FEED_TO_WAREHOUSE)
    assert_matches_sql(job.layers.curated.read(), awkward_dir, sql.FEED_TO_WAREHOUSE)
    assert_matches_sql(
        FeedIngest(spark, job.root).result(), awkward_dir, sql.STREAM_INGEST
    )
    per_host_df, totals_df = (
        warehouse.read(spark, name, job.tables[name].schema)
        for name in job.published[1:]
    )
    assert_matches_sql(totals_df, awkward_dir, sql.STREAM_HOURLY_TOTALS)
    assert_rows_equal(per_host_df, hourly_per_host(job.result()))


def test_all_targets_are_in_sync_after_each_batch_and_tables_can_be_attached(
    spark, tmp_path
):
    destination = Destination(
        str(tmp_path), FolderWarehouse(f"{tmp_path}/warehouse"), "live"
    )
    redelivered = make_message(6, NOON + timedelta(hours=1))
    for batch_id, messages in enumerate(
        [[], [make_message(5, NOON), redelivered], [make_message(1, NOON), redelivered]]
    ):
        job = FeedToTables(spark, f"{tmp_path}/live", destination.targets)
        job.apply(make_dataframe(spark, FEED, messages), batch_id)
        for name, table in job.tables.items():
            expected = collect_rows(df := table.without(*METADATA_COLUMNS).read())
            assert_rows_equal(spark.table(f"live.{name}").select(df.columns), expected)
            for target in destination.exports.values():
                assert_rows_equal(target.read(spark, name, df.schema), expected)
    attach_tables(spark, str(tmp_path), "live_again")
    assert_rows_equal(
        spark.sql(
            "SELECT feed_offset FROM live_again.curatedtable WHERE hour = '2024-03-05T12'"
        ),
        [(1,)],
    )


def test_jdbc_warehouse_receives_only_changed_rows(spark, tmp_path):
    sent_counts = Counter()

    class RowCountingWarehouse(JdbcWarehouse):
        def _send(self, rows, table, mode, **options):
            super()._send(rows, table, mode, **options)
            sent_counts[table.removesuffix("_staging")] += self.count(
                spark, table, rows.schema
            )

    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    job = FeedToWarehouse(
        spark,
        str(tmp_path),
        RowCountingWarehouse({"url": f"jdbc:derby:memory:{uuid4().hex};create=true"}),
    )
    job.apply(
        make_dataframe(
            spark,
            FEED,
            [
                make_message(offset, NOON + timedelta(minutes=10 * offset))
                for offset in range(50)
            ],
        ),
        0,
    )
    sent_counts.clear()
    appended_df = make_dataframe(
        spark, FEED, [make_message(99, NOON + timedelta(seconds=1))]
    )
    job.apply(appended_df, 1)
    assert sent_counts == {
        "curatedtable": 1,
        "perdevicetable": 1,
        "acrossdevicetable": 9,
    }
    job.apply(appended_df, 1)
    assert job.result().count() == 51


HOURS = range(-12, 12)
ONE_ROW_BATCHES = {
    LiveHourlyPerHost: (
        "perdevicetable",
        [request(hour, 3600 * hour) for hour in HOURS],
        request(99),
    ),
    LiveSessions: (
        "sessions",
        [request(hour, 3600 * hour) for hour in HOURS],
        request(99, 5),
    ),
    RetryMatches: (
        "failures",
        [request(hour, 3600 * hour, status_code=500) for hour in HOURS],
        request(99, 5),
    ),
    StreamingCleansedLayer: (
        "cleansedtable",
        [make_raw_row(hour, f"05/Mar/2024:{hour + 12:02}:00:00") for hour in HOURS],
        make_raw_row(-99),
    ),
}


@pytest.mark.parametrize("job_class", ONE_ROW_BATCHES)
def test_single_row_batch_rewrites_only_its_hourly_partition(
    spark, tmp_path, job_class
):
    (table, initial_rows, new_row), job = ONE_ROW_BATCHES[job_class], job_class(
        spark, str(tmp_path)
    )
    job.apply(job.prepare(make_dataframe(spark, job.input_schema, initial_rows)), 0)
    with rows_written() as written_counts:
        job.apply(job.prepare(make_dataframe(spark, job.input_schema, [new_row])), 1)
    assert (written_counts[table], job.result().count()) == (1, 24)


def test_throughput_is_exact_when_one_partition_is_delivered_last(
    spark, awkward_dir, tmp_path
):
    job = FeedThroughput(spark, str(tmp_path))
    messages = read_table(awkward_dir, "log_feed")
    for partition in (1, 7, 0):
        write_and_process_file(
            job, FEED, [row for row in messages if row["feed_partition"] == partition]
        )
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_FEED_THROUGHPUT)


@pytest.mark.parametrize("stops", [False, True])
def test_warehouse_load_is_append_only_unless_batch_crashed(spark, tmp_path, stops):
    def create_job() -> FeedToWarehouse:
        return FeedToWarehouse(
            spark, str(tmp_path), FolderWarehouse(f"{tmp_path}/warehouse")
        )

    write_and_process_file(create_job(), FEED, [make_message(1, NOON)])
    (first_file,) = tmp_path.glob("warehouse/curatedtable/**/*.parquet")
    with stopping_at(FolderWarehouse, "extend", 0 if stops else -1), suppress(
        StreamingQueryException
    ):
        write_and_process_file(
            create_job(), FEED, [make_message(2, NOON + timedelta(seconds=1))]
        )
    write_and_process_file(create_job(), FEED, [])
    assert_rows_equal(create_job().result().select("feed_offset"), [(1,), (2,)])
    assert first_file.exists() != stops


def test_each_message_is_routed_once(spark, awkward_dir, tmp_path):
    batches = make_ordered_batches_with_redeliveries(awkward_dir, "feed_offset")
    job = apply_batches_with_crashes(
        spark, lambda: LateMessageRouter(spark, str(tmp_path)), FEED, batches
    )
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_LATE_MESSAGES)
    routed_df = job.main.read().union(job.late.read().select(*FEED.names))
    assert_rows_equal(routed_df, load(spark, awkward_dir, "log_feed").distinct())


def assert_hourly_counts_match_feed(hourly_counts, data_dir):
    """Assert that each hour accounts for all of its messages.

    A message may count as late only if it is more than two hours behind the maximum event time seen so far.
    """
    late_condition = (
        "max(event_time) OVER (ORDER BY broker_time) > event_time + INTERVAL 2 HOUR"
    )
    _, messages = run_sql(
        data_dir,
        f"SELECT date_trunc('hour', event_time), {late_condition} FROM {TIMED_MESSAGES}",
    )
    max_late_counts = Counter(hour for hour, may_be_late in messages if may_be_late)
    hourly_counts = collect_rows(hourly_counts)
    assert_rows_equal(
        [row[:2] for row in hourly_counts],
        Counter(hour for hour, _ in messages).items(),
    )
    assert all(
        published + late == total and 0 <= late <= max_late_counts[hour]
        for hour, total, published, late in hourly_counts
    )


def test_finalized_hours_account_for_every_message(spark, data_dir):
    assert_hourly_counts_match_feed(stream_closed_hours(spark, data_dir), data_dir)


def test_finalized_hours_tolerate_redeliveries_and_crashes(
    spark, awkward_dir, tmp_path
):
    batches = make_ordered_batches_with_redeliveries(awkward_dir, "broker_time")
    job = apply_batches_with_crashes(
        spark, lambda: FinalizedHourlyCounts(spark, str(tmp_path)), FEED, batches
    )
    job.close()
    assert_hourly_counts_match_feed(job.result(), awkward_dir)


def test_hour_is_finalized_mid_stream_and_published_count_never_changes(
    spark, tmp_path
):
    job = FinalizedHourlyCounts(spark, str(tmp_path))
    hour = timedelta(hours=1)
    future_message = make_message(2, NOON + 50 * hour, received=NOON)
    write_and_process_file(
        job,
        FEED,
        [
            make_message(1, NOON),
            future_message,
            make_message(3, NOON + 3 * hour - timedelta(seconds=1)),
        ],
    )
    assert_rows_equal(job.result(), [])
    write_and_process_file(
        job,
        FEED,
        [
            make_message(4, NOON, received=NOON + 3 * hour),
            make_message(5, NOON + 3 * hour),
        ],
    )
    assert_rows_equal(job.result(), [(NOON, 2, 2, 0)])
    write_and_process_file(
        job,
        FEED,
        [make_message(1, NOON), make_message(6, NOON, received=NOON + 4 * hour)],
    )
    assert_rows_equal(job.result(), [(NOON, 3, 2, 1)])
    assert_rows_equal(job.set_aside.read().select(*MESSAGE_KEY), [(0, 6)])


def test_late_request_merges_two_sessions(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    write_and_process_file(
        job, CLEANSED, [request(1), request(2, 3600), request(3, 5401)]
    )
    assert job.result().count() == 3
    write_and_process_file(job, CLEANSED, [request(4, 1800)])
    last_timestamp = NOON + timedelta(seconds=5401)
    assert_rows_equal(
        job.result().drop("host"),
        [
            (NOON, NOON + timedelta(hours=1), 3, 3.0),
            (last_timestamp, last_timestamp, 1, 1.0),
        ],
    )


def test_retry_can_arrive_before_failure_and_is_replaced_by_closer_match(
    spark, tmp_path
):
    job = RetryMatches(spark, str(tmp_path))
    before_midnight = 12 * 3600 - 1
    write_and_process_file(job, CLEANSED, [request(1, before_midnight + 300)])
    failures = [
        request(2, before_midnight, status_code=503),
        request(3, before_midnight - 1, status_code=500),
    ]
    write_and_process_file(job, CLEANSED, failures)
    assert_rows_equal(
        job.result().drop("host", "timestamp"), [(2, 1, 300), (3, None, None)]
    )
    write_and_process_file(job, CLEANSED, [request(4, before_midnight + 5)])
    assert_rows_equal(job.result().drop("host", "timestamp"), [(2, 4, 5), (3, 4, 6)])


def test_alert_is_retracted_and_retried_batch_is_counted_once(spark, tmp_path):
    write_and_process_file(
        ErrorAlerts(spark, str(tmp_path)),
        CLEANSED,
        [request(row_id, status_code=500) for row_id in range(3)],
    )
    assert ErrorAlerts(spark, str(tmp_path)).result().count() == 3
    successes = [request(row_id, 300) for row_id in range(3, 15)] + [request(15, 600)]
    with stopping_at(VersionedTable, "commit"), pytest.raises(StreamingQueryException):
        write_and_process_file(ErrorAlerts(spark, str(tmp_path)), CLEANSED, successes)
    job = ErrorAlerts(spark, str(tmp_path))
    write_and_process_file(job, CLEANSED, [])
    assert_rows_equal(
        job.result(),
        [
            (NOON - timedelta(minutes=10), 3, 3, 1.0),
            (NOON - timedelta(minutes=5), 15, 3, 0.2),
        ],
    )


def test_skewed_daily_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    make_dataframe(
        session, CLEANSED, [request(row_id) for row_id in range(20_000)]
    ).repartition(4).write.parquet(f"{tmp_path}/in")
    RetryMatches(session, str(tmp_path)).catch_up(
        watch_parquet(session, f"{tmp_path}/in", CLEANSED)
    )
    assert len(list(tmp_path.glob("successes/*/day=2024-03-05/*.parquet"))) > 1


def test_existing_tables_without_checkpoint_reject_batches(spark, tmp_path):
    job = LiveHourlyPerHost(spark, str(tmp_path))
    job.apply(make_dataframe(spark, CLEANSED, [request(1)]), 0)
    with pytest.raises(DataCheckError, match="no checkpoint"):
        write_and_process_file(job, CLEANSED, [request(2)])


def test_each_log_file_is_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing" / "web0"
    landing_dir.mkdir(parents=True)
    for name in ("a.log", "a.log.1", "a.log"):
        (landing_dir / name).write_text(f"{LINE}\n\n")
        job = LogFileIngest(spark, f"{tmp_path}/out")
        job.catch_up(watch_log_files(spark, str(landing_dir.parent)))
    expected = [
        (name, method)
        for name in ("web0/a.log", "web0/a.log.1")
        for method in ("GET", None)
    ]
    assert_rows_equal(job.result().select("source_file", "method"), expected)


def test_kafka_records_are_converted_to_feed_rows_in_utc(spark):
    kafka_df = spark.sql(
        "SELECT binary('web0') AS key, binary('line') AS value, 3 AS partition, 9L AS offset, "
        "TIMESTAMP '2024-03-10 02:30:00.123Z' AS timestamp"
    )
    feed_df = kafka_records_to_feed(kafka_df)
    assert feed_df.schema.simpleString() == FEED.simpleString()
    assert_rows_equal(
        feed_df, [(3, 9, datetime(2024, 3, 10, 2, 30, 0, 123_000), "web0", b"line")]
    )
