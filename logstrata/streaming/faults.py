"""Streaming jobs that maintain server error tables from cleansed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.clock import DAY, MINUTE, epoch_seconds
from logstrata.functions.measures import row_count
from logstrata.functions.slots import may_overlap_buckets, slot, expand_time_buckets
from logstrata.functions.web import (
    has_host_and_time,
    has_time,
    is_server_error,
    is_success,
)
from logstrata.operators.relational import semi_join, union_all
from logstrata.operators.timeline import join_nearest
from logstrata.plans.batches import (
    KEPT_VERSIONS,
    StagedBatch,
    is_applied,
    replace_rows,
    write_idempotent,
)
from logstrata.reports.reliability import exceeds_error_threshold
from logstrata.schemas import (
    CLEANSED,
    DOUBLE,
    LONG,
    MISSING,
    TEXT,
    TIME,
    only,
    build_schema,
)
from logstrata.session import run_concurrently
from logstrata.sources.partitioning import (
    SINGLE_PARTITION,
    by_day,
    by_hour,
    day_of_partition,
    slots_to_hour_partitions,
)
from logstrata.sources.scratch import Scratch
from logstrata.sources.versioned import VersionedTable
from logstrata.streaming.job import AggregateJob, TableJob

_CALL_KEY = ["host", "method", "request"]
_ATTEMPT = build_schema(
    row_id=LONG, host=TEXT, timestamp=TIME, method=TEXT, request=TEXT
)


class ErrorAlerts(AggregateJob):
    """Alert on sliding windows with a high server error rate, retracting alerts that later data invalidates.

    Counts are held in Spark's state store. No watermark is needed because state grows by only 288 windows a day.
    """

    input_schema = only(CLEANSED, "timestamp", "status_code")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_schema(
            window_start=TIME, requests=LONG, errors=LONG, error_rate=DOUBLE
        )
        self.alerts = VersionedTable(spark, f"{root}/alerts", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        windows = stream_df.filter(has_time()).groupBy(
            F.window("timestamp", "15 minutes", "5 minutes")
        )
        counts_df = windows.agg(
            row_count(), F.count_if(is_server_error()).alias("errors")
        )
        return counts_df.select(
            F.col("window.start").alias("window_start"), "requests", "errors"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Window counts never decrease, so the maximum is the latest value and replaying a batch is idempotent.
        windows = (
            self.alerts.read()
            .drop("error_rate")
            .unionByName(batch_df)
            .groupBy("window_start")
        )
        latest_df = windows.agg(
            F.max("requests").alias("requests"), F.max("errors").alias("errors")
        )
        alerts_df = latest_df.filter(exceeds_error_threshold()).withColumn(
            "error_rate", F.col("errors") / F.col("requests")
        )
        self.alerts.write(alerts_df, replacing=SINGLE_PARTITION)
        self.alerts.sweep(KEPT_VERSIONS)

    def result(self) -> DataFrame:
        return self.alerts.read()


class RetryMatches(TableJob):
    """Match each server error to its retry: the next successful call with the same host, method and request.

    The retry must occur within ``patience`` seconds, which cannot exceed half a day. Events can arrive out of order,
    so successes are stored too, and stored failures close in time to a batch are rematched. An hourly partition is
    rewritten only if one of its failures gets a better match.
    """

    input_schema = only(CLEANSED, *_ATTEMPT.names, "status_code")

    def __init__(self, spark: SparkSession, root: str, patience: int = 5 * MINUTE):
        super().__init__(spark, root)
        if not 0 < patience <= DAY // 2:
            raise ValueError("patience must be positive and at most half a day")
        self._patience = patience
        self._successes = VersionedTable(
            spark, f"{root}/successes", build_schema(_ATTEMPT, slot=LONG), by_day()
        )
        failures_schema = build_schema(_ATTEMPT, retry_row_id=LONG, wait_seconds=LONG)
        self.failures = VersionedTable(
            spark, f"{root}/failures", failures_schema, by_hour()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_eligible = (
            has_host_and_time()
            & (F.col("request") != MISSING)
            & (is_success() | is_server_error())
        )
        return stream_df.filter(is_eligible).select(
            *_ATTEMPT.names, slot(), is_server_error().alias("failed")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(self.failures, batch_id):
            return
        with Scratch(self.spark) as scratch:
            buckets, new_failures_df, _ = run_concurrently(
                self.spark,
                lambda: expand_time_buckets(
                    batch_df.agg(F.collect_set("slot")).first()[0], self._patience
                ),
                lambda: scratch.store(batch_df.filter("failed").drop("failed")),
                lambda: write_idempotent(
                    self._successes, batch_df.filter("NOT failed"), batch_id
                ),
            )
            existing_df = self.failures.read(
                slots_to_hour_partitions(buckets)
            ).withColumn("stored_in", self.failures.partitioning.of_row())
            failures_df = union_all(existing_df, new_failures_df)
            successes_df = self._successes.read(
                set(map(day_of_partition, slots_to_hour_partitions(buckets)))
            ).filter(may_overlap_buckets(buckets))
            updates_df, metrics = scratch.store_measured(
                self._match(
                    failures_df, semi_join(successes_df, failures_df, _CALL_KEY)
                ),
                F.collect_set("stored_in").alias("hours"),
            )
            replace_rows(
                self.failures,
                StagedBatch(updates_df, set(metrics["hours"])),
                updates_df,
                ["row_id"],
                batch_id,
            )

    def _match(self, failures_df: DataFrame, successes_df: DataFrame) -> DataFrame:
        """Match failures to their earliest retry. Return all new failures and any stored ones whose match improved."""
        event_seconds = epoch_seconds().alias("second")
        events_df = successes_df.select(*_CALL_KEY, event_seconds, "row_id")
        joined_df = join_nearest(
            failures_df.select("*", event_seconds),
            events_df,
            _CALL_KEY,
            self._patience,
            later=True,
        )
        current_match = F.when(
            F.isnotnull("retry_row_id"), F.struct("wait_seconds", "retry_row_id")
        )
        candidate_match = F.expr(
            "struct(nearest.second - second AS wait_seconds, nearest.row_id AS retry_row_id)"
        )
        best_match = F.least(
            current_match, F.when(F.isnotnull("nearest"), candidate_match)
        )
        updates_df = joined_df.filter(
            F.isnull("stored_in") | ~best_match.eqNullSafe(current_match)
        )
        return updates_df.withColumn("retry", best_match).select(
            *_ATTEMPT.names, "retry.*", "stored_in"
        )

    def result(self) -> DataFrame:
        return self.failures.read().drop("method", "request")
