"""Streaming jobs that handle late messages. Event times are in UTC: the logged time minus its time zone offset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import (
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
    line_utc_seconds,
    time_bucket,
)
from logstrata.functions.measures import row_count, sum_columns
from logstrata.functions.text import utf8_or_empty
from logstrata.operators.relational import (
    sum_counts_by_key,
    semi_join,
    anti_join,
    union_all,
)
from logstrata.plans.batches import is_applied, write_idempotent
from logstrata.schemas import FEED, FLAG, LONG, MESSAGE_KEY, TIME, build_schema
from logstrata.session import run_concurrently
from logstrata.sources.partitioning import SINGLE_PARTITION, Partitioning, by_day
from logstrata.sources.scratch import Scratch
from logstrata.sources.versioned import VersionedTable
from logstrata.streaming.job import TableJob
from logstrata.streaming.messages import open_message_table, append_new_messages

_TIMED_FEED = build_schema(FEED, event_time=TIME)
_OPEN, _CLOSED = {"false"}, {"true"}
_MIN_HOUR_SENTINEL = -(2**62)

# Offsets are unique within a partition, so each offset block contains at most 2**14 messages.
_OFFSET_BLOCK_BITS = 14


def _with_event_time(feed_df: DataFrame) -> DataFrame:
    return feed_df.withColumn(
        "event_time", from_epoch_seconds(line_utc_seconds(utf8_or_empty("value")))
    )


class FinalizedHourlyCounts(TableJob):
    """Publish a final, immutable message count for each hour.

    An hour closes once the feed advances ``allowed_lateness`` seconds past its end. Messages for closed hours go to
    the ``set_aside`` table, whereas a Spark watermark would silently drop them. Progress is measured in event time,
    capped at broker time so that clock skew on one server cannot close hours early for the others.
    """

    input_schema = FEED

    def __init__(
        self, spark: SparkSession, root: str, allowed_lateness: int = 2 * HOUR
    ):
        super().__init__(spark, root)
        self._patience = allowed_lateness
        self._seen = open_message_table(
            spark, f"{root}/seen", build_schema(event_time=TIME)
        )
        self.set_aside = VersionedTable(
            spark, f"{root}/set_aside", _TIMED_FEED, by_day("broker_time")
        )
        hourly_schema = build_schema(hour_start=TIME, messages=LONG, is_closed=FLAG)
        self.hours = VersionedTable(
            spark, f"{root}/hours", hourly_schema, Partitioning("closed", "is_closed")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_event_time(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(self.hours, batch_id):
            return
        first_open_hour = self.hours.notes.get("first_open_hour", _MIN_HOUR_SENTINEL)
        is_late = time_bucket(HOUR, "event_time") < first_open_hour
        new_df = append_new_messages(
            self._seen,
            batch_df.filter(F.isnotnull("event_time")).drop("server_name", "value"),
            batch_id,
        )
        late_df = semi_join(
            batch_df.filter(is_late), new_df.filter(is_late), MESSAGE_KEY
        ).distinct()
        progress_df = new_df.agg(
            F.max(epoch_seconds(F.least("event_time", "broker_time")))
        )
        (max_event_seconds,), _ = run_concurrently(
            self.spark,
            progress_df.first,
            lambda: write_idempotent(self.set_aside, late_df, batch_id),
        )

        if max_event_seconds is not None:
            first_open_hour = max(
                first_open_hour, (max_event_seconds - self._patience) // HOUR
            )
        on_time_df = (
            new_df.filter(~is_late)
            .select(hour_start("event_time"), F.lit(1))
            .toDF("hour_start", "messages")
        )
        counts_df = (
            union_all(self.hours.read(_OPEN), on_time_df)
            .groupBy("hour_start")
            .agg(*sum_columns("messages"))
        )
        hourly_df = counts_df.withColumn(
            "is_closed", time_bucket(HOUR, "hour_start") < first_open_hour
        )
        write_idempotent(
            self.hours,
            hourly_df,
            batch_id,
            replacing=_OPEN,
            first_open_hour=first_open_hour,
        )

    def close(self) -> None:
        """Finalize all open hours. Call this after the feed has ended."""
        open_hours_df = self.hours.read(_OPEN)
        last_hour = open_hours_df.agg(F.max(time_bucket(HOUR, "hour_start"))).first()[0]
        if last_hour is not None:
            self.hours.write(
                open_hours_df.withColumn("is_closed", F.lit(True)),
                _OPEN,
                {"first_open_hour": last_hour + 1},
            )

    def result(self) -> DataFrame:
        """Return the total (``messages``), ``published`` and late (``set_aside``) counts for each closed hour."""
        hourly_df = sum_counts_by_key(
            ["hour_start"],
            self.hours.read(_CLOSED).select(
                "hour_start", F.col("messages").alias("published")
            ),
            self.set_aside.read()
            .groupBy(hour_start("event_time").alias("hour_start"))
            .agg(row_count("set_aside")),
        )
        return hourly_df.selectExpr(
            "hour_start", "published + set_aside AS messages", "published", "set_aside"
        )


class LateMessageRouter(TableJob):
    """Route messages lagging their partition by more than ``max_lag_seconds`` to ``late`` and the rest to ``main``.

    Lag is the maximum event time at lower offsets in the same partition minus the message's own event time. Each
    partition must be delivered in offset order, as a broker guarantees, so the state is just one row per partition.
    """

    input_schema = FEED

    def __init__(self, spark: SparkSession, root: str, max_lag_seconds: int = HOUR):
        super().__init__(spark, root)
        self._tolerance = max_lag_seconds
        self.main = VersionedTable(spark, f"{root}/main", FEED, by_day("broker_time"))
        late_schema = build_schema(_TIMED_FEED, seconds_behind=LONG)
        self.late = VersionedTable(
            spark, f"{root}/late", late_schema, by_day("broker_time")
        )
        progress_schema = build_schema(
            feed_partition=LONG, last_offset=LONG, latest_time=TIME
        )
        self._progress = VersionedTable(spark, f"{root}/progress", progress_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_event_time(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(self._progress, batch_id):
            return
        progress_df = self._progress.read()
        is_new = F.isnull("last_offset") | (F.col("feed_offset") > F.col("last_offset"))
        with Scratch(self.spark) as scratch:
            messages_df = scratch.store(
                batch_df.distinct()
                .join(progress_df, "feed_partition", "left")
                .filter(is_new)
            )
            # Compute lag from offsets and timestamps only, to avoid sorting the payloads.
            late_df = scratch.store(
                _with_lag_seconds(messages_df).filter(
                    F.col("seconds_behind") > self._tolerance
                )
            )
            run_concurrently(
                self.spark,
                lambda: write_idempotent(
                    self.main, anti_join(messages_df, late_df, MESSAGE_KEY), batch_id
                ),
                lambda: write_idempotent(
                    self.late, messages_df.join(late_df, list(MESSAGE_KEY)), batch_id
                ),
            )
            grouped = progress_df.union(
                messages_df.select(*MESSAGE_KEY, "event_time")
            ).groupBy("feed_partition")
            max_exprs = [
                F.max(name).alias(name) for name in ("last_offset", "latest_time")
            ]
            write_idempotent(
                self._progress,
                grouped.agg(*max_exprs),
                batch_id,
                replacing=SINGLE_PARTITION,
            )

    def result(self) -> DataFrame:
        return self.late.read().select(*MESSAGE_KEY, "event_time", "seconds_behind")


def _with_lag_seconds(messages_df: DataFrame) -> DataFrame:
    """Compute each message's lag behind the maximum of ``latest_time`` and its partition's preceding event times.

    The running maximum is computed within offset blocks and then across the block maxima, so that a skewed partition
    is not processed by a single task.
    """
    preceding_rows = Window.unboundedPreceding, -1
    messages_df = messages_df.withColumn(
        "block", F.shiftright("feed_offset", _OFFSET_BLOCK_BITS)
    )
    block_window = (
        Window.partitionBy("feed_partition")
        .orderBy("block")
        .rowsBetween(*preceding_rows)
    )
    blocks_df = messages_df.groupBy("feed_partition", "block").agg(
        F.max(F.max("event_time")).over(block_window).alias("latest_in_earlier_blocks")
    )
    offset_window = (
        Window.partitionBy("feed_partition", "block")
        .orderBy("feed_offset")
        .rowsBetween(*preceding_rows)
    )
    max_event_time = F.greatest(
        "latest_time",
        "latest_in_earlier_blocks",
        F.max("event_time").over(offset_window),
    )
    lag_seconds = (epoch_seconds(max_event_time) - epoch_seconds("event_time")).alias(
        "seconds_behind"
    )
    return messages_df.join(blocks_df, ["feed_partition", "block"]).select(
        *MESSAGE_KEY, lag_seconds
    )
