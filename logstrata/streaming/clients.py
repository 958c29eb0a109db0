"""Streaming jobs that maintain per-client tables from cleansed rows. Rows missing a host or timestamp are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.measures import row_count, sum_columns, total_kb
from logstrata.functions.slots import may_overlap_buckets, slot, expand_time_buckets
from logstrata.functions.web import has_host_and_time
from logstrata.operators.timeline import (
    SESSION_GAP,
    activity_spans,
    merge_spans_into_sessions,
)
from logstrata.plans.batches import is_applied, stage, replace_rows, write_idempotent
from logstrata.schemas import (
    CLEANSED,
    DOUBLE,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIME,
    only,
    build_schema,
)
from logstrata.sources.partitioning import by_hash, by_hour, slots_to_hour_partitions
from logstrata.sources.scratch import Scratch
from logstrata.sources.versioned import VersionedTable
from logstrata.streaming.job import TableJob

_LATEST_REQUEST = build_schema(
    last_seen=TIME, last_row_id=LONG, last_request=TEXT, last_status=INT
)


class LiveSessions(TableJob):
    """Sessionize requests per client. A late request can extend a stored session or merge two, replacing those rows.

    Sessions are partitioned by end hour, so a batch can prune sessions that ended too early for its oldest request.
    """

    input_schema = only(CLEANSED, "host", "timestamp", "size")

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP):
        super().__init__(spark, root)
        self._gap = gap_seconds
        schema = build_schema(
            host=TEXT,
            session_start=TIME,
            session_end=TIME,
            requests=LONG,
            total_kb=DOUBLE,
        )
        self.sessions = VersionedTable(
            spark, f"{root}/sessions", schema, by_hour("session_end")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_host_and_time())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(self.sessions, batch_id):
            return
        gap = F.lit(self._gap).cast("interval second")
        lower_bound = F.min("session_start") - gap
        upper_bound = F.max("session_end") + gap
        with Scratch(self.spark) as scratch:
            spans_df, metrics = scratch.store_measured(
                activity_spans(batch_df, self._gap, row_count(), total_kb()),
                F.collect_set(slot("session_start")).alias("slots"),
            )
            if not metrics["slots"]:
                return
            # A span is shorter than the gap, so any session it can merge with is within two gaps of its start.
            buckets = expand_time_buckets(metrics["slots"], 2 * self._gap)
            may_overlap = may_overlap_buckets(
                buckets, slot("session_start"), slot("session_end")
            )
            first_hour = min(slots_to_hour_partitions(buckets))
            recent_df = self.sessions.read(
                hour for hour in self.sessions.partitions if hour >= first_hour
            )
            bounds_df = spans_df.groupBy(F.col("host").alias("active")).agg(
                lower_bound.alias("since"), upper_bound.alias("until")
            )
            join_condition = F.expr(
                "host = active AND session_end >= since AND session_start <= until"
            )
            affected = stage(
                scratch,
                recent_df.filter(may_overlap).join(
                    bounds_df, join_condition, "left_semi"
                ),
                self.sessions,
            )
            merged_df = merge_spans_into_sessions(
                affected.rows.unionByName(spans_df),
                self._gap,
                *sum_columns("requests", "total_kb"),
            )
            replace_rows(
                self.sessions, affected, merged_df, ["host", "session_start"], batch_id
            )

    def result(self) -> DataFrame:
        return self.sessions.read()


class LiveHostState(TableJob):
    """Track each client's request count, first-seen time and latest request, with its bot flag from ``labels``.

    The table has one row per host after every batch. It is hash-partitioned by host, and a batch rewrites only the
    buckets containing its hosts. ``num_buckets`` is fixed when the table is created.
    """

    input_schema = only(
        CLEANSED, "row_id", "host", "timestamp", "request", "status_code"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        labels: DataFrame | None = None,
        num_buckets: int = 64,
    ):
        super().__init__(spark, root)
        self._labels = labels
        schema = build_schema(
            build_schema(host=TEXT, requests=LONG, first_seen=TIME),
            _LATEST_REQUEST,
            is_bot=FLAG,
        )
        self.hosts = VersionedTable(
            spark, f"{root}/hosts", schema, by_hash("host", num_buckets)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Map each request to a single-request host state record."""
        return stream_df.filter(has_host_and_time()).selectExpr(
            "host",
            "1L AS requests",
            "timestamp AS first_seen",
            "timestamp AS last_seen",
            "row_id AS last_row_id",
            "request AS last_request",
            "status_code AS last_status",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(self.hosts, batch_id):
            return
        with Scratch(self.spark) as scratch:
            updates = stage(scratch, _combine_states(batch_df), self.hosts)
            hosts_df = _combine_states(
                self.hosts.read(updates.partitions)
                .drop("is_bot")
                .unionByName(updates.rows)
            )
            write_idempotent(
                self.hosts,
                self._labelled(hosts_df),
                batch_id,
                replacing=updates.partitions,
            )

    def _labelled(self, hosts_df: DataFrame) -> DataFrame:
        if self._labels is None:
            return hosts_df.withColumn("is_bot", F.lit(None).cast(FLAG))
        return hosts_df.join(self._labels.select("host", "is_bot"), "host", "left")

    def result(self) -> DataFrame:
        return self.hosts.read().drop("last_row_id")


def _combine_states(states_df: DataFrame) -> DataFrame:
    latest_request = F.max(F.struct(*_LATEST_REQUEST.names)).alias("latest")
    hosts_df = states_df.groupBy("host").agg(
        *sum_columns("requests"),
        F.min("first_seen").alias("first_seen"),
        latest_request,
    )
    return hosts_df.select("host", "requests", "first_seen", "latest.*")
