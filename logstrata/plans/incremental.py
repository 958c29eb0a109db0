"""Incrementally update the cleansed layer and the hourly counts as new loads arrive.

Duplicates share a timestamp, so a load is compared only with existing rows in the 15-minute slots that it covers.
Mutable tables are partitioned by hour, and unaffected partitions are neither read nor written.
"""

from collections.abc import Callable, Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstrata.functions.clock import day_of, parse_log_time
from logstrata.functions.slots import slot
from logstrata.operators.cleanse import (
    assign_row_id,
    dedup_requests,
    empty_fields_to_null,
    fill_missing,
    apply_row_transforms,
)
from logstrata.operators.hourly import hourly_per_host, hourly_totals
from logstrata.operators.relational import null_safe_join, unseen
from logstrata.plans.audit import summarize_rewritten_days
from logstrata.plans.batches import (
    TableChange,
    LoadId,
    StagedBatch,
    upsert_counts,
    get_batch_change,
    read_overlapping_rows,
    is_applied,
    insert_new_keys,
    read_inserted_rows,
    stage,
    replace_rows,
    build_replacement_rows,
    write_idempotent,
)
from logstrata.schemas import (
    HOURLY_PER_HOST,
    HOURLY_TOTALS,
    LINE_FIELDS,
    LONG,
    MISSING,
    PER_HOST_TABLE,
    REQUEST_ID,
    REQUEST_KEY,
    TEXT,
    TIME,
    TOTALS_TABLE,
    TYPED_FIELDS,
    build_schema,
)
from logstrata.session import run_concurrently
from logstrata.sources.partitioning import (
    UNDATED,
    SINGLE_PARTITION,
    Partitioning,
    by_day,
    by_hour,
    day_of_partition,
    slots_to_hour_partitions,
)
from logstrata.sources.scratch import Scratch, materialize
from logstrata.sources.versioned import VersionedTable

# Reserved ID for a table's initial load. It cannot collide with the ID of a later load.
FIRST_LOAD = LoadId(-(2**32))

ROW_ID = build_schema(row_id=LONG)

# Deduplication key in cleansed columns. The timestamp comes first because joins sort fastest on it.
_KEY = ("timestamp", "host", "method", "raw_key")


class CleansedLayer:
    """A persisted cleansed layer that accepts raw rows in any order and always matches a full rebuild.

    Deduplication compares raw text, but cleansing maps some distinct raw values (e.g. all invalid timestamps) to the
    same value. Those rows retain their ``raw_key``, which is empty otherwise. ``outcome`` describes a row relative to
    the initial load: ``kept`` from it, ``updated`` in place of one of its rows, or ``inserted``.

    ``id_schema`` defines the columns that identify a raw row. The duplicate with the lowest ID is retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_schema: StructType = ROW_ID,
        partitioning: Partitioning = by_hour(),
    ):
        schema = build_schema(
            id_schema, TYPED_FIELDS, outcome=TEXT, raw_key=TEXT, slot=LONG
        )
        self.table = VersionedTable(spark, path, schema, partitioning)
        self._rank = id_schema.names

    def read(self) -> DataFrame:
        """Read the cleansed rows with their ``outcome``."""
        return self.table.read().drop("raw_key", "slot")

    def start_from(self, raw: DataFrame) -> None:
        """Write the initial load, unless the layer is already initialized."""
        write_idempotent(self.table, self._cleanse(raw, "kept"), FIRST_LOAD)

    def merge(self, raw: DataFrame, batch: int) -> TableChange:
        """Upsert one batch and return the resulting change.

        New requests are appended. A partition is rewritten only if an incoming duplicate supersedes one of its rows.
        """
        if not is_applied(self.table, batch):
            with Scratch(self.table.spark) as scratch:
                arrivals = stage(scratch, self._cleanse(raw, "inserted"), self.table)
                upserts_df, superseded = self._contest(scratch, arrivals)
                replace_rows(self.table, superseded, upserts_df, _KEY, batch)
        return get_batch_change(self.table, batch)

    def rebuild_days(self, raw: DataFrame) -> Set[str]:
        """Rewrite each partition affected by ``raw`` from its existing and new rows, and return the affected days."""
        with Scratch(self.table.spark) as scratch:
            arrivals = stage(scratch, self._cleanse(raw, "inserted"), self.table)
            upserts_df, superseded = self._contest(scratch, arrivals)
            rebuilt_df = build_replacement_rows(
                self.table,
                StagedBatch(superseded.rows, arrivals.partitions),
                upserts_df,
                _KEY,
            )
            self.table.write(rebuilt_df, replacing=arrivals.partitions)
        self.table.sweep(keep_versions=1)
        return set(map(day_of_partition, arrivals.partitions))

    def _cleanse(self, raw: DataFrame, outcome: str) -> DataFrame:
        deduped_df = dedup_requests(
            assign_row_id(raw).select(*self._rank, *LINE_FIELDS.names), rank=self._rank
        )
        cleansed_df = apply_row_transforms(
            deduped_df.withColumn("raw", F.struct(*REQUEST_KEY))
        )
        raw_key = F.when(_is_key_noncanonical(), F.to_json("raw")).otherwise("")
        return cleansed_df.withColumns(
            {"outcome": F.lit(outcome), "raw_key": raw_key, "slot": slot()}
        ).drop("raw")

    def _contest(
        self, scratch: Scratch, arrivals: StagedBatch
    ) -> tuple[DataFrame, StagedBatch]:
        """Return the incoming rows that are new or supersede an existing duplicate, and the superseded keys.

        The join with existing data uses only key and rank columns. The matched keys are materialized so that Spark
        knows their size and can join them back to the full rows without shuffling those rows.
        """
        if not arrivals.partitions & self.table.partitions:
            return arrivals.rows, StagedBatch(arrivals.rows.limit(0), set())
        rank = F.struct(*self._rank)
        is_displaced = F.col("is_displaced")
        existing_df = read_overlapping_rows(self.table, arrivals).select(
            *_KEY, "outcome", rank.alias("holder")
        )
        matched_df = null_safe_join(
            existing_df, arrivals.rows.select(*_KEY, rank.alias("rival")), _KEY
        ).select(
            *_KEY,
            self.table.partitioning.of_row().alias("partition"),
            (F.col("rival") < F.col("holder")).alias("is_displaced"),
            (F.col("outcome") != "inserted").alias("in_first_load"),
        )
        matched_df, metrics = scratch.store_measured(
            matched_df,
            F.collect_set(F.when(is_displaced, F.col("partition"))).alias("partitions"),
        )
        upserts_df = null_safe_join(arrivals.rows, matched_df, _KEY, "left").filter(
            is_displaced.isNull() | is_displaced
        )
        outcome = F.when(F.col("in_first_load"), "updated").otherwise("inserted")
        return upserts_df.withColumn("outcome", outcome), StagedBatch(
            matched_df.filter(is_displaced), set(metrics["partitions"])
        )


def _is_key_noncanonical() -> Column:
    """Check whether the ``raw`` key struct differs from the canonical form of the cleansed host, time and method."""
    month = F.substring("raw.timestamp", 4, 3)
    has_missing_placeholder = (F.col("raw.host") == MISSING) | (
        F.col("raw.method") == MISSING
    )
    return (
        F.isnull("timestamp")
        | (month != F.monthname(day_of()))
        | has_missing_placeholder
    )


class HourlyCounts:
    """Persisted hourly aggregates that count each request once, even with duplicate or late-arriving data.

    New rows are identified against a ledger of the request keys already counted. In ``per_host``, ``added`` is the
    part of a count that arrived after the initial load.
    """

    def __init__(self, spark: SparkSession, root: str, with_hosts: bool = True):
        ledger_schema = build_schema(REQUEST_ID, time=TIME, slot=LONG, batch=LONG)
        self._ledger = VersionedTable(
            spark, f"{root}/counted", ledger_schema, by_day("time")
        )
        self.totals = VersionedTable(spark, f"{root}/{TOTALS_TABLE}", HOURLY_TOTALS)
        self.per_host = None
        if with_hosts:
            schema = build_schema(HOURLY_PER_HOST, added=LONG)
            self.per_host = VersionedTable(
                spark, f"{root}/{PER_HOST_TABLE}", schema, by_hour("day_hour")
            )

    def start_from(self, raw: DataFrame) -> None:
        """Aggregate the initial load, unless it has already been applied."""
        self.add(raw, FIRST_LOAD)

    def add(self, raw: DataFrame, batch: int) -> None:
        """Add a batch's previously unseen requests to the counts."""
        ledger = self._ledger
        if all(
            is_applied(table, batch) for table in (self.totals, self.per_host) if table
        ):
            return
        with Scratch(ledger.spark) as scratch:
            keys_df = (
                empty_fields_to_null(raw.select(*REQUEST_KEY))
                .distinct()
                .withColumn("time", parse_log_time())
            )
            staged = stage(scratch, keys_df.select("*", slot("time")), ledger)
            insert_new_keys(ledger, staged, REQUEST_KEY, batch)
        new_keys_df = read_inserted_rows(ledger, staged.partitions, batch)
        requests_df = fill_missing(
            new_keys_df.select("host", F.col("time").alias("timestamp"), "method")
        )

        updates = [
            lambda: upsert_counts(
                self.totals,
                StagedBatch(hourly_totals(requests_df), SINGLE_PARTITION),
                ["day_hour"],
                batch,
            )
        ]
        if self.per_host:
            added = F.lit(0) if batch == FIRST_LOAD else F.col("count_of_records")
            hour_partitions = slots_to_hour_partitions(staged.slots) | (
                {UNDATED} & staged.partitions
            )
            per_host = StagedBatch(
                hourly_per_host(requests_df).withColumn("added", added), hour_partitions
            )
            updates.append(
                lambda: upsert_counts(
                    self.per_host, per_host, ["day_hour", "host"], batch
                )
            )
        run_concurrently(ledger.spark, *updates)


def merge_arrivals(raw: DataFrame, arrivals: DataFrame, path: str) -> DataFrame:
    """Merge incremental loads into the persisted cleansed layer of ``raw`` in ``batch_no`` order, and return it.

    The first run initializes the layer. Later or restarted runs apply every new ``batch_no``, even if out of order.
    """
    layer = CleansedLayer(raw.sparkSession, path)
    _apply_loads(raw, arrivals, layer.start_from, layer.merge)
    return layer.read()


def upsert_hourly_counts(raw: DataFrame, arrivals: DataFrame, root: str) -> DataFrame:
    """Upsert incremental loads into the persisted hourly aggregates of ``raw``, and return the per-host aggregate.

    The first run initializes the tables. Later or restarted runs apply every new ``batch_no``, even if out of order.
    """
    counts = HourlyCounts(raw.sparkSession, root)
    _apply_loads(raw, arrivals, counts.start_from, counts.add)
    return counts.per_host.read()


def backfill_days(raw: DataFrame, arrivals: DataFrame, path: str) -> DataFrame:
    """Backfill late-arriving rows into the persisted cleansed layer of ``raw``, rewriting only the affected days.

    Return each stored ``day`` with its ``rows_before`` and ``rows_after``, and whether it was ``rewritten``.
    """
    layer = CleansedLayer(raw.sparkSession, path, partitioning=by_day())
    layer.start_from(raw)
    before_df = layer.read()
    rewritten_days = layer.rebuild_days(drop_replayed_rows(arrivals, raw))
    report_df = materialize(
        summarize_rewritten_days(before_df, layer.read(), rewritten_days)
    )
    layer.table.sweep()
    return report_df


def drop_replayed_rows(arrivals: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the incoming rows whose ``id`` is not already in the raw layer."""
    return unseen(arrivals, raw, ["id"])


def _apply_loads(
    raw: DataFrame,
    arrivals: DataFrame,
    initialize: Callable[[DataFrame], None],
    apply_batch: Callable[[DataFrame, int], object],
) -> None:
    """Initialize a table from the raw layer while concurrently dropping replayed rows, then apply loads in order."""
    with Scratch(raw.sparkSession) as scratch:
        batch_ids = F.collect_set("batch_no").alias("numbers")
        (new_df, metrics), _ = run_concurrently(
            raw.sparkSession,
            lambda: scratch.store_measured(
                drop_replayed_rows(arrivals, raw), batch_ids, split_by="batch_no"
            ),
            lambda: initialize(raw),
        )
        for batch in sorted(metrics["numbers"]):
            apply_batch(new_df.filter(F.col("batch_no") == batch), LoadId(batch))
