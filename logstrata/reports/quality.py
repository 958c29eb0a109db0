"""Data quality reports for log files, the broker feed and deduplication loss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import HOUR, day_of, from_epoch_seconds, line_utc_seconds
from logstrata.functions.fields import FIELD_PATTERNS
from logstrata.functions.measures import row_count, sum_columns
from logstrata.operators.cleanse import empty_fields_to_null
from logstrata.operators.parse import decode_messages
from logstrata.operators.relational import sum_counts_by_key
from logstrata.schemas import MESSAGE_KEY, REQUEST_KEY

# Offsets are aggregated in blocks of 2**14, then 2**30, so that no window partition exceeds 2**16 rows.
_OFFSET_BLOCK_BITS = (14, 30)


def log_file_quality(lines: DataFrame, reshipped_threshold_pct: int = 90) -> DataFrame:
    """Count total lines, lines with missing fields and duplicate lines per log file.

    Among identical lines, the original has the lowest ``line_id``. A file is flagged as ``reshipped`` if at least
    ``reshipped_threshold_pct`` percent of its lines have their original in another file. Lines are compared by SHA-256
    to avoid shuffling their text.
    """
    missing_field_checks = {
        f"no_{name}": ~F.col("value").rlike(FIELD_PATTERNS[name])
        for name in REQUEST_KEY
    }
    file_stats = lines.groupBy("source_file").agg(
        row_count("line_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in missing_field_checks.items()
        ],
    )
    digest_counts = lines.groupBy(
        F.unhex(F.sha2("value", 256)).alias("digest"), "source_file"
    ).agg(F.min("line_id").alias("first_line"), row_count("copies"))
    originals = digest_counts.groupBy("digest").agg(
        F.min(F.struct("first_line", "source_file", "copies")).alias("original")
    )
    original_counts = originals.groupBy("original.source_file").agg(
        row_count("originals"), F.sum("original.copies").alias("own")
    )

    line_count = F.col("line_count")
    cross_file_duplicates = line_count - F.col("own")
    return sum_counts_by_key(["source_file"], file_stats, original_counts).select(
        "source_file",
        line_count,
        *missing_field_checks,
        (line_count - F.col("originals")).alias("repeated_lines"),
        cross_file_duplicates.alias("from_other_files"),
        (cross_file_duplicates * 100 >= line_count * reshipped_threshold_pct).alias(
            "reshipped"
        ),
    )


def feed_offset_audit(feed: DataFrame) -> DataFrame:
    """Check each partition of the broker feed for lost and redelivered messages.

    ``deliveries - messages`` is the number of redeliveries. A gap is a range of missing offsets between the first and
    last offset. ``null_messages`` counts messages with a null value. Offsets are aggregated block by block, so no task
    processes a whole feed partition.
    """
    offset_spans = feed.groupBy(*MESSAGE_KEY).agg(
        row_count("deliveries"),
        F.lit(1).alias("messages"),
        F.col("feed_offset").alias("first_offset"),
        F.col("feed_offset").alias("last_offset"),
        F.lit(0).alias("gaps"),
        F.lit(0).alias("missing_offsets"),
        F.lit(0).alias("longest_gap"),
        F.max(F.isnull("value").cast("int")).alias("null_messages"),
    )
    for block_bits in _OFFSET_BLOCK_BITS:
        offset_spans = _merge_offset_spans(
            offset_spans, F.shiftright("first_offset", block_bits)
        )
    return _merge_offset_spans(offset_spans, F.lit(0))


def _merge_offset_spans(offset_spans: DataFrame, block_id: Column) -> DataFrame:
    """Merge the summaries of disjoint offset ranges within each block, counting the gaps between them."""
    offset_window = Window.partitionBy("feed_partition", "block").orderBy(
        "first_offset"
    )
    gap = F.coalesce(
        F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1, F.lit(0)
    )
    by_block = (
        offset_spans.withColumn("block", block_id)
        .withColumn("gap", gap)
        .groupBy("feed_partition", "block")
    )
    return by_block.agg(
        *sum_columns("deliveries", "messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
        (F.sum("missing_offsets") + F.sum("gap")).alias("missing_offsets"),
        F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
        *sum_columns("null_messages"),
    ).drop("block")


def feed_delivery_lag(feed: DataFrame) -> DataFrame:
    """Summarise the lag in seconds from log time to broker time, per server and broker day.

    Redeliveries are deduplicated, and lines without a valid timestamp and UTC offset are excluded. A negative lag
    means that the server's clock is ahead of the broker's.
    """
    lag = (
        (F.col("broker_time") - from_epoch_seconds(line_utc_seconds("value")))
        .cast("decimal(18,6)")
        .cast("double")
    )
    day = day_of("broker_time").alias("day")
    message_lags = decode_messages(feed).select(
        *MESSAGE_KEY, "server_name", day, lag.alias("lag")
    )
    by_server_and_day = message_lags.distinct().groupBy("server_name", "day")
    return by_server_and_day.agg(
        F.count("lag").alias("messages"),
        F.min("lag").alias("min_lag"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > HOUR).alias("over_one_hour"),
    ).filter(F.col("messages") > 0)


def dedup_loss_report(raw_requests: DataFrame) -> DataFrame:
    """Count the rows lost per client because the default deduplication key omits the ``request`` column.

    ``kept_default`` is the row count after deduplication, and ``kept_with_request`` is the count if the key included
    the request. Of the dropped rows, ``true_repeats`` are real duplicates and ``merged_requests`` are distinct requests
    made in the same second.
    """
    request_counts = (
        empty_fields_to_null(raw_requests)
        .groupBy(*REQUEST_KEY, "request")
        .agg(row_count("raw_rows"))
    )
    key_counts = request_counts.groupBy(*REQUEST_KEY).agg(
        *sum_columns("raw_rows"), row_count("kept_with_request")
    )
    host_counts = key_counts.groupBy("host").agg(
        *sum_columns("raw_rows"),
        row_count("kept_default"),
        *sum_columns("kept_with_request"),
    )
    return host_counts.selectExpr(
        "*",
        "raw_rows - kept_with_request AS true_repeats",
        "kept_with_request - kept_default AS merged_requests",
    )
