"""Parsing of log lines and broker messages into raw rows. Parsing never fails and never drops a line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import parse_log_time
from logstrata.functions.fields import extract_log_fields, parse_status_code
from logstrata.functions.text import utf8_or_empty
from logstrata.operators.ordering import with_global_row_number
from logstrata.schemas import MESSAGE_KEY

_LINES_PER_CHUNK = 2**15


def repartition_if_needed(lines: DataFrame) -> DataFrame:
    """Repartition across all cores if the input, such as a few compressed files, would leave most cores idle.

    Parsing a line costs several times as much as shuffling it. Input with enough splits is returned unchanged.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, "line_id")
        if 4 * lines.rdd.getNumPartitions() <= parallelism
        else lines
    )


def parse_lines(
    lines: DataFrame, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse log lines into the raw layer: ``line_id`` as ``id``, plus the eight log fields as strings."""
    return lines.select(
        F.col("line_id").alias("id"), *extract_log_fields("value", patterns)
    )


def decode_messages(feed: DataFrame) -> DataFrame:
    """Decode each message's ``value`` as a UTF-8 string."""
    return feed.withColumn("value", utf8_or_empty("value"))


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each message into the eight log fields, keeping its position in the feed and its broker timestamp."""
    return decode_messages(feed).select(
        *MESSAGE_KEY, "broker_time", *extract_log_fields()
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and a ``reason`` naming the first failed validation, or null for a valid line."""
    reason = (
        F.when(F.trim("value") == "", "blank")
        .when(F.isnull("host"), "no_host")
        .when(F.isnull("timestamp"), "no_timestamp")
        .when(parse_log_time().isNull(), "bad_timestamp")
        .when(F.isnull("request"), "no_request")
        .when(parse_status_code().between(100, 599), None)
        .otherwise("bad_status")
    )
    return lines.select("*", *extract_log_fields()).withColumn("reason", reason)


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign each line a 1-based ``line_no`` within its file and an ``id`` that is unique across files.

    Ids are consecutive in file order, so the line number follows from the offset to the file's first id. That id is
    joined on file and chunk, which distributes a very large file across many tasks.
    """
    numbered = with_global_row_number(
        lines.select("line_id", "source_file"), ["source_file", "line_id"], "id"
    )
    numbered = numbered.withColumn("chunk", F.floor(F.col("id") / _LINES_PER_CHUNK))
    first_id = F.min(F.min("id")).over(Window.partitionBy("source_file"))
    chunks = numbered.groupBy("source_file", "chunk").agg(first_id.alias("first_id"))
    line_no = (F.col("id") - F.col("first_id") + 1).alias("line_no")
    return numbered.join(chunks, ["source_file", "chunk"]).select(
        "line_id", "source_file", line_no, "id"
    )
