"""Scale up a small log for load testing."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import LOG_TIME, day_of, format_log_time, parse_log_time
from logstrata.functions.fields import line_field
from logstrata.operators.ordering import with_global_row_number

COPIES_PER_UNIT = 1000

# Only the first lines of each copy are perturbed: the method of every 9th, host of every 10th and day of every 11th.
VARIED_LINES = 300
METHOD_EVERY, HOST_EVERY, DAY_EVERY = 9, 10, 11

# Sampling ranges for the replacement hour, day of the month and last IPv4 octet.
NEW_HOURS = range(12)
NEW_DAYS = range(10, 32)
NEW_OCTETS = range(255)


def replicate(lines: DataFrame, copies: int, *derived_cols: Column) -> DataFrame:
    """Replicate a log ``copies`` times, returning 1-based ``copy_no`` and ``line_no`` with the unchanged ``value``.

    Any ``derived_cols`` are computed once per line, before replication.

    Lines are exploded in two steps with a shuffle between them. Only about ``sqrt(copies)`` rows per line are
    shuffled, and the remaining copies are generated in parallel across all tasks.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    chunk_size = isqrt(copies)
    last_copy = F.lit(copies).cast("long")
    numbered = with_global_row_number(
        lines.select("line_id", "value", *derived_cols), ["line_id"], "line_no"
    )
    chunks = numbered.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), last_copy, F.lit(chunk_size)))
    )
    chunks = chunks.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, "first_copy", "line_no"
    )
    copy_no = F.explode(
        F.sequence(
            "first_copy", F.least(F.col("first_copy") + chunk_size - 1, last_copy)
        )
    )
    return chunks.select(
        copy_no.alias("copy_no"),
        "line_no",
        *numbered.drop("line_id", "line_no").columns,
    )


def perturb(lines: DataFrame, copies: int, seed: int = 0) -> DataFrame:
    """Replicate a log, perturbing ``host``, ``timestamp`` and ``method`` so that the lines survive deduplication.

    Lines selected for a method or host change also get a new hour. Each sampled value is a hash of the seed, copy,
    line and field, so it is deterministic regardless of partitioning and task retries.
    """
    line_no = F.col("line_no")
    host = F.col("host")
    method = F.col("method")

    def should_perturb(interval: int) -> Column:
        return (line_no <= VARIED_LINES) & (line_no % interval == 0)

    def sample(field: str, values: range) -> Column:
        offset = F.pmod(
            F.xxhash64(F.lit(seed), "copy_no", "line_no", F.lit(field)),
            F.lit(len(values)),
        )
        return (offset + values.start).cast("int")

    date = day_of()
    day = F.when(
        should_perturb(DAY_EVERY),
        F.least(sample("day", NEW_DAYS), F.day(F.last_day(date))),
    ).otherwise(F.day(date))
    hour = F.when(
        should_perturb(METHOD_EVERY) | should_perturb(HOST_EVERY),
        sample("hour", NEW_HOURS),
    ).otherwise(F.hour("timestamp"))
    time = F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        day,
        hour,
        F.minute("timestamp"),
        F.second("timestamp"),
    )
    same_subnet_host = F.concat_ws(
        ".", F.substring_index(host, ".", 3), sample("host", NEW_OCTETS)
    )
    parsed_cols = (
        line_field("host"),
        parse_log_time(line_field("timestamp")).alias("timestamp"),
        line_field("method"),
    )
    return replicate(lines, copies, *parsed_cols).withColumns(
        {
            "host": F.when(
                should_perturb(HOST_EVERY) & host.rlike(r"\A\d+(?:\.\d+){3}\z"),
                same_subnet_host,
            ).otherwise(host),
            "timestamp": time,
            "method": F.when(
                should_perturb(METHOD_EVERY) & (method == "GET"), "POST"
            ).otherwise(method),
        }
    )


def rewrite_lines(perturbed: DataFrame) -> DataFrame:
    """Write the perturbed fields back into ``value``. Missing fields are skipped, and all other text is unchanged."""
    # Group 1 of each pattern captures the text before the field.
    fields_by_pattern = {
        r"^()\S+": F.col("host"),
        rf"(?s)^(.*?\[){LOG_TIME}(?=[ \]])": format_log_time(),
        r'(?s)^(.*?\] ")[^ "]+(?= )': F.col("method"),
    }
    lines = perturbed
    for pattern, text in fields_by_pattern.items():
        replacement = F.concat(F.lit("$1"), F.regexp_replace(text, r"[\\$]", r"\\$0"))
        lines = lines.withColumn(
            "value",
            F.coalesce(F.regexp_replace("value", pattern, replacement), "value"),
        )
    return lines.select("copy_no", "line_no", "value")
