"""Sessionization, rolling windows and as-of joins per key.

Each operator works on rows pre-aggregated to one per key and second or time bucket, with partial aggregation before
the shuffle. Window partition size is therefore bounded by the time range rather than traffic volume, so a gateway that
sends a third of all requests costs no more than any continuously active client.

Times are integer Unix epoch seconds in a column named ``second``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import DAY, HOUR, MINUTE, epoch_seconds, time_bucket

# A session ends when its client has been inactive for longer than this.
SESSION_GAP = 30 * MINUTE


def activity_spans(requests: DataFrame, gap: int, *agg_exprs: Column) -> DataFrame:
    """Compute ``session_start``, ``session_end`` and ``agg_exprs`` per host and time bucket of ``gap`` seconds.

    No two requests in a bucket are more than ``gap`` apart, so a span always lies within one session.
    """
    buckets = requests.groupBy("host", time_bucket(gap).alias("_slot"))
    bounds = F.min("timestamp").alias("session_start"), F.max("timestamp").alias(
        "session_end"
    )
    return buckets.agg(*bounds, *agg_exprs).drop("_slot")


def merge_spans_into_sessions(
    spans: DataFrame, gap: int, *agg_exprs: Column
) -> DataFrame:
    """Merge each host's spans that overlap or are at most ``gap`` seconds apart into sessions, numbered from 1."""
    window = Window.partitionBy("host").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        epoch_seconds("session_start") - epoch_seconds(prev_max_end) > gap
    )
    numbered = spans.withColumn("_opens", is_new_session).withColumn(
        "session_no", F.count_if("_opens").over(window)
    )
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    return numbered.groupBy("host", "session_no").agg(*bounds, *agg_exprs)


def with_rolling_aggregates(
    df: DataFrame, key: str, frame: tuple[int, int], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add trailing window aggregates to a DataFrame with one row per key and ``second``.

    ``frame`` gives the inclusive bounds in seconds relative to the current row: ``(-59, 0)`` is the trailing minute.
    The window is partitioned by key and hour, and the end of each hour is replicated into the next for lookback.
    """
    lookback = -frame[0]
    bucket_width = max(HOUR, lookback)
    second = F.col("second")
    bucket = F.floor(second / bucket_width)
    replicated = df.withColumn(
        "_slice",
        F.explode(F.sequence(bucket, F.floor((second + lookback) / bucket_width))),
    )
    window = Window.partitionBy(key, "_slice").orderBy("second").rangeBetween(*frame)
    aggregated = replicated.withColumns(
        {name: agg_expr.over(window) for name, agg_expr in agg_exprs.items()}
    )
    return aggregated.filter(F.col("_slice") == bucket).drop("_slice")


def join_nearest(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    later: bool = False,
) -> DataFrame:
    """As-of join each row to the closest strictly earlier event with the same key, within ``tolerance`` seconds.

    Adds ``nearest``, a struct of the event's ``second`` and other non-key columns, or null if there is no match. Ties
    within a second resolve to the highest values of those columns. With ``later``, the search runs forward in time and
    ties resolve to the lowest.
    """
    tie_breaker, direction = (F.min, -1) if later else (F.max, 1)
    bucket_width = max(DAY, tolerance)
    second = F.col("second")
    bucket = F.floor(second / bucket_width)
    # Each time bucket is a separate window partition, so replicate events into the adjacent bucket if within tolerance.
    event_buckets = F.explode(
        F.sequence(bucket, F.floor((second + direction * tolerance) / bucket_width))
    )
    value_cols = [name for name in events.columns if name not in (*keys, "second")]
    candidates = events.select(
        *keys,
        "second",
        event_buckets.alias("_slice"),
        F.struct("second", *value_cols).alias("nearest")
    )
    timeline = df.select(*keys, "second", bucket.alias("_slice")).unionByName(
        candidates, allowMissingColumns=True
    )
    timeline = timeline.groupBy("second", *keys, "_slice").agg(
        tie_breaker("nearest").alias("nearest"),
        F.bool_or(F.isnull("nearest")).alias("_asked"),
    )

    window = Window.partitionBy(*keys, "_slice").orderBy(second * direction)
    nearest_event = F.last("nearest", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = timeline.withColumn("nearest", nearest_event)
    matches = filled.filter(
        F.col("_asked") & (F.abs(second - F.col("nearest.second")) <= tolerance)
    )
    return df.join(
        matches.select(*keys, "second", "nearest"), [*keys, "second"], "left"
    )
