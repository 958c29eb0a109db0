"""15-minute time buckets for data skipping, so that a batch reads only the history it must be compared with.

Spark does not push ``timestamp_ntz`` predicates down to Parquet. History tables therefore also store each row's
bucket index in a ``slot`` column, whose statistics let Spark skip files appended by earlier batches.
"""

from collections.abc import Iterable
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from math import ceil
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.clock import QUARTER_HOUR, time_bucket
from logstrata.functions.text import ColumnOrName, as_column

_MAX_RANGES = 32


def slot(timestamp: ColumnOrName = "timestamp") -> Column:
    """Return the 15-minute bucket index as the ``slot`` column; null if the timestamp is null."""
    return time_bucket(QUARTER_HOUR, timestamp).alias("slot")


def expand_time_buckets(buckets: Iterable[int], margin_seconds: int) -> set[int]:
    """Expand ``buckets`` by ``margin_seconds`` on each side, rounded up to whole buckets."""
    margin_buckets = ceil(margin_seconds / QUARTER_HOUR)
    return {
        bucket + offset
        for bucket in buckets
        for offset in range(-margin_buckets, margin_buckets + 1)
    }


def may_overlap_buckets(
    buckets: Iterable[int], start: ColumnOrName = "slot", end: ColumnOrName = "slot"
) -> Column:
    """Match rows whose inclusive range ``[start, end]`` overlaps ``buckets``, or whose ``start`` is null.

    To keep the predicate small, bucket ranges are merged across the smallest gaps, so false positives are possible.
    """
    sorted_buckets = sorted(buckets)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_buckets)
        if after - before > 1
    ]
    largest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    ranges = batched(chain(sorted_buckets[:1], *largest_gaps, sorted_buckets[-1:]), 2)
    overlaps = [
        (as_column(end) >= low) & (as_column(start) <= high) for low, high in ranges
    ]
    return reduce(or_, overlaps, F.isnull(start))
