"""Approximate reports based on bounded-size sketches, for when an exact result is not worth the shuffle cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import day_of, week_of
from logstrata.functions.measures import row_count, sum_columns
from logstrata.functions.web import has_host, has_time, extract_path
from logstrata.operators.bloom import build_bloom_filter, probe_bloom_filter
from logstrata.operators.hourly import aggregate_by_hour
from logstrata.schemas import REQUEST_KEY

# A sketch of 2**13 registers takes at most 8 KB, and its standard error is about one percent.
_SKETCH_BITS = 13


def hourly_host_sketches(requests: DataFrame) -> DataFrame:
    """Build a request count and a storable HyperLogLog ``sketch`` of hosts per hour, excluding unknown hosts."""
    sketch = F.hll_sketch_agg(F.xxhash64("host"), _SKETCH_BITS).alias("sketch")
    return aggregate_by_hour(requests.filter(has_host()), [], row_count(), sketch)


def estimate_distinct_hosts(sketches: DataFrame) -> DataFrame:
    """Roll up ``hourly_host_sketches`` into request counts and client estimates by hour, day, week and overall."""
    hour = F.col("hour_start")
    period_starts = {
        "hour": hour,
        "day": day_of(hour),
        "week": week_of(hour),
        "all": F.lit(None),
    }
    hourly_sketches = sketches.withColumns(
        {grain: start.cast("timestamp_ntz") for grain, start in period_starts.items()}
    )
    period_sketches = hourly_sketches.unpivot(
        ["requests", "sketch"], list(period_starts), "grain", "period_start"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hosts_estimate")
    return period_sketches.groupBy("grain", "period_start").agg(
        *sum_columns("requests"), estimate
    )


def approx_size_quantiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily p50, p95 and p99 response sizes, with a relative rank error of at most ``1 / accuracy``."""
    valid_requests = requests.filter(has_time() & F.isnotnull("size"))
    quantiles = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    quantile_columns = [
        quantiles[index].alias(name)
        for index, name in enumerate(["p50_kb", "p95_kb", "p99_kb"])
    ]
    return valid_requests.groupBy(day_of().alias("day")).agg(
        row_count("responses"), *quantile_columns
    )


def approx_heavy_hitters(requests: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find the hosts and paths that account for at least ``1 / inverse_support`` of all requests.

    The first pass finds candidates with a fixed number of counters per task (Karp, Shenker and Papadimitriou, 2003)
    and has no false negatives. The second pass counts them and drops false positives, so the counts are exact.
    """
    items = requests.select("host", extract_path().alias("path"))
    candidates = items.freqItems(
        items.columns, support=1 / (inverse_support + 2)
    ).first()
    candidate_columns = [
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(items.columns, candidates)
    ]
    occurrences = items.select(*candidate_columns).unpivot(
        [], items.columns, "kind", "item"
    )
    counts = occurrences.groupBy("kind", "item").agg(
        F.count("item").alias("requests_estimate")
    )
    return counts.filter(
        F.col("requests_estimate") * inverse_support
        >= requests.agg(row_count()).scalar()
    )


def build_key_bloom_filter(raw_requests: DataFrame) -> DataFrame:
    """Build a storable Bloom filter of the raw layer's deduplication keys, using about two bytes per key."""
    estimated_key_count = raw_requests.agg(
        F.approx_count_distinct(_key_hash(), 0.02)
    ).first()[0]
    return build_bloom_filter(raw_requests, _key_hash(), estimated_key_count)


def flag_possible_duplicates(
    incoming_requests: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Flag incoming rows whose deduplication key may already be stored. Unflagged rows are guaranteed to be new."""
    return probe_bloom_filter(
        incoming_requests, _key_hash(), bloom_filter, "maybe_seen"
    ).select("id", "batch_no", "maybe_seen")


def _key_hash() -> Column:
    return F.xxhash64(*[F.coalesce(name, F.lit("")) for name in REQUEST_KEY])
