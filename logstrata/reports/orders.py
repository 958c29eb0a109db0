"""Order funnel and attribution reports. Rows without a host or timestamp are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import WEEK, day_of, epoch_seconds
from logstrata.functions.web import (
    has_host_and_time,
    matches_endpoint,
    is_success,
    referer_domain,
)
from logstrata.operators.timeline import join_nearest


def order_funnel(requests: DataFrame) -> DataFrame:
    """Count the clients that reach each funnel step per day: product view, add to cart, checkout and order.

    Each step must succeed and occur strictly after the previous one. Events are aggregated into sets of distinct
    seconds per client and day, which caps each step at 86,400 values regardless of request volume.
    """
    steps = {
        "viewed": (F.col("method") == "GET") & F.col("request").startswith("/product/"),
        "added": matches_endpoint("POST", "/cart/add"),
        "checked_out": matches_endpoint("GET", "/checkout"),
        "ordered": matches_endpoint("POST", "/order"),
    }
    step_times = [
        F.when(condition, epoch_seconds()).alias(step)
        for step, condition in steps.items()
    ]
    events = requests.filter(has_host_and_time() & is_success()).select(
        day_of().alias("day"), "host", *step_times
    )
    first_step, *later_steps = steps
    by_day_and_host = events.dropna(how="all", subset=list(steps)).groupBy(
        "day", "host"
    )
    funnel = by_day_and_host.agg(
        F.min(first_step).alias(first_step),
        *[F.collect_set(step).alias(step) for step in later_steps],
    )
    for previous_step, step in zip(steps, later_steps):
        funnel = funnel.withColumn(step, _first_after(step, previous_step))
    return (
        funnel.groupBy("day")
        .agg(*[F.count(step).alias(step) for step in steps])
        .filter(F.col(first_step) > 0)
    )


def _first_after(seconds_column: str, start_column: str) -> Column:
    return F.array_min(
        F.filter(seconds_column, lambda second: second > F.col(start_column))
    )


def order_attribution(
    requests: DataFrame, site_domain: str, lookback_seconds: int = WEEK
) -> DataFrame:
    """Attribute each order to the client's latest external referral within ``lookback_seconds`` (last touch).

    An order is a successful ``POST /order``. A referral is any request whose referer domain is not ``site_domain``. It
    must strictly precede the order, and ties within a second are broken by the highest ``row_id``. ``referral_row_id``
    and ``domain`` are null for unattributed orders.
    """
    requests = requests.filter(has_host_and_time()).withColumn(
        "second", epoch_seconds()
    )
    orders = requests.filter(matches_endpoint("POST", "/order") & is_success()).select(
        "row_id", "host", "timestamp", "second"
    )
    # Most referers are internal, and a prefix check filters them out more cheaply than the regex.
    referral_candidates = requests.filter(
        ~F.col("referer").startswith(f'"https://{site_domain}/')
    )
    referrals = referral_candidates.select(
        "host", "second", "row_id", referer_domain().alias("domain")
    )
    attributed_orders = join_nearest(
        orders,
        referrals.filter(F.col("domain") != site_domain),
        ["host"],
        lookback_seconds,
    )
    return attributed_orders.selectExpr(
        "row_id",
        "host",
        "timestamp",
        "nearest.row_id AS referral_row_id",
        "nearest.domain",
    )
