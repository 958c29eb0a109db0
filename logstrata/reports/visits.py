"""Session and clickstream reports.

Each client's requests are ordered by timestamp, then ``row_id``. Rows missing a host or timestamp are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import (
    DAY,
    day_of,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
    time_bucket_start,
)
from logstrata.functions.measures import row_count, sum_columns, total_kb
from logstrata.functions.text import first_match
from logstrata.functions.web import (
    has_host_and_time,
    is_successful_get,
    is_page_view,
    extract_path,
)
from logstrata.operators.lookup import with_share
from logstrata.operators.ordering import with_lag_values
from logstrata.operators.relational import sum_counts_by_key, top_per_group
from logstrata.operators.timeline import (
    SESSION_GAP,
    activity_spans,
    merge_spans_into_sessions,
)

_PRODUCT_PAGE = "^/product/([0-9]+)"


def host_sessions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each client's sessions, numbered from 1, with request count, volume, and first and last request.

    A session ends after more than ``gap`` seconds of inactivity. It can span midnight and has no maximum duration.
    """
    event = F.struct("timestamp", "row_id", "request")
    boundary_aggs = F.min(event).alias("first"), F.max(event).alias("last")
    spans = activity_spans(
        requests.filter(has_host_and_time()),
        gap,
        row_count(),
        total_kb(),
        *boundary_aggs,
    )
    boundary_aggs = F.min("first")["request"].alias("first_request"), F.max("last")[
        "request"
    ].alias("last_request")
    return merge_spans_into_sessions(
        spans, gap, *sum_columns("requests", "total_kb"), *boundary_aggs
    )


def landing_pages(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute entry, exit and bounce metrics per page, using sessions built from page views only.

    ``entries`` and ``exits`` count the sessions that start and end on the page, and ``bounces`` counts those with a
    single page view. ``bounce_rate`` is bounces per entry, or null if there are no entries.
    """
    views = requests.filter(has_host_and_time() & is_page_view()).withColumn(
        "request", extract_path()
    )
    boundary_pages = host_sessions(views, gap).unpivot(
        "requests", ["first_request", "last_request"], "end", "path"
    )
    is_entry = F.col("end") == "first_request"
    page_counts = sum_counts_by_key(
        ["path"],
        views.groupBy(F.col("request").alias("path")).agg(row_count("views")),
        boundary_pages.groupBy("path").agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if(~is_entry).alias("exits"),
            F.count_if(is_entry & (F.col("requests") == 1)).alias("bounces"),
        ),
    )
    return page_counts.withColumn("bounce_rate", F.try_divide("bounces", "entries"))


def peak_open_sessions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each day's peak concurrent sessions, when the peak was first reached, and the number of sessions started.

    Sessions are split at midnight, so the running sum is partitioned by day, with at most one net change per second.
    """
    sessions = merge_spans_into_sessions(
        activity_spans(requests.filter(has_host_and_time()), gap), gap
    )
    days = F.explode(
        F.sequence(time_bucket(DAY, "session_start"), time_bucket(DAY, "session_end"))
    )
    session_start = epoch_seconds("session_start")
    midnight = F.col("day_no") * DAY

    def make_event(second: Column, delta: int, is_new_session: Column) -> Column:
        return F.struct(
            second.alias("second"),
            F.lit(delta).alias("change"),
            is_new_session.alias("begins"),
        )

    open_event = make_event(
        F.greatest(session_start, midnight), 1, session_start >= midnight
    )
    close_event = make_event(epoch_seconds("session_end") + 1, -1, F.lit(False))
    events = sessions.withColumn("day_no", days).select(
        "day_no", F.inline(F.array(open_event, close_event))
    )
    deltas = events.groupBy("day_no", "second").agg(
        *sum_columns("change"), F.count_if("begins").alias("sessions_started")
    )
    concurrency = deltas.withColumn(
        "open", F.sum("change").over(Window.partitionBy("day_no").orderBy("second"))
    )
    return (
        concurrency.groupBy("day_no")
        .agg(
            day_of(time_bucket_start(DAY, "day_no")).alias("day"),
            F.max("open").alias("peak_sessions"),
            from_epoch_seconds(
                F.min(F.struct(-F.col("open"), "second"))["second"]
            ).alias("peak_at"),
            *sum_columns("sessions_started"),
        )
        .drop("day_no")
    )


def page_transitions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute the count, probability and mean elapsed time of each page-to-page transition.

    A transition is two consecutive page views by a client at most ``gap`` seconds apart, including reloads.
    ``probability`` is a pair's share of all transitions from its ``from_path``.
    """
    view_pairs = _pair_with_previous_views(
        requests.filter(is_page_view()), extract_path(), gap, reach=1
    )
    transitions = view_pairs.groupBy(
        F.col("earlier").alias("from_path"), F.col("later").alias("to_path")
    ).agg(row_count("moves"), F.avg("seconds").alias("mean_seconds"))
    with_probability = with_share(transitions, "moves", "from_path", "probability")
    return with_probability.select(
        "from_path", "to_path", "moves", "probability", "mean_seconds"
    )


def co_viewed_products(
    requests: DataFrame, top_n: int = 5, reach: int = 3, gap: int = SESSION_GAP
) -> DataFrame:
    """Return the ``top_n`` co-viewed products for each product, ranked by distinct clients, for recommendations.

    Two product views by a client are paired if they are at most ``reach`` product views and ``gap`` seconds apart, so
    a view is never paired with more than ``reach`` earlier ones. ``hosts`` counts each client once per pair. Ties are
    broken by product ID in ascending lexicographic order.
    """
    views = requests.filter(is_successful_get() & F.col("request").rlike(_PRODUCT_PAGE))
    view_pairs = _pair_with_previous_views(
        views, first_match("request", _PRODUCT_PAGE), gap, reach
    ).filter("earlier != later")
    product_pairs = view_pairs.groupBy(
        F.least("earlier", "later").alias("low"),
        F.greatest("earlier", "later").alias("high"),
    )
    product_pairs = product_pairs.agg(F.count_distinct("host").alias("hosts"))
    symmetric_pairs = product_pairs.selectExpr(
        "stack(2, low, high, high, low) AS (product, other_product)", "hosts"
    )
    top_pairs = top_per_group(
        symmetric_pairs, "product", [F.desc("hosts"), "other_product"], top_n
    )
    return top_pairs.select("product", "place", "other_product", "hosts")


def _pair_with_previous_views(
    views: DataFrame, item: Column, gap: int, reach: int
) -> DataFrame:
    """Pair each view's item with the items of the same client's previous ``reach`` views within ``gap`` seconds."""
    second = epoch_seconds().alias("second")
    views = views.filter(has_host_and_time()).select(
        "host", second, "row_id", item.alias("item")
    )
    lagged = with_lag_values(
        views, ["host", "second", "row_id"], F.struct("host", "second", "item"), reach
    )
    exploded = lagged.withColumn("previous", F.explode("previous")).filter(
        F.col("previous.host") == F.col("host")
    )
    view_pairs = exploded.selectExpr(
        "host",
        "previous.item AS earlier",
        "item AS later",
        "second - previous.second AS seconds",
    )
    return view_pairs.filter(F.col("seconds") <= gap)
