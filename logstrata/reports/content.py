"""Content and bandwidth reports. A path is the part of the request before the first ``?``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import HOUR, day_of, epoch_seconds, time_bucket
from logstrata.functions.measures import (
    first_and_last_seen,
    count_distinct_hosts,
    row_count,
    sum_if,
    sum_columns,
    total_kb,
)
from logstrata.functions.text import form_decode
from logstrata.functions.web import (
    has_host_and_time,
    has_time,
    is_successful_get,
    is_file,
    extract_path,
    split_query_params,
    referer_domain,
    referer_page,
    extract_section,
)
from logstrata.operators.lookup import lookup_join, with_share
from logstrata.operators.relational import top_per_group
from logstrata.schemas import MISSING
from logstrata.sources.scratch import materialize

# Number of size bands per natural-log unit, used to bucket sizes for exact percentiles.
_BANDS_PER_E = 256


def top_paths_per_day(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most requested paths per day, with their rank (``place``) and distinct client count.

    All methods and statuses are included. Ties are broken by path in ascending order.
    """
    valid_requests = requests.filter(has_time() & (F.col("request") != MISSING))
    path_counts = valid_requests.groupBy(
        day_of().alias("day"), extract_path().alias("path")
    ).agg(row_count(), count_distinct_hosts())
    top_paths = top_per_group(path_counts, "day", [F.desc("requests"), "path"], top_n)
    return top_paths.select("day", "place", "path", "requests", "hosts")


def trending_paths(requests: DataFrame) -> DataFrame:
    """Compute the week-over-week change in requests for each path.

    ``this_week`` covers the seven days ending on the input's latest date, and ``last_week`` the previous seven.
    ``gain`` is the difference in requests, and ``growth`` is ``gain`` relative to last week (null for a new path).
    """

    def get_cutoff(days_back: int) -> Column:
        return requests.agg(
            F.date_sub(day_of(F.max("timestamp")), days_back).cast("timestamp_ntz")
        ).scalar()

    timestamp = F.col("timestamp")
    in_either_week = timestamp >= get_cutoff(13)
    in_this_week = timestamp >= get_cutoff(6)
    recent_requests = requests.filter(in_either_week).select(
        extract_path().alias("path"), in_this_week.alias("current")
    )
    path_counts = recent_requests.groupBy("path").agg(
        F.count_if("current").alias("this_week"),
        F.count_if(~F.col("current")).alias("last_week"),
    )
    gain = F.col("this_week") - F.col("last_week")
    return path_counts.filter(F.col("path") != MISSING).withColumns(
        {"gain": gain, "growth": F.try_divide(gain, "last_week")}
    )


def section_bandwidth(requests: DataFrame) -> DataFrame:
    """Compute daily bandwidth usage for each site section.

    A section is the first segment of a path. ``day_share`` is its share of the day's volume, and ``month_to_date_kb``
    its running total within the calendar month.
    """
    by_day_and_section = requests.filter(has_time()).groupBy(
        day_of().alias("day"), extract_section().alias("section")
    )
    daily_totals = with_share(
        by_day_and_section.agg(row_count(), total_kb()), "total_kb", "day", "day_share"
    )
    month_to_date_window = Window.partitionBy(
        "section", F.trunc("day", "month")
    ).orderBy("day")
    return daily_totals.withColumn(
        "month_to_date_kb", F.sum("total_kb").over(month_to_date_window)
    )


def size_percentiles(
    requests: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles, mean and maximum of HTTP 200 response sizes per section.

    Spark's exact ``percentile`` holds all of a section's sizes in one task's memory. To avoid that, responses are
    counted per distinct size and ranked within narrow bands, so the per-section window only processes band totals.
    """
    size, count = F.col("size"), F.col("count")
    ok_responses = requests.filter((F.col("status_code") == 200) & size.isNotNull())
    size_counts = ok_responses.groupBy(extract_section().alias("section"), size).agg(
        row_count("count")
    )
    # A non-nullable band lets both sides of the join below reuse the same scan and shuffle.
    size_counts = size_counts.withColumn(
        "band", F.coalesce(F.floor(F.log1p(size) * _BANDS_PER_E), F.lit(0))
    )

    section_window = Window.partitionBy("section")
    band_offsets = size_counts.groupBy("section", "band").agg(
        (F.sum(F.sum(count)).over(section_window.orderBy("band")) - F.sum(count)).alias(
            "in_lower_bands"
        ),
        F.sum(F.sum(count)).over(section_window).alias("responses"),
    )
    last_rank = F.col("in_lower_bands") + F.sum(count).over(
        Window.partitionBy("section", "band").orderBy(size)
    )
    ranked_sizes = size_counts.join(band_offsets, ["section", "band"]).withColumn(
        "last_rank", last_rank
    )
    return ranked_sizes.groupBy("section", "responses").agg(
        *[
            F.min(
                F.when(
                    F.col("last_rank") * 100 >= F.col("responses") * percentile, size
                )
            ).alias(f"p{percentile}_kb")
            for percentile in percentiles
        ],
        (F.sum(size * count) / F.sum(count)).alias("mean_kb"),
        F.max(size).alias("max_kb"),
    )


def referer_domains(requests: DataFrame, site_domain: str) -> DataFrame:
    """Aggregate traffic by referring domain to show which sites send visitors and which only hotlink files.

    ``file_requests`` and ``file_kb`` cover paths containing a dot, and ``share`` is the domain's share of all requests.
    Requests without a referer have the domain ``N/A``. Requires the cleansed layer, since curation drops the referer.
    """
    domain = F.coalesce(referer_domain(), F.lit(MISSING))
    domain_stats = requests.groupBy(domain.alias("domain")).agg(
        (domain == site_domain).alias("own_site"),
        row_count(),
        count_distinct_hosts(),
        F.count_if(is_file()).alias("file_requests"),
        sum_if(is_file(), "size").alias("file_kb"),
    )
    return domain_stats.withColumn(
        "share", F.col("requests") / requests.agg(row_count()).scalar()
    )


def page_weight(requests: DataFrame, site_domain: str) -> DataFrame:
    """Compute the transfer size per view of each page, including files requested with that page as their referer.

    ``page_kb`` and ``file_kb`` are totals over all ``views``. Browser-cached files are not fetched in full and are
    excluded, so ``kb_per_view`` reflects the volume actually transferred.
    """
    page = F.when(is_file(), referer_page(site_domain)).otherwise(extract_path())
    fetches = requests.filter(is_successful_get()).select(
        page.alias("path"), is_file().alias("is_file"), "size"
    )
    is_view = ~F.col("is_file")
    page_stats = fetches.groupBy("path").agg(
        F.count_if(is_view).alias("views"),
        F.count_if(~is_view).alias("files"),
        sum_if(is_view, "size").alias("page_kb"),
        sum_if(~is_view, "size").alias("file_kb"),
    )
    return page_stats.filter(F.col("views") > 0).withColumn(
        "kb_per_view", F.expr("(page_kb + file_kb) / views")
    )


def broken_links(requests: DataFrame) -> DataFrame:
    """Find paths that returned 404 or 410, with one row per path and referer.

    ``last_ok`` is the time of the path's latest 2xx response to any client. It is null for a link that never worked,
    which distinguishes such links from removed pages.
    """
    status = F.col("status_code")
    path = extract_path().alias("path")
    failed_requests = requests.filter(
        status.isin(404, 410)
        & (F.col("request") != MISSING)
        & (F.col("referer") != MISSING)
    )
    failure_stats = failed_requests.groupBy(path, "referer").agg(
        row_count("misses"), count_distinct_hosts(), *first_and_last_seen()
    )
    last_successes = (
        requests.filter(status.between(200, 299))
        .groupBy(path)
        .agg(F.max("timestamp").alias("last_ok"))
    )
    return lookup_join(
        materialize(failure_stats), materialize(last_successes), ["path"]
    )


def search_terms(
    raw_requests: DataFrame, search_path: str = "/search", query_param: str = "q"
) -> DataFrame:
    """Count searches per term after URL-decoding, lowercasing and collapsing spaces. Undecodable terms are excluded.

    Reads the raw layer, because cleansing destroys percent-encoding.
    """
    request = F.col("request")
    query_string = F.substr(request, F.lit(len(search_path) + 2))
    encoded_term = F.regexp_extract(
        query_string, rf"(?:\A|&)\Q{query_param}\E=([^&]*)", 1
    )
    searches = raw_requests.filter(request.startswith(f"{search_path}?")).select(
        encoded_term.alias("encoded"), "host"
    )
    term = F.nullif(
        F.trim(F.regexp_replace(F.lower(form_decode("encoded")), " +", " ")), F.lit("")
    )
    by_term = searches.select(term.alias("term"), "host").groupBy("term")
    host_count = F.count_distinct(F.nullif("host", F.lit(""))).alias("hosts")
    return by_term.agg(F.count("term").alias("searches"), host_count).filter(
        F.col("searches") > 0
    )


def query_parameter_usage(raw_requests: DataFrame) -> DataFrame:
    """Summarise query parameter usage and cardinality per section, for cache key design and tracking audits.

    ``uses`` counts all occurrences of a parameter, and ``requests`` counts the requests that contain it. A parameter
    without ``=`` has an empty value. Reads the raw layer and does not URL-decode names or values.
    """

    def extract_param_name(param: Column) -> Column:
        return F.substring_index(param, "=", 1)

    group_keys = ["section", "param_name"]
    query_requests = raw_requests.filter(F.col("request").contains("?")).withColumn(
        "section", extract_section()
    )
    params = query_requests.select(
        "section", F.explode(split_query_params()).alias("piece")
    )
    params = params.withColumn("param_name", extract_param_name(F.col("piece")))
    param_value = F.substr("piece", F.length("param_name") + 2)
    value_stats = params.groupBy(*group_keys).agg(
        row_count("uses"),
        F.count_distinct(param_value).alias("distinct_values"),
        F.max(F.length(param_value)).alias("longest_value"),
    )
    param_names = F.explode(
        F.array_distinct(F.transform(split_query_params(), extract_param_name))
    )
    request_counts = (
        query_requests.select("section", param_names.alias("param_name"))
        .groupBy(*group_keys)
        .agg(row_count())
    )
    return value_stats.join(request_counts, group_keys).select(
        *group_keys, "uses", "requests", "distinct_values", "longest_value"
    )


def repeat_fetches(requests: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Measure the bandwidth spent on repeated downloads to show where caching is missing.

    A fetch is a GET with status 200. It is a repeat if the same client fetched the same request at most
    ``window_seconds`` earlier. Returns the count and volume of fetches and repeats per path.

    Within a time bucket of ``window_seconds``, every fetch after the first is a repeat, so only buckets need sorting.
    """
    fetches = requests.filter(has_host_and_time() & is_successful_get()).withColumn(
        "second", epoch_seconds()
    )
    buckets = fetches.groupBy(
        time_bucket(window_seconds).alias("slot"), "host", "request"
    ).agg(
        row_count("fetches"),
        total_kb(),
        F.min(F.struct("second", "row_id", "size")).alias("first"),
        F.max("second").alias("last_second"),
    )
    gap_seconds = F.col("first.second") - F.lag("last_second").over(
        Window.partitionBy("host", "request").orderBy("slot")
    )
    buckets = buckets.withColumn(
        "first_is_new", F.coalesce(gap_seconds > window_seconds, F.lit(True))
    )
    new_kb = F.coalesce(F.when(F.col("first_is_new"), F.col("first.size")), F.lit(0.0))
    return buckets.groupBy(extract_path().alias("path")).agg(
        *sum_columns("fetches"),
        (F.sum("fetches") - F.count_if("first_is_new")).alias("repeats"),
        *sum_columns("total_kb"),
        F.sum(F.col("total_kb") - new_kb).alias("repeat_kb"),
    )
