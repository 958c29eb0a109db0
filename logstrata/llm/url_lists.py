"""Point-in-time filtering of web captures against dated URL blocklists and allowlists.

Domain ownership and list contents change over time, so the current list would misclassify an old crawl. Dated entries
are converted to validity intervals, and an as-of join matches each capture to the interval covering its fetch time.
The join range-partitions and sorts captures and intervals together to avoid skew from hot hosts or long histories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.operators.lookup import lookup_join
from logstrata.operators.ordering import forward_fill, with_lag_values
from logstrata.operators.relational import union_all
from logstrata.sources.scratch import materialize

# In ascending order of precedence, to break ties between entries with the same list, pattern and date.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"
_KEY = ("pattern", "list_name")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``list_name``, ``pattern``, ``action``, ``dated_at``, ``expires_at``) to validity intervals.

    A pattern is a host with an optional path, and also matches subdomains and subpaths. An entry is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the earlier of its expiry and the next entry for
    the same list and pattern, or null if open-ended. A ``remove`` only closes the previous interval.

    Entries are deduplicated, keeping the latest expiry when they differ only in expiry. A null list name is treated as
    an empty string. Entries without a host, a date or a known action are ignored.
    """
    labels, segments = _split_url("pattern")
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    entry_rank = F.struct(precedence, F.isnull("expires_at"), "expires_at", "action")
    valid_entries = entries.filter(
        (F.size(labels) > 0) & F.isnotnull("dated_at") & (precedence > 0)
    )
    changes = valid_entries.groupBy(
        _build_pattern(labels, segments).alias("pattern"),
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.col("dated_at").alias("valid_from"),
    ).agg(F.max(entry_rank).alias("entry"))

    newest_first = with_lag_values(
        changes, [*_KEY, F.desc("valid_from")], F.struct(*_KEY, "valid_from")
    )
    next_entry = F.col("previous")[0]
    valid_to = F.least(
        "entry.expires_at",
        F.when(_join_condition(next_entry), next_entry["valid_from"]),
    )
    intervals = newest_first.select(
        *_KEY, "entry.action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a ``verdict`` and ``kept`` flag for each row (``page_id``, ``url``, ``fetched_at``), including duplicates.

    Of the ``n_active`` entries that match at fetch time, the most specific applies, ranked by longest host, longest
    path, block over allow, then last list by name. Its list, pattern and interval are returned. The verdict is
    ``blocked``, ``allowed`` or ``unlisted``, or ``unknown`` if the host or fetch time is missing. ``kept`` is false
    only for blocked rows. Host matching is case-insensitive; scheme, user, port, query and fragment are ignored, as
    are other columns. Empty ``entries`` leaves every capture unlisted, and empty ``captures`` returns no rows.
    """
    indexed = captures.select(
        "page_id", "url", "fetched_at", F.monotonically_increasing_id().alias("row")
    )
    indexed = materialize(indexed)
    intervals = materialize(build_validity_intervals(entries))

    interval_starts = intervals.select(
        *_KEY, F.col("valid_from").alias("at"), F.struct("*").alias("started")
    )
    # Intervals have a null row id, so they sort before captures with the same timestamp.
    timeline = union_all(interval_starts, _build_lookup_keys(indexed, intervals))
    filled = forward_fill(timeline, [*_KEY, "at", "row"], F.col("started"), "entry")
    entry = F.col("entry")
    active = filled.filter(
        F.isnotnull("row")
        & _join_condition(entry)
        & F.coalesce(F.col("at") < entry["valid_to"], F.lit(True))
    )
    rank = F.struct("n_labels", "n_segments", entry["action"] == "block", "list_name")
    best_matches = active.groupBy("row").agg(
        F.count("*").alias("n_active"), F.max_by(entry, rank).alias("entry")
    )

    host = F.nullif(F.array_join(_split_url("url")[0], "."), F.lit(""))
    verdict = (
        F.when(host.isNull() | F.isnull("fetched_at"), "unknown")
        .when(entry["action"] == "block", "blocked")
        .when(entry["action"] == "allow", "allowed")
        .otherwise("unlisted")
    )
    return indexed.join(best_matches, "row", "left").select(
        "page_id",
        "url",
        host.alias("host"),
        "fetched_at",
        verdict.alias("verdict"),
        (verdict != "blocked").alias("kept"),
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
        *[
            f"entry.{name}"
            for name in ("list_name", "pattern", "valid_from", "valid_to")
        ],
    )


def _build_lookup_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture, pattern matching its URL, and list that has ever contained that pattern."""
    lists_by_pattern = materialize(
        intervals.groupBy("pattern").agg(F.collect_set("list_name").alias("lists"))
    )
    # Nothing deeper than the deepest entry can match, so cap the depth to limit row explosion on very long URLs.
    max_labels, max_segments = lists_by_pattern.agg(
        *[F.max(F.size(part)) for part in _split_url("pattern")]
    ).first()

    labels, segments = _split_url("url")
    df = captures.select(
        "row",
        F.col("fetched_at").alias("at"),
        labels.alias("labels"),
        segments.alias("segments"),
    )
    df = df.filter("at IS NOT NULL AND size(labels) > 0")
    for name, min_len, max_len in (
        ("labels", 1, max_labels or 1),
        ("segments", 0, max_segments or 0),
    ):
        df = df.withColumn(
            f"n_{name}",
            F.explode(
                F.sequence(F.lit(min_len), F.least(F.size(name), F.lit(max_len)))
            ),
        )
    pattern = _build_pattern(
        F.slice("labels", -F.col("n_labels"), "n_labels"),
        F.slice("segments", 1, "n_segments"),
    )
    joined = lookup_join(
        df.withColumn("pattern", pattern).drop("labels", "segments"),
        lists_by_pattern,
        ["pattern"],
    )
    return materialize(joined.withColumn("list_name", F.explode("lists")).drop("lists"))


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    host = F.lower(F.regexp_extract(url_col, _URL, 1))
    path = F.regexp_extract(url_col, _URL, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _join_condition(other: Column) -> Column:
    return (other["pattern"] == F.col("pattern")) & (
        other["list_name"] == F.col("list_name")
    )
