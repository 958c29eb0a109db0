"""Graph reports on pages connected by followed links and hosts connected by authenticated users.

``site_domain`` is the site's own domain. The source of a page view is its referring page on that domain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import epoch_seconds
from logstrata.functions.fields import line_field, extract_auth_user
from logstrata.functions.measures import row_count
from logstrata.functions.web import (
    has_host_and_time,
    is_page_view,
    extract_path,
    referer_page,
)
from logstrata.operators import graph
from logstrata.operators.lookup import lookup_join
from logstrata.operators.ordering import forward_fill
from logstrata.operators.timeline import SESSION_GAP
from logstrata.sources.scratch import materialize


def followed_links(requests: DataFrame, site_domain: str) -> DataFrame:
    """Build ``source`` to ``target`` edges weighted by page views. Views from outside the site have a null source."""
    views = requests.filter(is_page_view())
    return views.groupBy(
        referer_page(site_domain).alias("source"), extract_path().alias("target")
    ).agg(row_count("weight"))


def page_rank(requests: DataFrame, site_domain: str, iterations: int = 20) -> DataFrame:
    """Rank the site's pages by their importance in the graph of links that visitors followed.

    ``score`` is PageRank with each edge weighted by its page views. Self-loops are excluded.
    """
    edges = followed_links(requests, site_domain).filter(
        F.col("source") != F.col("target")
    )
    return graph.page_rank(edges, iterations).withColumnRenamed("node", "path")


def click_depth(
    requests: DataFrame, site_domain: str, home_path: str = "/"
) -> DataFrame:
    """Compute the minimum number of clicks from ``home_path`` to each page, to find deep and orphaned pages.

    Only links that visitors followed are used. ``depth`` is null for unreachable pages.
    """
    edges = materialize(followed_links(requests, site_domain))
    pages = (
        edges.select(F.explode(F.array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    depths = graph.hop_distances(edges, pages.filter(F.col("node") == home_path))
    return pages.join(depths, "node", "left").withColumnRenamed("node", "path")


def referral_chains(
    requests: DataFrame, site_domain: str, max_gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Trace each page view to the root of its referral chain and count the ``hops``.

    A view's parent is the same client's latest preceding view of the source page, if at most ``max_gap_seconds`` older.
    """
    views = requests.filter(has_host_and_time() & is_page_view()).select(
        "host",
        epoch_seconds().alias("second"),
        "row_id",
        extract_path().alias("path"),
        referer_page(site_domain).alias("source"),
    )
    # As-of self-join: each view emits a probe row keyed by its source and a parent candidate keyed by its own path.
    # Probe rows sort first, so a reload does not match itself.
    probe = F.struct(
        F.col("source").alias("page"), F.lit(False).alias("answers"), "path"
    )
    candidate = F.struct(
        F.col("path").alias("page"),
        F.lit(True).alias("answers"),
        F.lit(None).alias("path"),
    )
    exploded_views = views.select(
        "host", "second", "row_id", F.inline(F.array(probe, candidate))
    )
    fill_value = F.when(F.col("answers"), F.struct("host", "page", "second", "row_id"))
    filled_probes = forward_fill(
        exploded_views,
        ["host", "page", "second", "row_id", "answers"],
        fill_value,
        "last",
    ).filter("NOT answers")
    is_valid_parent = F.expr("last.host = host AND last.page = page") & (
        F.col("second") - F.col("last.second") <= max_gap_seconds
    )
    forest = filled_probes.select(
        "row_id", F.when(is_valid_parent, F.col("last.row_id")), "path"
    ).toDF("node", "parent", "label")
    return graph.trace_roots(forest).toDF("row_id", "root_row_id", "root_path", "hops")


def linked_hosts(lines: DataFrame) -> DataFrame:
    """Group hosts into connected components based on shared authenticated users.

    Each group is identified by its minimum host. A user's hosts are linked to that user's minimum host rather than
    pairwise, so the number of edges never exceeds the number of logins.
    """
    logins = materialize(
        lines.select(line_field("host"), extract_auth_user().alias("user")).distinct()
    )
    anchor_hosts = materialize(
        logins.dropna().groupBy("user").agg(F.min("host").alias("anchor"))
    )
    logins_with_anchor = lookup_join(logins.dropna(), anchor_hosts, ["user"])
    edges = logins_with_anchor.filter("host != anchor").selectExpr(
        "host AS source", "anchor AS target"
    )
    components = graph.connected_components(edges).withColumnRenamed("node", "host")

    user_counts = anchor_hosts.groupBy(F.col("anchor").alias("host")).agg(
        row_count("users")
    )
    hosts = (
        logins.select("host")
        .dropna()
        .distinct()
        .join(user_counts, "host", "left")
        .join(components, "host", "left")
    )
    hosts = materialize(
        hosts.withColumn("component", F.coalesce("component", "host")).fillna(0)
    )
    component_stats = hosts.groupBy("component").agg(
        F.min("host").alias("group_host"),
        row_count("group_hosts"),
        F.sum("users").alias("group_users"),
    )
    return lookup_join(hosts, materialize(component_stats), ["component"]).select(
        "host", "group_host", "group_hosts", "group_users"
    )
