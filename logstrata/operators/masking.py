"""Masking of requests for consumers who should not see client identities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstrata.functions.clock import MINUTE, time_bucket, time_bucket_start
from logstrata.functions.text import ascii_lower
from logstrata.functions.web import agent_kind, ipv4_network, is_ipv4, extract_path
from logstrata.operators.lookup import lookup_join
from logstrata.sources.scratch import materialize

_NO_NETWORK = "other"


def mask_clients(requests: DataFrame, crowd: int = 10) -> DataFrame:
    """Replace each request's host with a ``network`` shared by at least ``crowd`` distinct hosts.

    A host maps to its narrow network if that has enough hosts, then to its wide network if enough hosts fall back to
    it, and otherwise to ``other``. Hosts are counted by canonical form. The timestamp is truncated to the minute, the
    request is reduced to its path and the user agent to its category.
    """
    hosts = materialize(
        requests.select("host").distinct().select("host", _canonical_host())
    )
    hosts = hosts.select("*", *_networks())
    host_counts = hosts.groupBy("narrow", "wide").agg(
        F.count_distinct("canonical").alias("hosts")
    )
    has_min_hosts = F.col("hosts") >= crowd
    # Window partitions are bounded: a wide network contains at most 2**16 narrow ones (one IPv6 hextet).
    fallback_count = F.sum(F.when(~has_min_hosts, F.col("hosts"))).over(
        Window.partitionBy("wide")
    )
    network = (
        F.when(has_min_hosts, F.col("narrow"))
        .when(fallback_count >= crowd, F.col("wide"))
        .otherwise(_NO_NETWORK)
    )
    network_lookup = materialize(host_counts.select("narrow", network.alias("network")))
    host_lookup = materialize(
        lookup_join(hosts, network_lookup, ["narrow"]).select("host", "network")
    )
    generalized = requests.select(
        "row_id",
        "host",
        time_bucket_start(MINUTE, time_bucket(MINUTE)).alias("minute"),
        "method",
        extract_path().alias("path"),
        "status_code",
        "size",
        agent_kind().alias("agent_kind"),
    )
    return lookup_join(generalized, host_lookup, ["host"]).select(
        "row_id", "network", *generalized.columns[2:]
    )


def _canonical_host() -> Column:
    """Normalize the host: lowercase it, strip trailing dots and leading zeros, and expand the IPv6 ``::`` shorthand."""
    host = ascii_lower("host")
    num_groups = F.size(F.array_remove(F.split(host, ":"), "")) + host.contains(
        "."
    ).cast("int")
    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), 8 - num_groups))
    expanded = F.btrim(F.replace(host, F.lit("::"), zeros), F.lit(":"))
    address = F.regexp_replace(expanded, "(?<![0-9a-f])0+(?=[0-9a-f])", "")
    return (
        F.when(is_ipv4() | host.contains(":"), address)
        .otherwise(F.rtrim(host, F.lit(".")))
        .alias("canonical")
    )


def _networks() -> tuple[Column, Column]:
    """Return the ``narrow`` and ``wide`` networks: /24 and /16 for IPv4, /48 and /32 for IPv6, or a hostname's domain."""
    host = F.col("canonical")
    is_ipv6 = host.rlike(r"\A(?:[0-9a-f]{1,4}:){3}")
    is_hostname = host.rlike(r"\.[a-z0-9-]+\.[a-z]+\z")

    def extract_network(ipv4_bits: int, ipv6_bits: int) -> Column:
        return (
            F.when(is_ipv4(), ipv4_network(ipv4_bits))
            .when(
                is_ipv6,
                F.concat(
                    F.substring_index(host, ":", ipv6_bits // 16),
                    F.lit(f"::/{ipv6_bits}"),
                ),
            )
            .when(is_hostname, F.concat(F.lit("*."), F.substring_index(host, ".", -2)))
            .otherwise(_NO_NETWORK)
        )

    return extract_network(24, 48).alias("narrow"), extract_network(16, 32).alias(
        "wide"
    )
