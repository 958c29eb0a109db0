"""Tests that masking removes hosts and only exposes networks that meet the minimum group size."""

from collections import Counter

from logstrata.operators.masking import mask_clients
from logstrata.schemas import CLEANSED
from logstrata.sources.tables import load
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import make_dataframe, request


def test_masks_host_to_narrowest_network_meeting_min_group_size(spark):
    # The IP addresses and hostnames are synthetic.
    hosts_by_network = {
        "192.0.2.0/24": ["192.0.2.1", "192.000.002.9"],
        "10.1.0.0/16": ["10.1.1.1", "10.1.2.1"],
        "2001:db8:a::/48": ["2001:db8:a::1", "2001:DB8:A::2"],
        "2001:db8::/32": ["2001:db8:b::1", "2001:db8:c::1"],
        "*.net.example": ["a.net.example", "b.c.NET.example"],
        "other": ["192.0.3.1", "192.0.2.256", "alone.else.example", "N/A"],
    }
    hosts = [
        (host, network)
        for network, members in hosts_by_network.items()
        for host in members
    ] * 3
    requests = make_dataframe(
        spark,
        CLEANSED,
        [request(row_id, host=host) for row_id, (host, _) in enumerate(hosts)],
    )
    expected = [(row_id, network) for row_id, (_, network) in enumerate(hosts)]
    assert_rows_equal(
        mask_clients(requests, crowd=2).select("row_id", "network"), expected
    )


def test_exposed_networks_meet_min_group_size(spark, sample_dir):
    requests = load(spark, sample_dir, "cleansed_requests")
    network_hosts = (
        mask_clients(requests, crowd=25)
        .join(requests, "row_id")
        .select("network", "host")
        .distinct()
    )
    host_counts = Counter(
        network for network, _ in collect_rows(network_hosts) if network != "other"
    )
    assert min(host_counts.values()) >= 25


def test_equivalent_host_formats_count_as_one_host(spark):
    # The IP addresses and hostnames are synthetic.
    hosts = [
        "10.1.2.3",
        "010.001.2.03",
        "a.net.example",
        "A.Net.example.",
        "2001:db8:a::1",
        "2001:0DB8:a:0:0:0:0:01",
    ]
    requests = make_dataframe(
        spark,
        CLEANSED,
        [request(row_id, host=host) for row_id, host in enumerate(hosts)],
    )
    assert_rows_equal(
        mask_clients(requests, crowd=2).select("network").distinct(), [("other",)]
    )
