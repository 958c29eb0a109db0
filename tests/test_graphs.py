"""Tests comparing the graph reports with pure-Python reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

from logstrata.reports import navigation, queries
from logstrata.schemas import CLEANSED, NUMBERED_LINES
from tests.compare import assert_rows_equal
from tests.samples import SITE, make_dataframe, read_table, request


def count_followed_links(data_dir: str) -> Counter:
    links = Counter()
    for row in read_table(data_dir, "cleansed_requests"):
        path = row["request"].split("?")[0]
        if (row["method"], row["status_code"]) == ("GET", 200) and "." not in path:
            referer_match = re.match(
                rf'"https://{re.escape(SITE)}(/[^?#"]*)', row["referer"]
            )
            links[referer_match and re.sub("[%-]", "", referer_match[1]), path] += 1
    return links


def shortest_distances(start, neighbours: dict) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def make_page_view_chain(length: int) -> list[dict]:
    pages = ["/", *[f"/page/{number}" for number in range(1, length + 1)]]
    steps = enumerate(pairwise(pages), 1)
    return [
        request(0),
        *[
            request(n, request=page, referer=f'"https://{SITE}{source}"')
            for n, (source, page) in steps
        ],
    ]


def test_page_rank_matches_twenty_power_iterations(spark, data_dir):
    links = {
        link: weight
        for link, weight in count_followed_links(data_dir).items()
        if link[0] not in (None, link[1])
    }
    pages = {page for link in links for page in link}
    out_weights = Counter()
    for (source, _), weight in links.items():
        out_weights[source] += weight
    scores = {page: 1 / len(pages) for page in pages}
    for _ in range(20):
        dangling_mass = sum(
            score for page, score in scores.items() if not out_weights[page]
        )
        contributions = {page: dangling_mass / len(pages) for page in pages}
        for (source, target), weight in links.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    assert_rows_equal(queries.page_rank(spark, data_dir), scores.items())


def test_click_depth_matches_breadth_first_search(spark, data_dir):
    links = count_followed_links(data_dir)
    neighbours = defaultdict(set)
    for source, target in links:
        neighbours[source].add(target)
    depths = shortest_distances("/", neighbours)
    pages = {page for link in links for page in link} - {None}
    assert_rows_equal(
        queries.click_depth(spark, data_dir),
        [(page, depths.get(page)) for page in pages],
    )


def test_click_depth_has_no_limit(spark):
    page_views = make_page_view_chain(40)
    depths_df = navigation.click_depth(
        make_dataframe(spark, CLEANSED, page_views), SITE
    )
    assert_rows_equal(
        depths_df, [(view["request"], view["row_id"]) for view in page_views]
    )


def test_referral_chains_have_no_length_limit_even_within_one_second(spark):
    chains_df = navigation.referral_chains(
        make_dataframe(spark, CLEANSED, make_page_view_chain(1500)), SITE
    )
    assert_rows_equal(chains_df, [(hops, 0, "/", hops) for hops in range(1501)])


def reference_groups(lines: list[str]) -> list[tuple]:
    neighbours = defaultdict(set)
    for login in filter(
        None, (re.match(r"(\S+) \S+ (\S+) \[", line, re.ASCII) for line in lines)
    ):
        host, user = ("host", login[1]), ("user", login[2])
        neighbours[host].add(host if login[2] == "-" else user)
        neighbours[user].add(host)
    rows_by_host = {}
    for start in sorted(node for node in neighbours if node[0] == "host"):
        if start[1] not in rows_by_host:
            component = shortest_distances(start, neighbours)
            hosts = [name for node_type, name in component if node_type == "host"]
            rows_by_host |= {
                host: (host, start[1], len(hosts), len(component) - len(hosts))
                for host in hosts
            }
    return list(rows_by_host.values())


def test_linked_hosts_match_connected_components(spark, data_dir):
    lines = [line["value"] for line in read_table(data_dir, "access_log")]
    assert_rows_equal(queries.linked_hosts(spark, data_dir), reference_groups(lines))


def test_linked_hosts_handles_long_chains(spark):
    # Synthetic logins where consecutive users share a host and user names can collide with host names.
    hosts = random.Random(5).sample(range(1000), 400)
    lines = [
        f"n{host} - n{user} ["
        for user, pair in enumerate(pairwise(hosts))
        if user != 150
        for host in pair
    ]
    assert_rows_equal(
        navigation.linked_hosts(
            make_dataframe(spark, NUMBERED_LINES, list(enumerate(lines)))
        ),
        reference_groups(lines),
    )
