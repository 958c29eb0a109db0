"""Tests that compare search term extraction with Python's standard URL decoder."""

import re
from collections import defaultdict
from urllib.parse import unquote_plus

from logstrata.reports.queries import search_terms
from tests.compare import assert_rows_equal
from tests.samples import read_table


def extract_search_term(request: str) -> str:
    values = [
        param[2:]
        for param in request.removeprefix("/search?").split("&")
        if param.startswith("q=")
    ]
    if (
        not request.startswith("/search?")
        or not values
        or re.search("%(?![0-9A-Fa-f]{2})", values[0])
    ):
        return ""
    try:
        return re.sub(
            " +", " ", unquote_plus(values[0], errors="strict").lower()
        ).strip(" ")
    except UnicodeDecodeError:
        return ""


def test_terms_are_decoded_once_and_normalised(spark, data_dir):
    hosts_by_term = defaultdict(list)
    for row in read_table(data_dir, "raw_requests"):
        if term := extract_search_term(row["request"] or ""):
            hosts_by_term[term].append(row["host"])
    expected = [
        (term, len(hosts), len(set(hosts) - {None, ""}))
        for term, hosts in hosts_by_term.items()
    ]
    assert_rows_equal(search_terms(spark, data_dir), expected)
