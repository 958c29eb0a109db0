"""Test capture verdicts against a replay of the URL lists as of each fetch time. All URLs are synthetic."""

from random import Random

from logstrata.llm.url_lists import ACTIONS, classify_captures
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at bigint"
ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at bigint, expires_at bigint"


def replayed(url: str, fetched_at: int, entries: list[tuple]) -> tuple[str, int]:
    host, _, path = url.partition("/")
    latest_entries = {}
    for list_name, pattern, action, dated_at, expires_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 99)
    ):
        if dated_at <= fetched_at:
            latest_entries[list_name, pattern] = action, expires_at
    active_matches = []
    for (list_name, pattern), (action, expires_at) in latest_entries.items():
        domain, _, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        )
        if is_match and action != "remove" and fetched_at < (expires_at or 99):
            active_matches.append((len(domain), len(path_prefix), action))
    return f"{max(active_matches)[2]}ed" if active_matches else "unlisted", len(
        active_matches
    )


def test_verdicts_match_point_in_time_replay(spark):
    rng = Random(0)
    hosts = [
        "a.example",
        "a.example",
        "www.a.example",
        "x.www.a.example",
        "aa.example",
        "b.example",
    ]
    urls = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    entries = [
        (
            rng.choice("LM"),
            rng.choice(urls[:16]),
            rng.choice(ACTIONS),
            rng.randrange(20),
            expires_at,
        )
        for expires_at in rng.choices([None, None, 5, 12, 18], k=120)
    ]
    captures = [
        (page_id, rng.choice(urls), rng.randrange(-1, 22)) for page_id in range(400)
    ]
    captures_df = spark.createDataFrame(
        [
            (page_id, f"https://{url}", fetched_at)
            for page_id, url, fetched_at in captures * 2
        ],
        CAPTURES_SCHEMA,
    )
    verdicts_df = classify_captures(
        with_conflicting_columns(captures_df),
        spark.createDataFrame(entries + entries[:9], ENTRIES_SCHEMA),
    )
    expected = [
        (page_id, *replayed(url, fetched_at, entries))
        for page_id, url, fetched_at in captures * 2
    ]
    assert_rows_equal(verdicts_df.select("page_id", "verdict", "n_active"), expected)


def test_url_normalization_and_null_handling(spark):
    verdicts = {
        "HTTP://user:secret@WWW.Bad.Example.:8080//x?y=/z#top": "blocked",
        "bad.example:81": "blocked",
        "https://" + "a." * 5000 + "bad.example" + "/b" * 5000: "blocked",
        "https://[2001:DB8::1]/x": "blocked",
        "https://bad.example/Good/": "allowed",
        "https://bad.example/good": "blocked",
        "https://bad.example@fine.example/bad.example": "unlisted",
        "https://bad.example.fine.example": "unlisted",
        "https:///x": "unknown",
        "": "unknown",
        None: "unknown",
    }
    valid_entries = [
        (None, "BAD.example", "block", 1, None),
        ("L", "http://bad.example/Good?x", "allow", 1, None),
    ]
    valid_entries += [("L", "[2001:db8::1]", "block", 1, None)]
    invalid_entries = [
        ("L", None, "block", 1, None),
        ("L", "fine.example", None, 1, None),
        ("L", "example", "block", None, 9),
    ]
    captures = [*((None, url, 1) for url in verdicts), (None, "bad.example", None)]
    entries_df = spark.createDataFrame(valid_entries + invalid_entries, ENTRIES_SCHEMA)
    verdicts_df = classify_captures(
        spark.createDataFrame(captures, CAPTURES_SCHEMA), entries_df
    )
    expected = [
        (url, verdict, verdict != "blocked") for url, verdict in verdicts.items()
    ]
    assert_rows_equal(
        verdicts_df.select("url", "verdict", "kept"),
        [*expected, ("bad.example", "unknown", True)],
    )


def test_empty_tables(spark):
    captures_df = spark.createDataFrame([(1, "a.example", 1)], CAPTURES_SCHEMA)
    entries_df = spark.createDataFrame(
        [("L", "a.example", "block", 1, None)], ENTRIES_SCHEMA
    )
    assert (
        classify_captures(captures_df, entries_df.limit(0)).first().verdict
        == "unlisted"
    )
    assert classify_captures(captures_df.limit(0), entries_df).isEmpty()
