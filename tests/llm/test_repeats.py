"""Test repeated-substring removal against a brute-force sliding-window reference."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logstrata.llm import repeats
from logstrata.llm.repeats import find_repeats, remove_repeats
from logstrata.llm.suffixes import longest_previous_factors
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_repeats(texts: list, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data, spans = (text or "").encode(), []
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["end"] >= offset
                    else offset
                )
                spans.append({"start": start, "end": offset + length})
            seen.add(data[offset : offset + length])
        bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        rows.append(
            (doc_id, len(data), len(data) - len(retained_bytes), spans, retained_bytes)
        )
    return rows


def corpus() -> list:
    rng = Random(0)
    passage = prose(1)
    long_text = prose(2, 12_000)
    boundary_texts = [
        f"{size}<{passage[size : 2 * size]}>{size}" for size in (99, 100, 101)
    ]
    shared_line_texts = [
        f"{prose(seed, 9)}\n{passage[: 70 + seed]}\n{prose(seed % 7, 9, 'de')}"
        for seed in range(45)
    ]
    low_entropy_texts = [
        "".join(rng.choices(["ab" * 20, "a" * 45, "b"], k=20)) for _ in range(6)
    ]
    cross_document_texts = [prose(3)[:60], prose(3)[60:130], prose(3)[:130]]
    texts = [
        passage,
        *boundary_texts,
        *shared_line_texts,
        *low_entropy_texts,
        *cross_document_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return [
        *texts,
        long_text,
        long_text[500:70_000] + passage[:150] + passage[300:450],
        *[prose(4, 40, "de")] * 30,
    ]


@pytest.mark.parametrize("length", [100, 13])
def test_removed_bytes_match_brute_force(spark, length):
    texts = corpus()
    assert_rows_equal(
        find_repeats(with_conflicting_columns(documents(spark, texts)), length),
        brute_force_repeats(texts, length),
    )


def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_ANCHOR", 3)
    texts = corpus()
    assert_rows_equal(
        find_repeats(documents(spark, texts)), brute_force_repeats(texts, 100)
    )


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    # In UTF-8, ä and Ĥ share their last byte, and ö and ü share their first byte.
    texts = [
        f"ä{prose(1)}ö",
        f"ä{prose(1)}ö",
        f"Ĥ{prose(1)}ü",
        f" {prose(1)}\n",
        None,
        "",
        prose(1),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[-1, -1, 2, 3, 4, 5, None])
    )
    result_df = remove_repeats(docs)
    assert result_df.columns == docs.columns
    expected = [(-1, texts[0]), (2, "Ĥü"), (4, None), (5, ""), (None, prose(1))]
    assert_rows_equal(
        result_df.select("doc_id", "text", "start"),
        [(*row, "mine") for row in expected],
    )


@settings(deadline=None, database=None)
@given(st.text("ab\x00é", min_size=8, max_size=60), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text.encode()
    prefixes = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    lcp_lengths = [
        [len(commonprefix([prefix, previous])) for previous in prefixes[:i]]
        for i, prefix in enumerate(prefixes)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert actual.tolist() == [max(lengths, default=0) for lengths in lcp_lengths]
