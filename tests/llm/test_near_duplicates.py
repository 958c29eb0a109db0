"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from logstrata.llm import linking, near_duplicates, union_find
from logstrata.llm.arrays import lengths_to_offsets, mix64
from logstrata.llm.near_duplicates import (
    choose_rows_per_band,
    drop_near_duplicates,
    min_signature_matches,
    near_duplicate_groups,
)
from logstrata.llm.superminhash import SIGNATURE_SLOTS, shingle_sets, compute_signatures
from logstrata.operators import lookup
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    prose,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set:
    tokens = lower_words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(texts: list, width: int) -> list[tuple]:
    doc_shingles = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(doc_shingles), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        (i, len(doc_shingles[i]), group_id, group_id == i)
        for i, group_id in enumerate(
            reference_connected_components(len(doc_shingles), edges)
        )
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def corpus() -> list:
    edit_chain = [prose(1)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    numbers = [str(number) for number in range(13)]
    at_threshold = [" ".join(numbers), " ".join(numbers[:11]), " ".join(numbers[3:])]
    around_threshold = [
        apply_random_edits(prose(2), seed, 1 + seed % 4) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        *edit_chain,
        *at_threshold,
        *around_threshold,
        *[prose(3)] * 20,
    ]
    texts += [
        prose(4, 30_000),
        apply_random_edits(prose(4, 30_000), 0, 300),
        *map(prose, range(10, 30)),
    ]
    Random(0).shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = corpus()
    assert_rows_equal(
        near_duplicate_groups(with_conflicting_columns(documents(spark, texts)), 4),
        brute_force_near_duplicates(texts, 4),
    )


def test_groups_match_brute_force_when_single_task_limits_are_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "TEXT_BYTES_PER_BLOCK", 1000)
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 5)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    texts = corpus()
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts)),
        brute_force_near_duplicates(texts, 5),
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_deal_into_tiles = linking.deal_into_tiles
    tile_row_counts = []

    def counting_deal_into_tiles(*args):
        tile_row_counts.append((tiles_df := original_deal_into_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(linking, "deal_into_tiles", counting_deal_into_tiles)
    monkeypatch.setattr(near_duplicates, "TEXT_BYTES_PER_BLOCK", 2500)
    texts = [f"{prose(0, 170)} {prose(seed, 30)}" for seed in range(1, 300)]
    texts += [apply_random_edits(texts[seed], seed, 1) for seed in range(20)]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, texts)),
        brute_force_near_duplicates(texts, 5),
    )
    assert sum(tile_row_counts) < len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        prose(1),
        prose(1),
        apply_random_edits(prose(1), 0, 1),
        prose(1),
        None,
        None,
        "b",
        "a",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[-5, -5, 7, None, 8, 9, 10, 10])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(-5, prose(1)), (None, prose(1)), (8, None), (9, None), (10, "a")]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in expected],
    )


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    texts = [text or "" for text in corpus()[:70]] + [
        "abcdefgh ijklmnop",
        "abcdefghijklmnop",
        "a\x00 b",
        "a b",
    ]
    hashes, offsets = shingle_sets(pa.array(texts), width)
    hashed_sets = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    reference_sets = [shingles(text, width) for text in texts]
    assert list(np.diff(offsets)) == list(map(len, reference_sets))
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(reference_sets, 2)
    ]


def test_early_stopping_matches_full_permutation_signatures():
    def compute_reference_signature(elements: np.ndarray) -> list[int]:
        candidates_by_slot = [[] for _ in range(SIGNATURE_SLOTS)]
        for element in elements:
            slots = list(range(SIGNATURE_SLOTS))
            draws = mix64(
                element
                + np.uint64(0x9E3779B97F4A7C15)
                * np.arange(1, SIGNATURE_SLOTS + 1, dtype=np.uint64)
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw >> 40) * (SIGNATURE_SLOTS - rank) >> 24)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                candidates_by_slot[slots[rank]].append((rank, draw % 2**40))
        return [min(candidates)[1] % 256 for candidates in candidates_by_slot]

    elements = mix64(np.arange(1, 400, dtype=np.uint64))
    offsets = lengths_to_offsets(np.array([1, 3, 45, 350]))
    expected = [
        compute_reference_signature(elements[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert compute_signatures(elements, offsets).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(50_000, dtype=np.uint64)).reshape(1000, 50)
    left_signatures, right_signatures = (
        compute_signatures(part.ravel(), 45 * np.arange(1001))
        for part in (elements[:, :45], elements[:, 5:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / SIGNATURE_SLOTS


def test_lsh_parameters_scale_with_similarity_threshold():
    assert (
        choose_rows_per_band(0.5)
        < choose_rows_per_band(0.8)
        == 5
        < choose_rows_per_band(0.95)
    )
    assert 0.55 * SIGNATURE_SLOTS < min_signature_matches(0.8) < 0.7 * SIGNATURE_SLOTS
    assert min_signature_matches(1.0) == SIGNATURE_SLOTS
