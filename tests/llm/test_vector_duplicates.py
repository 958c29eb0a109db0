"""Test embedding neighbor counts and duplicate groups against a brute-force pairwise comparison."""

from math import cos, inf, nan, sin

import numpy as np
import pyarrow as pa
import pytest

from logstrata.llm import vector_duplicates
from logstrata.llm.vector_duplicates import PStableLSH, vector_duplicate_groups
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_near_duplicates import reference_connected_components

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows: list[tuple]):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=SCHEMA)
    ).coalesce(3)


@pytest.mark.parametrize("block", [vector_duplicates.VECTORS_PER_BLOCK, 1])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "VECTORS_PER_BLOCK", block)
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=16) + stddev * rng.normal(size=(40, 16))
        for stddev in (0.01, 0.08, 0.14, 9)
    ]
    arc = [[cos(0.15 * step), sin(0.15 * step), *[0] * 14] for step in range(15)]
    vectors = rng.permutation(
        np.vstack(
            [*clusters, arc, clusters[1][:9], clusters[1][:5], 7 * clusters[3][:3]]
        )
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        len(unit_vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    embeddings_df = embeddings(
        spark, list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()))
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    assert_rows_equal(
        vector_duplicate_groups(with_conflicting_columns(embeddings_df)), expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    invalid_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unmatched_rows = [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    matched_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [1.0, 1.0], 1),
        (32, [1.0, 1.0], 1),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows + unmatched_rows
    ] + [(vec_id, 2, 30, vec_id == 30) for vec_id in (30, 31, 32)]
    assert_rows_equal(
        vector_duplicate_groups(
            embeddings(spark, invalid_rows + unmatched_rows + matched_rows)
        ),
        expected,
    )


def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_vectors():
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(2000, 64, 2))).Q
    vectors = bases[:, :, 0]
    orthogonal = bases[:, :, 1]

    def collision_rate(other: np.ndarray) -> float:
        return (
            (PStableLSH().buckets(vectors, 0.98) == PStableLSH().buckets(other, 0.98))
            .any(axis=1)
            .mean()
        )

    assert collision_rate(0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal) > 0.998
    assert collision_rate(orthogonal) < 0.002
