import math

import numpy as np
import pytest

from aerolag.llm.binary_codes import Quantizer
from aerolag.llm.embedding_dedup import VectorSimilarityRule, embedding_groups
from aerolag.runtime import create_local_dataframe
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosines, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_cosine_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    cosines = np.array([[-0.5], [0.0], [0.6], [0.9]])
    left = normalize_vectors(rng.normal(size=(4, 24)))
    right = rotate_vectors(left, cosines, rng)
    quantizers = (Quantizer(24, seed) for seed in range(400))
    estimates = [
        q.estimate(q.encode(left), q.encode(right)).diagonal() for q in quantizers
    ]
    np.testing.assert_allclose(np.mean(estimates, axis=0), cosines[:, 0], atol=0.01)


@pytest.mark.parametrize("dimension", [16, 64, 384])
def test_bounds_keep_similar_pairs_and_prune_nearly_all_others(dimension):
    rng = np.random.default_rng(1)
    quantizer = Quantizer(dimension, seed=0)
    vectors = normalize_vectors(rng.normal(size=(1_000, dimension)))
    is_candidate = quantizer.may_reach(
        quantizer.encode(vectors),
        quantizer.encode(rotate_vectors(vectors, 0.9, rng)),
        0.9,
        1e-4,
    )
    assert is_candidate.diagonal().all() and is_candidate.mean() < 0.003


def test_groups_match_brute_force_with_borderline_pairs_and_dense_cluster(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(200, 32)))
    cluster = rotate_vectors(base[[0] * 150], rng.uniform(0.9, 1, (150, 1)), rng)
    vectors = np.vstack(
        [
            base,
            3 * rotate_vectors(base, rng.uniform(0.89, 0.91, (200, 1)), rng),
            cluster,
            base[[1] * 60],
        ]
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA).repartition(
        3
    )
    actual = sorted(embedding_groups(df, VectorSimilarityRule(block_rows=64)).collect())
    assert actual == [
        (i, degree, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    other_dims = [(30, [1.0, 1.0, 0.0]), (31, [5.0]), (32, [0.1]), (33, [-1.0])]
    df = create_local_dataframe(
        spark, [*enumerate(invalid), *valid, *other_dims], SCHEMA
    )
    df = df.selectExpr("*", "1 AS node", "2 AS kept")
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 30, 33]] + [
        (31, 1, 31, True),
        (32, 1, 31, False),
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid]
    assert sorted(map(tuple, embedding_groups(df).collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_local_dataframe(spark, [], SCHEMA)).isEmpty()
