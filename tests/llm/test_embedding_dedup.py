"""Tests that binary codes give unbiased similarity estimates and the join matches brute force."""

import numpy as np
import pytest

from tallymill.llm.binary_codes import Codebook
from tallymill.llm.embedding_dedup import (
    EmbeddingSettings,
    find_embedding_near_duplicates,
    required_hash_tables,
)
from tests.llm.support import (
    NO_BROADCAST_CONF,
    degrees_and_components,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted
from tests.support.settings import session_settings

SCHEMA = "vec_id bigint, embedding array<double>"


def make_vector_with_similarity(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("dimensions", [16, 128])
def test_estimates_are_unbiased_with_predicted_standard_deviation(dimensions):
    rng = np.random.default_rng(0)
    basis_vector = np.eye(dimensions)[0]
    pair = np.array([basis_vector, make_vector_with_similarity(basis_vector, 0.9, rng)])
    errors = []
    for seed in range(400):
        codebook = Codebook(dimensions, 128, seed)
        codes, factors = codebook.encode(pair)
        estimate = (
            codebook.decode(codes, factors, 0)[0]
            @ codebook.decode(codes, factors, 1)[1]
        )
        errors.append(
            (estimate - 0.9) / codebook.deviation(factors[0, 0], factors[1, 1], 0.9)
        )
    assert abs(np.mean(errors)) < 0.15
    assert 0.85 < np.std(errors) < 1.15


def test_longer_keys_need_more_hash_tables():
    counts = [required_hash_tables(bits, 512, 0.9, 1e-4) for bits in (0, 4, 8)]
    assert counts[0] == 1 < counts[1] < counts[2] < 40


def test_all_pairs_are_found_once_and_none_below_the_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((400, 48)))
    vectors += [
        make_vector_with_similarity(vectors[n], 0.9 + (-1) ** n * 1e-6, rng)
        for n in range(1, 150)
    ]
    vectors += [
        3 * make_vector_with_similarity(vectors[0], 0.95, rng) for _ in range(250)
    ] + [vectors[7]] * 100
    vectors += [
        make_vector_with_similarity(vectors[200], rng.uniform(0.96, 1), rng)
        for _ in range(450)
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    expected = degrees_and_components(range(len(vectors)), edges)

    input_df = frame(
        spark, SCHEMA, [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    )
    result_df = find_embedding_near_duplicates(
        input_df, EmbeddingSettings(miss_chance=1e-7, cell_rows=40)
    )
    assert collect_sorted(result_df) == [
        (n, *stats, stats[1] == n) for n, stats in expected.items()
    ]


def test_recall_at_threshold_with_default_miss_probability(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((2500, 64)))
    vectors += [make_vector_with_similarity(vector, 0.9001, rng) for vector in vectors]
    input_df = frame(
        spark, SCHEMA, [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    )
    assert (
        find_embedding_near_duplicates(input_df).filter("NOT kept").count()
        >= 0.998 * 2500
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    rows += [(23, [-1.0, -2.0]), (24, [1.0, 2.0, 0.0]), (None, [1.0, 2.0])]
    result_df = find_embedding_near_duplicates(
        with_conflicting_columns(frame(spark, SCHEMA, rows))
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 23, 24]]
    duplicates = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert collect_sorted(result_df) == sorted(singletons + duplicates)


def test_duplicate_id_matches_on_one_vector_with_broadcast_disabled(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [1.0, 0.1]), (2, [0.1, 1.0])]
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted(
            find_embedding_near_duplicates(frame(spark, SCHEMA, rows))
        )
    assert actual[0] == (0, 1, 0, True)
    assert actual[1:] in (
        [(1, 1, 0, False), (2, 0, 2, True)],
        [(1, 0, 1, True), (2, 1, 0, False)],
    )


def test_empty_input(spark):
    assert find_embedding_near_duplicates(frame(spark, SCHEMA, [])).count() == 0
