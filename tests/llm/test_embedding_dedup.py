import math

import numpy as np
import pytest

from crankwatch.llm.binary_codes import (
    estimate_cosines,
    compute_lower_bounds,
    quantize,
    rotate,
)
from crankwatch.llm.embedding_dedup import CosineSearch, cluster_embeddings
from crankwatch.llm.queries import embedding_duplicates
from tests.llm.support import (
    connected_component_ids,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def unit_vector(degrees: float) -> list[float]:
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.98])
def test_cosine_estimates_are_unbiased_and_within_bounds(cosine):
    pair = np.array([unit_vector(0), unit_vector(math.degrees(math.acos(cosine)))])
    estimates, lower_bounds = [], []
    for seed in range(1_000):
        rotated = rotate(pair, seed)
        assert rotated @ rotated.T == pytest.approx(pair @ pair.T)
        codes, factors = quantize(rotated[:1])
        estimates.append(estimate_cosines(codes, factors, rotated[1:]).item())
        lower_bounds.append(
            compute_lower_bounds(factors, 64, cosine, miss_probability=0.01).item()
        )
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.01)
    assert np.mean(np.less(estimates, lower_bounds)) <= 0.01


def test_lower_bounds_prune_unrelated_pairs():
    rotated = rotate(unit(np.random.default_rng(1).normal(size=(1_000, 64))), seed=0)
    codes, factors = quantize(rotated)
    lower_bounds = compute_lower_bounds(
        factors, 64, 0.98, CosineSearch().miss_probability
    )
    assert (
        estimate_cosines(codes, factors, rotated) >= lower_bounds[:, None]
    ).sum() == len(rotated)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("dimensions", [4, 100])
def test_neighbor_counts_and_components_match_brute_force(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    centroids = unit(rng.normal(size=(200, dimensions)))
    assignments = np.r_[np.zeros(200, int), rng.integers(200, size=400)]
    noise = rng.normal(size=(600, dimensions)) * 0.14 / math.sqrt(dimensions)
    vectors = (centroids[assignments] + noise) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[:30] = vectors[0]
    labels = rng.integers(2, size=600)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    vec_ids = rng.permutation(600).tolist()
    component_ids = connected_component_ids(vec_ids, np.argwhere(adjacency))
    expected = zip(
        vec_ids,
        adjacency.sum(axis=1) - 1,
        component_ids,
        np.equal(vec_ids, component_ids),
    )

    rows = zip(vec_ids, vectors.tolist(), labels.tolist())
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = cluster_embeddings(embeddings_df, "label", CosineSearch(tile_side=25))
    assert collect_rows(result_df) == sorted(expected)


def test_invalid_or_mismatched_vectors_and_labels_form_singletons(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, unit_vector(0), None),
        (21, unit_vector(0), None),
        (22, unit_vector(0), 2),
        (23, [1, 0, 0], 1),
    ]
    chain_rows = [
        (32, unit_vector(0), 1),
        (31, unit_vector(11.4), 1),
        (30, unit_vector(22.8), 1),
        (33, unit_vector(34.4), 1),
    ]
    result_df = embedding_duplicates(
        spark, write_corpus(tmp_path, embeddings=rows + chain_rows)
    )
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected_chain = [
        (30, 1, 30, True),
        (31, 2, 30, False),
        (32, 1, 30, False),
        (33, 0, 33, True),
    ]
    assert collect_rows(result_df) == expected_singletons + expected_chain


def test_handles_duplicate_rows_extreme_vectors_and_conflicting_columns(spark):
    high_dim_vector = [1.0] * 20_000
    rows = [(1, [1e300, 1e300]), (1, [1e300, 1e300]), (None, [1e-300, 1e-300])]
    rows += [(2, high_dim_vector), (3, [0.0, *high_dim_vector[1:]])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert collect_rows(
        cluster_embeddings(with_conflicting_columns(embeddings_df))
    ) == [
        (None, 2, 1, False),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert embedding_duplicates(spark, write_corpus(tmp_path)).collect() == []
