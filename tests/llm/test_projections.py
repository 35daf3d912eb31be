"""Tests for the cosine similarity join, using brute force as the reference."""

import numpy as np
import pytest

from shoptide.llm import queries
from shoptide.llm.chance import cross_polytope_collision_probability
from shoptide.llm.documents import read_table
from shoptide.llm.projections import Calibration, cosine_join, count_collisions
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import assert_rows


def embeddings(spark, rows, element_type="double"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random one with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_count_collisions_counts_projections_within_window():
    centres, points = (
        np.random.default_rng(0).integers(-9, 9, (2, 20, 130)).astype(float)
    )
    expected = (np.abs(centres[:, :50, None] - points[:, None]) <= 2).sum(axis=0)
    assert (count_collisions(centres[:, :50], points, 2) == expected).all()


def test_calibrated_collision_threshold_meets_recall_with_few_false_positives():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.standard_normal((1500, 64)))
    calibration = Calibration.of(
        3000, 0.9, recall=0.98, lines=48, cell_size=512, seed=0
    )
    projections = map(
        calibration.project, (vectors, make_vectors_at_cosine(vectors, 0.9, rng))
    )
    is_candidate = (
        count_collisions(*projections, calibration.half_window)
        >= calibration.min_collisions
    )
    assert is_candidate.diagonal().mean() >= 0.98 and is_candidate.mean() < 0.002


@pytest.mark.parametrize("axes", [1, 5, 128])
@pytest.mark.parametrize("cosine", [0.5, 0.9, 0.999])
def test_cross_polytope_collision_probability_matches_simulation(axes, cosine):
    left, noise = np.random.default_rng(4).standard_normal((2, 40_000, axes))
    right = cosine * left + np.sqrt(1 - cosine**2) * noise
    vertices = [np.hstack([coords, -coords]).argmax(axis=1) for coords in (left, right)]
    assert (
        -0.007
        < np.equal(*vertices).mean()
        - cross_polytope_collision_probability(axes, cosine)
        < 0.02
    )


@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_calibration_for_billion_vectors_meets_recall_with_few_hash_tables(dimensions):
    rng = np.random.default_rng(5)
    vectors = normalize_vectors(rng.standard_normal((3000, dimensions)))
    neighbors = make_vectors_at_cosine(vectors, 0.9, rng)
    calibration = Calibration.of(
        10**9, 0.9, recall=0.999, lines=48, cell_size=512, seed=0
    )
    same_bucket = [
        calibration.cells(vectors, table_index)
        == calibration.cells(neighbors, table_index)
        for table_index in range(calibration.cuttings)
    ]
    assert calibration.cuttings < 100 and np.any(same_bucket, axis=0).mean() >= 0.998


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.standard_normal((800, 64)))
    neighbors = [
        3 * make_vectors_at_cosine(vectors[:400], 0.9001, rng),
        make_vectors_at_cosine(vectors[400:], 0.8999, rng),
    ]
    rows = list(enumerate(np.vstack([vectors, *neighbors]).tolist()))
    pairs = cosine_join(embeddings(spark, rows), cell_size=64).pairs().collect()
    id_pairs = {pair[:2] for pair in pairs}
    assert len(id_pairs) == len(pairs) >= 396 and id_pairs <= {
        (i, i + 800) for i in range(400)
    }


def test_skewed_cluster_is_tiled_and_each_edge_counted_once(spark):
    rng = np.random.default_rng(3)
    random_vectors = normalize_vectors(rng.standard_normal((150, 32)))
    chain = [random_vectors[:1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    cluster = make_vectors_at_cosine(
        np.repeat(random_vectors[1:2], 100, axis=0), 0.98, rng
    )
    vectors = np.vstack(
        [random_vectors, *chain, cluster, np.repeat(cluster[:1], 30, axis=0)]
    )
    cosines = vectors @ vectors.T
    rows = list(enumerate(vectors.tolist()))
    groups = cosine_join(embeddings(spark, rows), cell_size=16).groups()
    assert_rows(
        groups,
        reference_components(range(len(vectors)), lambda *pair: cosines[pair] >= 0.9),
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [(22, [-1.0, 0.0]), (23, [3.0, 1.0, 0.0]), (24, [3.0, 0.0, 1.0])]
    result = cosine_join(
        with_conflicting_columns(embeddings(spark, rows), "digest", "node", "n_links")
    )
    assert_rows(
        result.groups(),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
        + [
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(23, 1, 23, True), (24, 1, 23, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert cosine_join(embeddings(spark, [], "float")).groups().isEmpty()


def test_near_duplicate_embeddings_match_brute_force(spark, small_shop):
    rows = read_table(spark, small_shop, "embeddings").collect()
    vectors = {
        row.vec_id: normalize_vectors(np.array([row.embedding]))[0] for row in rows
    }
    expected = reference_components(
        vectors, lambda left, right: vectors[left] @ vectors[right] >= 0.9
    )
    assert_rows(queries.near_duplicate_embeddings(spark, small_shop), expected)
