"""Tests that the block comparison kernels match brute-force pairwise distance computation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from trendlearn.kernels.arrays import to_lists, to_matrix
from trendlearn.kernels.cells import VoronoiCells
from trendlearn.kernels.comparisons import (
    GROUPS_COLUMN,
    DISTANCE_LIMIT_COLUMN,
    CloserCount,
    DistanceStats,
    NearestSearch,
)
from trendlearn.kernels.distances import PointSet

SHAPES = {
    "scattered": lambda random, shape: random.normal(0, 100, shape),
    "lattice with many ties": lambda random, shape: random.integers(0, 3, shape).astype(
        np.int32
    ),
    "all equal": lambda random, shape: np.full(shape, 0.1),
    "far from the origin": lambda random, shape: 1e9 + random.normal(0, 1, shape),
    "two tight crowds": lambda random, shape: (
        random.choice([-1e4, 1e4], (shape[0], 1)) + random.normal(0, 1e-3, shape)
    ),
}


@st.composite
def blocks(draw):
    random = np.random.default_rng(draw(st.integers(0, 2**32)))
    make_vectors = SHAPES[draw(st.sampled_from(sorted(SHAPES)))]
    width = draw(st.sampled_from([1, 3, 20]))
    sizes = draw(st.sampled_from([(1, 3), (4, 300), (70, 20), (700, 9), (4500, 5)]))
    return [
        brute_force.Images(
            random.permutation(size).tolist(),
            random.integers(0, 3, size).tolist(),
            make_vectors(random, (size, width)),
        )
        for size in sizes
    ]


def to_arrow_table(images, **columns):
    features = to_lists(images.vectors)
    return pa.table(
        dict(sample_id=images.ids, label=images.labels, features=features, **columns)
    )


def neighbor_ids(result):
    return [
        [neighbor["sample_id"] for neighbor in row]
        for row in result["neighbors"].to_pylist()
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(blocks(), st.sampled_from([1, 5, 40]))
def test_nearest_search(block, k):
    train, queries = block
    rankings = [
        brute_force.sort_by_distance(train, vector) for vector in queries.vectors
    ]
    result = NearestSearch(to_arrow_table(train), k)(to_arrow_table(queries))
    assert neighbor_ids(result) == [
        [id_ for _, id_, _ in ranking[:k]] for ranking in rankings
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(blocks())
def test_grouped_search_and_closer_count(block):
    train, queries = block
    label = train.labels[0]
    query_table = to_arrow_table(
        queries, **{GROUPS_COLUMN: [[label]] * len(queries.ids)}
    )
    neighbors = NearestSearch(to_arrow_table(train), 1, "label")(query_table)[
        "neighbors"
    ].to_pylist()
    match_columns = {
        DISTANCE_LIMIT_COLUMN: [
            nearest["squared_distance"] for (nearest,) in neighbors
        ],
        "neighbor_id": [nearest["sample_id"] for (nearest,) in neighbors],
    }
    closer_counts = CloserCount(to_arrow_table(train))(
        to_arrow_table(queries, **match_columns)
    )["closer"].to_pylist()
    for vector, neighbor_id, count in zip(
        queries.vectors, match_columns["neighbor_id"], closer_counts
    ):
        ranking = brute_force.sort_by_distance(train, vector)
        assert count == [neighbor_label for _, _, neighbor_label in ranking].index(
            label
        )
        assert neighbor_id == ranking[count][1]


@settings(deadline=None, database=None, derandomize=True)
@given(blocks())
def test_distance_stats(block):
    train, queries = block
    stats = DistanceStats(to_arrow_table(train))(to_arrow_table(queries)).to_pandas()
    distances = np.linalg.norm(queries.vectors[:, None] - train.vectors, axis=2)
    for (test_label, train_label), group in stats.groupby(
        ["test_label", "train_label"]
    ):
        query_mask = np.equal(queries.labels, test_label)
        train_mask = np.equal(train.labels, train_label)
        expected = distances[query_mask][:, train_mask]
        assert group["pairs"].sum() == expected.size
        assert group["sum_distance"].sum() == pytest.approx(expected.sum(), rel=1e-8)
        assert group["min_distance"].min() == pytest.approx(
            expected.min(), rel=1e-8, abs=0
        )
        assert group["max_distance"].max() == pytest.approx(
            expected.max(), rel=1e-8, abs=0
        )
    assert stats["pairs"].sum() == distances.size


@settings(deadline=None, database=None, derandomize=True)
@given(blocks())
def test_cells_with_points_within_distance_limit_are_not_pruned(block):
    train, queries = block
    cells = VoronoiCells(train.vectors[:12].astype(float))
    cell_ids = cells.home(train.vectors)
    radii = np.full(len(cells), np.nan)
    np.fmax.at(
        radii, cell_ids, np.linalg.norm(train.vectors - cells.centers[cell_ids], axis=1)
    )
    squared_distances = ((queries.vectors[:, None] - train.vectors) ** 2).sum(axis=2)
    limits = np.sort(squared_distances, axis=1)[:, :5].max(axis=1).astype(float)
    query_idx, point_idx = np.nonzero(squared_distances <= limits[:, None])
    visited = set(zip(*cells.reachable(queries.vectors, limits, radii)))
    assert set(zip(query_idx, cell_ids[point_idx])) <= visited


@pytest.mark.parametrize(
    "limit, radius, expected",
    [
        (9, 9, [0]),
        (16, 9, [0, 1]),
        (16, 4, [0]),
        (np.inf, 4, [0, 1, 2]),
        (np.inf, np.nan, [0, 2]),
    ],
)
def test_cells_are_pruned_by_boundary_or_radius(limit, radius, expected):
    cells = VoronoiCells(np.array([[0.0], [10.0], [20.0]]))
    _, visited = cells.reachable(
        np.array([[1.0]]), np.array([limit]), np.array([5, radius, 5])
    )
    assert visited.tolist() == expected


@pytest.mark.parametrize("vectors", [[[1, 2, 3], [4]], [[1, None]], [[1], None]])
def test_to_matrix_rejects_ragged_or_null_vectors(vectors):
    with pytest.raises(ValueError):
        to_matrix(pa.array(vectors))


def near_a_subspace(random, shape):
    low_rank = random.normal(0, 10, (shape[0], 6)) @ random.normal(0, 1, (6, shape[1]))
    return np.clip(128 + low_rank, 0, 255).astype(np.uint8)


def assert_exact_at_distance_limit(vectors):
    """Assert exact results when each query's limit equals its fifth neighbor's squared distance."""
    points, queries = vectors[20:], vectors[:30]
    squared_distances = np.stack(
        [np.square(points - row.astype(float)).sum(axis=1) for row in queries]
    )
    neighbors = PointSet(points).nearest(queries, 5, np.sort(squared_distances)[:, 4])
    assert (
        neighbors.point.tolist()
        == np.argsort(squared_distances, kind="stable")[:, :5].ravel().tolist()
    )


@pytest.mark.parametrize("make", [*SHAPES.values(), near_a_subspace])
def test_high_dimensional_search_is_exact(make):
    assert_exact_at_distance_limit(make(np.random.default_rng(0), (2500, 300)))


def test_high_dimensional_search_prunes_with_low_dimensional_estimates(monkeypatch):
    widths, original_estimate = [], PointSet.estimate

    def spy_estimate(points, queries, dtype):
        widths.append(queries.shape[1])
        return original_estimate(points, queries, dtype)

    monkeypatch.setattr(PointSet, "estimate", spy_estimate)
    assert_exact_at_distance_limit(
        near_a_subspace(np.random.default_rng(0), (2500, 784))
    )
    assert max(widths) < 784 / 10


def test_peak_memory_does_not_grow_with_equidistant_points():
    def measure_peak_bytes(count):
        points = PointSet(np.random.default_rng(0).choice([-1.0, 1.0], (count, 30)))
        tracemalloc.start()
        try:
            neighbors = points.nearest(np.zeros((100, 30)), 5, np.full(100, np.inf))
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert neighbors.point.tolist() == [0, 1, 2, 3, 4] * 100
        return peak

    assert measure_peak_bytes(25_000) < 1.5 * measure_peak_bytes(5_000)
