"""Compare nearest-neighbor search on replicated and partitioned indexes with brute force."""

import math
from collections import defaultdict
from functools import partial
from statistics import fmean

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from trendlearn.models import neighbors
from trendlearn.models.clustering import fit_kmeans
from trendlearn.models.neighbor_index import Layout, PartitionedIndex, ReplicatedIndex
from trendlearn.models.pca import fit_components
from trendlearn.plans import neighbors as plans
from trendlearn.sources.tables import read_test, read_train

# Small enough that cells have several shards and several lanes.
TINY_BLOCKS = Layout(block_rows=40)

EXAMPLE_SCHEMA = "sample_id bigint, label int, features array<double>"


@pytest.fixture(scope="module")
def orders(data_dir):
    """Map each test image's (id, label) to all training images, sorted by distance."""
    train, test = brute_force.load_train_test(data_dir, 50)
    return {
        (id_, label): brute_force.sort_by_distance(train, vector)
        for id_, label, vector in zip(*test)
    }


@pytest.fixture(scope="module")
def projected(spark, data_dir):
    train_df = read_train(spark, data_dir)
    components = fit_components(train_df, 50)
    return components.project(train_df), components.project(read_test(spark, data_dir))


@pytest.fixture(scope="module")
def partitioned(projected):
    train_df, test_df = projected
    return PartitionedIndex(train_df, 50, layout=TINY_BLOCKS), test_df


@pytest.mark.parametrize(
    "build",
    [
        ReplicatedIndex,
        PartitionedIndex,
        partial(PartitionedIndex, layout=Layout(4, min_cells=3)),
    ],
)
def test_majority_vote_and_tie_breaking(spark, build):
    points = [(0, 0.0), (1, 1.0), (1, 2.0), (0, 3.0), (2, 4.0), (2, 10.0)]
    train = [(id_, label, [x, 0.0]) for id_, (label, x) in enumerate(points)]
    queries = [(0, 0, [-1.0, 0.0]), (1, 1, [1.25, 0.0]), (2, 2, [7.0, 4.0])]
    index = build(spark.createDataFrame(train, EXAMPLE_SCHEMA), 2)
    neighbors_df = index.nearest(spark.createDataFrame(queries, EXAMPLE_SCHEMA), 10)
    assert_same_rows(
        neighbors.with_vote(neighbors_df).select(
            "label", "neighbors.sample_id", "prediction", "votes"
        ),
        [
            (0, [0, 1, 2, 3, 4, 5], 0, 2),
            (1, [1, 2, 0, 3, 4, 5], 1, 2),
            (2, [4, 5, 3, 2, 1, 0], 2, 2),
        ],
    )
    accuracy_df = neighbors.accuracy_by_k(neighbors_df, [1, 3, 5]).select(
        "k", "correct"
    )
    assert_same_rows(accuracy_df, [(1, 3), (3, 2), (5, 3)])


def test_replicated_index_enforces_broadcast_limit(spark):
    train_df = spark.createDataFrame(
        [(n, 0, [float(n), 0.0]) for n in range(5)], EXAMPLE_SCHEMA
    )
    ReplicatedIndex(train_df, 2, max_values=10)
    with pytest.raises(ValueError, match="too many to replicate"):
        ReplicatedIndex(train_df, 2, max_values=9)


def test_kmeans_centroids_use_all_examples(spark, many_tasks):
    df = spark.range(400).selectExpr(
        "id AS sample_id", "array(id % 2 * 1e4 + id) AS features"
    )
    assert sorted(fit_kmeans(df, 2, 1).centers.ravel()) == [199, 10_200]


def test_nearest_neighbors(spark, data_dir, orders, projected, partitioned):
    expected = [
        (sample_id, rank, neighbor_id, label, distance)
        for (sample_id, _), ranking in orders.items()
        for rank, (distance, neighbor_id, label) in enumerate(ranking[:5], 1)
    ]
    index, test_df = partitioned
    assert_same_rows(plans.nearest_neighbors(spark, data_dir), expected)
    assert_same_rows(plans.partitioned_nearest_neighbors(spark, data_dir), expected)
    assert_same_rows(neighbors.explode_neighbors(index.nearest(test_df, 5)), expected)
    assert_same_rows(
        neighbors.explode_neighbors(index.nearest_for_batch(test_df, 5)), expected
    )
    assert_same_rows(
        neighbors.explode_neighbors(index.nearest_for_batch(test_df, 5, 50)), expected
    )
    replicated_index = ReplicatedIndex(projected[0], 50)
    assert_same_rows(
        neighbors.explode_neighbors(replicated_index.nearest(test_df, 5)), expected
    )


def test_predictions(spark, data_dir, orders):
    expected = [
        (
            *image_key,
            [label for _, _, label in ranking[:5]],
            *brute_force.majority_vote(ranking[:5]),
        )
        for image_key, ranking in orders.items()
    ]
    assert_same_rows(plans.knn_predictions(spark, data_dir), expected)


def test_predictions_on_raw_pixels(spark, data_dir):
    train, test = brute_force.load_train_test(data_dir)
    expected = []
    for sample_id, label, vector in zip(*test):
        nearest = brute_force.sort_by_distance(train, vector)[:5]
        distance, nearest_id, _ = nearest[0]
        squared_distance = int(distance**2 + 0.5)
        expected.append(
            (
                sample_id,
                label,
                *brute_force.majority_vote(nearest),
                nearest_id,
                squared_distance,
            )
        )
    assert_same_rows(plans.knn_raw_predictions(spark, data_dir), expected)


def test_class_distances(spark, data_dir, orders, partitioned):
    distances_by_labels = defaultdict(list)
    for (_, test_label), ranking in orders.items():
        for distance, _, train_label in ranking:
            distances_by_labels[test_label, train_label].append(distance)
    expected = [
        (*labels, len(distances), min(distances), fmean(distances), max(distances))
        for labels, distances in distances_by_labels.items()
    ]
    assert_same_rows(plans.class_distance_summary(spark, data_dir), expected)
    assert_same_rows(neighbors.class_distances(*partitioned), expected)


def test_rank_of_nearest_same_class_neighbor(spark, data_dir, orders, partitioned):
    def find_nearest_with_label(label, ranking):
        for rank, (distance, neighbor_id, neighbor_label) in enumerate(ranking, 1):
            if neighbor_label == label:
                return neighbor_id, rank, distance
        return None, None, None

    expected = [
        (*key, *find_nearest_with_label(key[1], ranking))
        for key, ranking in orders.items()
    ]
    assert_same_rows(plans.true_label_distance_rank(spark, data_dir), expected)
    assert_same_rows(neighbors.rank_nearest_same_class(*partitioned), expected)


def test_leave_one_out(spark, data_dir, projected):
    train, _ = brute_force.load_train_test(data_dir, 50)
    rankings = [
        [
            neighbor
            for neighbor in brute_force.sort_by_distance(train, vector)
            if neighbor[1] != sample_id
        ]
        for sample_id, _, vector in zip(*train)
    ]
    predictions = {
        k: [brute_force.majority_vote(ranking[:k])[0] for ranking in rankings]
        for k in (1, 3, 5)
    }
    expected = [
        (k, *brute_force.accuracy_row(train.labels, predictions[k]))
        for k in predictions
    ]
    assert_same_rows(plans.knn_leave_one_out(spark, data_dir), expected)

    train_df, _ = projected
    index = PartitionedIndex(train_df, 50, 6, TINY_BLOCKS)
    neighbors_df = neighbors.leave_one_out_neighbors(index, train_df, 5)
    assert_same_rows(neighbors.accuracy_by_k(neighbors_df, list(predictions)), expected)


def test_parameter_sweep_matches_individual_runs(spark, data_dir):
    expected = [
        (
            d,
            k,
            *brute_force.accuracy_row(
                test.labels, brute_force.knn_predictions(train, test, k)
            ),
        )
        for d in (8, 16, 50)
        for train, test in [brute_force.load_train_test(data_dir, d)]
        for k in (1, 3, 5)
    ]
    assert_same_rows(plans.knn_parameter_sweep(spark, data_dir), expected)


@pytest.mark.parametrize("layout", [Layout(), TINY_BLOCKS])
def test_approximate_search_recall(orders, projected, layout):
    approximate_df = neighbors.approximate_nearest(*projected, 5, 50, layout=layout)
    rows = collect_rows(
        neighbors.explode_neighbors(approximate_df).drop("neighbor_label")
    )
    retrieved = defaultdict(list)
    for sample_id, _, neighbor_id, distance in sorted(rows):
        retrieved[sample_id].append((distance, neighbor_id))
    hits = 0
    for (sample_id, _), ranking in orders.items():
        true_distances = {neighbor_id: distance for distance, neighbor_id, _ in ranking}
        assert len(set(retrieved[sample_id])) == 5 and retrieved[sample_id] == sorted(
            retrieved[sample_id]
        )
        for distance, neighbor_id in retrieved[sample_id]:
            assert distance == pytest.approx(true_distances[neighbor_id])
            hits += true_distances[neighbor_id] <= ranking[4][0]
    assert hits >= 0.95 * len(rows)


def test_approximate_search_stays_accurate_with_many_cells(spark, large_dir):
    train, test = brute_force.load_train_test(large_dir, 50)
    nearest = {
        id_: brute_force.sort_by_distance(train, vector)[:5]
        for id_, _, vector in zip(*test)
    }
    rows = collect_rows(plans.approx_nearest_neighbors(spark, large_dir))
    assert len(rows) == 5 * len(nearest)
    assert (
        np.mean([distance <= nearest[id_][4][0] + 1e-6 for id_, _, _, distance in rows])
        >= 0.95
    )
    predictions = collect_rows(plans.approx_knn_predictions(spark, large_dir))
    assert (
        np.mean(
            [
                pred == brute_force.majority_vote(nearest[id_])[0]
                for id_, _, pred in predictions
            ]
        )
        >= 0.97
    )


def test_approximate_predictions_mostly_match_exact(spark, data_dir, orders):
    rows = collect_rows(plans.approx_knn_predictions(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(orders)
    num_mismatches = sum(
        row[2] != brute_force.majority_vote(orders[row[:2]][:5])[0] for row in rows
    )
    assert num_mismatches <= math.ceil(0.05 * len(rows))
