import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support.brute_force import read_table_rows
from trendlearn.llm import impact_search, queries
from trendlearn.llm.stable_hashing import HashTables


def filter_finite_vectors(vectors):
    return {
        vec_id: np.array(vector)
        for vec_id, vector in vectors
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def cosine(a, b):
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))


def inner_product(a, b):
    return int(np.floor(256 * a) @ np.floor(256 * b))


def brute_force_top_five(vectors, score_fn):
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 50 == 0):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        ranked = sorted(
            (-score_fn(vectors[query_id], vectors[i]), i) for i in candidate_ids
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:5], 1)
        ]
    return rows


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.integers(1, 9),
    st.sampled_from([1, 3, 999]),
)
def test_impact_index_matches_brute_force(seed, num_rows, dimension, max_abs):
    vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (num_rows + 1, dimension)
    )
    scores = vectors[1:] @ vectors[0]
    top_indices, top_scores = impact_search.ImpactIndex(vectors[1:]).top(vectors[0], 4)
    assert (
        top_indices.tolist()
        == sorted(range(num_rows), key=lambda row: (-scores[row], row))[:4]
    )
    assert top_scores.tolist() == scores[top_indices].tolist()


def test_early_termination_skips_low_impact_segments():
    vectors = np.random.default_rng(0).integers(-2, 3, (1000, 8))
    vectors[:3] = 100
    index = impact_search.ImpactIndex(vectors)
    # Make any read past the first segment of a posting list go out of bounds.
    index.postings[:, 3:] = len(vectors)
    assert index.possible_members(np.ones(8, np.int64), 3).tolist() == [0, 1, 2]


def test_probes_are_ordered_by_boundary_distance():
    tables = HashTables(
        np.zeros((1, 1, 2)), np.array([[0.1, 0.7]]), np.array([[10, 1]])
    )
    assert tables.probes(np.ones((1, 1)), 6).ravel().tolist() == [
        0,
        -10,
        1,
        -9,
        -1,
        -11,
    ]
