import random

import numpy as np
import pytest
import xxhash
from tests.support.brute_force import read_table_rows
from tests.support.compare import assert_same_rows, collect_rows
from trendlearn.llm import golay, queries, simhash
from trendlearn.llm.components import find_connected_components


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicate_roots(hashes, max_distance):
    hashes = set(hashes)
    edges = (
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_component_roots(hashes, edges)


@pytest.mark.parametrize(
    "distance, crowded", [(2, 999), (2, 1), (2, 6), (3, 999), (3, 6), (1, 6)]
)
def test_near_duplicate_components_match_brute_force(spark, distance, crowded):
    rng, hashes = random.Random(distance), set()
    for steps in [1] * 300 + [60] * 4:
        fingerprint = rng.getrandbits(64)
        for _ in range(steps + 1):
            hashes.add(fingerprint - 2**63)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in hashes], "fingerprint long"
    )
    edges = collect_rows(
        simhash.find_near_duplicate_edges(df, distance, crowded).distinct()
    )
    assert reference_component_roots(hashes, edges) == reference_near_duplicate_roots(
        hashes, distance
    )


def test_list_decoding_includes_nearest_codeword_of_each_one_bit_neighbor():
    decoder = golay.ListDecoder()
    words = np.random.default_rng(0).integers(2**23, size=2000)
    assert set(decoder.counts) == {1, 6} and len(decoder.counts) == 2**11
    rows, indices, _ = decoder.nearby(words)
    candidates = set(zip(rows, indices))
    for bit in range(23):
        rows, indices, nearest = decoder.nearby(words ^ (1 << bit))
        assert set(zip(rows[nearest], indices[nearest])) <= candidates


def test_connected_components_of_long_path_star_and_random_graph(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((leaf, 999) for leaf in range(500, 900)), (7, 7)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), len(edges)
        ),
        [(node, root) for node, root in roots.items() if node != root],
    )
