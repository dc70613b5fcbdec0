"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Vectors are L2-normalised before hashing, so Euclidean distance and cosine give the same ranking.
Each row is indexed in one bucket per table. A query probes its own buckets and the perturbed ones
most likely to contain a neighbour. Candidates from all tables are merged and ranked by exact cosine.

Buckets are partitioned into cells, and a vector is shuffled once to each cell containing any of its
buckets. The numbers of hash functions and probes are tuned against brute-force search on a sample
of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.kernels.arrays import slices
from trendlearn.llm import vector_search
from trendlearn.llm.cosine_ranking import TopKAccumulator, Vectors
from trendlearn.llm.stable_hashing import UNRELATED_COLLISION_PROBABILITY, HashTables
from trendlearn.llm.texts import run_starts
from trendlearn.workspace import materialize

_BUCKETS_PER_BATCH = 2**16


@dataclass(frozen=True)
class IndexConfig:
    """Tuning parameters for the LSH index.

    Tuning starts with enough hash functions for about ``bucket_rows`` unrelated rows per bucket,
    and picks the fewest probes per table that reach ``recall`` on ``sample_queries`` queries,
    sampled by id hash. If that exceeds ``max_probes``, hash functions are removed until it does
    not. The block sizes bound memory use and do not affect results.
    """

    recall: float = 0.98
    tables: int = 12
    bucket_rows: int = 128
    max_probes: int = 256
    sample_queries: int = 256
    block_queries: int = 2048
    block_values: int = 2**23
    seed: int = 0


@dataclass(frozen=True)
class TuningResult:
    """The selected hash tables and probe count, with the recall measured on the sample."""

    tables: HashTables
    probes: int
    recall: float


def nearest(
    queries: DataFrame, rows: DataFrame, k: int = 5, config: IndexConfig = IndexConfig()
) -> tuple[DataFrame, TuningResult]:
    """Find ``k`` approximate nearest neighbours per query, or all other rows if there are fewer.

    Returns a DataFrame of ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``, plus
    the tuning result. See :mod:`vector_search` for the handling of nulls, ties, duplicates and
    empty inputs. Zero vectors are also excluded. Queries with fewer than ``k`` candidates fall back
    to brute-force search.
    """
    non_zero = F.exists("embedding", lambda value: value != 0)
    queries = materialize(
        vector_search.filter_valid_vectors(queries.filter(non_zero)), "queries"
    )
    rows = vector_search.materialize_candidates(
        vector_search.filter_valid_vectors(rows.filter(non_zero)), k
    )
    width = rows.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    num_rows = rows.count()
    tuning = _tune_index(
        _sample_ground_truth(queries, rows, k, width, config), num_rows, width, config
    )

    neighbors = materialize(
        _search(queries, rows, num_rows, k, tuning, config), "neighbors"
    )
    complete_ids = neighbors.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    fallback_queries = materialize(
        queries.join(complete_ids, "vec_id", "left_anti"), "lonely-queries"
    )
    if fallback_queries.isEmpty():
        return neighbors, tuning
    brute_force = TuningResult(HashTables.random(1, 0, width), probes=1, recall=1.0)
    complete = neighbors.join(complete_ids.toDF("query_id"), "query_id", "left_semi")
    return (
        complete.union(
            _search(fallback_queries, rows, num_rows, k, brute_force, config)
        ),
        tuning,
    )


def _search(
    queries: DataFrame,
    rows: DataFrame,
    num_rows: int,
    k: int,
    tuning: TuningResult,
    config: IndexConfig,
) -> DataFrame:
    """Return the top ``k`` rows for each query from the buckets it probes."""
    width, num_tables, _ = tuning.tables.directions.shape
    block_rows = max(config.block_values // width, 1)
    num_cells = math.ceil(2 * num_rows * num_tables / block_rows) or 1

    def assign_cells(vectors: DataFrame, probes: int) -> DataFrame:
        route = partial(
            _route_to_cells, tables=tuning.tables, probes=probes, cells=num_cells
        )
        schema = f"{vectors.schema.toDDL()}, visits array<struct<cell long, buckets array<long>>>"
        return vectors.mapInArrow(route, schema).select(
            "vec_id", "embedding", F.inline("visits")
        )

    def count_blocks(df: DataFrame, block_size: int, output_column: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias(output_column)
        )

    # Split skewed cells into blocks: a hot bucket has too many queries or rows for one task.
    query_cells = assign_cells(queries, tuning.probes)
    row_cells = assign_cells(rows, 1)
    query_blocks = count_blocks(query_cells, config.block_queries, "query_blocks")
    grid = materialize(
        query_blocks.join(count_blocks(row_cells, block_rows, "row_blocks"), "cell"),
        "grid",
    )
    inputs = query_cells.join(grid, "cell"), row_cells.join(grid, "cell")
    scored = vector_search.search_blocks(
        *inputs, partial(_search_cell, k=k, width=width), "double"
    )
    return vector_search.top_k_per_query(scored, k)


def _sample_ground_truth(
    queries: DataFrame, rows: DataFrame, k: int, width: int, config: IndexConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each sampled query and its exact neighbours as unit vectors, using one full scan."""
    sample_df = queries.orderBy(F.xxhash64("vec_id")).limit(config.sample_queries)
    sample = Vectors(sample_df.toArrow(), width)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = TopKAccumulator(sample, Vectors(batch, width), k)
            top_k.offer(np.arange(len(sample.ids)), np.arange(len(batch)))
            yield from top_k.best().to_batches()

    scored = rows.mapInArrow(score_batches, "query_id long, vec_id long, score double")
    ground_truth = rows.join(
        F.broadcast(vector_search.top_k_per_query(scored, k)), "vec_id"
    ).toArrow()
    neighbors = Vectors(ground_truth, width)
    query_ids = ground_truth["query_id"].to_numpy()
    return [
        (sample.units(sample.ids == query_id), neighbors.units(query_ids == query_id))
        for query_id in np.unique(query_ids)
    ]


def _tune_index(
    ground_truth: list[tuple[np.ndarray, np.ndarray]],
    num_rows: int,
    width: int,
    config: IndexConfig,
) -> TuningResult:
    """Choose the numbers of hash functions and probes that reach the target recall.

    Always terminates: with zero hash functions, a single bucket contains all rows.
    """
    num_hashes = math.ceil(
        -math.log(num_rows / config.bucket_rows + 1, UNRELATED_COLLISION_PROBABILITY)
    )
    while True:
        tables = HashTables.random(config.tables, num_hashes, width, config.seed)
        if not ground_truth:
            return TuningResult(tables, 1, 1.0)
        required_probes = np.concatenate(
            [
                _count_required_probes(tables, *p, config.max_probes)
                for p in ground_truth
            ]
        )
        probes = int(np.quantile(required_probes, config.recall, method="higher"))
        if probes <= config.max_probes:
            return TuningResult(
                tables, probes, float(np.mean(required_probes <= probes))
            )
        num_hashes -= 1


def _count_required_probes(
    tables: HashTables, query: np.ndarray, neighbors: np.ndarray, max_probes: int
) -> np.ndarray:
    """Count the probes per table needed to find each neighbour, capped at ``max_probes + 1``."""
    hits = (tables.probes(query, max_probes) == tables.probes(neighbors)).any(axis=1)
    return np.where(hits.any(axis=1), hits.argmax(axis=1), max_probes) + 1


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], tables: HashTables, probes: int, cells: int
) -> Iterator[pa.RecordBatch]:
    """Append a ``visits`` column with each vector's buckets, grouped by cell."""
    chunk_size = _BUCKETS_PER_BATCH // (len(tables.offsets) * probes) + 1
    for rows in (
        batch[chunk] for batch in batches for chunk in slices(len(batch), chunk_size)
    ):
        unit_vectors = Vectors(rows, len(tables.directions)).units(slice(None))
        buckets = tables.probes(unit_vectors, probes).reshape(len(rows), -1)
        row_cell_keys = (
            np.arange(len(rows))[:, None] * cells + (buckets >> 16) % cells
        ).ravel()
        order = np.argsort(row_cell_keys)
        starts = run_starts(row_cell_keys[order])
        row_indices, cell_ids = np.divmod(row_cell_keys[order][starts], cells)
        bucket_lists = pa.ListArray.from_arrays(
            np.append(starts, len(order)), buckets.ravel()[order]
        )
        entries = pa.StructArray.from_arrays(
            [cell_ids, bucket_lists], ["cell", "buckets"]
        )
        offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))
        yield rows.append_column("visits", pa.ListArray.from_arrays(offsets, entries))


def _search_cell(queries: pa.Table, rows: pa.Table, *, k: int, width: int) -> pa.Table:
    top_k = TopKAccumulator(Vectors(queries, width), Vectors(rows, width), k)
    query_buckets, query_indices, query_offsets = _group_by_bucket(queries)
    row_buckets, row_indices, row_offsets = _group_by_bucket(rows)
    _, query_matches, row_matches = np.intersect1d(
        query_buckets, row_buckets, True, return_indices=True
    )
    for i, j in zip(query_matches, row_matches):
        top_k.offer(
            query_indices[query_offsets[i] : query_offsets[i + 1]],
            row_indices[row_offsets[j] : row_offsets[j + 1]],
        )
    return top_k.best()


def _group_by_bucket(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct buckets, the row indices sorted by bucket, and the bucket offsets."""
    buckets = pc.list_flatten(rows["buckets"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["buckets"]).to_numpy()
    )
    order = np.argsort(buckets)
    starts = run_starts(buckets[order])
    return buckets[order][starts], row_indices[order], np.append(starts, len(order))
