"""Nearest-neighbor indexes that co-locate queries and training examples without a cross join.

By default the training set stays distributed at any size, partitioned into Voronoi cells, and each
query is routed to the cells that may contain its neighbors. Callers with a small training set can
broadcast it to every executor instead, with identical results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from trendlearn.kernels.arrays import (
    pack_vectors,
    row_slices,
    slices,
    to_lists,
    to_ragged_lists,
    unpack_vectors,
)
from trendlearn.kernels.comparisons import (
    GROUPS_COLUMN,
    DISTANCE_LIMIT_COLUMN,
    NearestSearch,
)
from trendlearn.models.batches import map_vectors
from trendlearn.models.clustering import fit_kmeans
from trendlearn.session import small_batches
from trendlearn.workspace import checkpoint

# Takes a block of training examples and returns a function that evaluates queries against it.
Comparison = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]

# Maximum number of feature values to broadcast. Each takes at most 8 bytes.
BROADCAST_VALUES = 2**23

_TASKS_PER_CORE = 3
_MAX_PROBES_PER_BATCH = 2**22
_QUERY_BATCH_SIZE = 2**11


@dataclass(frozen=True)
class Layout:
    """Partitioning settings for a search. They do not affect the results of an exact search.

    A task holds one block of at most ``block_rows`` examples and ``block_values`` feature values,
    and streams up to as many queries against it. Query buckets (lanes) are split further, down to
    ``shortest_lane`` rows, to balance the load across ``tasks`` tasks (default: three per core).
    """

    block_values: int = 2**24
    block_rows: int = 2**16
    shortest_lane: int = 256
    min_cells: int = 1
    tasks: int | None = None


class ReplicatedIndex:
    """An index that broadcasts the training set. Rejects over ``max_values`` feature values."""

    def __init__(
        self, train: DataFrame, width: int, max_values: int = BROADCAST_VALUES
    ):
        train = train.select("sample_id", "label", "features")
        if (block := _collect_if_small(train, max_values // width)) is None:
            raise ValueError(
                f"Over {max_values // width} examples are too many to replicate"
            )
        self._train_schema = train.schema
        self._block = train.sparkSession.sparkContext.broadcast(block)

    def compare(
        self, queries: DataFrame, comparison: Comparison, schema: StructType
    ) -> DataFrame:
        """Evaluate the queries against the broadcast training set, without a shuffle."""
        block = self._block

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            evaluate = None
            for batch in batches:
                evaluate = evaluate or comparison(block.value)
                yield from evaluate(pa.table(batch)).select(schema.names).to_batches()

        return queries.mapInArrow(compare_partition, schema)

    def nearest(
        self, queries: DataFrame, k: int, group_by: str | None = None
    ) -> DataFrame:
        """Replace the queries' ``features`` with their ``neighbors``."""
        schema = _neighbors_schema(
            queries.drop("features", GROUPS_COLUMN), self._train_schema
        )
        return self.compare(
            queries, partial(NearestSearch, k=k, group_by=group_by), schema
        )


class PartitionedIndex:
    """An index that checkpoints the training set to shared storage, with each row's ``cell``.

    Within a cell, examples are hash-bucketed into shards and queries into lanes, both of bounded
    size. The unit of work is a tile, one shard paired with one lane, so a skewed cell is split
    into many regular-sized tiles. Features are stored and shuffled as binary in column ``_packed``.

    Setting ``max_k`` keeps at most that many duplicates of a vector, enough for ungrouped searches
    with ``k <= max_k``. Cells hold about half a block each, or much less if ``fine``. The cell count
    grows at most with the square root of the row count, so the centroids always fit in one task.
    """

    def __init__(
        self,
        train: DataFrame,
        width: int,
        max_k: int | None = None,
        layout: Layout = Layout(),
        fine: bool = False,
    ):
        train = train.select("sample_id", "label", _packed(width).alias("features"))
        train = _materialize_python_output(
            _limit_duplicate_vectors(train, max_k) if max_k else train
        )
        num_rows = train.count()
        self._width, self._layout = width, layout
        self._block_rows = max(1, min(layout.block_rows, layout.block_values // width))
        max_cells = math.isqrt(num_rows) // 4
        target_cells = (
            max_cells if fine else min(2 * num_rows // self._block_rows, max_cells)
        )
        with small_batches(train.sparkSession):
            self._cells = fit_kmeans(
                train, max(target_cells + 1, min(layout.min_cells, num_rows)), width
            )

        train = train.withColumnRenamed("features", "_packed")
        self._train = _materialize_python_output(
            train.withColumn("_at", self._place()).select("*", "_at.*")
        )
        stats = self._train.groupBy("cell").agg(F.count("*"), F.max("radius")).toArrow()
        self._sizes, self._radii = self._by_cell(stats, 1, 0), self._by_cell(
            stats, 2, np.nan
        )
        self._train = self._train.drop("_at", "radius")

    def compare(
        self, queries: DataFrame, comparison: Comparison, schema: StructType
    ) -> DataFrame:
        """Evaluate queries against blocks within ``DISTANCE_LIMIT_COLUMN`` (all, if it is absent)."""
        if DISTANCE_LIMIT_COLUMN not in queries.columns:
            queries = queries.withColumn(DISTANCE_LIMIT_COLUMN, F.lit(math.inf))
        return self._visit(
            self._routed(self._stored_queries(queries)), comparison, schema
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        group_by: str | None = None,
        reach: float = 1.0,
    ) -> DataFrame:
        """Replace the queries' ``features`` with their ``neighbors``.

        The first pass probes one shard of the query's own cell to bound the distance to its
        ``k``-th neighbor. The second pass probes the other shards within ``reach`` times that
        bound. The result is exact when ``reach`` is 1.
        """
        search = partial(NearestSearch, k=k, group_by=group_by)
        schema = _neighbors_schema(
            queries.drop("features", GROUPS_COLUMN), self._train.schema
        )
        assigned_df = _materialize_python_output(
            self._stored_queries(queries).withColumn("_seen", self._place()["cell"])
        )
        first_pass_df = self._visit(
            assigned_df.withColumn("_route", F.array("_seen")),
            search,
            _neighbors_schema(assigned_df, self._train.schema),
            first_shard_only=True,
        )
        bound = F.coalesce(
            F.get("neighbors", k - 1)["squared_distance"], F.lit(math.inf)
        )
        routed_df = self._routed(
            _materialize_python_output(
                first_pass_df.withColumn(DISTANCE_LIMIT_COLUMN, bound)
            ),
            reach,
        )
        has_probes = F.size("_route") > 0
        reprobes_own_cell = F.array_contains("_route", F.col("_seen"))
        # Every second-pass query keeps a row here, so the many empty probe results can be dropped.
        partial_results_df = routed_df.filter(has_probes).withColumn(
            "neighbors", F.when(~reprobes_own_cell, F.col("neighbors"))
        )
        second_pass_df = self._visit(routed_df.drop("neighbors"), search, schema)
        candidates_df = second_pass_df.filter(F.size("neighbors") > 0).union(
            partial_results_df.select(schema.names)
        )
        return (
            routed_df.filter(~has_probes)
            .select(schema.names)
            .union(merge_neighbors(candidates_df, k))
        )

    def nearest_for_batch(
        self, queries: DataFrame, k: int, max_values: int = BROADCAST_VALUES // 8
    ) -> DataFrame:
        """Like :meth:`nearest`, but optimized for repeated calls with small query batches.

        A batch of up to ``max_values`` feature values is broadcast, so the training set is scanned
        without being shuffled and nothing more is checkpointed.
        """
        query_table = _collect_if_small(queries, max_values // self._width)
        if query_table is None or not self._sizes.any():
            return self.nearest(queries, k)
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_table)
        width = self._width
        schema = _neighbors_schema(queries.drop("features"), self._train.schema)

        def search_partition(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                result = NearestSearch(_unpack_features(pa.table(block), width), k)(
                    broadcast_queries.value
                )
                yield from result.select(schema.names).to_batches()

        train_df = self._train.filter(F.lit(len(query_table) > 0))
        return merge_neighbors(train_df.mapInArrow(search_partition, schema), k)

    def _stored_queries(self, queries: DataFrame) -> DataFrame:
        return _materialize_python_output(
            queries.withColumn("_packed", _packed(self._width)).drop("features")
        )

    def _place(self) -> Column:
        """Return a struct of each packed vector's ``cell`` and its distance to that centroid."""
        cells, width = self._cells, self._width

        def assign_cells(vectors: np.ndarray) -> pa.Array:
            cell_ids = cells.home(vectors)
            radii = np.linalg.norm(vectors - cells.centers[cell_ids], axis=1)
            return pa.StructArray.from_arrays([cell_ids, radii], ["cell", "radius"])

        def assign_batch(packed: pa.Array) -> pa.Array:
            vectors = unpack_vectors(packed, width)
            return pa.concat_arrays(
                [assign_cells(vectors[chunk]) for chunk in row_slices(vectors)]
            )

        return F.arrow_udf(assign_batch, "cell int, radius double")("_packed")

    def _routed(self, queries: DataFrame, reach: float = 1.0) -> DataFrame:
        """Checkpoint the queries with a ``_route`` of the cells within ``DISTANCE_LIMIT_COLUMN``.

        The ``_seen`` cell is skipped if it has a single shard, as it was already fully searched.
        """
        cells = self._cells
        radii = self._radii
        is_single_shard = self._sizes <= self._block_rows
        chunk_size = _MAX_PROBES_PER_BATCH // len(cells) + 1
        width = self._width

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in slices(len(batch), chunk_size)
            ):
                vectors = unpack_vectors(rows["_packed"], width)
                limits = rows[DISTANCE_LIMIT_COLUMN].to_numpy()
                query_idx, cell_ids = cells.reachable(vectors, limits * reach**2, radii)
                if "_seen" in rows.column_names:
                    needs_probe = (
                        cell_ids != rows["_seen"].to_numpy()[query_idx]
                    ) | ~is_single_shard[cell_ids]
                    query_idx = query_idx[needs_probe]
                    cell_ids = cell_ids[needs_probe]
                yield rows.append_column(
                    "_route", to_ragged_lists(query_idx, cell_ids, len(rows))
                )

        return _materialize_python_output(
            queries.mapInArrow(
                route_queries, f"{queries.schema.toDDL()}, _route array<int>"
            )
        )

    def _visit(
        self,
        routed_df: DataFrame,
        comparison: Comparison,
        schema: StructType,
        first_shard_only: bool = False,
    ) -> DataFrame:
        """Evaluate each query against the shards of the cells in its ``_route`` column."""
        probes_df = routed_df.select(
            *routed_df.drop("_route").columns, F.explode("_route").alias("cell")
        )
        query_counts = self._by_cell(probes_df.groupBy("cell").count().toArrow(), 1, 0)
        tiles_df, num_tasks = self._tiles(query_counts, first_shard_only)

        def key_by_tile(
            df: DataFrame, side: str, shard: Column, lane: Column
        ) -> DataFrame:
            tile_id = (
                F.col("_first_tile")
                + F.col("_shard") * F.col("_lanes")
                + F.col("_lane")
            )
            sort_key = 2 * tile_id + int(side == "query")
            return (
                df.join(F.broadcast(tiles_df), "cell")
                .select("*", shard.alias("_shard"), lane.alias("_lane"))
                .filter("_shard < _used_shards")
                .select(
                    sort_key.alias("turn"),
                    F.struct(*df.drop("cell").columns).alias(side),
                )
            )

        tiled_train_df = key_by_tile(
            self._train, "example", _hash_bucket("_shards"), _explode_buckets("_lanes")
        )
        tiled_queries_df = key_by_tile(
            probes_df, "query", _explode_buckets("_used_shards"), _hash_bucket("_lanes")
        )
        results_df = (
            tiled_train_df.unionByName(tiled_queries_df, allowMissingColumns=True)
            .repartitionById(
                num_tasks, (F.shiftright("turn", 1) % num_tasks).cast("int")
            )
            .sortWithinPartitions("turn")
            .mapInArrow(
                partial(_search_tiles, comparison, self._width, schema.names), schema
            )
        )
        return results_df.filter(F.lit(bool(query_counts.any())))

    def _tiles(
        self, query_counts: np.ndarray, first_shard_only: bool
    ) -> tuple[DataFrame, int]:
        """Return each probed cell's shard count, lane count and first tile ID, and the task count."""
        spark = self._train.sparkSession
        min_tasks = (
            self._layout.tasks
            or _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        num_shards = np.maximum(np.ceil(self._sizes / self._block_rows), 1).astype(
            np.int64
        )
        used_shards = np.ones_like(num_shards) if first_shard_only else num_shards
        rows_per_shard = self._sizes / num_shards
        # Split lanes below the block size until no tile exceeds one task's share of the pairs.
        # Avoid very small lanes, since the shard is replicated for each one.
        pairs_per_shard = rows_per_shard * query_counts
        balanced_lanes = (
            min_tasks * pairs_per_shard / max(pairs_per_shard @ used_shards, 1)
        )
        target_lanes = np.minimum(
            balanced_lanes, query_counts / self._layout.shortest_lane
        )
        num_lanes = np.ceil(
            np.maximum(target_lanes, query_counts / self._block_rows)
        ).astype(np.int64)
        num_tiles = used_shards * num_lanes
        table = pa.table(
            {
                "cell": np.arange(len(num_tiles), dtype=np.int32),
                "_shards": num_shards,
                "_used_shards": used_shards,
                "_lanes": num_lanes,
                "_first_tile": num_tiles.cumsum() - num_tiles,
            }
        )
        shuffled_rows = int(query_counts @ used_shards + rows_per_shard @ num_tiles)
        num_tasks = self._layout.tasks or max(
            shuffled_rows // self._block_rows, min_tasks
        )
        return spark.createDataFrame(table.filter(num_tiles > 0)), max(
            1, min(num_tasks, int(num_tiles.sum()))
        )

    def _by_cell(
        self, table: pa.Table, column_idx: int, fill_value: float
    ) -> np.ndarray:
        values = np.full(len(self._cells), fill_value)
        values[table["cell"].to_numpy()] = table[column_idx].to_numpy()
        return values


NeighborIndex = ReplicatedIndex | PartitionedIndex


def merge_neighbors(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge the per-block candidates into the ``k`` nearest neighbors of each query."""
    query_cols = candidates_df.drop("neighbors").columns
    distance_window = Window.partitionBy("sample_id").orderBy(
        F.asc_nulls_last("neighbor")
    )
    return (
        candidates_df.select(
            *query_cols, F.explode_outer("neighbors").alias("neighbor")
        )
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k)
        .groupBy(*query_cols)
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
    )


def _search_tiles(
    comparison: Comparison,
    width: int,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run ``comparison`` on each tile. Tile N's examples have ``turn`` 2N, its queries 2N + 1."""

    def to_table(chunks: list[pa.StructArray]) -> pa.Table:
        return _unpack_features(
            pa.Table.from_struct_array(pa.chunked_array(chunks)), width
        )

    for _, runs in groupby(_split_batches_by_turn(batches), lambda run: run[0] // 2):
        example_chunks, evaluate = [], None
        for sort_key, rows in runs:
            if sort_key % 2 == 0:
                example_chunks.append(rows["example"])
                continue
            if evaluate is None:
                block = to_table(example_chunks or [rows["example"][:0]]).drop_columns(
                    "_packed"
                )
                # A batch's columns share one buffer, so copy the IDs to let it be freed.
                block = block.combine_chunks()
                example_chunks.clear()
                evaluate = comparison(block)
                del block
            for chunk in slices(len(rows), _QUERY_BATCH_SIZE):
                yield from evaluate(to_table([rows["query"][chunk]])).select(
                    names
                ).to_batches()


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by ``turn`` into slices that each have a single ``turn`` value."""
    for batch in batches:
        runs = np.unique(
            batch["turn"].to_numpy(), return_index=True, return_counts=True
        )
        for sort_key, start, length in zip(*runs):
            yield sort_key, batch.slice(start, length)


def _materialize_python_output(df: DataFrame) -> DataFrame:
    """Checkpoint a Python step's output. Two such steps in one task would each need a worker."""
    with small_batches(df.sparkSession):
        return checkpoint(df)


def _packed(width: int) -> Column:
    def validate_and_pack(vectors: np.ndarray) -> pa.Array:
        if vectors.shape[1] != width:
            raise ValueError(
                f"Vectors must have {width} features, not {vectors.shape[1]}"
            )
        return pack_vectors(vectors)

    return map_vectors(validate_and_pack, "binary")


def _unpack_features(table: pa.Table, width: int) -> pa.Table:
    return table.append_column(
        "features", to_lists(unpack_vectors(table["_packed"], width))
    )


def _limit_duplicate_vectors(train: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest IDs per distinct vector. Spark also applies this limit map-side."""
    vector_window = Window.partitionBy(F.xxhash64("features"), "features").orderBy(
        "sample_id"
    )
    ranked_df = train.withColumn("_copy", F.row_number().over(vector_window))
    return ranked_df.filter(F.col("_copy") <= k).drop("_copy")


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    head = df.limit(max_rows + 1).toArrow()
    return head if len(head) <= max_rows else None


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("sample_id"), F.col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))


def _neighbors_schema(queries: DataFrame, train_schema: StructType) -> StructType:
    distance_field = StructField("squared_distance", DoubleType())
    neighbor_type = StructType(
        [distance_field, train_schema["sample_id"], train_schema["label"]]
    )
    return StructType(
        [*queries.schema, StructField("neighbors", ArrayType(neighbor_type))]
    ).toNullable()
