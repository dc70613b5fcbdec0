"""Sharding on a consistent-hash ring with bounded loads (Mirrokni et al., 2018).

Each shard has many virtual nodes on a ring, and each key hashes to a point on it. A key is assigned
to the next node clockwise, skipping nodes whose shard is full. No shard exceeds its capacity, and
changing the number of shards reassigns few keys.

The ring has a fixed number of points. Assignments are planned once from the key count at each
point; each row then looks up its shard by its point and its rank within that point.
"""

import math
from bisect import bisect_left

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.operators.ordering import with_position

_RUN_COLUMNS = ("point", "first", "last", "shard", "first_slot")
_MAX_POINTS = 2**22


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    ring_size: int = 2**16,
    crowded_point: int = 2**20,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (the row's index in its shard), both zero-based.

    Without ``slack``, shard row counts differ by at most one. With it, shard capacity grows by that
    fraction and fewer keys overflow their first node. The result is independent of input order and
    partitioning. Every row gets its own slot, even with a null or duplicate key. Other columns are
    preserved, including long and null values, and empty input produces empty output.

    Hot points with more than ``crowded_point`` rows, such as those caused by key skew, are ranked
    with a distributed sort, which gives the same result.
    """
    if shards < 1 or slack < 0 or not 0 < ring_size <= _MAX_POINTS:
        raise ValueError(
            f"Needs a shard or more, no negative slack, and 1 to {_MAX_POINTS} points"
        )
    point = F.pmod(F.xxhash64(key), F.lit(ring_size)).alias("point")
    histogram = df.groupBy(point).count().toArrow()
    counts = dict(zip(histogram["point"].to_pylist(), histogram["count"].to_pylist()))
    runs = plan_runs(counts, build_hash_ring(shards, virtual_nodes, ring_size), slack)
    runs_table = pa.table(
        {
            name: pa.array([run[i] for run in runs], "int64")
            for i, name in enumerate(_RUN_COLUMNS)
        }
    )

    row = F.struct(df.drop("shard", "slot")["*"])
    packed = df.select(point, F.col(key).alias("key"), row.alias("row"))
    hot_points = [point for point, count in counts.items() if count > crowded_point]
    slot = F.col("first_slot") + F.col("position") - F.col("first")
    return (
        _with_rank_within_point(packed, hot_points)
        .join(F.broadcast(df.sparkSession.createDataFrame(runs_table)), "point")
        .filter(F.col("position").between(F.col("first"), F.col("last")))
        .select("row.*", F.col("shard").cast("int"), slot.alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet to ``shard=S/part=P`` in slot order, replacing any existing ``part`` column."""
    part = F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    partitioned = sharded.withColumn("part", part).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.parquet(
        path, partitionBy=["shard", "part"]
    )


def build_hash_ring(
    shards: int, virtual_nodes: int, ring_size: int
) -> list[tuple[float, int]]:
    """Return virtual nodes clockwise as ``(position, shard)``. Adding shards never moves a node."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) / 2**64 * ring_size, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def plan_runs(
    counts: dict[int, int], nodes: list[tuple[float, int]], slack: float
) -> list[tuple[int, int, int, int, int]]:
    """Assign each point's keys to the next shards clockwise with free capacity.

    All keys try their first node before any tries its second, so overflow never displaces a key
    from its primary shard. A run maps a point's keys ``first`` to ``last`` (one-based) to a shard's
    slots starting at ``first_slot``. The run count is at most the number of points plus shards.
    """
    shards = len({shard for _, shard in nodes})
    base, remainder = divmod(sum(counts.values()), shards)
    capacities = [
        math.ceil((base + (shard < remainder)) * (1 + slack)) for shard in range(shards)
    ]
    loads, runs = [0] * shards, []
    pending = [(point, bisect_left(nodes, (point,)), 0) for point in sorted(counts)]
    while pending:
        overflow = []
        for point, node, assigned in pending:
            _, shard = nodes[node % len(nodes)]
            if run_length := min(
                counts[point] - assigned, capacities[shard] - loads[shard]
            ):
                runs.append(
                    (point, assigned + 1, assigned + run_length, shard, loads[shard])
                )
                loads[shard] += run_length
            if assigned + run_length < counts[point]:
                overflow.append((point, node + 1, assigned + run_length))
        pending = overflow
    return runs


def _with_rank_within_point(packed: DataFrame, hot_points: list[int]) -> DataFrame:
    sort_keys = ["key", F.xxhash64(F.col("row").cast("string"))]
    position = F.row_number().over(Window.partitionBy("point").orderBy(*sort_keys))
    is_hot = F.col("point").isin(hot_points)
    ranked = packed.filter(~is_hot).withColumn("position", position.cast("long"))
    if not hot_points:
        return ranked
    hot_rows = packed.filter(is_hot).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    ranked_hot_rows = with_position(hot_rows, ["point"], [*sort_keys, "serial"])
    return ranked.union(ranked_hot_rows.select(ranked.columns))
