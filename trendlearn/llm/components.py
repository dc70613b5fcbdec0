"""Connected components by hooking and pointer jumping, implemented with joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.operators.distribution import repartition_for_write
from trendlearn.workspace import materialize


def find_connected_components(
    input_edges: DataFrame, estimated_edges: int
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, its component's smallest node.

    Roots have no row of their own. In each iteration, every node hooks onto its smallest neighbour.
    That edge then jumps to the grandparent, and every other edge moves to its endpoints' parents,
    until only stars remain. Each iteration halves path lengths and never increases the edge count.

    Minima are partially aggregated before the shuffle and materialized before the join, so a
    high-degree node does not overload one task. Each iteration is materialized, so losing an
    executor reruns only its tasks. ``estimated_edges`` only sizes the first iteration's files and
    does not need to be accurate.
    """
    edges = _orient_edges(input_edges, F.col("a"), F.col("b"), F.lit(True)).distinct()
    num_edges = estimated_edges
    while True:
        edges = materialize(repartition_for_write(edges, num_edges), "links")
        num_edges, num_moved = edges.agg(F.count("*"), F.count_if("moved")).first()
        if not num_moved:
            return edges.drop("moved").toDF("node", "root")
        parents = edges.groupBy("high").agg(F.min("low").alias("up"))
        edges = _hook_and_contract(
            edges, materialize(repartition_for_write(parents, num_edges), "parents")
        )


def _hook_and_contract(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_parents = edges.join(parents.toDF("high", "high_up"), "high").join(
        parents.toDF("low", "low_up"), "low", "left"
    )
    is_hook = F.col("low") == F.col("high_up")
    source = F.when(is_hook, F.col("high")).otherwise(F.col("high_up"))
    moved = ~is_hook | F.col("low_up").isNotNull()
    return (
        _orient_edges(with_parents, source, F.coalesce("low_up", "low"), moved)
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _orient_edges(edges: DataFrame, a: Column, b: Column, moved: Column) -> DataFrame:
    high = F.greatest(a, b).alias("high")
    low = F.least(a, b).alias("low")
    return edges.filter(a != b).select(high, low, moved.alias("moved"))
