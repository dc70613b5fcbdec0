"""Nearest-neighbor search, majority voting, and distance rankings and statistics.

Queries are rows with a unique ``sample_id`` and ``features``. A search replaces the features with
``neighbors``, an array of ``(squared_distance, sample_id, label)`` sorted by ascending distance,
with ties broken by the lower ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from trendlearn.kernels.comparisons import (
    GROUPS_COLUMN,
    DISTANCE_LIMIT_COLUMN,
    CloserCount,
    DistanceStats,
)
from trendlearn.models.neighbor_index import Layout, NeighborIndex, PartitionedIndex
from trendlearn.operators.metrics import accuracy_by_setting
from trendlearn.workspace import checkpoint

# Approximate search probes cells whose boundary is within this fraction of the k-th distance.
APPROXIMATE_RADIUS_FACTOR = 0.3


def leave_one_out_neighbors(
    index: NeighborIndex, train: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each training example, excluding the example itself."""
    without_self = F.filter(
        "neighbors", lambda neighbor: neighbor["sample_id"] != F.col("sample_id")
    )
    return index.nearest(train, k + 1).withColumn(
        "neighbors", F.slice(without_self, 1, k)
    )


def approximate_nearest(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    width: int,
    reach: float = APPROXIMATE_RADIUS_FACTOR,
    layout: Layout = Layout(),
) -> DataFrame:
    """Find approximate neighbors by probing only a query's own cell and a few nearby cells.

    In high dimensions, little of the distance to a neighbor is perpendicular to any one cell
    boundary. Skipping cells beyond ``reach`` times the ``k``-th distance thus misses few neighbors,
    and none within that radius. The threshold is relative, so it needs no tuning for dataset size.
    Cell size and per-query cost grow with the square root of that size. Distances are exact.
    """
    return PartitionedIndex(train, width, k, layout, fine=True).nearest(
        queries, k, reach=reach
    )


def explode_neighbors(neighbors_df: DataFrame) -> DataFrame:
    """Explode ``neighbors`` into one row each, with its 1-based ``rank`` and its ``distance``."""
    return neighbors_df.select(
        "sample_id", F.posexplode("neighbors").alias("place", "neighbor")
    ).select(
        "sample_id",
        (F.col("place") + 1).alias("rank"),
        F.col("neighbor.sample_id").alias("neighbor_id"),
        F.col("neighbor.label").alias("neighbor_label"),
        F.sqrt("neighbor.squared_distance").alias("distance"),
    )


def majority_vote(labels: Column) -> Column:
    """Return an array's most frequent ``label`` and its ``votes``. Ties go to the earliest label."""

    def count_votes(label: Column, position: Column) -> Column:
        votes = F.size(labels) - F.size(F.array_remove(labels, label))
        return F.struct(
            votes.alias("votes"), (-position).alias("earliness"), label.alias("label")
        )

    return F.array_max(F.transform(labels, count_votes))


def with_vote(neighbors_df: DataFrame) -> DataFrame:
    """Add ``neighbor_labels``, plus ``prediction`` and ``votes`` (null without any neighbors)."""
    labels = F.col("neighbors.label")
    winner = majority_vote(labels)
    return neighbors_df.withColumns(
        {
            "neighbor_labels": labels,
            "prediction": winner["label"],
            "votes": winner["votes"],
        }
    )


def accuracy_by_k(neighbors_df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute k-NN accuracy for each of ``k_values``, reusing the results of a single search."""
    predictions = {
        k: majority_vote(F.slice("neighbors.label", 1, k))["label"] for k in k_values
    }
    return accuracy_by_setting(neighbors_df, "k", predictions)


def rank_nearest_same_class(index: NeighborIndex, queries: DataFrame) -> DataFrame:
    """Find each query's nearest example with the same label, and its ``rank`` among all examples.

    The rank is computed as the count of closer examples plus one, which avoids a sort.
    """
    queries = checkpoint(queries)
    nearest = F.get("neighbors", 0)
    matches_df = index.nearest(
        queries.withColumn(GROUPS_COLUMN, F.array("label")), 1, "label"
    ).select(
        "sample_id",
        nearest["sample_id"].alias("neighbor_id"),
        F.coalesce(nearest["squared_distance"], F.lit(0.0)).alias(
            DISTANCE_LIMIT_COLUMN
        ),
    )
    joined_df = checkpoint(queries.join(matches_df, "sample_id"))
    passthrough_df = joined_df.drop("features")
    schema = StructType(
        [*passthrough_df.schema, StructField("closer", LongType())]
    ).toNullable()
    has_match = F.col("neighbor_id").isNotNull()
    return (
        index.compare(joined_df, CloserCount, schema)
        .groupBy(*passthrough_df.columns)
        .agg(F.when(has_match, F.sum("closer") + 1).alias("rank"))
        .withColumn("distance", F.when(has_match, F.sqrt(DISTANCE_LIMIT_COLUMN)))
        .drop(DISTANCE_LIMIT_COLUMN)
    )


def class_distances(index: NeighborIndex, queries: DataFrame) -> DataFrame:
    """Aggregate pairwise distances between queries and training examples by label pair.

    The mean requires every pairwise distance, so the cost grows with the product of the two row
    counts. Each task immediately reduces its pairs to a few partial aggregates.
    """
    return (
        index.compare(queries, DistanceStats, from_arrow_schema(DistanceStats.SCHEMA))
        .groupBy("test_label", "train_label")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.min("min_distance").alias("min_distance"),
            (F.sum("sum_distance") / F.sum("pairs")).alias("mean_distance"),
            F.max("max_distance").alias("max_distance"),
        )
    )
