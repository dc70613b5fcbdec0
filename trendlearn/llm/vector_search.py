"""Shared vector search utilities: input filtering, bounded-size blocks and top-k merging.

Both searches take queries and candidates with ``vec_id`` and ``embedding`` columns and ignore all
others. Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter
vectors are treated as zero-padded. Rows are deduplicated by id, keeping the smallest vector.
A query never matches its own id, ties are broken by the smaller id, and the result is empty if
either input is empty.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trendlearn.workspace import materialize


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for valid rows, deduplicated by id."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def materialize_candidates(vectors: DataFrame, k: int) -> DataFrame:
    """Materialize the rows that can appear in the top ``k`` results.

    Identical vectors tie, and one may be the query itself, so only the ``k + 1`` smallest ids per
    vector can ever be returned. Tasks also apply this limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = vectors.withColumn("copy_no", row_number)
    return materialize(
        ranked.filter(F.col("copy_no") <= k + 1).drop("copy_no"), "candidates"
    )


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Run ``search`` block by block over all query-candidate pairs in the same ``cell``.

    Both inputs specify their cell's grid dimensions in ``query_blocks`` and ``row_blocks``.
    ``search`` returns ``query_id``, ``vec_id`` and ``score`` for each query's top matches.
    """

    def hash_to_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count_column))

    def explode_blocks(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))

    def group_by_block(
        df: DataFrame, query_block: Column, row_block: Column
    ) -> GroupedData:
        # Alias the columns to avoid ambiguous references when both inputs come from one table.
        columns = [F.col(name).alias(name) for name in df.columns]
        block_ids = query_block.alias("query_block"), row_block.alias("row_block")
        return df.select(*columns, *block_ids).groupBy(
            "cell", "query_block", "row_block"
        )

    blocks = group_by_block(
        queries, hash_to_block("query_blocks"), explode_blocks("row_blocks")
    ).cogroup(
        group_by_block(
            candidates, explode_blocks("query_blocks"), hash_to_block("row_blocks")
        )
    )
    return blocks.applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-block results into ``query_id``, one-based ``rank``, ``vec_id`` and ``score``."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Stack vectors as matrix rows, right-padding shorter ones with zeros."""
    matrix = np.zeros((len(vectors), width), dtype)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
