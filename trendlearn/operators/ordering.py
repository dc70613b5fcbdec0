"""Exact row numbers and medians for groups of any size.

A window function or ``median`` moves a whole group into one task. These operators range-partition
each group, number the rows within each partition, and offset them by the sizes of the preceding
partitions. Group-wide windows run only on that small table of partition sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.operators.distribution import broadcast_if_small
from trendlearn.workspace import checkpoint

# Byte offsets are unique within a file, so a stripe (byte range) has at most this many lines.
STRIPE_BYTES = 32 * 2**20


def exclusive_prefix_sum(
    size_col: str, group_cols: Sequence[str], sort_keys: Sequence[str]
) -> Column:
    """Sum ``size_col`` over the preceding rows of the same group."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(size_col).over(window) - F.col(size_col)


def with_position(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    End ``sort_keys`` with a unique tie-breaker. This makes the positions deterministic and lets
    the sort split long runs of equal values across partitions.
    """
    return with_position_presorted(
        materialize_sorted(df, group_cols, sort_keys), group_cols
    )


def materialize_sorted(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Sort and checkpoint rows for reuse by ordered writes and :func:`with_position_presorted`."""
    # Spark resamples range partition boundaries on every action; the checkpoint keeps them stable.
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*group_cols, *sort_keys).withColumns(position_cols))


def with_position_presorted(
    sorted_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` to the result of :func:`materialize_sorted`."""
    data_df = sorted_df.drop("_slice", "_serial")
    keyed_df = sorted_df.withColumn("_group", F.struct(*group_cols))
    offsets_df = (
        keyed_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .select(
            "_group",
            "_slice",
            (
                exclusive_prefix_sum("size", ["_group"], ["_slice"])
                + 1
                - F.col("first")
            ).alias("_shift"),
            F.sum("size").over(Window.partitionBy("_group")).alias("group_size"),
        )
    )
    return keyed_df.join(broadcast_if_small(offsets_df), ["_group", "_slice"]).select(
        *data_df.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "group_size"
    )


def median_by_position(value_col: str) -> Column:
    """Compute the exact median of a group that :func:`with_position` ordered by ``value_col``."""
    is_middle_row = (F.col("position") * 2 - F.col("group_size")).between(0, 2)
    return F.avg(F.when(is_middle_row, F.col(value_col)))


def number_lines(
    lines: DataFrame,
    across: str | None = None,
    stripe_bytes: int = STRIPE_BYTES,
    file_key: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Add ``line_no``, the 0-based line number within each file, ordered by byte offset.

    If ``across`` is set, also add ``row_id``, a 0-based row number per value of that column, ordered
    by file and offset. Neither depends on how the input is stored or partitioned.
    """
    stripe_key = [*file_key, "_stripe"]
    join_keys = [*stripe_key, across] if across else stripe_key
    striped_df = lines.withColumn(
        "_stripe", F.call_function("div", F.col("byte_offset"), F.lit(stripe_bytes))
    )

    def row_index_within(keys: Sequence[str]) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy("byte_offset")) - 1

    preceding_stripes = (
        Window.partitionBy(*file_key)
        .orderBy("_stripe")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {
        "_in_file": F.coalesce(F.sum("count").over(preceding_stripes), F.lit(0))
    }
    index_cols = {"line_no": F.col("_in_file") + row_index_within(stripe_key)}
    if across:
        offset_cols["_in_set"] = exclusive_prefix_sum("count", [across], stripe_key)
        index_cols["row_id"] = F.col("_in_set") + row_index_within(join_keys)
    offsets_df = broadcast_if_small(
        striped_df.groupBy(*join_keys).count().withColumns(offset_cols).drop("count")
    )
    return (
        striped_df.join(offsets_df, join_keys)
        .withColumns(index_cols)
        .select(*lines.columns, *index_cols)
    )
