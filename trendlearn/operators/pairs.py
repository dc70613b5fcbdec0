"""Pairwise comparison of a few entities, such as countries or models, across many rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode a sorted array column into ``first`` and ``second`` pairs with a row ``count``.

    Identical rows are aggregated first, so pairs are generated once per distinct row and no
    self-join is needed. ``first`` precedes ``second`` in the array. Other columns are preserved;
    callers sum ``count`` by the keys they need.
    """
    passthrough_cols = [name for name in df.columns if name != array_col]
    counts_df = df.groupBy(*passthrough_cols, array_col).count()
    following_elements = F.slice(array_col, F.col("_place") + 2, F.size(array_col))
    return counts_df.select(
        "*", F.posexplode(array_col).alias("_place", "first")
    ).select(
        *passthrough_cols,
        "first",
        F.explode(following_elements).alias("second"),
        "count"
    )
