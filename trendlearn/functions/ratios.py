"""Ratio expressions, each with its own handling of division by zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part / whole * 100`` unrounded, or null if ``whole`` is 0."""
    return F.try_divide(part, whole) * 100


def growth_ratio(earlier: Column, later: Column) -> Column:
    """Return ``later / earlier``, or null if ``earlier`` is 0."""
    return F.try_divide(later, earlier)


def rate(hits: Column, trials: Column) -> Column:
    """Return ``hits / trials``, or 0 if ``trials`` is 0, as is usual for classification metrics."""
    return F.coalesce(F.try_divide(hits, trials), F.lit(0.0))


def share_of_group_total(count_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated tables."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
