"""Expressions for feature vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_bounded_vector(vector: Column, width: int, max_value: int) -> Column:
    """Check that an array has ``width`` integers from 0 to ``max_value``. Never returns null."""
    # For an absent value, array_contains returns null if any element is null, and false otherwise.
    has_no_nulls = ~F.array_contains(vector, -1)
    in_range = (F.array_min(vector) >= 0) & (F.array_max(vector) <= max_value)
    return F.coalesce((F.size(vector) == width) & in_range & has_no_nulls, F.lit(False))


def assemble(*columns: str) -> Column:
    """Assemble numeric columns, in order, into a vector of doubles. Null values raise an error."""
    return F.array(
        *(
            F.coalesce(
                F.col(name).cast("double"), F.raise_error(f"Feature {name} is null")
            )
            for name in columns
        )
    )


def try_assemble(*columns: str) -> tuple[Column, Column]:
    """Return the :func:`assemble` vector and an error reason. Exactly one of the two is null."""
    null_errors = (
        F.when(F.col(name).isNull(), f"Feature {name} is null") for name in columns
    )
    reason = F.coalesce(*null_errors)
    return F.when(reason.isNull(), assemble(*columns)), reason


def vector_sum(vector: Column) -> Column:
    """Sum a vector's elements; this also converts a single-element label vector to a scalar."""
    return F.aggregate(vector, F.lit(0.0), lambda total, element: total + element)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors, or null if their lengths differ."""
    squared_diffs = F.zip_with(
        left.cast("array<double>"), right, lambda a, b: (a - b) * (a - b)
    )
    return F.sqrt(vector_sum(squared_diffs))


def clamp_negative(vector: Column) -> Column:
    """Replace negative and NaN elements with 0."""
    zero = F.lit(0.0)
    return F.transform(vector, lambda element: F.greatest(F.nanvl(element, zero), zero))
