"""Split parsed lines into valid and quarantined records.

Every parser returns one row per line. ``reason`` is null for valid lines and otherwise holds the
rejection reason. The raw ``line`` is retained only when ``reason`` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = "header"

_REJECTION_COLUMNS = (
    "file_id",
    "byte_offset",
    "file_path",
    "dataset",
    "n_fields",
    "line",
)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their source location, raw text and reason, excluding headers."""
    columns = [name for name in _REJECTION_COLUMNS if name in parsed.columns]
    return parsed.filter(F.col("reason") != HEADER).select(*columns, "reason")
