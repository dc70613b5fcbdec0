"""Parsers for the two headerless CSV formats of labelled images.

In the label-first format, each line is a label followed by the pixels. In the split format, pixels
and labels are stored in separate files and matched only by line position.

Numeric fields must consist of one or more ASCII digits, with no signs, spaces or quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.digits import NUM_CLASSES, MAX_PIXEL, NUM_PIXELS
from trendlearn.operators.distribution import with_columns_once

# Java's regex engine matches this explicit character class about twice as fast as [0-9,].
_DIGITS_AND_COMMAS = r"\A[0123456789,]*\z"


def parse_labeled_lines(lines: DataFrame, width: int = NUM_PIXELS) -> DataFrame:
    """Parse label-first lines, adding ``label``, ``pixels``, ``n_fields`` and ``reason``.

    The rejection reason is the first that applies: ``wrong_width``, ``bad_label`` or ``bad_pixel``.
    """
    numbers = F.col("_numbers")
    parsed = _with_numbers(lines).withColumns(
        {
            "label": _parse_label(F.substring_index("line", ",", 1)),
            "pixels": F.slice(numbers, 2, width),
        }
    )
    reason = (
        F.when(F.col("n_fields") != width + 1, "wrong_width")
        .when(F.col("label").isNull(), "bad_label")
        .when(_has_bad_number(numbers), "bad_pixel")
    )
    return _with_rejection_reason(parsed, reason)


def parse_pixel_lines(lines: DataFrame, width: int = NUM_PIXELS) -> DataFrame:
    """Add ``pixels``, ``n_fields`` and ``reason`` (``wrong_width``, ``bad_pixel`` or null)."""
    numbers = F.col("_numbers")
    wrong_width = F.col("n_fields") != width
    reason = F.when(wrong_width, "wrong_width").when(
        _has_bad_number(numbers), "bad_pixel"
    )
    return _with_rejection_reason(
        _with_numbers(lines).withColumn("pixels", numbers), reason
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Add ``label`` and ``reason`` (``bad_label`` or null)."""
    labeled = lines.withColumn("label", _parse_label(F.col("line")))
    return _with_rejection_reason(labeled, F.when(F.col("label").isNull(), "bad_label"))


def _parse_label(text: Column) -> Column:
    number = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
    return F.when(number < NUM_CLASSES, number)


def _with_numbers(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``_numbers``, which is null unless every field is a number."""
    line = F.col("line")
    # Parse the line as a JSON array to avoid allocating a string for each field.
    as_json = F.concat(F.lit("["), line, F.lit("]"))
    numbers = F.from_json(as_json, "array<int>", {"allowNumericLeadingZeros": "true"})
    parsed = with_columns_once(
        lines, _numbers=F.when(line.rlike(_DIGITS_AND_COMMAS), numbers)
    )
    size = F.array_size("_numbers")
    return parsed.withColumn(
        "n_fields", F.when(size > 0, size).otherwise(F.array_size(F.split(line, ",")))
    )


def _has_bad_number(numbers: Column) -> Column:
    return numbers.isNull() | (F.array_max(numbers) > MAX_PIXEL)


def _with_rejection_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    validated = with_columns_once(parsed, reason=reason).drop("_numbers")
    return validated.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
