"""Expressions for parsing and formatting text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"

# Matches one RFC 4180 field and its trailing comma, anchored to the previous match. A field with
# escaped quotes matches as consecutive quoted segments; the possessive quantifier prevents a regex
# stack overflow on long fields.
_CSV_FIELD_PATTERN = r'\G((?:"[^"]*")++|[^",]*),'


def strip(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` does not remove tabs."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def is_csv_record(line: Column, fields: Column, width: int) -> Column:
    """Check that :func:`csv_fields` parsed the entire line into exactly ``width`` fields."""
    is_fully_parsed = F.octet_length(F.concat_ws(",", fields)) == F.octet_length(line)
    return (F.size(fields) == width) & is_fully_parsed


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`csv_fields`."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def decimal_text(number: Column) -> Column:
    """Format a double, trimming trailing zeros but keeping at least one decimal place.

    Unlike a cast, this never uses scientific notation. Forty places cover any ratio of two counts.
    """
    return F.regexp_replace(
        F.format_string("%.40f", number.cast("double")), r"(?<=\d)0+$", ""
    )


def percent_text(part: Column, whole: Column) -> Column:
    """Format ``part / whole`` like ``66.67%``, rounding half up with exact integer arithmetic."""
    basis_points = F.call_function(
        "div", part * 20_000 + whole, F.greatest(whole * 2, F.lit(1))
    )
    return F.format_string("%.2f%%", basis_points / 100)


def string_literal(text: Column) -> Column:
    """Format text as a Python string literal that round-trips through ``ast.literal_eval``."""
    escaped = text
    for char, escape_sequence in (
        ("\\", r"\\"),
        ("\t", r"\t"),
        ("\n", r"\n"),
        ("\r", r"\r"),
    ):
        escaped = F.replace(escaped, F.lit(char), F.lit(escape_sequence))
    single_quoted = F.format_string(
        "'%s'", F.replace(escaped, F.lit("'"), F.lit(r"\'"))
    )
    double_quoted = F.format_string('"%s"', escaped)
    return F.when(text.contains("'") & ~text.contains('"'), double_quoted).otherwise(
        single_quoted
    )
