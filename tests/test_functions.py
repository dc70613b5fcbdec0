"""Tests for column expressions on synthetic values, many of them intentionally malformed."""

import ast
from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from trendlearn.functions import dates, ratios, text, vectors


@pytest.fixture
def evaluate(spark):
    """Apply a column function to lists of values, one list per argument."""

    def run(function, *columns):
        table = pa.table({f"c{index}": column for index, column in enumerate(columns)})
        result_df = spark.createDataFrame(table).select(
            function(*map(F.col, table.column_names))
        )
        return result_df.toArrow().column(0).to_pylist()

    return run


def test_strip_removes_only_ascii_whitespace(evaluate):
    assert evaluate(text.strip, [" \t\v\f\r\na b\t", " a", None]) == ["a b", " a", None]


def test_csv_fields_follow_strict_quoting(evaluate):
    cases = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '"",\\,"\\"': ["", "\\", "\\"],
        '"""",,#': ['"', "", "#"],
        'a,"b,c': None,
        'a,b"b,c': None,
        'a,"b"b,c': None,
        'a,b,c,"': None,
        "a,b": None,
        "": None,
    }

    def parse_record(line):
        fields = text.csv_fields(line)
        return F.when(
            text.is_csv_record(line, fields, 3), F.transform(fields, text.unquote)
        )

    assert evaluate(parse_record, list(cases)) == list(cases.values())


def test_csv_fields_handle_many_escaped_quotes(evaluate):
    field = '"' + 'x""' * 300_000 + '"'
    assert evaluate(text.csv_fields, [f"a,{field}", f"a,{field[:-1]}"]) == [
        ["a", field],
        ["a"],
    ]


def test_parse_count_requires_1_to_18_ascii_digits(evaluate):
    texts = ["007", "9" * 18, "9" * 19, "", "-1", "1\n", "１"]
    assert evaluate(text.parse_count, texts) == [7, 10**18 - 1] + [None] * 5


def test_decimal_text_is_shortest_round_trip_representation(evaluate):
    numbers = [count / total for total in range(1, 300) for count in range(total + 1)]
    numbers += [1e-7, 1 / 3e12, 100.0, 12_345_678.0, 3e9 / 7, 1e18]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(text.decimal_text, numbers) == expected


def test_percent_text_rounds_half_up(evaluate):
    numerators = [1, 2, 1, 201, 5, 0]
    denominators = [2, 3, 800, 20_000, 5, 0]
    expected = ["50.00%", "66.67%", "0.13%", "1.01%", "100.00%", "0.00%"]
    assert evaluate(text.percent_text, numerators, denominators) == expected


def test_string_literal_matches_python_repr(evaluate):
    texts = ["Music", "Kids' Corner", 'a "b"', 'it\'s "so"', "back\\slash\t", "Cinéma"]
    literals = evaluate(text.string_literal, texts)
    assert literals == list(map(repr, texts))
    assert list(map(ast.literal_eval, literals)) == texts


def test_trending_dates_parse_as_year_day_month(evaluate):
    cases = {
        "23.14.11": date(2023, 11, 14),
        " 24.1.2\t": date(2024, 2, 1),
        "\v24.8.01\n": date(2024, 1, 8),
        "24.29.02": date(2024, 2, 29),
        "99.31.12": date(2099, 12, 31),
        "23.29.02": None,
        "23.11.14": None,
        "2024-01-05": None,
        "24.01.01x": None,
        "": None,
    }
    assert evaluate(dates.parse_trending_date, list(cases)) == list(cases.values())


def test_epoch_and_date_conversions_use_utc(evaluate):
    days = [date(1970, 1, 2), date(2099, 12, 31)]
    assert evaluate(dates.date_to_epoch, days) == [86_400, 4_102_358_400]
    timestamps = [
        datetime(2023, 10, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert evaluate(dates.utc_date, timestamps) == [
        date(2023, 10, 2),
        date(1969, 12, 31),
    ]


def test_zero_denominators(evaluate):
    assert evaluate(ratios.percentage, [1, 1], [3, 0]) == [1 / 3 * 100, None]
    assert evaluate(ratios.growth_ratio, [4, 0], [10, 10]) == [2.5, None]
    assert evaluate(ratios.rate, [1, 0], [4, 0]) == [0.25, 0.0]


def test_bounded_vectors(evaluate):
    arrays = [[0, 9], [0, 10], [-1, 0], [0, None], [0], [], None]
    result = evaluate(lambda array: vectors.is_bounded_vector(array, 2, 9), arrays)
    assert result == [True] + [False] * 6


def test_vector_arithmetic(evaluate):
    assert evaluate(vectors.euclidean_distance, [[0, 0], [1]], [[3, 4], [1, 2]]) == [
        5.0,
        None,
    ]
    assert evaluate(vectors.clamp_negative, [[float("nan"), -1.0, 2.0]]) == [
        [0.0, 0.0, 2.0]
    ]
    assert evaluate(vectors.vector_sum, [[7], [1, 2]]) == [7.0, 3.0]


def test_assemble_rejects_nulls(evaluate):
    def assemble_reversed(*_):
        return vectors.assemble("c1", "c0")

    assert evaluate(assemble_reversed, [1], [2.5]) == [[2.5, 1.0]]
    with pytest.raises(PySparkException, match="c0 is null"):
        evaluate(assemble_reversed, [1, None], [2, 3])
