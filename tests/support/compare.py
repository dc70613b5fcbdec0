"""Helpers for comparing results regardless of row order."""

import math

import duckdb
import pyarrow as pa

from trendlearn.sources.tables import SCHEMAS, table_path


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def read_output_lines(output_dir):
    """Read all lines from a text output directory in part-file order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


def assert_same_rows(result, expected, tolerance=1e-9):
    """Assert rows match in any order, with floats within a relative or absolute ``tolerance``."""
    actual = sorted(collect_rows(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert _values_match(
            row, tuple(expected_row), tolerance
        ), f"{row} instead of {expected_row}"


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    """Assert that column names, column types and rows match the DuckDB result of ``sql``."""
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(actual, collect_rows(expected))


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _normalize_type(data_type):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _row_sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return False
