"""Queries succeed and return their documented columns when an input table is empty."""

from pathlib import Path

import pytest

from tests.support import odd_tables
from tests.support.prefetch import prefetched, get_selected_case_names
from trendlearn.plans.catalog import all_queries

# Expected row counts for queries that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "knn_labeled_files_job": 10,
    "knn_split_files_job": 10,
    "knn_leave_one_out": 3,
    "knn_parameter_sweep": 9,
    "knn_resource_study": 8,
    "knn_speedup_report": 2,
    "naive_bayes_dimension_sweep": 3,
    "naive_bayes_smoothing_sweep": 4,
    "logistic_model": 7840,
    "logistic_convergence": 101,
    "logistic_dimension_sweep": 3,
    "classifier_comparison": 4,
    "classifier_cost_comparison": 3,
}


def documented_columns(query_name):
    lines = (
        (Path(__file__).parent.parent / "docs/queries.md")
        .read_text("utf-8")
        .splitlines()
    )
    row = next(line for line in lines if line.startswith(f"| `{query_name}` |"))
    return row.split("|")[-2].strip().split(", ")


@pytest.fixture(scope="module")
def untrained_dir(tmp_path_factory):
    """Write test images and predictions, with no training data or ground truth table."""
    rows_by_table = {
        "digit_test": [dict(sample_id=1, label=3, pixels=[7] * 784)],
        "digit_lines": odd_tables.make_line_rows({1: ["3" + ",7" * 784]}),
        "prediction_log": odd_tables.make_edge_case_rows()["prediction_log"],
    }
    return odd_tables.write_tables(tmp_path_factory.mktemp("untrained"), rows_by_table)


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    with prefetched(
        spark, empty_dir, get_selected_case_names(request, test_empty_tables)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(all_queries()))
def test_empty_tables(results, name):
    result = results[name].result()
    assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
    assert result.column_names == documented_columns(name)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("nearest_neighbors", []),
        ("knn_predictions", []),
        ("knn_raw_predictions", []),
        ("approx_knn_predictions", []),
        ("class_distance_summary", []),
        ("naive_bayes_raw_predictions", []),
        ("pca_projection", []),
        ("pca_reconstruction_error", []),
        ("stream_daily_accuracy", []),
        ("stream_knn_scoring", [(1, None)]),
        ("true_label_distance_rank", [(1, 3, None, None, None)]),
        ("raw_models_scoring_job", [(1, None, None, None)]),
        ("knn_training_update_job", []),
        ("naive_bayes_pca_job", [(1, 0, 3, None)]),
        ("logistic_raw_job", [(1, 0, 3, 0)]),
    ],
)
def test_without_training_data(spark, untrained_dir, name, expected):
    assert all_queries()[name](spark, untrained_dir).collect() == expected
