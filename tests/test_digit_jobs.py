"""Tests for the digit jobs, run on archived lines and through the CLI on CSV files."""

import re
from collections import defaultdict

import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.prefetch import prefetched
from trendlearn import cli
from trendlearn.jobs import digits
from trendlearn.jobs.output import read_rejected
from trendlearn.models.classifiers import train_knn
from trendlearn.models.neighbor_index import Layout
from trendlearn.sources.tables import table_path

PREDICTING_JOBS = ["logistic_raw_job", "logistic_pca_job", "naive_bayes_pca_job"]

# Synthetic three-pixel images. The blank lines, the "?" and the 999 are intentionally invalid.
FILES = {
    "train": [
        "0,9,0,0",
        "0,8,1,0",
        "",
        "1,0,9,0",
        "1,1,8,0",
        "2,0,0,9",
        "2,0,1,8",
        "2,0,0,999",
    ],
    "test": ["0,7,0,0", "1,0,7,1", "2,0,1,7", "2,1,9,0"],
    "train-pixels": ["9,0,0", "", "0,9,0", "0,0,9", "5,5,5", "1,1,1"],
    "train-labels": ["0", "7", "1", "2", "?"],
    "test-pixels": ["7,0,0", "0,7,1", "0,1,7"],
    "test-labels": ["0", "1", "2"],
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a command on the synthetic files and returns its stdout lines."""
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines))

    def run_command(name, *options):
        inputs = [file for file in FILES if ("-" in file) == ("split" in name)]
        path_args = [f"--{file}-path={tmp_path / file}" for file in [*inputs, "output"]]
        cli.main([name, *path_args, "--width=3", *options])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture(scope="module")
def results(spark, data_dir):
    job_names = [*PREDICTING_JOBS, "knn_labeled_files_job", "knn_split_files_job"]
    job_names += ["knn_bulk_labeling_job"]
    with prefetched(spark, data_dir, job_names) as futures:
        yield futures


def load_line_datasets(data_dir):
    return [
        brute_force.read_labeled_line_images(data_dir, name)
        for name in ("train", "test")
    ]


def test_knn_on_labeled_lines(results, data_dir):
    train, test = brute_force.apply_pca(*load_line_datasets(data_dir), 50)
    predictions = brute_force.knn_predictions(train, test)
    assert_same_rows(
        results["knn_labeled_files_job"].result(),
        [
            (label, *brute_force.class_scores(test.labels, predictions, label))
            for label in range(10)
        ],
    )


def test_knn_on_split_lines(results, data_dir):
    datasets = [
        brute_force.read_split_line_images(data_dir, name) for name in ("train", "test")
    ]
    train, test = (images.labeled() for images in brute_force.apply_pca(*datasets, 50))
    predictions = brute_force.knn_predictions(train, test)
    expected = [
        (
            label,
            test.labels.count(label),
            *brute_force.class_scores(test.labels, predictions, label)[4:],
        )
        for label in range(10)
    ]
    assert_same_rows(results["knn_split_files_job"].result(), expected)


def test_bulk_labeling_returns_label_or_nulls_for_every_line(results, data_dir):
    train = brute_force.read_table_images(data_dir, "digit_train")
    lines = {
        (row["file_id"], row["byte_offset"]): brute_force.parse_int_fields(row["line"])
        for row in brute_force.read_table_rows(data_dir, "pixel_lines")
    }
    valid_images = [
        (line_id, None, row)
        for line_id, row in lines.items()
        if brute_force.is_valid_image(row)
    ]
    train, valid_images = brute_force.apply_pca(
        train, brute_force.images_from_rows(valid_images), 50
    )
    expected = dict.fromkeys(lines, (None, None, None))
    for line_id, _, vector in zip(*valid_images):
        nearest = brute_force.sort_by_distance(train, vector)[:5]
        expected[line_id] = (*brute_force.majority_vote(nearest), nearest[0][1])
    assert_same_rows(
        results["knn_bulk_labeling_job"].result(),
        [line_id + row for line_id, row in expected.items()],
    )


def test_partitioned_index_breaks_ties_by_file_and_offset(spark, odd_dir):
    schema = "sample_id struct<file_id: bigint, offset: bigint>, label int, features array<double>"
    train, test = load_line_datasets(odd_dir)
    train_df, test_df = (
        spark.createDataFrame(list(zip(ids, labels, vectors.tolist())), schema)
        for ids, labels, vectors in (train, test)
    )
    predict = train_knn(train_df, layout=Layout(block_rows=30))
    predictions = brute_force.knn_predictions(*brute_force.apply_pca(train, test, 50))
    assert_same_rows(
        predict(test_df).select("sample_id.*", "prediction"),
        [(*line_id, prediction) for line_id, prediction in zip(test.ids, predictions)],
    )


@pytest.mark.parametrize("job", PREDICTING_JOBS)
def test_held_out_predictions(results, data_dir, small_dir, job):
    _, test = load_line_datasets(data_dir)
    rows = sorted(collect_rows(results[job].result()))
    assert [(row[:2], row[2]) for row in rows] == list(zip(test.ids, test.labels))
    predictions_by_image = defaultdict(set)
    for row, vector in zip(rows, test.vectors):
        predictions_by_image[tuple(vector)].add(row[3])
    assert all(len(predictions) == 1 for predictions in predictions_by_image.values())
    assert job == "naive_bayes_pca_job" or predictions_by_image[(0,) * 784] <= {0}
    if data_dir == small_dir:
        assert sum(row[2] == row[3] for row in rows) >= 0.5 * len(rows)


def test_held_out_accuracy_on_edge_case_lines(spark, odd_dir, tmp_path):
    """Use 16 components, as this dataset has fewer distinct images than the default dimension."""
    paths = [table_path(odd_dir, "digit_lines")] * 2
    for result_df in (
        digits.run_logistic_raw(spark, *paths, str(tmp_path / "raw")),
        digits.run_logistic_pca(spark, *paths, str(tmp_path / "reduced"), dimension=16),
    ):
        assert result_df.filter("prediction = label").count() >= 0.5 * result_df.count()

    train, test = (
        images.clamped()
        for images in brute_force.apply_pca(*load_line_datasets(odd_dir), 16)
    )
    expected = zip(
        test.ids, test.labels, brute_force.naive_bayes_predictions(train, test)
    )
    assert_same_rows(
        digits.run_naive_bayes(spark, *paths, str(tmp_path / "bayes"), dimension=16),
        [(*line_id, label, prediction) for line_id, label, prediction in expected],
    )


@pytest.mark.parametrize("strategy", ["distributed", "replicated"])
def test_knn_command(spark, run, tmp_path, strategy):
    report = run("knn", "--dimension=2", "--k=1", f"--strategy={strategy}")
    assert len(report) == 40
    assert report[4:8] == [
        "Label 1.0 tp = 1 fp = 1 fn = 0 tn = 2",
        "Label 1.0 precision = 0.5",
        "Label 1.0 recall = 1.0",
        "Label 1.0 F1 Measure = 0.6666666666666666",
    ]
    rejected_df = read_rejected(spark, str(tmp_path / "output"))
    assert_same_rows(
        rejected_df.select("byte_offset", "line", "reason"),
        [(16, "", "wrong_width"), (49, "2,0,0,999", "bad_pixel")],
    )


def test_split_knn_command(spark, run, tmp_path):
    report = run("split-knn", "--dimension=3", "--k=1")
    assert (
        report[0]
        == f"File file:{tmp_path}/train-pixels has 6 pixel lines but 5 label lines"
    )
    assert len(report) == 31 and all(line.endswith("= 1.0") for line in report[1:10])
    rejected_df = read_rejected(spark, str(tmp_path / "output")).select(
        "line", "reason"
    )
    assert_same_rows(rejected_df, [("", "wrong_width"), ("?", "bad_label")])


def test_missing_label_file_raises_instead_of_misaligning_labels(spark, tmp_path):
    for folder, names, line in [("pixels", "abc", "1,2,3"), ("labels", "ac", "7")]:
        (tmp_path / folder).mkdir()
        for name in names:
            (tmp_path / folder / name).write_text(line)
    paths = [str(tmp_path / folder) for folder in ("pixels", "labels")] * 2
    with pytest.raises(ValueError, match=f"3 files in {paths[0]} with 2 in {paths[1]}"):
        digits.load_split(spark, *paths, str(tmp_path / "output"), width=3)


def test_logistic_raw_command(run):
    assert run("logistic-raw", "--max-iter=10") == [
        "Summary Stats",
        "Precision = 0.75",
        "accuracy = 75.00%",
        "Class 0.0 precision = 1.0",
        "Class 1.0 precision = 0.5",
        "Class 2.0 precision = 1.0",
    ]


@pytest.mark.parametrize("command", ["logistic-pca", "naive-bayes"])
def test_pca_commands_report_accuracy(run, command):
    assert re.fullmatch(r"accuracy = (50|75)\.00%", run(command, "--dimension=3")[-1])
