"""Tests for saving, loading and updating persisted models and classifiers."""

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from trendlearn import cli
from trendlearn.jobs import stored_knn
from trendlearn.models.linear import LinearClassifier
from trendlearn.models.pca import Components
from trendlearn.plans import classifiers, components, digit_files
from trendlearn.sources.tables import table_path
from trendlearn.sources.versioned import VersionedTable


@pytest.fixture
def model_path(tmp_path):
    return str(tmp_path / "model")


@pytest.mark.parametrize(
    "query", [classifiers.logistic_model, classifiers.naive_bayes_model]
)
def test_returned_weights_match_saved_model(spark, tiny_dir, model_path, query):
    returned_weights = [
        row[-1] for row in sorted(collect_rows(query(spark, tiny_dir, model_path)))
    ]
    assert (
        LinearClassifier.load(spark, model_path).weights.ravel().tolist()
        == returned_weights
    )


def test_saved_components_project_new_images(spark, tiny_dir, model_path, tmp_path):
    rows = sorted(collect_rows(components.pca_components(spark, tiny_dir, model_path)))
    loadings = Components.load(spark, model_path).loadings
    assert loadings.T.ravel() == pytest.approx([row[2] for row in rows], abs=1e-9)

    images_path = table_path(tiny_dir, "digit_test")
    output_path = str(tmp_path / "output")
    args = [
        "--model-path",
        model_path,
        "--images-path",
        images_path,
        "--output-path",
        output_path,
    ]
    cli.main(["project", *args])
    test = brute_force.read_table_images(
        tiny_dir, "digit_test", any_label=True
    ).projected(loadings)
    assert_same_rows(
        spark.read.parquet(output_path),
        zip(test.ids, test.labels, test.vectors.tolist()),
    )


def test_raw_scoring_job_matches_saved_models(spark, data_dir, model_path):
    result_df = classifiers.raw_models_scoring_job(spark, data_dir, model_path)
    train = brute_force.read_table_images(data_dir, "digit_train")
    test = brute_force.read_table_images(data_dir, "digit_test", any_label=True)
    bayes, logistic = (
        LinearClassifier.load(spark, f"{model_path}/{name}")
        for name in ("naive-bayes", "logistic")
    )
    logistic_preds = np.array(
        [(logistic.weights @ vector).argmax() for vector in test.vectors]
    )
    bayes_scores = (test.vectors @ bayes.weights.T + bayes.bias).max(axis=1)
    outputs = zip(
        brute_force.naive_bayes_predictions(train, test),
        bayes_scores,
        logistic_preds.tolist(),
    )
    ids = [
        row["sample_id"] for row in brute_force.read_table_rows(data_dir, "digit_test")
    ]
    expected = dict.fromkeys(ids, (None, None, None)) | dict(zip(test.ids, outputs))
    assert_same_rows(
        result_df, [(sample_id, *row) for sample_id, row in expected.items()]
    )
    assert np.mean(logistic_preds == test.labels) >= 0.5


def expected_changes(data_dir, new_images):
    train, test = brute_force.load_train_test(data_dir)
    _, loadings = brute_force.components(train.vectors, 50)
    rows = [
        ((i, id_), *row)
        for i, images in enumerate([train, new_images])
        for id_, *row in zip(*images)
    ]
    combined_train = brute_force.images_from_rows(rows).projected(loadings)
    for sample_id, _, vector in zip(*test.projected(loadings)):
        new_ranking = brute_force.sort_by_distance(combined_train, vector)
        old_ranking = [neighbor for neighbor in new_ranking if not neighbor[1][0]]
        predictions = (
            brute_force.majority_vote(ranking[:5])[0]
            for ranking in (old_ranking, new_ranking)
        )
        yield sample_id, *predictions, sum(
            neighbor[1][0] for neighbor in new_ranking[:5]
        )


def test_incremental_update_matches_full_search(spark, data_dir):
    new_images = brute_force.read_labeled_line_images(data_dir, "train")
    result_df = digit_files.knn_training_update_job(spark, data_dir)
    assert_same_rows(result_df, expected_changes(data_dir, new_images))


def test_update_is_idempotent_after_partial_failure(
    spark, tiny_dir, model_path, tmp_path, monkeypatch
):
    _, test = brute_force.load_train_test(tiny_dir)
    new_images = test._replace(labels=[(label + 1) % 10 for label in test.labels])
    lines = [
        ",".join(map(str, [label, *vector.astype(int)]))
        for _, label, vector in zip(*new_images)
    ]
    (tmp_path / "a.csv").write_text("\n".join([*lines[:4], "made-up bad line"]))
    (tmp_path / "b.csv").write_text("\n".join(lines[4:]))
    table_paths = (table_path(tiny_dir, name) for name in ("digit_train", "digit_test"))
    stored_knn.create_classifier(spark, *table_paths, model_path)
    original_commit = VersionedTable.commit

    def fail_on_predictions_commit(table, *args):
        if table.path.endswith("predictions"):
            raise RuntimeError("made-up stop")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stop"):
        patch.setattr(VersionedTable, "commit", fail_on_predictions_commit)
        stored_knn.add_delivery(spark, str(tmp_path / "a.csv"), model_path)
    changes_df = stored_knn.add_delivery(spark, str(tmp_path / "*.csv"), model_path)
    assert_same_rows(changes_df, expected_changes(tiny_dir, new_images))
    rejected_df = stored_knn.StoredClassifier(spark, model_path).rejected.appended()
    assert_same_rows(
        rejected_df.select("line", "reason"), [("made-up bad line", "wrong_width")]
    )
