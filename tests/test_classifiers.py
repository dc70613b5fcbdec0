import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.prefetch import prefetched
from trendlearn.jobs import speedup, sweeps
from trendlearn.models.linear import LinearClassifier
from trendlearn.models.logistic import fit_logistic, fit_reduced_logistic
from trendlearn.models.naive_bayes import fit_naive_bayes
from trendlearn.models.pca import fit_components
from trendlearn.plans import classifiers as plans
from trendlearn.plans.neighbors import knn_resource_study, knn_speedup_report
from trendlearn.sources.tables import read_test, read_train


@pytest.fixture(scope="module")
def sample_rows(spark, small_dir):
    """Prefetch the slow queries on the sample tables and yield a function to get their rows."""
    query_names = ["logistic_model", "logistic_predictions", "logistic_dimension_sweep"]
    with prefetched(
        spark, small_dir, [*query_names, "classifier_comparison"]
    ) as futures:
        yield lambda name: collect_rows(futures[name].result())


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "label int, features array<int>")


def assert_predicts(classifier, labeled_df):
    predictions = classifier.predict(labeled_df).select("label", "prediction").collect()
    assert [row.prediction for row in predictions] == [row.label for row in predictions]


def test_naive_bayes_predicts_label_values(spark):
    classifier = fit_naive_bayes(
        make_examples_df(spark, [(3, [2, 0]), (3, [1, 1]), (7, [0, 4])]), 2
    )
    assert np.exp(classifier.bias) == pytest.approx([3 / 5, 2 / 5])
    assert np.exp(classifier.weights).ravel() == pytest.approx(
        [2 / 3, 1 / 3, 1 / 6, 5 / 6]
    )
    assert_predicts(
        classifier, make_examples_df(spark, [(3, [3, 0]), (7, [0, 3]), (3, [0, 0])])
    )


def test_naive_bayes_matches_mllib(spark, odd_dir):
    train_df = read_train(spark, odd_dir)
    vector_df = train_df.withColumn("features", array_to_vector("features"))
    mllib_model = NaiveBayes(smoothing=2.5).fit(vector_df)
    classifier = fit_naive_bayes(train_df, smoothing=2.5)
    assert classifier.bias == pytest.approx(mllib_model.pi.toArray())
    assert classifier.weights == pytest.approx(mllib_model.theta.toArray())


def test_score_ties_resolve_to_lowest_label(spark):
    classifier = fit_naive_bayes(
        make_examples_df(spark, [(label, [1, 2]) for label in (8, 2, 5)]), 2
    )
    assert_predicts(classifier, make_examples_df(spark, [(2, [9, 4])]))


def test_naive_bayes_rejects_negative_features(spark):
    with pytest.raises(PySparkException, match="not negative"):
        fit_naive_bayes(make_examples_df(spark, [(0, [-1, 2])]), 2)


def test_naive_bayes_sweeps(spark, data_dir):
    def score(train, test, smoothing=1):
        predictions = brute_force.naive_bayes_predictions(train, test, smoothing)
        return brute_force.accuracy_row(test.labels, predictions)

    raw = brute_force.load_train_test(data_dir)
    assert_same_rows(
        plans.naive_bayes_smoothing_sweep(spark, data_dir),
        [
            (smoothing, *score(*raw, smoothing))
            for smoothing in (1, 100, 10_000, 1_000_000)
        ],
    )
    clamped = {
        d: [split.clamped() for split in brute_force.apply_pca(*raw, d)]
        for d in (8, 16, 50)
    }
    assert_same_rows(
        plans.naive_bayes_dimension_sweep(spark, data_dir),
        [(d, *score(*splits)) for d, splits in clamped.items()],
    )


def test_logistic_regression_fits_all_classes_without_intercept(spark, tmp_path):
    rows = [
        (c, [scale * (axis == c) for axis in range(3)])
        for c in range(3)
        for scale in (4, 5)
    ]
    fit = fit_logistic(make_examples_df(spark, rows), 3)
    assert fit.losses[0] == pytest.approx(math.log(10))
    fit.classifier.save(spark, str(tmp_path / "model"))
    assert_predicts(
        LinearClassifier.load(spark, str(tmp_path / "model")),
        make_examples_df(
            spark, [(0, [3, 1, 0]), (1, [0, 3, 1]), (2, [1, 0, 3]), (0, [0, 0, 0])]
        ),
    )


def test_logistic_regression_fits_single_example(spark):
    assert fit_logistic(make_examples_df(spark, [(4, [9, 0, 2])]), 3).losses[-1] < 0.01


def test_logistic_regression_respects_max_iter(spark, tiny_dir):
    assert len(fit_logistic(read_train(spark, tiny_dir), max_iter=3).losses) == 4


def test_logistic_model_weights_fit_raw_pixels(sample_rows, small_dir):
    rows = sorted(sample_rows("logistic_model"))
    assert [row[:2] for row in rows] == [
        (c, pixel) for c in range(10) for pixel in range(784)
    ]
    weights = np.array([weight for _, _, weight in rows]).reshape(10, 784)
    train, _ = brute_force.load_train_test(small_dir)
    assert brute_force.log_loss(train, weights) <= 0.45
    assert np.mean((train.vectors @ weights.T).argmax(axis=1) == train.labels) >= 0.88


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "tiny_dir"])
def test_loss_converges_to_minimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    iterations, counts, losses = zip(
        *sorted(collect_rows(plans.logistic_convergence(spark, data_dir)))
    )
    train, _ = brute_force.load_train_test(data_dir, 128)
    assert iterations == tuple(range(101)) and set(counts) == {len(train.ids)}
    assert losses[0] == pytest.approx(math.log(10), abs=1e-12)
    assert list(losses) == sorted(losses, reverse=True)
    assert losses[-1] == pytest.approx(brute_force.minimize_log_loss(train), abs=0.05)


def load_first_images(spark, data_dir, count):
    images = brute_force.read_table_images(data_dir, "digit_train")
    subset = brute_force.Images(*(column[:count] for column in images))
    return subset, read_train(spark, data_dir).filter(f"sample_id <= {subset.ids[-1]}")


@pytest.mark.parametrize("count", [4000, 4400])
def test_loss_converges_on_barely_separable_images(spark, large_dir, count):
    images, train_df = load_first_images(spark, large_dir, count)
    components = fit_components(train_df, 128)
    fit = fit_reduced_logistic(train_df, components)
    reduced = images.projected(components.loadings)
    assert len(fit.losses) <= 101 and fit.losses == sorted(fit.losses, reverse=True)
    assert fit.losses[-1] == pytest.approx(
        brute_force.log_loss(reduced, fit.classifier.weights)
    )
    assert fit.losses[-1] <= brute_force.minimize_log_loss(reduced) + 0.02


def test_accuracy_with_5000_training_images(spark, large_dir):
    (_, train_df), test_df = load_first_images(spark, large_dir, 5000), read_test(
        spark, large_dir
    )
    min_accuracies = {
        "knn": 0.9,
        "logistic_raw": 0.78,
        "logistic_pca": 0.82,
        "naive_bayes": 0.73,
    }
    accuracies = dict(
        collect_rows(
            sweeps.compare_classifiers(train_df, test_df).select("model", "accuracy")
        )
    )
    assert all(
        accuracies[model] >= minimum for model, minimum in min_accuracies.items()
    ), accuracies
    assert (
        sweeps.logistic_sweep(train_df, test_df, [16, 50, 128])
        .filter("accuracy >= 0.77")
        .count()
        == 3
    )


def test_saved_model_probabilities(spark, data_dir):
    test = brute_force.read_table_images(data_dir, "digit_test", any_label=True)
    rows = sorted(collect_rows(plans.logistic_saved_model_scoring(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (id_, digit) for id_ in test.ids for digit in range(10)
    ]
    probabilities = np.array([row[2] for row in rows]).reshape(-1, 10)
    assert probabilities.sum(axis=1) == pytest.approx(1) and probabilities.min() >= 0
    assert (probabilities[~test.vectors.any(axis=1)] == 0.1).all()
    _, first_idx, inverse_idx = np.unique(
        test.vectors, axis=0, return_index=True, return_inverse=True
    )
    assert (probabilities == probabilities[first_idx[inverse_idx]]).all()
    assert np.mean(probabilities.argmax(axis=1) == test.labels) >= 0.5


def test_logistic_predictions_on_held_out_images(sample_rows, small_dir):
    _, test = brute_force.load_train_test(small_dir)
    ids, labels, predictions, _ = zip(*sorted(sample_rows("logistic_predictions")))
    assert (list(ids), list(labels)) == (test.ids, test.labels)
    assert np.mean(np.equal(labels, predictions)) >= 0.5


def test_logistic_dimension_sweep(sample_rows, small_dir):
    rows = sorted(sample_rows("logistic_dimension_sweep"))
    assert [row[0] for row in rows] == [16, 50, 128]
    for d, loss, n, correct, accuracy in rows:
        train, test = brute_force.load_train_test(small_dir, d)
        assert loss == pytest.approx(brute_force.minimize_log_loss(train), abs=0.05)
        assert n == len(test.ids) and accuracy == correct / n >= 0.5


def test_comparison_scores_all_models_on_same_test_set(sample_rows, small_dir):
    scores = {row[0]: row[1:] for row in sample_rows("classifier_comparison")}
    train, test = brute_force.load_train_test(small_dir, 50)
    predictions = brute_force.knn_predictions(train, test)
    assert set(scores) == {"knn", "logistic_raw", "logistic_pca", "naive_bayes"}
    assert scores["knn"] == brute_force.accuracy_row(test.labels, predictions)
    assert all(
        n == len(test.ids) and accuracy >= 0.5 for n, _, accuracy in scores.values()
    )


def test_resource_study_task_count_increases_with_parallelism(spark, tiny_dir):
    cores = spark.sparkContext.defaultParallelism
    runs = knn_resource_study(spark, tiny_dir).collect()
    for run in runs:
        train, test = brute_force.load_train_test(tiny_dir, run.d)
        predictions = brute_force.knn_predictions(train, test, run.k)
        assert (run.n, run.correct, run.accuracy) == brute_force.accuracy_row(
            test.labels, predictions
        )
        assert (run.executors, run.cores, run.train_rows) == (1, cores, len(train.ids))
        assert (
            min(run.seconds, run.task_seconds, run.input_bytes, run.shuffle_bytes) > 0
        )
    tasks = {(run.d, run.k, run.parallelism): run.tasks for run in runs}
    assert all(
        tasks[d, k, cores] > tasks[d, k, cores // 2] for d in (16, 50) for k in (1, 5)
    )


def test_speedup_report_compares_runs_by_allocated_slots(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "runs")
    report_df = knn_speedup_report(spark, tiny_dir, path)
    assert report_df.orderBy("slots").select(
        "speedup", "efficiency", "io_ratio"
    ).first() == (1, 1, 1)

    # Synthetic metrics for another workload, simulating submissions with 2 and 8 executors.
    template_df = spark.read.parquet(path).limit(1).checkpoint()
    for executors, seconds in [(2, 90.0), (8, 20.0), (8, 40.0)]:
        overrides = dict(
            d=3, executors=executors, cores=4, parallelism=64, seconds=seconds
        )
        runs_df = template_df.withColumns(
            {name: F.lit(value) for name, value in overrides.items()}
        )
        speedup.record_runs(runs_df.to(template_df.schema), path)
    assert_same_rows(
        speedup.speedup_report(spark, path)
        .filter("d = 3")
        .select("slots", "speedup", "efficiency"),
        [(8, 1.0, 1.0), (32, 3.0, 0.75)],
    )


def test_training_and_scoring_are_timed_separately(spark, tiny_dir):
    runs = {
        run.model: run
        for run in plans.classifier_cost_comparison(spark, tiny_dir).collect()
    }
    assert set(runs) == set(plans.BENCHMARK_MODELS)
    for run in runs.values():
        assert run.seconds == run.train_seconds + run.score_seconds
        assert min(run.train_seconds, run.score_seconds, run.input_bytes, run.n) > 0
    assert runs["logistic_raw"].tasks > runs["naive_bayes"].tasks
