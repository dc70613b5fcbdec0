"""Naive Bayes, logistic regression and classifier comparison queries on the digit tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import LOGISTIC_DIMENSION, LOGISTIC_ITERATIONS, SWEEP_DIMENSIONS
from trendlearn.jobs import costs, saved_models, sweeps, tables
from trendlearn.models import naive_bayes
from trendlearn.models.classifiers import train_logistic_pca
from trendlearn.models.logistic import fit_logistic, fit_reduced_logistic
from trendlearn.models.pca import fit_components
from trendlearn.plans.inputs import EXAMPLES_SQL
from trendlearn.sources.tables import read_test, read_train, table_path
from trendlearn.workspace import checkpoint, scratch_path

SWEEP_SMOOTHINGS = (1, 100, 10_000, 1_000_000)
SWEEP_LOGISTIC_DIMENSIONS = (16, 50, 128)
BENCHMARK_MODELS = ("naive_bayes", "logistic_pca", "logistic_raw")


def naive_bayes_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit naive Bayes on raw pixels, save it to ``model_path`` and return its parameters."""
    totals = naive_bayes.class_totals(read_train(spark, data_dir))
    parameters = checkpoint(naive_bayes.with_parameters(totals))
    classifier = naive_bayes.to_classifier(parameters)
    classifier.save(spark, model_path or scratch_path(spark, "bayes-model"))
    return parameters.select(
        "label", F.col("feature").alias("pixel"), "log_prior", "log_theta"
    )


BAYES_PARAMETERS_SQL = f"""
    WITH train AS (SELECT * FROM ({EXAMPLES_SQL}) WHERE dataset = 'train'),
    totals AS (
        SELECT label, pixel::INT AS pixel, count(*) AS n, sum(value) AS total
        FROM (SELECT label, unnest(range(784)) AS pixel, unnest(pixels) AS value FROM train)
        GROUP BY ALL
    )
    SELECT label, pixel, n,
           ln((n + 1) / (SELECT count(*) + count(DISTINCT label) FROM train)) AS log_prior,
           ln((total + 1) / (sum(total) OVER (PARTITION BY label) + 784)) AS log_theta
    FROM totals
"""
NAIVE_BAYES_MODEL_SQL = f"SELECT * EXCLUDE (n) FROM ({BAYES_PARAMETERS_SQL})"


def naive_bayes_raw_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions and log scores from naive Bayes on raw pixels."""
    classifier = naive_bayes.fit_naive_bayes(read_train(spark, data_dir))
    test = read_test(spark, data_dir).filter(F.lit(len(classifier.labels) > 0))
    return classifier.predict(test).withColumnRenamed("score", "log_score")


NAIVE_BAYES_RAW_PREDICTIONS_SQL = f"""
    WITH test AS (
        SELECT sample_id, label, unnest(range(784)) AS pixel, unnest(pixels) AS value
        FROM ({EXAMPLES_SQL}) WHERE dataset = 'test'
    )
    SELECT sample_id, test.label, model.label AS prediction,
           any_value(log_prior) + sum(value * log_theta) AS log_score
    FROM test JOIN ({BAYES_PARAMETERS_SQL}) model USING (pixel)
    GROUP BY sample_id, test.label, model.label
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY log_score DESC, prediction) = 1
"""


def naive_bayes_dimension_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure naive Bayes accuracy on 8, 16 and 50 PCA components, with negatives clipped to 0."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return sweeps.naive_bayes_dimension_sweep(train, test, SWEEP_DIMENSIONS)


def naive_bayes_smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure naive Bayes accuracy on raw pixels for smoothing values from 1 to 1,000,000."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return sweeps.naive_bayes_smoothing_sweep(train, test, SWEEP_SMOOTHINGS)


def logistic_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit logistic regression on raw pixels, save it to ``model_path`` and return its weights."""
    classifier = fit_logistic(read_train(spark, data_dir)).classifier
    classifier.save(spark, model_path or scratch_path(spark, "logistic-model"))
    return classifier.weight_table(spark).withColumnRenamed("feature", "pixel")


def raw_models_scoring_job(
    spark: SparkSession, data_dir: str, models_path: str | None = None
) -> DataFrame:
    """Train, save and reload both raw-pixel models, then score every test image with each."""
    models_path = models_path or scratch_path(spark, "raw-models")
    train_path, test_path = (
        table_path(data_dir, name) for name in ("digit_train", "digit_test")
    )

    def train_and_score(model: saved_models.RawModel) -> DataFrame:
        path = f"{models_path}/{model}"
        saved_models.train_raw_model(spark, model, train_path, path)
        return saved_models.score_raw_model(
            spark, path, test_path, scratch_path(spark, "predictions")
        )

    bayes = train_and_score("naive-bayes").toDF(
        "sample_id", "bayes_prediction", "bayes_score"
    )
    # Without training data naive Bayes predicts null, while all-zero logistic weights would
    # still predict 0, so null out the logistic prediction to match.
    logistic_prediction = F.when(
        F.col("bayes_prediction").isNotNull(), F.col("prediction")
    )
    joined = bayes.join(train_and_score("logistic"), "sample_id")
    return joined.select(
        *bayes.columns, logistic_prediction.alias("logistic_prediction")
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions and scores from logistic regression on 128 PCA components."""
    return train_logistic_pca(read_train(spark, data_dir))(read_test(spark, data_dir))


def logistic_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration, repeating the final loss if training stops early."""
    train = read_train(spark, data_dir)
    components = fit_components(train, LOGISTIC_DIMENSION)
    losses = fit_reduced_logistic(train, components).losses
    loss_history = [
        {"iteration": i, "n": components.count, "loss": losses[min(i, len(losses) - 1)]}
        for i in range(LOGISTIC_ITERATIONS + 1)
    ]
    schema = "iteration int, n bigint, loss double"
    return spark.createDataFrame(pa.Table.from_pylist(loss_history), schema)


def logistic_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class probabilities for every complete test image from a saved logistic model."""
    model_path = scratch_path(spark, "logistic-model")
    tables.train_logistic_model(spark, data_dir, model_path)
    return tables.class_probabilities(spark, data_dir, model_path)


def logistic_dimension_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure logistic regression training loss and test accuracy on 16, 50 and 128 components."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return sweeps.logistic_sweep(train, test, SWEEP_LOGISTIC_DIMENSIONS)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of all four classifiers on the same train/test split."""
    return sweeps.compare_classifiers(
        read_train(spark, data_dir), read_test(spark, data_dir)
    )


def classifier_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark training and scoring time and I/O for naive Bayes and logistic regression."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return costs.benchmark_classifiers(train, test, BENCHMARK_MODELS)
