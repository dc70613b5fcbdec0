"""Train models, save them to a caller-supplied path and load them for inference.

``images_path`` points to a Parquet table with ``sample_id``, ``label`` and ``pixels`` columns.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from trendlearn.digits import KNN_DIMENSION
from trendlearn.jobs.output import JobOutput
from trendlearn.models.linear import LinearClassifier
from trendlearn.models.logistic import fit_logistic
from trendlearn.models.naive_bayes import fit_naive_bayes
from trendlearn.models.pca import Components, fit_components
from trendlearn.operators.examples import (
    filter_complete_examples,
    is_complete,
    usable_examples,
)
from trendlearn.sources import paths
from trendlearn.sources.tables import read_digits

RawModel = Literal["logistic", "naive-bayes"]


def train_raw_model(
    spark: SparkSession, model: RawModel, images_path: str, model_path: str
) -> None:
    """Fit a logistic regression or naive Bayes model on raw pixels and save it."""
    paths.require_absent(spark, model_path)
    train_df = usable_examples(read_digits(spark, images_path))
    match model:
        case "logistic":
            classifier = fit_logistic(train_df).classifier
        case "naive-bayes":
            classifier = fit_naive_bayes(train_df)
        case _:
            raise ValueError(f"Unknown model: {model}")
    classifier.save(spark, model_path)


def score_raw_model(
    spark: SparkSession, model_path: str, images_path: str, output_path: str
) -> DataFrame:
    """Apply a saved raw-pixel model and write each image's ``prediction`` and ``score``.

    Both are null for an incomplete image. Labels are not read.
    """
    output = JobOutput(spark, output_path)
    images = read_digits(spark, images_path).drop("label")
    scored_df = LinearClassifier.load(spark, model_path).predict(
        filter_complete_examples(images)
    )
    incomplete_df = images.filter(~is_complete()).select("sample_id")
    return output.write_table(
        scored_df.unionByName(incomplete_df, allowMissingColumns=True)
    )


def train_components(
    spark: SparkSession,
    images_path: str,
    model_path: str,
    dimension: int = KNN_DIMENSION,
) -> None:
    """Fit a PCA model on the valid images and save it."""
    paths.require_absent(spark, model_path)
    train_df = usable_examples(read_digits(spark, images_path))
    fit_components(train_df, dimension).save(spark, model_path)


def project_images(
    spark: SparkSession, model_path: str, images_path: str, output_path: str
) -> DataFrame:
    """Project all complete images with a saved PCA model and write the resulting features."""
    output = JobOutput(spark, output_path)
    images = filter_complete_examples(read_digits(spark, images_path))
    return output.write_table(Components.load(spark, model_path).project(images))
