"""Data profiling and principal component analysis (PCA) queries on the digit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import (
    EXAMPLE_LIMITS,
    KNN_DIMENSION,
    NUM_PIXELS,
    SWEEP_DIMENSIONS,
)
from trendlearn.models.pca import fit_components, sketch_components
from trendlearn.operators import examples
from trendlearn.plans.inputs import (
    EXAMPLES_SQL,
    IMAGES_SQL,
    IS_COMPLETE_SQL,
    read_images,
)
from trendlearn.sources.tables import read_test, read_train
from trendlearn.workspace import scratch_path


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts and shares per dataset, to reveal class imbalance and invalid labels."""
    return examples.label_distribution(read_images(spark, data_dir))


LABEL_DISTRIBUTION_SQL = f"""
    SELECT dataset, label, count(*) AS n, count(*) FILTER ({IS_COMPLETE_SQL}) AS complete,
           n / sum(n) OVER (PARTITION BY dataset) AS share
    FROM ({IMAGES_SQL}) WHERE label IS NOT NULL
    GROUP BY dataset, label
"""


def limit_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic subset of at most 60,000 training and 10,000 test examples."""
    valid_examples = examples.usable_examples(read_images(spark, data_dir))
    return examples.select_lowest_ids(valid_examples, EXAMPLE_LIMITS)


LIMIT_EXAMPLES_SQL = f"""
    SELECT dataset, sample_id, label,
           row_number() OVER (PARTITION BY dataset ORDER BY sample_id) - 1 AS row_id
    FROM ({EXAMPLES_SQL})
    QUALIFY row_id < CASE dataset WHEN 'train' THEN 60000 ELSE 10000 END
"""


def pca_components(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit the top 50 PCA components, save them to ``model_path`` and return their loadings."""
    components = fit_components(read_train(spark, data_dir), KNN_DIMENSION)
    components.save(spark, model_path or scratch_path(spark, "components"))
    return components.loading_table(spark)


def approx_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close approximation of the top 50 PCA components from a covariance sketch."""
    components = sketch_components(read_train(spark, data_dir), KNN_DIMENSION)
    return components.loading_table(spark).drop("explained_variance")


def pca_variance_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance by number of components, to help choose the PCA dimension."""
    return fit_components(read_train(spark, data_dir), NUM_PIXELS).spectrum_table(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every valid image onto 50 PCA components fitted on the training set only."""
    components = fit_components(read_train(spark, data_dir), KNN_DIMENSION)
    valid_examples = examples.usable_examples(read_images(spark, data_dir))
    # For a plain explode Spark adds a filter on empty arrays, which would project each image twice.
    return (
        components.project(valid_examples.filter(F.lit(components.is_defined)))
        .select("*", F.posexplode_outer("features").alias("place", "coordinate"))
        .withColumn("component", F.col("place") + 1)
        .select("dataset", "sample_id", "component", "label", "coordinate")
    )


def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum test set reconstruction error per PCA dimension and label."""
    components = fit_components(read_train(spark, data_dir), max(SWEEP_DIMENSIONS))
    test = read_test(spark, data_dir).filter(F.lit(components.is_defined))
    return (
        components.reconstruction_errors(test, SWEEP_DIMENSIONS)
        .groupBy("d", "label")
        .agg(
            F.count("*").alias("n"),
            F.avg("error").alias("mean_error"),
            F.max("error").alias("max_error"),
        )
    )
