"""Tests that jobs return the same results when executor-local data is lost between actions."""

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from trendlearn.plans import digit_files, growth, neighbors


def simulate_executor_loss(spark):
    """Simulate losing an executor by removing its shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "query",
    [
        growth.growth_by_category,
        digit_files.knn_split_files_job,
        neighbors.partitioned_nearest_neighbors,
    ],
)
def test_results_are_unchanged_by_executor_loss_between_actions(
    spark, odd_dir, monkeypatch, query
):
    df = query(spark, odd_dir)
    expected = collect_rows(df)

    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(type(df), name, with_executor_loss(getattr(type(df), name)))
    assert_same_rows(query(spark, odd_dir), expected)
