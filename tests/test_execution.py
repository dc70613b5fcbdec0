"""Tests for the physical plan properties and shared directory behavior needed at scale."""

import json
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from trendlearn import workspace
from trendlearn.models.neighbor_index import PartitionedIndex
from trendlearn.operators.growth import filter_min_history
from trendlearn.operators.prediction_log import join_ground_truth
from trendlearn.plans import (
    components,
    digit_files,
    evaluation,
    growth,
    neighbors,
    overlap,
    steps,
)
from trendlearn.plans.classifiers import classifier_comparison
from trendlearn.session import default_settings
from trendlearn.sources import event_log


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def plans_run_by(spark, tiny_dir, tmp_path):
    """Provide a function that returns all plan nodes a query runs, including intermediate ones."""

    def flatten_plan(plan):
        return [
            plan,
            *(node for child in plan["children"] for node in flatten_plan(child)),
        ]

    def collect_plan_nodes(query):
        with event_log.logging_events(spark, str(tmp_path)):
            query(spark, tiny_dir).collect()
        events = map(
            json.loads, next(tmp_path.glob("local-*")).read_text().splitlines()
        )
        start_events = (
            event for event in events if event["Event"].endswith("SQLExecutionStart")
        )
        return [
            node
            for event in start_events
            for node in flatten_plan(event["sparkPlanInfo"])
        ]

    return collect_plan_nodes


@pytest.mark.parametrize(
    "query, once",
    [
        (classifier_comparison, ["digit_train.parquet", "digit_test.parquet"]),
        (digit_files.logistic_pca_job, ["digit_lines.parquet", "from_json"]),
    ],
)
def test_expensive_operations_run_once(plans_run_by, query, once):
    operators = [node["simpleString"] for node in plans_run_by(query)]
    assert [sum(pattern in op for op in operators) for pattern in once] == [1] * len(
        once
    )


@pytest.mark.parametrize(
    "query",
    [
        overlap.category_overlap,
        steps.common_category_videos,
        steps.joined_category_counts,
        steps.overlap_percentages,
    ],
)
def test_overlap_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, query
):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert "In(country, [GB,US])" in plan
    assert "ReadSchema: struct<video_id:string,category:string,country:string>" in plan


@pytest.mark.parametrize(
    "query", [growth.first_two_observations, growth.growth_by_overlap]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, query):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*2, Partial",
        get_executed_plan(query(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "query", [overlap.category_overlap_all_pairs, overlap.cross_country_lag]
)
def test_country_pair_queries_avoid_joins(spark, tiny_dir, query):
    assert "Join" not in get_executed_plan(query(spark, tiny_dir))


def test_line_numbering_broadcasts_stripe_sizes_instead_of_lines(spark, tiny_dir):
    plan = get_executed_plan(digit_files.assign_row_ids(spark, tiny_dir))
    assert re.search(r"BroadcastExchange.*\n.*LocalTableScan", plan)


@pytest.mark.parametrize(
    "query, parser",
    [
        (steps.data_lines, "regexp_extract_all"),
        (growth.first_two_observations, "regexp_replace"),
        (digit_files.check_split_files, "from_json"),
    ],
)
def test_text_is_parsed_once_in_jvm(spark, tiny_dir, query, parser):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert plan.count(parser) == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        neighbors.nearest_neighbors,
        neighbors.partitioned_nearest_neighbors,
        neighbors.class_distance_summary,
        overlap.country_category_correlation,
        evaluation.model_disagreement,
    ],
)
def test_plan_avoids_cross_joins_and_row_wise_python_udfs(spark, tiny_dir, query):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_each_image_is_projected_once(spark, tiny_dir):
    plan = get_executed_plan(components.pca_projection(spark, tiny_dir))
    assert plan.count("ArrowEvalPython") == plan.count("FileScan")


def test_small_query_batch_does_not_shuffle_training_data(spark):
    df = spark.range(99).selectExpr(
        "id AS sample_id", "0 AS label", "array(id * 1d) AS features"
    )
    plan = get_executed_plan(
        PartitionedIndex(df, 1, 5).nearest_for_batch(df.limit(1), 5)
    )
    assert "Exchange" not in plan[plan.index("MapInArrow") :]


@pytest.fixture
def small_skew_counts(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        }
    )


def test_filter_min_history_splits_skewed_series(spark, small_skew_counts, many_tasks):
    id_expr = "string(CASE WHEN id % 3 = 0 THEN -1 ELSE id div 2 END) AS video_id"
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "'GB' AS country", id_expr, "hash(id)"
    )
    filtered = (
        filter_min_history(df).withColumn("task", F.spark_partition_id()).toArrow()
    )
    assert len(filtered) == 60_000
    assert max(Counter(filtered["task"].to_pylist()).values()) < 5000


def test_join_ground_truth_uses_skew_join_for_hot_key(spark, small_skew_counts):
    df = spark.range(90_000, numPartitions=8)
    log_df = df.selectExpr(
        "if(id % 3 = 0, 0, id) AS sample_id", "hash(id) AS prediction"
    )
    joined_df = join_ground_truth(
        log_df, df.selectExpr("id AS sample_id", "0 AS label")
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.scratch_path(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_existing_config_and_reset_on_exit(spark):
    key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    with default_settings(spark, {key: "7"}), default_settings(spark, {key: "9"}):
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None
