"""Verify that each query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.prefetch import prefetched, get_selected_case_names
from trendlearn.plans import (
    classifiers,
    components,
    digit_files,
    evaluation,
    growth,
    overlap,
    steps,
    streams,
)

SQL_BY_QUERY = {
    overlap.category_overlap: overlap.CATEGORY_OVERLAP_SQL,
    overlap.shared_videos: overlap.SHARED_VIDEOS_SQL,
    overlap.category_video_counts: overlap.CATEGORY_VIDEO_COUNTS_SQL,
    overlap.category_overlap_all_pairs: overlap.CATEGORY_OVERLAP_ALL_PAIRS_SQL,
    overlap.category_overlap_monthly: overlap.CATEGORY_OVERLAP_MONTHLY_SQL,
    overlap.category_overlap_breakdown: overlap.CATEGORY_OVERLAP_BREAKDOWN_SQL,
    overlap.country_category_correlation: overlap.COUNTRY_CATEGORY_CORRELATION_SQL,
    overlap.video_country_reach: overlap.VIDEO_COUNTRY_REACH_SQL,
    overlap.cross_country_lag: overlap.CROSS_COUNTRY_LAG_SQL,
    growth.first_two_observations: growth.FIRST_TWO_OBSERVATIONS_SQL,
    growth.view_growth: growth.VIEW_GROWTH_SQL,
    growth.view_growth_numeric_ties: growth.VIEW_GROWTH_NUMERIC_TIES_SQL,
    growth.view_history: growth.VIEW_HISTORY_SQL,
    growth.daily_growth_ratios: growth.DAILY_GROWTH_RATIOS_SQL,
    growth.growth_threshold_sweep: growth.GROWTH_THRESHOLD_SWEEP_SQL,
    growth.growth_by_category: growth.GROWTH_BY_CATEGORY_SQL,
    growth.growth_by_trending_day: growth.GROWTH_BY_TRENDING_DAY_SQL,
    growth.growth_by_overlap: growth.GROWTH_BY_OVERLAP_SQL,
    growth.trending_spells: growth.TRENDING_SPELLS_SQL,
    growth.trending_impact_job: growth.TRENDING_IMPACT_JOB_SQL,
    digit_files.load_labeled_matrix: digit_files.LOAD_LABELED_MATRIX_SQL,
    digit_files.quarantine_matrix_lines: digit_files.QUARANTINE_MATRIX_LINES_SQL,
    digit_files.load_split_matrix: digit_files.LOAD_SPLIT_MATRIX_SQL,
    digit_files.check_split_files: digit_files.CHECK_SPLIT_FILES_SQL,
    digit_files.assign_row_ids: digit_files.ASSIGN_ROW_IDS_SQL,
    components.label_distribution: components.LABEL_DISTRIBUTION_SQL,
    components.limit_examples: components.LIMIT_EXAMPLES_SQL,
    classifiers.naive_bayes_model: classifiers.NAIVE_BAYES_MODEL_SQL,
    classifiers.naive_bayes_raw_predictions: classifiers.NAIVE_BAYES_RAW_PREDICTIONS_SQL,
    evaluation.join_predictions_truth: evaluation.JOIN_PREDICTIONS_TRUTH_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.confusion_counts: evaluation.CONFUSION_COUNTS_SQL,
    evaluation.per_class_metrics: evaluation.PER_CLASS_METRICS_SQL,
    evaluation.weighted_metrics: evaluation.WEIGHTED_METRICS_SQL,
    evaluation.overall_accuracy: evaluation.OVERALL_ACCURACY_SQL,
    evaluation.model_disagreement: evaluation.MODEL_DISAGREEMENT_SQL,
    streams.stream_trending_ingest: streams.STREAM_TRENDING_INGEST_SQL,
    streams.stream_category_overlap: streams.STREAM_CATEGORY_OVERLAP_SQL,
    streams.stream_view_growth: streams.STREAM_VIEW_GROWTH_SQL,
    streams.stream_weekly_category_videos: streams.STREAM_WEEKLY_CATEGORY_VIDEOS_SQL,
    streams.stream_naive_bayes_update: streams.STREAM_NAIVE_BAYES_UPDATE_SQL,
    streams.stream_daily_accuracy: streams.STREAM_DAILY_ACCURACY_SQL,
    steps.line_outcomes: steps.LINE_OUTCOMES_SQL,
    steps.data_lines: steps.DATA_LINES_SQL,
    steps.stripped_keys: steps.STRIPPED_KEYS_SQL,
    steps.date_readings: steps.DATE_READINGS_SQL,
    steps.day_epochs: steps.DAY_EPOCHS_SQL,
    steps.first_country_rows: steps.FIRST_COUNTRY_ROWS_SQL,
    steps.category_video_pairs: steps.CATEGORY_VIDEO_PAIRS_SQL,
    steps.distinct_category_videos: steps.DISTINCT_CATEGORY_VIDEOS_SQL,
    steps.videos_by_category: steps.VIDEOS_BY_CATEGORY_SQL,
    steps.common_category_videos: steps.COMMON_CATEGORY_VIDEOS_SQL,
    steps.joined_category_counts: steps.JOINED_CATEGORY_COUNTS_SQL,
    steps.overlap_percentages: steps.OVERLAP_PERCENTAGES_SQL,
    steps.view_observations: steps.VIEW_OBSERVATIONS_SQL,
    steps.repeated_observations: steps.REPEATED_OBSERVATIONS_SQL,
    steps.surging_series: steps.SURGING_SERIES_SQL,
    steps.label_alignment: steps.LABEL_ALIGNMENT_SQL,
    steps.label_values: steps.LABEL_VALUES_SQL,
    steps.labeled_examples: steps.LABELED_EXAMPLES_SQL,
    steps.scored_labels: steps.SCORED_LABELS_SQL,
    steps.engagement_vectors: steps.ENGAGEMENT_VECTORS_SQL,
    steps.class_mean_distances: steps.CLASS_MEAN_DISTANCES_SQL,
}
SQL_BY_NAME = {query.__name__: sql for query, sql in SQL_BY_QUERY.items()}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    query_names = get_selected_case_names(request, test_query_matches_its_sql)
    with prefetched(spark, data_dir, query_names) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_BY_NAME)
def test_query_matches_its_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), SQL_BY_NAME[name], data_dir)
