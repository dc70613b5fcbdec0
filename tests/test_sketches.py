import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows, run_sql
from trendlearn.operators import sketches
from trendlearn.plans import growth, inputs, overlap


def test_low_cardinality_estimates(spark, data_dir):
    videos = defaultdict(list)
    for country, category, video_id, _ in collect_rows(
        run_sql(inputs.APPEARANCES_SQL, data_dir)
    ):
        videos[country, category].append(video_id)

    counts = collect_rows(overlap.approx_category_video_counts(spark, data_dir))
    assert sorted(row[:2] for row in counts) == sorted(videos)
    for country, category, appearances, estimate in counts:
        assert appearances == len(videos[country, category])
        assert estimate == pytest.approx(len(set(videos[country, category])), rel=0.02)

    pairs = collect_rows(overlap.approx_category_overlap(spark, data_dir))
    expected = [
        (a, b, c) for a, c in videos for b, other in videos if c == other and a != b
    ]
    assert sorted(row[:3] for row in pairs) == sorted(expected)
    for first_country, second_country, category, total, shared, percentage in pairs:
        first_ids = set(videos[first_country, category])
        second_ids = set(videos[second_country, category])
        assert (total, shared, percentage) == (
            len(first_ids),
            len(first_ids & second_ids),
            shared / total * 100,
        )


def test_high_cardinality_estimates(spark):
    def make_videos(country, start, end):
        video_id = F.col("id").cast("string").alias("video_id")
        return spark.range(start, end).select(F.lit(country).alias("country"), video_id)

    combined_df = make_videos("GB", 0, 400_000).union(
        make_videos("US", 300_000, 500_000)
    )
    videos_df = combined_df.withColumn("category", F.lit("Music"))
    exact_counts = {"GB": 400_000, "US": 200_000}
    for row in sketches.estimate_video_counts(videos_df).collect():
        assert row.videos_estimate == pytest.approx(exact_counts[row.country], rel=0.03)
    for row in sketches.estimate_overlap(videos_df).collect():
        assert row.total_estimate == pytest.approx(
            exact_counts[row.first_country], rel=0.03
        )
        assert row.shared_estimate == pytest.approx(100_000, abs=0.02 * 500_000)


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    ratios = defaultdict(list)
    for row in run_sql(growth.RATIOS_SQL, data_dir).to_pylist():
        bisect.insort(ratios[row["country"]], row["ratio"])
    rows = collect_rows(growth.approx_growth_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (c, p) for c in ratios for p in (50, 90, 99)
    )
    for country, percentile, n, estimate in rows:
        ranks = [
            rank for rank, ratio in enumerate(ratios[country], 1) if ratio == estimate
        ]
        assert n == len(ratios[country])
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.005 * n + 1
