"""Small synthetic test cases with hand-calculated expected results."""

from datetime import UTC, date, datetime

import pytest

from tests.support.compare import assert_same_rows
from trendlearn.functions.vectors import try_assemble
from trendlearn.operators import overlap, stays, trending
from trendlearn.operators.examples import select_lowest_ids
from trendlearn.operators.prediction_log import model_disagreement
from trendlearn.sources.lines import read_lines

# Columns: country, video ID, category, day of March 2024, views.
TRENDING_RECORDS = """
    GB a Music 3 50
    GB a Music 3 100
    GB a Music 4 120
    GB a Music 8 400
    GB b Music 5 80
    GB b Music 7 120
    GB c Music 1 10
    GB c Music 2 99
    GB d News 2 30
    GB d News 4 10
    US a Music 6 1
    US a Music 6 1
    US b Film 4 1
    US d News 2 1
    US e Film 9 1
"""


@pytest.fixture(scope="module")
def videos(spark):
    publish_time = datetime(2024, 3, 1, 0, 30, tzinfo=UTC)
    rows = [
        (country, video_id, category, f"24.{day}.3", int(views), publish_time)
        for country, video_id, category, day, views in map(
            str.split, TRENDING_RECORDS.strip().splitlines()
        )
    ]
    columns = [
        "country",
        "video_id",
        "category",
        "trending_date",
        "views",
        "publish_time",
    ]
    return spark.createDataFrame(rows, columns)


def test_first_trending_lag(videos):
    # Relative to GB, video a first trends in the US 3 days later, b 1 day earlier, d the same day.
    assert_same_rows(
        overlap.first_trending_lag(trending.with_valid_day(videos)),
        [("GB", "US", 3, 1, 1, 1, 2 / 3)],
    )


def test_category_count_correlation(videos):
    # Distinct video counts for (Music, News, Film) are (3, 1, 0) in GB and (1, 1, 2) in the US.
    assert_same_rows(
        overlap.category_count_correlation(videos), [("GB", "US", 2, -4 / 28**0.5)]
    )


def test_overlap_breakdown(videos):
    expected = [("Music", 3, 1, 1, 1), ("News", 1, 1, 0, 0)]
    assert_same_rows(overlap.overlap_breakdown(videos, "GB", "US"), expected)


def test_trending_streaks(videos):
    assert_same_rows(
        stays.find_streaks(videos.filter("video_id = 'a'")),
        [
            ("GB", "a", 1, date(2024, 3, 3), date(2024, 3, 4), 2, None),
            ("GB", "a", 2, date(2024, 3, 8), date(2024, 3, 8), 1, 3),
            ("US", "a", 1, date(2024, 3, 6), date(2024, 3, 6), 1, None),
        ],
    )


def test_trending_impact(videos):
    # Views per day before and while trending: a 50 and 60, b 20 and 20, d 30 and -10.
    # Video c is excluded because it trends on its publish date.
    assert_same_rows(stays.trending_impact(videos), [("GB", 3, 1, 30.0, 20.0)])
    without_b_df = videos.filter("video_id <> 'b'")
    assert_same_rows(stays.trending_impact(without_b_df), [("GB", 2, 1, 40.0, 25.0)])


def test_model_disagreement(spark):
    labels_df = spark.createDataFrame(
        [(sample_id, 1) for sample_id in range(6)], "sample_id long, label int"
    )
    predictions = {"x": [1, 1, 2, 2, 3, 1], "y": [1, 2, 1, 2, 4]}
    rows = [
        (i, model, pred, 9)
        for model in predictions
        for i, pred in enumerate(predictions[model])
    ]
    log_df = spark.createDataFrame(
        [*rows, (0, "y", 0, 8)],
        "sample_id long, model string, prediction int, second int",
    ).selectExpr("*", "timestamp_seconds(second) AS scored_at")
    assert_same_rows(
        model_disagreement(log_df, labels_df), [("x", "y", 5, 2, 1, 1, 1, 2)]
    )


def test_limit_keeps_lowest_ids_per_dataset(spark, many_tasks):
    rows = [
        (dataset, 7 * n % 10, 0) for dataset in ("train", "test") for n in range(10)
    ]
    examples_df = spark.createDataFrame(rows, ["dataset", "sample_id", "label"]).filter(
        "sample_id > 2"
    )
    assert_same_rows(
        select_lowest_ids(examples_df, {"train": 2, "test": 1}).drop("label"),
        [("train", 3, 0), ("train", 4, 1), ("test", 3, 0)],
    )


def test_row_with_null_feature_is_kept_with_error_message(spark):
    df = spark.createDataFrame([(1, 2), (3, None)], "a int, b int")
    expected = [([1.0, 2.0], None), (None, "Feature b is null")]
    assert_same_rows(df.select(*try_assemble("a", "b")), expected)


@pytest.mark.parametrize("ending", [b"", b"\n"])
def test_offsets_include_byte_order_mark(spark, tmp_path, settings, ending):
    settings({"spark.sql.files.maxPartitionBytes": "8"})
    (tmp_path / "marked").write_bytes(b"\xef\xbb\xbfab\ncde\nf" + ending)
    lines_df = read_lines(spark, str(tmp_path)).select("byte_offset", "line")
    assert_same_rows(lines_df, [(0, "ab"), (6, "cde"), (10, "f")])
