"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force, odd_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from trendlearn.models.classifiers import train_knn
from trendlearn.plans import streams
from trendlearn.sources.tables import read_table, read_train, stream_table, table_path
from trendlearn.sources.versioned import VersionedTable
from trendlearn.streaming import learning, trending

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def troubled_run(spark, odd_dir, tmp_path, folder, monkeypatch):
    """Stream a table as three files, restarting for each and injecting a crash on the second.

    The crash occurs right after the micro-batch's first commit, so the restart replays that
    commit. Each file's modification time is a year earlier than the previous file's.
    """
    original_commit = VersionedTable.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise RuntimeError("made-up crash")

    def run(table_name, start_stream):
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        table = pq.read_table(table_path(odd_dir, table_name))
        rows_per_file = len(table) // 3 + 1

        def write_and_process_file(file_index):
            path = input_dir / f"{file_index}.parquet"
            pq.write_table(table.slice(file_index * rows_per_file, rows_per_file), path)
            os.utime(path, (0, path.stat().st_mtime - file_index * SECONDS_PER_YEAR))
            return start_stream(
                stream_table(spark, str(tmp_path), table_name), folder
            ).final()

        write_and_process_file(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(VersionedTable, "commit", commit_and_crash)
            write_and_process_file(1)
        return write_and_process_file(2)

    return run


@pytest.mark.parametrize(
    "start, sql",
    [
        (trending.track_category_overlap, streams.STREAM_CATEGORY_OVERLAP_SQL),
        (trending.track_view_growth, streams.STREAM_VIEW_GROWTH_SQL),
        (
            partial(trending.track_view_growth, compact_every=2),
            streams.STREAM_VIEW_GROWTH_SQL,
        ),
        (trending.track_weekly_videos, streams.STREAM_WEEKLY_CATEGORY_VIDEOS_SQL),
    ],
    ids=["overlap", "growth", "compacted growth", "weekly"],
)
def test_trending_streams(troubled_run, odd_dir, start, sql):
    assert_matches_sql(troubled_run("trending_videos", start), sql, odd_dir)


def test_naive_bayes_updates(troubled_run, odd_dir):
    model_df = troubled_run("digit_train", learning.update_naive_bayes)
    parameters_df = model_df.withColumnRenamed("feature", "pixel").drop("total")
    assert_matches_sql(parameters_df, streams.STREAM_NAIVE_BAYES_UPDATE_SQL, odd_dir)


def test_daily_accuracy(spark, troubled_run, odd_dir):
    labels_df = read_table(spark, odd_dir, "sample_classes")
    result_df = troubled_run(
        "prediction_log",
        lambda log_df, folder: learning.track_daily_accuracy(log_df, labels_df, folder),
    )
    assert_matches_sql(result_df, streams.STREAM_DAILY_ACCURACY_SQL, odd_dir)


def test_scoring_emits_exactly_one_row_per_image(spark, troubled_run, odd_dir):
    train = brute_force.read_table_images(odd_dir, "digit_train")
    test = brute_force.read_table_images(odd_dir, "digit_test", any_label=True)
    predictions = dict(
        zip(
            test.ids,
            brute_force.knn_predictions(*brute_force.apply_pca(train, test, 50)),
        )
    )
    ids = [
        row["sample_id"] for row in brute_force.read_table_rows(odd_dir, "digit_test")
    ]
    expected = [(sample_id, predictions.get(sample_id)) for sample_id in ids]

    predict = train_knn(read_train(spark, odd_dir))
    result_df = troubled_run(
        "digit_test",
        lambda images_df, folder: learning.score_images(images_df, predict, folder),
    )
    assert_same_rows(result_df, expected)
    assert_same_rows(streams.stream_knn_scoring(spark, odd_dir), expected)


def test_late_rows_insert_update_and_delete_a_surge(spark, tmp_path, folder):
    input_dir = tmp_path / "trending_videos.parquet"
    input_dir.mkdir()
    videos_df = stream_table(spark, str(tmp_path), "trending_videos")
    stream = trending.track_view_growth(videos_df, folder, interval="100 milliseconds")

    def ingest_and_get_surges(day, views):
        row = dict(country="GB", video_id="a", trending_date=f"24.{day}.1", views=views)
        odd_tables.write_table(tmp_path / "next", "trending_videos", [row])
        (tmp_path / "next").rename(input_dir / f"{day}.parquet")
        stream.query.processAllAvailable()
        return collect_rows(stream.read().select("first_views", "second_views"))

    try:
        assert ingest_and_get_surges(5, 500) == []
        assert ingest_and_get_surges(6, 9000) == [(500, 9000)]
        assert ingest_and_get_surges(7, 9001) == [(500, 9000)]
        assert ingest_and_get_surges(4, 20) == [(20, 500)]
        assert ingest_and_get_surges(3, 19) == []
    finally:
        stream.query.stop()


def test_small_batch_writes_only_changed_rows(spark, tmp_path, folder):
    input_dir = tmp_path / "trending_videos.parquet"
    input_dir.mkdir()

    def ingest_and_count(file_name, observations):
        rows = [
            dict(
                country="GB",
                video_id=str(video),
                trending_date=f"24.{day}.1",
                views=views,
            )
            for video, day, views in observations
        ]
        odd_tables.write_table(input_dir / file_name, "trending_videos", rows)
        videos_df = stream_table(spark, str(tmp_path), "trending_videos")
        return trending.track_view_growth(videos_df, folder).final().count()

    assert (
        ingest_and_count(
            "all", [(video, day, 100**day) for video in range(600) for day in (2, 3)]
        )
        == 600
    )
    assert ingest_and_count("one", [(7, 1, 9_000)]) == 599
    surges_table, leaders_table = (
        trending.open_table(spark, folder, name) for name in ("surges", "leaders")
    )
    assert collect_rows(surges_table.snapshot(1)) == [("GB", "7", None, None, None, 1)]
    assert leaders_table.snapshot(1).count() == 1


def test_same_country_overlap_is_100_percent(spark, odd_dir, folder):
    videos_df = stream_table(spark, odd_dir, "trending_videos")
    result_df = trending.track_category_overlap(
        videos_df, folder, first="CA", second="CA"
    ).final()
    assert {row.percentage for row in result_df.collect()} == {100.0}
