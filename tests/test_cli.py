"""Tests for the CLI commands that operate on Parquet tables."""

import pytest

from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows
from trendlearn import cli
from trendlearn.jobs.upsert import open_daily_table
from trendlearn.plans import overlap
from trendlearn.streaming.trending import open_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: trendlearn {command}" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, tiny_dir, output, capsys):
    cli.main(["queries"])
    assert "\nshared_videos: " in capsys.readouterr().out
    cli.main(
        [
            "query",
            "--name=shared_videos",
            "--data-dir",
            tiny_dir,
            "--output-path",
            output,
        ]
    )
    assert_matches_sql(spark.read.parquet(output), overlap.SHARED_VIDEOS_SQL, tiny_dir)


def test_knn_sweep_accepts_custom_parameter_grid(spark, tiny_dir, output):
    grid_args = "--dimensions 2 9 --ks 4".split()
    cli.main(["knn-sweep", "--data-dir", tiny_dir, "--output-path", output, *grid_args])
    assert_same_rows(spark.read.parquet(output).select("d", "k"), [(2, 4), (9, 4)])


def test_training_and_scoring_as_separate_commands(spark, tiny_dir, output, tmp_path):
    common_args = ["--data-dir", tiny_dir, "--model-path", str(tmp_path / "model")]
    cli.main(["train", *common_args, "--dimension=8", "--max-iter=5"])
    cli.main(["score", *common_args, "--output-path", output])
    images = brute_force.read_table_images(tiny_dir, "digit_test", any_label=True)
    totals_df = spark.read.parquet(output).groupBy("sample_id").sum("probability")
    assert_same_rows(totals_df, [(sample_id, 1.0) for sample_id in images.ids])


def test_stream_restart_is_idempotent(spark, tiny_dir, output):
    for _ in range(2):
        cli.main(
            ["stream", "--name=overlap", "--data-dir", tiny_dir, "--folder", output]
        )
    snapshot_df = open_table(spark, output, "overlap").snapshot().filter("shared > 0")
    assert_matches_sql(snapshot_df, overlap.CATEGORY_OVERLAP_SQL, tiny_dir)
