"""Tests for versioned tables and change log compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from trendlearn.plans.inputs import read_videos
from trendlearn.sources import paths
from trendlearn.sources.versioned import ChangeLog, VersionedTable


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.last_version() == -1 and table.snapshot().count() == 0
    table.commit(spark.range(2), 0)
    table.commit(spark.range(2, 3), 1)
    table.commit(spark.range(2, 3), 1)
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull()), 2
        )
    assert_same_rows(table.snapshot(), [(2,)])
    assert_same_rows(table.appended(), [(0,), (1,), (2,)])
    assert_same_rows(table.appended([0]), [(0,), (1,)])
    with pytest.raises(FileNotFoundError):
        table.snapshot(2)
    with pytest.raises(FileExistsError):
        table.commit(spark.range(5), 0)


def test_reading_partitions_does_not_list_every_version(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(20):
        df = spark.range(version, version + 1, numPartitions=1)
        table.commit(df.withColumn("part", F.least("id", F.lit(2))), version, "part")
    list_calls, child_names = set(), paths.child_names
    monkeypatch.setattr(
        paths, "child_names", lambda *args: list_calls.add(args) or child_names(*args)
    )
    assert_same_rows(table.partitions(), [(0,), (1,), (19,)])
    assert len(list_calls) <= 12


def test_change_log_reads_compacted_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    log = ChangeLog(table, lambda df: df.coalesce(1), fan_in=3)
    for version in range(13):
        log.append(spark.range(version, version + 1), version)
    assert_same_rows(log.before(8), [(version,) for version in range(8)])
    assert_same_rows(log.before(), [(version,) for version in range(13)])
    assert len(log.before().inputFiles()) == 3
