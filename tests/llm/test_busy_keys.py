"""Data skew tests: a text and source shared by a third of the rows must be split across tasks."""

import pytest
from pyspark.sql import functions as F
from trendlearn.llm import mixing, secret_scan, sharding, simhash
from trendlearn.workspace import scratch_path

ROWS = 24_000


def with_findings(rows):
    ledger = secret_scan.SecretLedger(
        rows.sparkSession, scratch_path(rows.sparkSession, "ledger")
    )
    ledger.update(rows)
    return ledger.annotate(rows)


def with_copies(rows):
    return mixing.allocate_copies(rows, mixing.assign_cyclic_weights(rows))


def with_shards(rows):
    return sharding.assign_shards(rows, 4, key="source", crowded_point=1000)


@pytest.fixture
def rows(spark, many_tasks, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        }
    )
    # The synthetic hex strings are detected as secrets.
    skewed_key_expr = "md5(string(if(id % 3 = 0, 0, id)))"
    columns = (
        "id AS doc_id",
        f"{skewed_key_expr} AS text",
        f"{skewed_key_expr} AS source",
    )
    return spark.range(ROWS, numPartitions=8).selectExpr(*columns)


@pytest.mark.parametrize(
    "operator", [with_findings, with_copies, with_shards, simhash.near_duplicate_groups]
)
def test_hot_key_is_split_across_partitions(rows, operator):
    partition_ids = (
        operator(rows).withColumn("task", F.spark_partition_id()).toArrow()["task"]
    )
    assert len(partition_ids) == ROWS
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < ROWS / 3
