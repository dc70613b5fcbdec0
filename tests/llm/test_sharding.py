import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tests.support.compare import assert_same_rows, collect_rows
from trendlearn.llm import queries
from trendlearn.llm.sharding import assign_shards, plan_runs, write_shards


def shard_sizes(assigned_df):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(assigned_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(len(slots_by_shard))]


def test_overflow_moves_clockwise_without_displacing_assigned_rows():
    nodes = [(10, 0), (20, 1), (30, 0), (40, 2)]
    assert plan_runs({15: 1, 45: 5}, nodes, slack=0) == [
        (15, 1, 1, 1, 0),
        (45, 1, 2, 0, 0),
        (45, 3, 3, 1, 1),
        (45, 4, 5, 2, 0),
    ]


@pytest.mark.parametrize("slack, most_moved", [(0, 0.14), (0.25, 0.08)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    keys_df = spark.range(34_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(keys_df, shards, slack=slack) for shards in (16, 17)
    )
    assert max(shard_sizes(after_df)) <= 2000 * (1 + slack)
    moved_df = after_df.join(before_df, ["doc_id", "shard"], "left_anti")
    assert moved_df.count() <= most_moved * 34_000
    assert not slack or moved_df.filter("shard < 16").isEmpty()


def test_splitting_hot_key_preserves_shard_assignments(spark, many_tasks):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "id % 2 AS text"
    )
    expected = assign_shards(df, 7)
    assert set(shard_sizes(expected)) == {428, 429}
    assert_same_rows(
        assign_shards(df.repartition(5), 7, crowded_point=50), collect_rows(expected)
    )
