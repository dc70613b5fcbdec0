import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from trendlearn.operators.distribution import broadcast_if_small
from trendlearn.operators.ordering import (
    median_by_position,
    number_lines,
    with_position,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {"busy": 3000, "odd": 301, None: 40, "pair": 2, "single": 1}
    return {
        group: [(rng.choice([10.0, rng.random() * 20]), id_) for id_ in range(size)]
        for group, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (group, *member) for group, members in groups.items() for member in members
    ]
    return spark.createDataFrame(records, "g string, value double, id int")


def test_positions_are_consecutive_across_partitions(rows, groups):
    expected = [
        (group, *member, position, len(members))
        for group, members in groups.items()
        for position, member in enumerate(sorted(members, reverse=True), 1)
    ]
    assert_same_rows(
        with_position(rows, ["g"], [F.desc("value"), F.desc("id")]), expected
    )


def test_skewed_group_is_split_across_partitions(rows):
    ranked_df = with_position(rows, ["g"], ["value", "id"])
    partition_sizes_df = ranked_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1000


def test_medians(rows, groups):
    grouped = with_position(rows, ["g"], ["value", "id"]).groupBy("g")
    expected = [
        (g, statistics.median(value for value, _ in members))
        for g, members in groups.items()
    ]
    assert_same_rows(grouped.agg(median_by_position("value")), expected)


@pytest.mark.parametrize("stripe_bytes", [1, 64, 10**6])
def test_line_numbers_are_independent_of_stripe_size(spark, stripe_bytes):
    rng = random.Random(2)
    lines = [
        (file_id, offset, rng.choice(["train", "test"]))
        for file_id in (9, -2, 4)
        for offset in rng.sample(range(-100, 900), 120)
    ]
    expected = [
        (
            *line,
            sum(other[0] == line[0] and other < line for other in lines),
            sum(other[2] == line[2] and other < line for other in lines),
        )
        for line in lines
    ]
    lines_df = spark.createDataFrame(
        lines, "file_id bigint, byte_offset bigint, dataset string"
    )
    assert_same_rows(number_lines(lines_df, "dataset", stripe_bytes), expected)


@pytest.mark.parametrize("max_rows, is_broadcast", [(10, True), (9, False)])
def test_broadcast_respects_row_limit(spark, max_rows, is_broadcast):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert joined_df.count() == 10
