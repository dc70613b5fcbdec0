"""Helpers for broadcasting, partitioning, caching and avoiding recomputation."""

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.session import default_settings

MAX_BROADCAST_ROWS = 1_000_000
NARROW_ROWS_PER_FILE = 500_000

# Without this, a cached join keeps all of its shuffle partitions, however small or skewed.
_ADAPTIVE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class _CodeBundledValue:
    """Wrapper that unpickles to its value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, together with its code."""
    return spark.sparkContext.broadcast(_CodeBundledValue(model))


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow DataFrame of up to ``max_rows`` rows; return a larger one unchanged."""
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input that is expensive to process across all cores.

    An input with partitions for more than half the cores is returned unchanged, so large tables are
    not shuffled. Intended for scans: counting partitions after a shuffle triggers that shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > cores
        else rows.repartition(cores, *keys)
    )


def repartition_for_write(rows: DataFrame, max_rows: int) -> DataFrame:
    """Repartition a narrow DataFrame of up to ``max_rows`` rows to avoid many small files."""
    return rows.repartition(max_rows // NARROW_ROWS_PER_FILE + 1)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions at every
    reference. Wrapping them in a single-row generator prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline_outer(F.array(values)))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Spark recomputes blocks if an executor is lost."""
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHING):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)
