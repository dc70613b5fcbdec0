"""Classifier runtime and I/O benchmarks. Steps run sequentially to avoid resource contention.

Results have one row per run, with per-phase and total elapsed seconds, plus the ``tasks``,
``task_seconds`` and byte counts from the Spark event log.
"""

import itertools
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import NUM_PIXELS
from trendlearn.models.classifiers import TRAINERS
from trendlearn.models.neighbor_index import Layout, PartitionedIndex
from trendlearn.models.neighbors import with_vote
from trendlearn.models.pca import fit_components
from trendlearn.operators import metrics
from trendlearn.session import small_batches
from trendlearn.sources import event_log
from trendlearn.workspace import materialize, scratch_path

Result = TypeVar("Result")


class ExecutorAllocation(NamedTuple):
    """Executor count and cores per executor."""

    executors: int
    cores: int


def get_executor_allocation(spark: SparkSession) -> ExecutorAllocation:
    """Return the session's current executor allocation. Local mode counts as one executor."""
    sc = spark.sparkContext
    executors = max(1, len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1)
    cores = sc.defaultParallelism // executors
    return ExecutorAllocation(
        executors, int(spark.conf.get("spark.executor.cores", None) or cores or 1)
    )


def benchmark_knn(
    train_df: DataFrame,
    test_df: DataFrame,
    dimensions: Sequence[int],
    ks: Sequence[int],
    parallelism_levels: Sequence[int] = (),
    width: int = NUM_PIXELS,
) -> DataFrame:
    """Benchmark k-NN classification for each combination of parallelism, dimension and ``k``.

    The phases are PCA fitting, training set indexing and search. A phase shared by several runs is
    measured once and included in each. An initial warm-up run is excluded from the results.

    ``parallelism`` is the number of tasks used for the inputs and the search. By default, both the
    total core count and half of it are tested. ``executors`` and ``cores`` reflect the session's
    actual allocation. To vary them, submit the benchmark multiple times; see :mod:`speedup`.
    """
    spark = train_df.sparkSession
    allocation = get_executor_allocation(spark)
    slots = allocation.executors * allocation.cores
    train_df, test_df = materialize(train_df, "train"), materialize(test_df, "test")
    run_metadata = {**allocation._asdict(), "train_rows": train_df.count()}

    def run_grid(
        benchmark: _Benchmark,
        num_tasks: int,
        dimensions: Sequence[int],
        ks: Sequence[int],
    ) -> None:
        examples = train_df.repartition(num_tasks)
        queries = test_df.repartition(num_tasks)
        layout = Layout(shortest_lane=1, tasks=num_tasks)
        components, fit_step = benchmark.measure(
            fit_components, examples, max(dimensions), width
        )
        for d in dimensions:
            project = components.leading(d).project
            index, index_step = benchmark.measure(
                PartitionedIndex, project(examples), d, max(ks), layout
            )
            for k in ks:
                score, search_step = benchmark.measure(
                    _score_search, index, project(queries), k
                )
                run = {
                    **run_metadata,
                    "parallelism": num_tasks,
                    "d": d,
                    "k": k,
                    **score,
                }
                benchmark.add_run(
                    run, fit=fit_step, index=index_step, search=search_step
                )

    run_grid(_Benchmark(spark), slots, dimensions[:1], ks[:1])
    benchmark = _Benchmark(spark)
    with benchmark.recording():
        for num_tasks in parallelism_levels or sorted({max(slots // 2, 1), slots}):
            run_grid(benchmark, num_tasks, dimensions, ks)
    return benchmark.table()


def benchmark_classifiers(
    train_df: DataFrame, test_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Benchmark training and scoring for each of the named classifiers."""
    benchmark = _Benchmark(train_df.sparkSession)
    with benchmark.recording():
        for model in models:
            predictor, train_step = benchmark.measure(TRAINERS[model], train_df)
            score, score_step = benchmark.measure(
                lambda predict: _score_predictions(predict(test_df)), predictor
            )
            benchmark.add_run(
                {"model": model, **score}, train=train_step, score=score_step
            )
    return benchmark.table()


class _TimedStep(NamedTuple):
    name: str
    seconds: float


class _Benchmark:
    """Times individual steps and aggregates their metrics per run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._log_folder = scratch_path(spark, "events")
        self._step_names = map(str, itertools.count())
        self._runs: list[dict] = []

    def recording(self) -> AbstractContextManager:
        return event_log.logging_events(self._spark, self._log_folder)

    def measure(self, func: Callable[..., Result], *args) -> tuple[Result, _TimedStep]:
        name = next(self._step_names)
        start_time = time.perf_counter()
        with event_log.named_step(self._spark, name):
            result = func(*args)
        return result, _TimedStep(name, time.perf_counter() - start_time)

    def add_run(self, columns: dict, **phases: _TimedStep) -> None:
        seconds = {f"{phase}_seconds": step.seconds for phase, step in phases.items()}
        steps = [step.name for step in phases.values()]
        self._runs.append(
            {**columns, **seconds, "seconds": sum(seconds.values()), "step": steps}
        )

    def table(self) -> DataFrame:
        runs = self._spark.createDataFrame(pa.Table.from_pylist(self._runs))
        step_metrics = event_log.step_costs(self._spark, self._log_folder)
        return (
            runs.withColumn("step", F.explode("step"))
            .join(step_metrics, "step", "left")
            .groupBy(*runs.drop("step").columns)
            .agg(
                *(F.sum(name).alias(name) for name in step_metrics.drop("step").columns)
            )
            .withColumn("accuracy", F.try_divide("correct", "n"))
        )


def _score_search(
    index: PartitionedIndex, queries: DataFrame, k: int
) -> dict[str, int]:
    with small_batches(queries.sparkSession):
        return _score_predictions(with_vote(index.nearest(queries, k)))


def _score_predictions(predictions: DataFrame) -> dict[str, int]:
    totals = metrics.accuracy(metrics.confusion_matrix_counts(predictions))
    return totals.select("n", "correct").first().asDict()
