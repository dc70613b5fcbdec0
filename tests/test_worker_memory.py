"""Python worker memory usage stays bounded regardless of partition size."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.support.batches import NUM_IMAGES, enforce_batch_size_limit, write_images
from trendlearn.jobs.costs import benchmark_knn
from trendlearn.jobs.sweeps import _fit_in_parallel
from trendlearn.kernels.arrays import pack_vectors, unpack_vectors
from trendlearn.models.neighbor_index import Layout, PartitionedIndex, _search_tiles
from trendlearn.plans.catalog import all_queries
from trendlearn.session import small_batches
from trendlearn.sources.tables import read_test, read_train


@pytest.fixture(scope="module")
def images_dir(tmp_path_factory):
    return write_images(tmp_path_factory.mktemp("images"))


@pytest.fixture
def in_small_batches(spark, images_dir, monkeypatch):
    enforce_batch_size_limit(monkeypatch)
    return lambda query_name: all_queries()[query_name](spark, images_dir)


@pytest.mark.parametrize(
    "rows, sizes",
    [
        ([[0, 255], [7, 1]], [2, 2]),
        ([[256, 1], [2, 3], [-1, 0]], [16, 2, 16]),
        ([[0.1, 2]], [16]),
    ],
)
def test_vector_packing_is_lossless(rows, sizes):
    packed = pack_vectors(np.array(rows))
    assert [len(row) for row in packed.to_pylist()] == sizes
    assert (
        unpack_vectors(pa.chunked_array([packed[:1], packed[1:]]), 2).tolist() == rows
    )


def test_index_rejects_dimension_mismatch(spark):
    df = spark.range(3).selectExpr(
        "id AS sample_id", "0 AS label", "array(id, id) AS features"
    )
    with pytest.raises(Exception, match="must have 3 features, not 2"):
        PartitionedIndex(df, 3)


def test_knn_update_job_respects_batch_limit(in_small_batches):
    changes_df = in_small_batches("knn_training_update_job")
    is_correct = "old_prediction = sample_id % 10 AND new_prediction = old_prediction"
    assert (
        changes_df.filter(f"{is_correct} AND new_neighbors = 2").count() == NUM_IMAGES
    )


def test_knn_benchmark_respects_batch_limit(in_small_batches):
    assert {
        run.correct for run in in_small_batches("knn_resource_study").collect()
    } == {NUM_IMAGES}


def test_high_dimensional_knn_benchmark_respects_batch_limit(
    spark, images_dir, monkeypatch
):
    enforce_batch_size_limit(monkeypatch)
    # Small blocks make queries probe more shards after the first pass, as on large datasets.
    monkeypatch.setattr("trendlearn.jobs.costs.Layout", partial(Layout, block_rows=100))
    train_df = read_train(spark, images_dir)
    test_df = read_test(spark, images_dir)
    assert (
        benchmark_knn(train_df, test_df, [400], [1], [1]).first().correct == NUM_IMAGES
    )


def test_block_does_not_retain_input_batches():
    rows_per_batch = 500
    num_features = 50
    num_batches = 20

    def make_batch(turn):
        columns = [
            np.arange(rows_per_batch),
            pack_vectors(np.ones((rows_per_batch, num_features))),
        ]
        samples = pa.StructArray.from_arrays(columns, ["sample_id", "_packed"])
        batch = pa.record_batch(
            {
                "turn": np.full(rows_per_batch, turn),
                "example": samples,
                "query": samples,
            }
        )
        return pa.ipc.read_record_batch(batch.serialize(), batch.schema)

    def make_memory_probe(block):
        retained_bytes = pa.total_allocated_bytes() - baseline_bytes
        return lambda queries: pa.table(
            {"examples": [len(block)], "held": [retained_bytes]}
        )

    baseline_bytes = pa.total_allocated_bytes()
    batches = map(make_batch, [0] * num_batches + [1])
    (result,) = _search_tiles(
        make_memory_probe, num_features, ["examples", "held"], batches
    )
    assert result["examples"].to_pylist() == [rows_per_batch * num_batches]
    assert result["held"][0].as_py() < 3 * make_batch(0).nbytes


def test_knn_labeled_files_job_respects_batch_limit(in_small_batches):
    assert (
        sum(row.tp for row in in_small_batches("knn_labeled_files_job").collect())
        == NUM_IMAGES
    )


def test_parallel_fits_do_not_reset_shared_batch_limit(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def fit(_):
        with small_batches(spark):
            active_limit = spark.conf.get(config_key)
        return spark.conf.get(config_key) == active_limit

    assert all(_fit_in_parallel(spark, fit, range(4)).values())
    assert spark.conf.get(config_key, None) is None


def test_naive_bayes_pca_job_respects_batch_limit(in_small_batches):
    assert (
        in_small_batches("naive_bayes_pca_job").filter("prediction = label").count()
        == NUM_IMAGES
    )
