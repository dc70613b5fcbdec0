"""Helpers for checking the size of Arrow batches passed to Python workers."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.group import GroupedData

from trendlearn.kernels.arrays import to_lists

# A projection turns 2 MB of integer pixels into 4 MB of doubles.
MAX_BATCH_BYTES = 4.5 * 2**20
NUM_IMAGES = 1800


def write_images(output_dir):
    """Write synthetic image datasets that each exceed ``MAX_BATCH_BYTES`` in a single task."""
    rng = np.random.default_rng(0)
    ids = np.arange(NUM_IMAGES)
    labels = (ids % 10).astype(np.int32)
    patterns = rng.integers(0, 200, (10, 784), np.int32)
    lines = []
    for file_id, name in enumerate(["train", "test"]):
        pixels = patterns[labels] + rng.integers(0, 20, (NUM_IMAGES, 784), np.int32)
        images = pa.table(dict(sample_id=ids, label=labels, pixels=to_lists(pixels)))
        pq.write_table(images, output_dir / f"digit_{name}.parquet")
        lines += [
            dict(
                file_id=file_id,
                byte_offset=4000 * n,
                dataset=name,
                line=",".join(map(str, row)),
            )
            for n, row in enumerate(np.column_stack([labels, pixels]).tolist())
        ]
    pq.write_table(pa.Table.from_pylist(lines), output_dir / "digit_lines.parquet")
    return str(output_dir)


def enforce_batch_size_limit(monkeypatch):
    """Fail on batches over ``MAX_BATCH_BYTES`` and on ``cogroup``, which loads two full groups."""
    map_in_arrow = DataFrame.mapInArrow
    arrow_udf = F.arrow_udf
    max_bytes = MAX_BATCH_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"A worker was handed {batch.nbytes} bytes at once")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    def checked_arrow_udf(func, return_type):
        return arrow_udf(lambda batch: func(check_batch_size(batch)), return_type)

    monkeypatch.setattr(DataFrame, "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(F, "arrow_udf", checked_arrow_udf)
    monkeypatch.setattr(GroupedData, "cogroup", None)
    # Skip repartitioning across cores to match the behavior for large inputs.
    monkeypatch.setattr("trendlearn.jobs.digits.spread", lambda df, *keys: df)
