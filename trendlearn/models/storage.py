"""Parquet persistence for models, whose size depends on features and classes, not row count."""

import dataclasses
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_SCHEMA = "name string, dtype string, shape array<bigint>, values array<double>"


class Storable:
    """Mixin that saves a dataclass of numbers and arrays as a table with one row per field."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, which must not exist."""
        arrays = {
            name: np.asarray(value) for name, value in dataclasses.asdict(self).items()
        }
        table = pa.table(
            {
                "name": list(arrays),
                "dtype": [array.dtype.name for array in arrays.values()],
                "shape": [array.shape for array in arrays.values()],
                "values": [array.ravel().astype(float) for array in arrays.values()],
            }
        )
        spark.createDataFrame(table, _SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        fields = {}
        for row in spark.read.schema(_SCHEMA).parquet(path).toArrow().to_pylist():
            array = np.array(row["values"]).astype(row["dtype"]).reshape(row["shape"])
            fields[row["name"]] = array if array.ndim else array.item()
        return cls(**fields)
