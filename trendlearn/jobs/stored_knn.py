"""A persisted k-NN classifier whose predictions update incrementally as labelled images arrive.

PCA is fitted once. Each scored image's features and neighbours are stored, so an update searches
only the new batch and merges the results, without searching earlier training images again.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import KNN_DIMENSION, NUM_NEIGHBORS
from trendlearn.models.neighbor_index import PartitionedIndex, merge_neighbors
from trendlearn.models.neighbors import with_vote
from trendlearn.models.pca import Components, fit_components
from trendlearn.operators.distribution import spread
from trendlearn.operators.examples import usable_examples
from trendlearn.session import small_batches
from trendlearn.sources import paths
from trendlearn.sources.lines import LINE_KEY, read_lines
from trendlearn.sources.matrix_csv import parse_labeled_lines
from trendlearn.sources.quarantine import filter_valid_lines, rejected
from trendlearn.sources.tables import read_digits
from trendlearn.sources.versioned import VersionedTable
from trendlearn.workspace import materialize

# Composite key of a training image, also used to break distance ties: initial images sort first by
# ID, followed by images from later batches by file and offset.
_SAMPLE_ID_TYPE = (
    "struct<delivered: boolean, file_path: string, file_id: bigint, place: bigint>"
)
_NEIGHBORS_TYPE = (
    f"array<struct<squared_distance: double, sample_id: {_SAMPLE_ID_TYPE}, label: int>>"
)
_SCHEMAS = {
    "examples": f"sample_id {_SAMPLE_ID_TYPE}, label int, features array<double>",
    "queries": "sample_id bigint, features array<double>",
    "predictions": f"sample_id bigint, neighbors {_NEIGHBORS_TYPE}, prediction int",
    "rejected": "file_id bigint, byte_offset bigint, file_path string, line string, reason string",
}


class StoredClassifier:
    """A k-NN classifier persisted at ``path``. Concurrent writers are not supported.

    Version N of ``examples`` holds batch N, and version N of ``predictions`` is the state after
    applying it. A batch is committed once its examples are written, and predictions are updated
    afterwards. If that update is interrupted, the next call completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._examples, self._queries, self.predictions, self.rejected = (
            VersionedTable(spark, f"{path}/{name}", schema)
            for name, schema in _SCHEMAS.items()
        )

    def create(
        self, train_df: DataFrame, queries: DataFrame, dimension: int, k: int
    ) -> None:
        """Save the examples and score ``queries``. Fewer than two examples yield no predictions."""
        paths.require_absent(self._spark, self._path)
        components = fit_components(train_df, dimension)
        components.save(self._spark, f"{self._path}/components")
        settings = json.dumps({"dimension": dimension, "k": k})
        paths.write_text(self._spark, f"{self._path}/settings.json", settings)
        queries_to_score = queries.select("sample_id", "features").filter(
            F.lit(components.is_defined)
        )
        sample_id = _build_sample_id(False, F.lit(""), F.lit(0), F.col("sample_id"))
        examples = train_df.select(sample_id, "label", "features")
        self._commit(self._queries, components.project(queries_to_score), 0)
        self._commit(self._examples, components.project(examples), 0)
        self._catch_up()

    def add(self, lines: DataFrame) -> None:
        """Ingest unseen label-first lines, quarantine invalid ones and update the predictions."""
        components = Components.load(self._spark, f"{self._path}/components")
        parsed_df = materialize(
            parse_labeled_lines(spread(lines, *LINE_KEY)), "delivery"
        )
        # Text file IDs are reassigned in each batch, so only the path is a stable key.
        has_file_path = "file_path" in parsed_df.columns
        file_key = (
            (F.col("file_path"), F.lit(0))
            if has_file_path
            else (F.lit(""), F.col("file_id"))
        )
        sample_id = _build_sample_id(True, *file_key, F.col("byte_offset"))
        images = filter_valid_lines(parsed_df).select(
            sample_id, "label", F.col("pixels").alias("features")
        )
        existing_ids = (
            self._examples.appended().filter("sample_id.delivered").select("sample_id")
        )

        rejects = rejected(parsed_df).withColumn("file_path", file_key[0])
        quarantined_ids = self.rejected.appended().select(sample_id)
        new_rejects = rejects.withColumn("sample_id", sample_id).join(
            quarantined_ids, "sample_id", "anti"
        )
        self.rejected.commit(
            new_rejects.drop("sample_id"), self.rejected.last_version() + 1
        )
        new_examples = components.project(images).join(
            existing_ids, "sample_id", "anti"
        )
        self._commit(self._examples, new_examples, self._examples.last_version() + 1)
        self._catch_up()

    def changes(self) -> DataFrame:
        """Return each image's initial and current prediction and its count of added neighbours."""
        new_neighbors = F.filter(
            "neighbors", lambda neighbor: neighbor["sample_id"]["delivered"]
        )
        initial_df = self.predictions.snapshot(0).selectExpr(
            "sample_id", "prediction AS old_prediction"
        )
        current_df = self.predictions.snapshot().select(
            "sample_id",
            F.col("prediction").alias("new_prediction"),
            F.size(new_neighbors).alias("new_neighbors"),
        )
        return initial_df.join(current_df, "sample_id")

    def _catch_up(self) -> None:
        settings = json.loads(
            paths.read_text(self._spark, f"{self._path}/settings.json")
        )
        dimension = settings["dimension"]
        k = settings["k"]
        last_scored_version = self.predictions.last_version()
        for version in range(
            last_scored_version + 1, self._examples.last_version() + 1
        ):
            index = PartitionedIndex(self._examples.snapshot(version), dimension, k)
            previous_neighbors = self.predictions.snapshot(version - 1).drop(
                "prediction"
            )
            merged_neighbors = merge_neighbors(
                index.nearest(self._queries.snapshot(), k).union(previous_neighbors), k
            )
            predictions = with_vote(merged_neighbors).select(
                *merged_neighbors.columns, "prediction"
            )
            self._commit(self.predictions, predictions, version)

    def _commit(self, table: VersionedTable, df: DataFrame, version: int) -> None:
        with small_batches(self._spark):
            table.commit(df, version)


def create_classifier(
    spark: SparkSession,
    train_table_path: str,
    test_table_path: str,
    classifier_path: str,
    dimension: int = KNN_DIMENSION,
    k: int = NUM_NEIGHBORS,
) -> None:
    """Train and save a k-NN classifier along with its predictions for the valid test images."""
    tables = (read_digits(spark, path) for path in (train_table_path, test_table_path))
    StoredClassifier(spark, classifier_path).create(
        *map(usable_examples, tables), dimension, k
    )


def add_delivery(
    spark: SparkSession, delivery_path: str, classifier_path: str
) -> DataFrame:
    """Add a batch of label-first CSV files to a stored classifier and update its predictions.

    Adding a file is idempotent. Returns the initial and current predictions.
    """
    classifier = StoredClassifier(spark, classifier_path)
    classifier.add(read_lines(spark, delivery_path))
    return classifier.changes()


def _build_sample_id(
    is_incremental: bool, file_path: Column, file_id: Column, position: Column
) -> Column:
    return (
        F.struct(F.lit(is_incremental), file_path, file_id, position)
        .cast(_SAMPLE_ID_TYPE)
        .alias("sample_id")
    )
