"""Reader for separate pixel and label files that are aligned by line number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.digits import NUM_PIXELS
from trendlearn.operators.distribution import spread
from trendlearn.operators.ordering import number_lines
from trendlearn.sources.lines import (
    LINE_KEY,
    read_line_sets,
    require_matching_file_counts,
)
from trendlearn.sources.matrix_csv import parse_label_lines, parse_pixel_lines
from trendlearn.sources.quarantine import filter_valid_lines, rejected
from trendlearn.workspace import checkpoint


class SplitFiles:
    """Pairs the n-th line of each pixel file with the n-th line of the label file of the same id.

    Invalid lines keep their line numbers, so they never misalign later labels. Line numbers are
    computed from the line keys, which keeps the wide raw pixel lines out of all joins.
    """

    def __init__(self, pixel_lines: DataFrame, label_lines: DataFrame):
        self._pixel_lines = pixel_lines
        self._labels = parse_label_lines(label_lines)
        pixel_keys = pixel_lines.withColumn("is_pixels", F.lit(True))
        label_keys = self._labels.withColumn("is_pixels", F.lit(False))
        keys = label_keys.unionByName(pixel_keys, allowMissingColumns=True)
        path = (
            F.col("file_path")
            if "file_path" in keys.columns
            else F.lit(None).cast("string")
        )
        # The path is only needed for reporting, so keep it on just the first line of each file.
        first_line_path = F.when(F.col("byte_offset") == 0, path).alias("file_path")
        self._keys = checkpoint(
            keys.select(*LINE_KEY, "is_pixels", "label", first_line_path)
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        train_pixels_path: str,
        train_labels_path: str,
        test_pixels_path: str,
        test_labels_path: str,
    ) -> "SplitFiles":
        """Read the training and test sets.

        Pixel and label file counts must match, as a missing file would misalign all later labels.
        """
        require_matching_file_counts(spark, train_pixels_path, train_labels_path)
        require_matching_file_counts(spark, test_pixels_path, test_labels_path)
        return cls(
            spread(
                read_line_sets(spark, train_pixels_path, test_pixels_path), *LINE_KEY
            ),
            read_line_sets(spark, train_labels_path, test_labels_path),
        )

    def alignment(self) -> DataFrame:
        """Map each pixel line key to its ``line_no`` and ``label`` (null if invalid or missing)."""
        pixel_offset = F.max(F.when(F.col("is_pixels"), F.col("byte_offset")))
        return (
            number_lines(self._keys, file_key=["file_id", "is_pixels"])
            .groupBy("file_id", "line_no")
            .agg(pixel_offset.alias("byte_offset"), F.max("label").alias("label"))
            .filter(F.col("byte_offset").isNotNull())
        )

    def parsed_images(self, width: int = NUM_PIXELS) -> DataFrame:
        """Parse every pixel line. Reduce the row width before joining with :meth:`alignment`."""
        return parse_pixel_lines(self._pixel_lines, width)

    def rejected_labels(self) -> DataFrame:
        """Return the label lines that failed validation."""
        return rejected(self._labels)

    def lengths(self) -> DataFrame:
        """Return the line counts of each file pair, with ``aligned`` true if they match."""
        is_pixels = F.col("is_pixels")
        return (
            self._keys.groupBy("file_id")
            .agg(
                F.count_if(is_pixels).alias("pixel_count"),
                F.count_if(~is_pixels).alias("label_count"),
                F.max(F.when(is_pixels, F.col("file_path"))).alias("file_path"),
            )
            .withColumn("aligned", F.col("pixel_count") == F.col("label_count"))
        )

    def check(self, width: int = NUM_PIXELS) -> DataFrame:
        """Return the counts from :meth:`lengths` with the number of valid image-label pairs."""
        valid_pair_counts = (
            filter_valid_lines(self.parsed_images(width))
            .join(self.alignment(), list(LINE_KEY), "left")
            .groupBy("file_id")
            .agg(F.count("label").alias("usable_pairs"))
        )
        return (
            self.lengths()
            .join(valid_pair_counts, "file_id", "left")
            .fillna(0, "usable_pairs")
            .select("file_id", "pixel_count", "label_count", "usable_pairs", "aligned")
        )
