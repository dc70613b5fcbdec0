"""Read and write job output directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.operators.distribution import union_all
from trendlearn.sources import paths

REJECTED_DIR = "_rejected"
REPORT_DIR = "_report"


class JobOutput:
    """Output directory for a job's result, with ``_rejected`` and ``_report`` subdirectories.

    Spark and Hadoop skip names that start with an underscore, so reading the directory returns
    only the result. Fails before the job starts if the directory already exists.
    """

    def __init__(self, spark: SparkSession, path: str):
        paths.require_absent(spark, path)
        self._spark = spark
        self._path = path

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write the result as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self._path)
        return self._spark.read.schema(df.schema).parquet(self._path)

    def write_text(self, lines: DataFrame) -> None:
        """Write the ``line`` column as text, sorted by the remaining columns, if any."""
        sort_keys = lines.drop("line").columns
        (lines.orderBy(*sort_keys) if sort_keys else lines).select("line").write.text(
            self._path
        )

    def set_aside(self, rejected_lines: DataFrame) -> None:
        """Quarantine rejected lines under ``_rejected``. Call this after writing the result."""
        rejected_lines.hint("rebalance").write.parquet(f"{self._path}/{REJECTED_DIR}")

    def write_report(self, *sections: DataFrame) -> None:
        """Write short report sections to a single text file. Call this after writing the result."""
        lines = union_all(
            section.select(F.lit(section_index).alias("section"), "*")
            for section_index, section in enumerate(sections)
        )
        sorted_lines = lines.repartition(1).sortWithinPartitions(
            *lines.drop("line").columns
        )
        sorted_lines.select("line").write.text(f"{self._path}/{REPORT_DIR}")


def read_rejected(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the lines that a job quarantined."""
    return spark.read.parquet(*_list_part_files(spark, f"{output_path}/{REJECTED_DIR}"))


def read_report(spark: SparkSession, output_path: str) -> DataFrame:
    """Read a job's report lines in order. Returns an empty DataFrame if there is no report."""
    return (
        spark.read.text(_list_part_files(spark, f"{output_path}/{REPORT_DIR}"))
        .withColumn("serial", F.monotonically_increasing_id())
        .orderBy("_metadata.file_block_start", "serial")
        .select(F.col("value").alias("line"))
    )


def _list_part_files(spark: SparkSession, directory: str) -> list[str]:
    names = paths.child_names(spark, directory)
    return [f"{directory}/{name}" for name in names if name.startswith("part-")]
