from pyspark.sql import SparkSession


def create_local_session(checkpoint_dir):
    """Create a local SparkSession with a non-UTC time zone to catch time-zone-dependent results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("trendlearn tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
