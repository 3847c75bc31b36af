"""Create Spark sessions tuned for this library. All jobs also run on any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single feature matrix generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_session() -> SparkSession:
    """Return a session whose master, memory and checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("anchorline").config(map=SPARK_CONF).getOrCreate()
    )


def create_local_session(
    cores: int | str = "*", driver_memory: str = "8g"
) -> SparkSession:
    """Return a local-mode session with minimal logging, for tests and small datasets."""
    local_conf = {
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": "8",
        # Every sort and aggregation in a task first zeroes a memory page, which is up to 64 MB by default.
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("anchorline")
    spark = builder.config(map=SPARK_CONF | local_conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
