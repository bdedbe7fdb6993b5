"""SparkSession configuration tuned for the library's jobs. Results do not depend on it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on AQE to split skewed partitions and to broadcast based on runtime size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Duplicate rows compress well in a shuffle, so partition sizes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Repeated names in fact rows compress well, so a small file may be too large to broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # JSON compresses up to 20x on disk, so even a few row groups justify a separate task.
    "spark.sql.files.openCostInBytes": "256k",
    # History is partitioned by day, and listing a few years of partitions needs no Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Response bodies can be megabytes each, and a full batch (default 4,096 rows) is held in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A merge has many small stages; cache their generated code so repeated merges don't recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `conf_overrides` applied on top of `DEFAULT_SPARK_CONF`.

    All other settings come from `spark-submit`.
    """
    builder = SparkSession.builder.appName("adledger")
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()
