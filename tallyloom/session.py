"""SparkSession defaults tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, microsecond timestamps have statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Large enough to broadcast the weights of a few models with a million hashed features.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Rows are small but expensive to process, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every Column costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    partitions_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    # Cached tables and streaming state are never coalesced; 200 tasks per stage overload one host.
    if sc.master.startswith("local") and spark.conf.get(partitions_key, None) is None:
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark
