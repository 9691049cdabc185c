"""Spark session for running the jobs from the command line or in tests.

On a cluster the session comes from the platform; jobs only read settings
from it. This builder exists for local runs: it turns on adaptive execution
(runtime coalescing of shuffle partitions, skew-join splitting, and switching
to broadcast joins when a shuffled side turns out small) and pins nothing that
changes results, since every job is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large clusters. Adaptive execution starts from many shuffle
# partitions and merges them to the advisory size, splits skewed partitions
# (a busy host can hold a large share of all samples), and the RocksDB state
# store keeps streaming de-duplication state off the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]",
    app_name: str = "fleetstats",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
