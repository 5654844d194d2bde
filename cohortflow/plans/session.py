"""Session settings the jobs are designed for on a large cluster.

The jobs rely on adaptive execution to coalesce small shuffle partitions, split skewed
join partitions and switch joins to broadcast only when a side measures small. Scan
splits and shuffle partitions are sized so a task handles a few hundred megabytes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def cluster_settings(shuffle_partitions: int = 8000) -> dict[str, str]:
    """Settings for a large cluster; ``shuffle_partitions`` is the pre-coalescing upper bound."""
    return {**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions)}


def apply(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """Apply runtime SQL settings to an existing session (static ones belong on the builder)."""
    for k, v in (settings or CLUSTER_SETTINGS).items():
        spark.conf.set(k, v)
    return spark
