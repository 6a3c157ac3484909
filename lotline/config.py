"""Session settings for running the jobs on a large cluster.

The plans rely on Catalyst and adaptive execution rather than hand-tuned
partition counts; these settings size the shuffles so partitions fit in
executor memory at any scale and let AQE split skewed join keys.
"""

from __future__ import annotations


def cluster_conf(total_cores: int, partition_mb: int = 256, broadcast_mb: int = 64) -> dict:
    """Spark settings for a cluster with ``total_cores`` executor cores.

    * shuffle partitions start at three per core; AQE coalesces small ones to
      about ``partition_mb`` and splits skewed join partitions;
    * scans split files into ``partition_mb`` pieces;
    * a join side is broadcast only when its measured size is under
      ``broadcast_mb`` (the lot master broadcasts while small and falls back to
      a sort-merge join as it grows).
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, total_cores * 3)),
        "spark.sql.files.maxPartitionBytes": f"{partition_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(builder, total_cores: int, **kw):
    """Apply :func:`cluster_conf` to a ``SparkSession.builder``."""
    for k, v in cluster_conf(total_cores, **kw).items():
        builder = builder.config(k, v)
    return builder
