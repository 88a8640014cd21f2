"""Session settings sized for the data a job reads.

The jobs never create sessions; this helper only computes settings a caller
passes to ``SparkSession.builder.config`` (or ``spark.conf.set`` for the SQL
ones) before running them on a cluster.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


def cluster_settings(executors: int, cores_per_executor: int,
                     executor_memory_gb: float, target_partition_mib: int = 256,
                     shuffle_bytes: int = 0) -> dict[str, str]:
    """Settings for a job on ``executors`` x ``cores_per_executor`` cores.

    * Scan splits of ``target_partition_mib`` keep each read task's working
      set well inside its share of executor memory.
    * The initial shuffle partition count covers ``shuffle_bytes``, what the
      largest shuffle of the job moves, and is at least three waves of all
      cores.  It does not follow the input, most of which an aggregate never
      shuffles; adaptive execution then merges
      small partitions (advisory size) and splits skewed ones, so a key
      holding a large share of the rows does not become one huge task.
    * Broadcasts planned from static estimates stay small (10 MiB); larger
      ones are decided at run time from measured shuffle sizes, capped at a
      size every executor can hold many times over.  Beyond that, joins stay
      sort-merge joins.
    """
    cores = max(1, executors * cores_per_executor)
    per_core_mib = executor_memory_gb * 1024 / max(1, cores_per_executor)
    split_mib = int(min(target_partition_mib, max(32, per_core_mib / 4)))
    partitions = max(3 * cores, math.ceil(shuffle_bytes / (split_mib * MIB)))
    broadcast_mib = int(min(256, max(10, executor_memory_gb * 1024 / 64)))
    return {
        "spark.sql.files.maxPartitionBytes": f"{split_mib}m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{split_mib}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{broadcast_mib}m",
        "spark.sql.session.timeZone": "UTC",
    }


def streaming_settings(cores: int) -> dict[str, str]:
    """Settings for a stateful stream, to be set before its first run.

    The checkpoint fixes the number of state partitions, and each one costs a
    task and a state store per batch, so there is one per core and no more.
    State lives in RocksDB, off the JVM heap.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(1, cores)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
