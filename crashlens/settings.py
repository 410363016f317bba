"""Session settings the jobs are designed for.

The analyses leave partition counts to adaptive execution: start with many shuffle
partitions and let Spark coalesce small ones, split skewed ones, and turn joins against
small runtime results into broadcast joins. These settings are independent of data size;
``shuffle_partitions_for`` sizes the initial shuffle partition count from the input volume.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition after coalescing, and per scan split.
PARTITION_BYTES = 256 * 1024 * 1024

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.parquet.filterPushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input: one per ``partition_bytes``.

    The input size is an upper bound on what a shuffle of pruned, partially aggregated rows
    carries, so partitions start no larger than ``partition_bytes``; adaptive execution then
    merges the small ones.
    """
    return max(minimum, math.ceil(input_bytes / partition_bytes))


def apply_adaptive_settings(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set the adaptive-execution settings, and shuffle partitions when the input size is known."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
