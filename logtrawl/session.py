"""Session settings the jobs are designed for, as an opt-in helper."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target size of one shuffle partition after aggregation (AQE coalesces to it).
PARTITION_BYTES = 256 * 1024 * 1024


def configure(spark: SparkSession, input_bytes: int | None = None, streaming_state: bool = True) -> dict:
    """Apply the settings the jobs assume and return what was set.

    * AQE on, with partition coalescing and skew-join splitting, so a hot app or
      a hot search filter is split at run time instead of stalling one task.
    * ``spark.sql.shuffle.partitions`` sized from the input (about one
      partition per 256 MB, at least two per core) when ``input_bytes`` is
      given; AQE then merges the small ones.
    * Input splits of at most 128 MB.
    * RocksDB state for streams, whose de-duplication and count state can
      outgrow executor memory on a large feed.

    A stream fixes its number of state partitions to
    ``spark.sql.shuffle.partitions`` when it first starts (the checkpoint
    keeps it), so size that setting for the state before starting a stream,
    not for the largest batch input: thousands of state partitions cost memory
    and files on every micro-batch.
    """
    cores = spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 4),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(max(2 * cores, math.ceil(input_bytes / PARTITION_BYTES)))
    if streaming_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
