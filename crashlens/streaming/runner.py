"""Starting, finishing and writing the results of streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

# Trigger that processes everything available now, in as many batches as the source limits
# allow, and then stops. Pass another trigger (e.g. {"processingTime": "1 minute"}) to run
# continuously.
AVAILABLE_NOW = {"availableNow": True}

BatchWriter = Callable[[DataFrame, int], None]


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to shared storage).

    Jobs whose state grows with the data — all crashes seen, all distinct rows — need it;
    the in-memory default holds every key on the executor heap. An explicit choice of
    provider in the session is left alone.
    """
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", DEFAULT_PROVIDER)
    if current == DEFAULT_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its progress in ``checkpoint``; by default process what is available."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


BATCH = "batch_id"


def store_each_batch(output: str) -> BatchWriter:
    """A batch writer that stores each batch's result under ``<output>/batch_id=<n>``.

    A replayed batch overwrites its own folder, and readers of earlier batches are never
    disturbed by a write in progress.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return write


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """The most recent complete result stored by :func:`store_each_batch` at ``output``."""
    stored = spark.read.parquet(output)
    latest = stored.agg(F.max(BATCH).alias(BATCH))
    return stored.join(latest, BATCH, "left_semi").drop(BATCH)

