"""Keyed upserts into a Parquet table, one micro-batch at a time.

Spark's plain Parquet tables have no MERGE. A keyed table is instead stored partitioned by
a partition value derived from its key. For each batch of changed rows (each carrying the
full current values of its key, as a streaming aggregation in update mode emits them):

1. the changed rows are stored once (the batch is not recomputed);
2. the touched partitions are read, rows of changed keys dropped, the changed rows added, and
   the result stored in the batch's staging folder;
3. the staged partitions replace the table's touched ones (dynamic partition overwrite).

Only touched partitions are rewritten. Choose the partition value so that a batch touches
few of them: for keys that grow over time, such as crash ids, a range block of the key
(:func:`key_block`) keeps new rows in the newest blocks; for small tables a hash bucket
(:func:`hash_bucket`) is enough. A batch stopped while it replaces partitions is completed on
replay from its staged result, so no row is lost with a half-replaced partition. Staged results
are named by stream and batch: a stream with a new checkpoint starts at batch 0 again and must
not find the result of another one. A run removes what it staged once the next batch is in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.streaming.runner import BatchWriter
from crashlens.workspace import files_match, remove_folder

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64

Partitioner = Callable[[], Column]


def hash_bucket(key: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Partitioner:
    """Partition by a stable hash of the key into ``buckets`` buckets."""
    return lambda: F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def key_block(column: str, width: int) -> Partitioner:
    """Partition by consecutive ranges of ``width`` values of an integer key."""
    return lambda: F.floor(F.col(column) / width).cast("long")


def upsert_batch(
    changes: DataFrame,
    table: str,
    key: Sequence[str],
    partition: Partitioner | None = None,
    batch_id: int | str | None = None,
) -> str:
    """Replace or insert the rows of ``changes`` (unique per ``key``) in the table at ``table``.

    A batch that is replayed under the same ``batch_id`` publishes its finished merge again.
    Returns the folder that holds the staged result.
    """
    spark = changes.sparkSession
    key = list(key)
    partition = partition or hash_bucket(key)
    staging = f"{table}/_staging/{uuid.uuid4().hex if batch_id is None else batch_id}"
    if not files_match(spark, f"{staging}/merged/_SUCCESS"):
        changes.withColumn(BUCKET, partition()).write.mode("overwrite").parquet(f"{staging}/changes")
        changed = spark.read.parquet(f"{staging}/changes")
        lowest, highest = changed.agg(F.min(BUCKET), F.max(BUCKET)).first()
        if lowest is None:
            return staging
        merged = changed
        if files_match(spark, f"{table}/{BUCKET}=*"):
            touched = changed.select(BUCKET).distinct()
            # The bounds let Spark skip the folders of all other partitions.
            current = spark.read.parquet(table).where(F.col(BUCKET).between(lowest, highest))
            current = current.join(touched, BUCKET, "left_semi")
            merged = current.join(changed.select(*key), key, "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{staging}/merged")
    (
        spark.read.parquet(f"{staging}/merged")
        .repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table)
    )
    return staging


def _stream_id(batch: DataFrame) -> str:
    """The id that a stream keeps in its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def upsert_into(table: str, key: Sequence[str], partition: Partitioner | None = None) -> BatchWriter:
    """A ``foreachBatch`` writer that upserts each batch into ``table`` by ``key``."""
    staged: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # The latest staged result stays, in case its batch is replayed.
        staged.append(upsert_batch(batch, table, key, partition, f"{_stream_id(batch)}-{batch_id}"))
        while len(staged) > 1:
            remove_folder(batch.sparkSession, staged.pop(0))

    return write


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of an upserted table, without its bucket column; none if no batch had any."""
    if files_match(spark, f"{table}/{BUCKET}=*"):
        return spark.read.parquet(table).drop(BUCKET)
    return spark.read.parquet(f"{table}/_staging/*/changes").drop(BUCKET)
