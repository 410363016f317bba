"""Damage records and severely damaged insured units, appended as rows arrive.

Severe units go to a Parquet file sink, whose commit log makes every batch land exactly
once. De-duplicated damage rows are written per batch under ``batch_id=<n>``, which a
replayed batch overwrites, so a row is never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.damage import severe_insured_units
from crashlens.schemas import TABLE_COLUMNS
from crashlens.streaming.runner import BATCH, BatchWriter, prefer_rocksdb_state, run_to_completion, start
from crashlens.streaming.sightings import new_keys, sightings
from crashlens.streaming.sources import extract_files, stream_extract
from crashlens.workspace import new_work_dir


def start_damage_dedup(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct damage row once, however late a repeat arrives.

    Each distinct row (all columns, NULLs equal) is a key of
    :func:`crashlens.streaming.sightings.sightings`, and is written in the batch that first
    sees it. The state grows with the number of distinct rows and has no time bound; keep it
    in RocksDB.
    """
    columns = [name for name, _ in TABLE_COLUMNS["crash_damage"]]
    seen = sightings(stream_extract(spark, source, "crash_damage", max_files_per_trigger), columns)
    writer = seen.writeStream.outputMode("update").foreachBatch(_append_first_sightings(output))
    return start(writer, checkpoint, trigger)


def _append_first_sightings(output: str) -> BatchWriter:
    def write(batch: DataFrame, batch_id: int) -> None:
        new_keys(batch).write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return write


def read_deduplicated_damage(spark: SparkSession, output: str) -> DataFrame:
    """Every distinct damage row written so far."""
    return spark.read.parquet(output).drop(BATCH)


def start_severe_insured_units(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving unit row that is insured and damaged above level 4."""
    rows = severe_insured_units(stream_extract(spark, source, "crash_unit", max_files_per_trigger))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output)
    return start(writer, checkpoint, trigger)


def stream_damage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct damaged-property row, written once as the damage extract streams in."""
    prefer_rocksdb_state(spark)
    work = new_work_dir(spark, "stream_damage_dedup")
    run_to_completion(
        start_damage_dedup(spark, extract_files(data_dir, "crash_damage"), f"{work}/checkpoint", f"{work}/result")
    )
    return read_deduplicated_damage(spark, f"{work}/result")


def stream_severe_insured_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured, severely damaged unit rows, appended as unit rows stream in."""
    work = new_work_dir(spark, "stream_severe_insured_units")
    run_to_completion(
        start_severe_insured_units(
            spark, extract_files(data_dir, "crash_unit"), f"{work}/checkpoint", f"{work}/result"
        )
    )
    return spark.read.parquet(f"{work}/result")


STREAM_DAMAGE_DEDUP_SQL = "SELECT DISTINCT CRASH_ID, DAMAGED_PROPERTY FROM crash_damage"
