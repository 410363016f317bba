"""Male fatalities kept current while person rows arrive.

``start_male_fatalities`` keeps the count of dead-male person rows (repeats count, as in
the batch analysis); after each batch the output holds the updated one-row result.
``start_male_fatality_crashes`` keeps the number of distinct crashes with a dead male. Each
qualifying crash is remembered in checkpointed state with the batch time it was first and
last seen; a crash whose two times are equal is new in that batch. Each batch stores how
many new crashes it found, and the current answer is their sum, so repeats and late
amendments never count twice. The per-crash state is a streaming aggregation, so the rows
of a large pile-up crash collapse inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.predicates import died, is_male
from crashlens.plans.fatalities import RESULT, male_fatality_rows
from crashlens.streaming.runner import (
    BATCH,
    BatchWriter,
    prefer_rocksdb_state,
    read_latest,
    run_to_completion,
    start,
    store_each_batch,
)
from crashlens.streaming.sightings import new_keys, sightings
from crashlens.streaming.sources import extract_files, stream_extract
from crashlens.workspace import new_work_dir


def male_fatality_crash_sightings(person: DataFrame) -> DataFrame:
    """Per crash with a dead male: the first and last batch time it was seen (streaming)."""
    return sightings(person.where(died() & is_male()), ["CRASH_ID"])


def _store_new_crash_count(output: str) -> BatchWriter:
    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_keys(batch).agg(F.count(F.lit(1)).alias("new_crashes"))
        new.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    return write


def read_male_fatality_crashes(spark: SparkSession, output: str) -> DataFrame:
    """The current number of distinct crashes with a dead male: new crashes summed over batches."""
    return spark.read.parquet(output).agg(F.coalesce(F.sum("new_crashes"), F.lit(0)).cast("long").alias(RESULT))


def start_male_fatalities(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the dead-male person-row count of the person files at ``source`` in ``output``."""
    counts = male_fatality_rows(stream_extract(spark, source, "crash_person", max_files_per_trigger))
    writer = counts.writeStream.outputMode("complete").foreachBatch(store_each_batch(output))
    return start(writer, checkpoint, trigger)


def start_male_fatality_crashes(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the number of distinct crashes with a dead male at ``output``."""
    sightings = male_fatality_crash_sightings(stream_extract(spark, source, "crash_person", max_files_per_trigger))
    writer = sightings.writeStream.outputMode("update").foreachBatch(_store_new_crash_count(output))
    return start(writer, checkpoint, trigger)


def stream_male_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-male person rows, counted as the person extract streams in; the latest one-row result."""
    work = new_work_dir(spark, "stream_male_fatalities")
    run_to_completion(
        start_male_fatalities(spark, extract_files(data_dir, "crash_person"), f"{work}/checkpoint", f"{work}/result")
    )
    return read_latest(spark, f"{work}/result")


def stream_male_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes with a dead male, kept current as person rows stream in; one row."""
    prefer_rocksdb_state(spark)
    work = new_work_dir(spark, "stream_male_fatality_crashes")
    run_to_completion(
        start_male_fatality_crashes(
            spark, extract_files(data_dir, "crash_person"), f"{work}/checkpoint", f"{work}/result"
        )
    )
    return read_male_fatality_crashes(spark, f"{work}/result")


# The final results equal the batch analyses over the whole person extract.
STREAM_MALE_FATALITIES_SQL = """
SELECT count(*) AS total_number_crashes
FROM crash_person WHERE DEATH_CNT > 0 AND PRSN_GNDR_ID = 'MALE'
"""

STREAM_MALE_FATALITY_CRASHES_SQL = """
SELECT count(DISTINCT CRASH_ID) AS total_number_crashes
FROM crash_person WHERE DEATH_CNT > 0 AND PRSN_GNDR_ID = 'MALE'
"""
