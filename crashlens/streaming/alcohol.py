"""Alcohol-positive persons per driver ZIP, kept current as person rows arrive.

A streaming aggregation keeps one count per ZIP in checkpointed state; each batch emits the
ZIPs it changed, which are upserted into the result table by ZIP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.predicates import is_alcohol_positive
from crashlens.streaming.runner import prefer_rocksdb_state, run_to_completion, start
from crashlens.streaming.sources import extract_files, stream_extract
from crashlens.streaming.upsert import read_upserted, upsert_into
from crashlens.workspace import new_work_dir

ZIP = "DRVR_ZIP"


def alcohol_positive_by_zip(person: DataFrame) -> DataFrame:
    """Alcohol-positive person rows per non-NULL driver ZIP (batch or streaming)."""
    return (
        person.where(is_alcohol_positive() & F.col(ZIP).isNotNull())
        .groupBy(ZIP)
        .agg(F.count(F.lit(1)).alias("positive"))
    )


def start_alcohol_zip_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-ZIP positive counts of the person files at ``source`` in the table ``output``."""
    counts = alcohol_positive_by_zip(stream_extract(spark, source, "crash_person", max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_into(output, [ZIP]))
    return start(writer, checkpoint, trigger)


def stream_alcohol_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alcohol-positive person rows per driver ZIP, kept current as person rows stream in."""
    prefer_rocksdb_state(spark)
    work = new_work_dir(spark, "stream_alcohol_zip_counts")
    run_to_completion(
        start_alcohol_zip_counts(spark, extract_files(data_dir, "crash_person"), f"{work}/checkpoint", f"{work}/result")
    )
    return read_upserted(spark, f"{work}/result")


STREAM_ALCOHOL_ZIP_COUNTS_SQL = """
SELECT DRVR_ZIP, count(*) AS positive FROM crash_person
WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP
"""
