"""The per-crash summary, maintained incrementally from four extract streams.

Rows of all four extracts are turned into per-crash contributions (the same ones the batch
summary folds) and aggregated per crash in checkpointed state. Each batch emits the full
current summary of every crash it touched, which is upserted into the summary table, so a
crash never has two rows and a replayed batch changes nothing. The table is partitioned by
blocks of consecutive crash ids: new crashes land in the newest blocks, and a late row
rewrites only its own block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.profiles import crash_contributions, summarize_contributions
from crashlens.streaming.runner import prefer_rocksdb_state, run_to_completion, start
from crashlens.streaming.sources import extract_files, stream_extract
from crashlens.streaming.upsert import key_block, read_upserted, upsert_into
from crashlens.workspace import new_work_dir

# Crash ids per partition of the summary table.
CRASH_BLOCK = 100_000


def start_crash_summary_upsert(
    spark: SparkSession,
    sources: dict[str, str],
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the crash summary table at ``output`` from the four extract sources.

    ``sources`` maps each table name (``crash_unit``, ``crash_person``, ``crash_charge``,
    ``crash_damage``) to the folder or pattern where its files arrive.
    """
    streams = {t: stream_extract(spark, s, t, max_files_per_trigger) for t, s in sources.items()}
    contributions = crash_contributions(
        streams["crash_unit"], streams["crash_person"], streams["crash_charge"], streams["crash_damage"]
    )
    upsert = upsert_into(output, ["CRASH_ID"], key_block("CRASH_ID", CRASH_BLOCK))
    writer = summarize_contributions(contributions).writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, trigger)


def stream_crash_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-crash summary table, upserted as rows of all four extracts stream in."""
    prefer_rocksdb_state(spark)
    work = new_work_dir(spark, "stream_crash_summary_upsert")
    sources = {t: extract_files(data_dir, t) for t in ("crash_unit", "crash_person", "crash_charge", "crash_damage")}
    run_to_completion(start_crash_summary_upsert(spark, sources, f"{work}/checkpoint", f"{work}/result"))
    return read_upserted(spark, f"{work}/result")
