"""Reports that turn a survivor into a death or back, while person reports arrive.

Reports come in any order, so one that arrives late can fall between two others and change what
both of them say. The job therefore keeps the dated outcomes of each person; a batch works out
the changes of the persons it touched anew and replaces theirs in the result table. A person
has a handful of reports, which are held together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.schemas import PERSON_KEY
from crashlens.streaming.runner import prefer_rocksdb_state, run_to_completion, start
from crashlens.streaming.sources import extract_files, stream_extract
from crashlens.streaming.summary import CRASH_BLOCK
from crashlens.streaming.upsert import key_block, read_upserted, upsert_into
from crashlens.workspace import new_work_dir


def outcome_changes(report: DataFrame) -> DataFrame:
    """Per person the reports that say otherwise than the one before, as an array (batch or streaming).

    Reports without a death count are passed over.
    """
    outcome = F.struct("REPORT_DATE", "REPORT_ID", (F.col("DEATH_CNT") > 0).alias("killed"))
    persons = report.where("DEATH_CNT IS NOT NULL").groupBy(*PERSON_KEY).agg(F.sort_array(F.collect_set(outcome)).alias("_all"))
    pairs = F.arrays_zip(
        F.slice("_all", F.lit(2), F.greatest(F.size("_all") - 1, F.lit(0))).alias("now"), F.col("_all").alias("before")
    )
    changed = F.filter(pairs, lambda p: p["now"]["killed"] != p["before"]["killed"])
    return persons.select(*PERSON_KEY, F.transform(changed, _change).alias("changes"))


def _change(pair: Column) -> Column:
    now, before = pair["now"], pair["before"]
    days = F.timestamp_diff("DAY", before["REPORT_DATE"], now["REPORT_DATE"]).cast("int")
    return F.struct(now["REPORT_ID"].alias("REPORT_ID"), now["killed"].alias("killed"), days.alias("days"))


def start_changed_outcomes(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the changed outcomes of every person reported at ``source`` in the table ``output``."""
    changes = outcome_changes(stream_extract(spark, source, "crash_person_report", max_files_per_trigger))
    upsert = upsert_into(output, PERSON_KEY, key_block("CRASH_ID", CRASH_BLOCK))
    return start(changes.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def read_changed_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """One row per report that changed a person's outcome, as of what has been processed."""
    changes = read_upserted(spark, output).select(*PERSON_KEY, F.explode("changes").alias("_change"))
    return changes.select("_change.REPORT_ID", *PERSON_KEY, "_change.killed", "_change.days")


def stream_changed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that changed a person's outcome, after all person reports have streamed in."""
    prefer_rocksdb_state(spark)
    work = new_work_dir(spark, "stream_changed_outcomes")
    source = extract_files(data_dir, "crash_person_report")
    run_to_completion(start_changed_outcomes(spark, source, f"{work}/checkpoint", f"{work}/result"))
    return read_changed_outcomes(spark, f"{work}/result")


STREAM_CHANGED_OUTCOMES_SQL = """
WITH outcomes AS (
    SELECT REPORT_ID, CRASH_ID, UNIT_NBR, PRSN_NBR, REPORT_DATE, DEATH_CNT > 0 AS killed,
           lag(killed) OVER person AS killed_before, lag(REPORT_DATE) OVER person AS date_before
    FROM crash_person_report WHERE DEATH_CNT IS NOT NULL
    WINDOW person AS (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY REPORT_DATE, REPORT_ID)
)
SELECT REPORT_ID, CRASH_ID, UNIT_NBR, PRSN_NBR, killed, CAST(date_sub('day', date_before, REPORT_DATE) AS INTEGER) AS days
FROM outcomes WHERE killed <> killed_before
"""
