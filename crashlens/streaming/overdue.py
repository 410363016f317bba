"""Crashes without a person report within 30 days, while crashes and reports arrive.

Crashes and reports come in any order and with any delay, so the job keeps, for each crash, its
date and the earliest and latest report seen so far. A late report then takes its crash off
the list or fills in how long it took. The result table holds these few values per crash; what
is overdue is decided when it is read, as that depends on how far the reports have come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.streaming.runner import prefer_rocksdb_state, run_to_completion, start
from crashlens.streaming.sources import extract_files, stream_extract
from crashlens.streaming.summary import CRASH_BLOCK
from crashlens.streaming.upsert import key_block, read_upserted, upsert_into
from crashlens.workspace import new_work_dir

DEADLINE_DAYS = 30


def report_times(event: DataFrame, report: DataFrame) -> DataFrame:
    """Per crash: its date, and its first and last report (batch or streaming)."""
    none = F.lit(None).cast("timestamp_ntz")
    dates = event.select("CRASH_ID", "CRASH_DATE", none.alias("REPORT_DATE"))
    return (
        dates.unionByName(report.select("CRASH_ID", none.alias("CRASH_DATE"), "REPORT_DATE"))
        .groupBy("CRASH_ID")
        .agg(
            F.max("CRASH_DATE").alias("CRASH_DATE"),
            F.min("REPORT_DATE").alias("first_report"),
            F.max("REPORT_DATE").alias("last_report"),
        )
    )


def overdue_crashes(times: DataFrame) -> DataFrame:
    """Crashes whose deadline has passed without a report, and the days until their first report if it came later.

    A deadline has passed once any crash has a report dated after it.
    """
    deadline = F.col("CRASH_DATE") + F.make_dt_interval(F.lit(DEADLINE_DAYS))
    latest = times.agg(F.max("last_report")).scalar()
    overdue = times.where((deadline < latest) & (F.col("first_report").isNull() | (F.col("first_report") > deadline)))
    days = F.timestamp_diff("DAY", F.col("CRASH_DATE"), F.col("first_report")).cast("int")
    return overdue.select("CRASH_ID", days.alias("first_report_days"))


def start_overdue_reports(
    spark: SparkSession,
    sources: dict[str, str],
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the report times of every crash in the table ``output``.

    ``sources`` maps ``crash_event`` and ``crash_person_report`` to where their files arrive.
    """
    streams = {t: stream_extract(spark, s, t, max_files_per_trigger) for t, s in sources.items()}
    times = report_times(streams["crash_event"], streams["crash_person_report"])
    upsert = upsert_into(output, ["CRASH_ID"], key_block("CRASH_ID", CRASH_BLOCK))
    return start(times.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def read_overdue_reports(spark: SparkSession, output: str) -> DataFrame:
    """The crashes that are overdue as of what has been processed."""
    return overdue_crashes(read_upserted(spark, output))


def stream_overdue_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes without a person report within 30 days, after both tables have streamed in."""
    prefer_rocksdb_state(spark)
    work = new_work_dir(spark, "stream_overdue_reports")
    sources = {t: extract_files(data_dir, t) for t in ("crash_event", "crash_person_report")}
    run_to_completion(start_overdue_reports(spark, sources, f"{work}/checkpoint", f"{work}/result"))
    return read_overdue_reports(spark, f"{work}/result")


STREAM_OVERDUE_REPORTS_SQL = """
WITH first_reports AS (SELECT CRASH_ID, min(REPORT_DATE) AS first_report FROM crash_person_report GROUP BY CRASH_ID)
SELECT CRASH_ID, CAST(date_sub('day', CRASH_DATE, first_report) AS INTEGER) AS first_report_days
FROM crash_event LEFT JOIN first_reports USING (CRASH_ID)
WHERE (first_report IS NULL OR first_report > CRASH_DATE + INTERVAL 30 DAY)
  AND CRASH_DATE + INTERVAL 30 DAY < (SELECT max(REPORT_DATE) FROM crash_person_report)
"""
