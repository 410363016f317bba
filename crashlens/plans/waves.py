"""Runs of crashes that follow closely upon each other among the drivers of one area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.jobs import on_extracts

#: A run goes on as long as the next crash comes within this many hours.
HOURS_APART = 6


def crash_waves_by_zip(event: DataFrame, person: DataFrame, hours: int = HOURS_APART) -> DataFrame:
    """Runs of two or more crashes of drivers from one ZIP, as ice, fog or a big event cause them.

    Each crash follows the one before it within ``hours``, these included. A crash counts once
    for each ZIP of its drivers. ZIP+4 counts as its ZIP; persons without a ZIP of five digits
    and crashes without a known time are left out.

    Crashes are counted per ZIP and time before runs are formed. Times are whole minutes, so a
    ZIP has no more rows than the calendar has minutes, however many crashes it has.
    """
    area = F.regexp_extract(F.trim("DRVR_ZIP"), r"^([0-9]{5})(-[0-9]{4})?$", 1)
    crashes = person.select(area.alias("zip"), "CRASH_ID").where("zip <> ''").distinct()
    timed = crashes.join(event.where("CRASH_DATE IS NOT NULL"), "CRASH_ID").groupBy("zip", "CRASH_DATE").agg(F.count(F.lit(1)).alias("n"))
    runs = timed.groupBy("zip", F.session_window("CRASH_DATE", f"{hours} hours")).agg(
        F.min("CRASH_DATE").alias("first_crash"), F.max("CRASH_DATE").alias("last_crash"), F.sum("n").alias("crashes")
    )
    return runs.where("crashes > 1").select("zip", "first_crash", "last_crash", "crashes")


CRASH_WAVES_BY_ZIP_SQL = """
WITH crashes AS (
    SELECT DISTINCT regexp_extract(trim(DRVR_ZIP), '^([0-9]{5})(-[0-9]{4})?$', 1) AS zip, CRASH_ID, CRASH_DATE
    FROM crash_person JOIN crash_event USING (CRASH_ID) WHERE CRASH_DATE IS NOT NULL
), starts AS (
    SELECT *, coalesce(CRASH_DATE > lag(CRASH_DATE) OVER of_zip + INTERVAL 6 HOUR, true) AS opens
    FROM crashes WHERE zip <> '' WINDOW of_zip AS (PARTITION BY zip ORDER BY CRASH_DATE, CRASH_ID)
), runs AS (
    SELECT *, sum(opens::int) OVER (PARTITION BY zip ORDER BY CRASH_DATE, CRASH_ID) AS run FROM starts
)
SELECT zip, min(CRASH_DATE) AS first_crash, max(CRASH_DATE) AS last_crash, count(*) AS crashes
FROM runs GROUP BY zip, run HAVING count(*) > 1
"""

crash_waves_by_zip_job = on_extracts(crash_waves_by_zip, "crash_event", "crash_person")
