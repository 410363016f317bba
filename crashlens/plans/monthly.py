"""Crashes by calendar month, and how long their person reports take to arrive.

Crash and report times are local times without a zone, so months never depend on the
session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.jobs import on_extracts
from crashlens.plans.profiles import CRASH_SUMMARY_SQL, crash_summary
from crashlens.schemas import PERSON_KEY


def month_text(time: str) -> Column:
    """The calendar month of a local time as ``YYYY-MM``."""
    return F.substring(F.col(time).cast("date").cast("string"), 1, 7)


def _month_number(time: str) -> Column:
    return F.year(time) * 12 + F.month(time)


def crash_summary_by_month(
    unit: DataFrame, person: DataFrame, charge: DataFrame, damage: DataFrame, event: DataFrame
) -> DataFrame:
    """Per month: crashes, casualties, and crashes with a speed charge with their share.

    A crash found in any table counts once; those without a date share the NULL month.
    """
    crashes = crash_summary(unit, person, charge, damage).join(event, "CRASH_ID", "full_outer")
    return (
        crashes.groupBy(month_text("CRASH_DATE").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.coalesce(F.sum(F.col("injuries") + F.col("unit_deaths")), F.lit(0)).cast("long").alias("casualties"),
            F.count_if("speeding").alias("speeding_crashes"),
        )
        .withColumn("speeding_share", F.col("speeding_crashes") / F.col("crashes"))
    )


def report_completeness_by_month(event: DataFrame, report: DataFrame) -> DataFrame:
    """Per crash month and delay in months: persons first reported then, and the share known by then.

    Only a person's earliest report counts. Persons are reduced to one row before the join,
    and the running total is taken over the counts alone.
    """
    first = report.groupBy(*PERSON_KEY).agg(F.min("REPORT_DATE").alias("_first"))
    delayed = first.join(event.where("CRASH_DATE IS NOT NULL"), "CRASH_ID").select(
        month_text("CRASH_DATE").alias("month"),
        (_month_number("_first") - _month_number("CRASH_DATE")).alias("delay_months"),
    )
    of_month = Window.partitionBy("month")
    return (
        delayed.groupBy("month", "delay_months")
        .agg(F.count(F.lit(1)).alias("new_persons"))
        .withColumn("persons_so_far", F.sum("new_persons").over(of_month.orderBy("delay_months")))
        .withColumn("share", F.col("persons_so_far") / F.sum("new_persons").over(of_month))
    )


CRASH_SUMMARY_BY_MONTH_SQL = f"""
SELECT strftime(CRASH_DATE, '%Y-%m') AS month, count(*) AS crashes,
       CAST(coalesce(sum(injuries + unit_deaths), 0) AS BIGINT) AS casualties,
       count(*) FILTER (WHERE speeding) AS speeding_crashes,
       count(*) FILTER (WHERE speeding) / count(*) AS speeding_share
FROM ({CRASH_SUMMARY_SQL}) FULL JOIN crash_event USING (CRASH_ID)
GROUP BY 1
"""

REPORT_COMPLETENESS_BY_MONTH_SQL = """
WITH first_reports AS (
    SELECT CRASH_ID, min(REPORT_DATE) AS first_date FROM crash_person_report GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
), counts AS (
    SELECT strftime(CRASH_DATE, '%Y-%m') AS month,
           CAST(date_diff('month', CRASH_DATE, first_date) AS INTEGER) AS delay_months, count(*) AS new_persons
    FROM first_reports JOIN crash_event USING (CRASH_ID) WHERE CRASH_DATE IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(new_persons) OVER (PARTITION BY month ORDER BY delay_months) AS BIGINT) AS persons_so_far,
       sum(new_persons) OVER (PARTITION BY month ORDER BY delay_months)
           / sum(new_persons) OVER (PARTITION BY month) AS share
FROM counts
"""

crash_summary_by_month_job = on_extracts(
    crash_summary_by_month, "crash_unit", "crash_person", "crash_charge", "crash_damage", "crash_event"
)
report_completeness_by_month_job = on_extracts(report_completeness_by_month, "crash_event", "crash_person_report")
