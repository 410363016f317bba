"""How the figures of a crash month change as later reports come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.jobs import on_extracts
from crashlens.schemas import PERSON_KEY

FIGURES = ("persons", "injured", "deaths")


def month_number(time: str) -> Column:
    """The calendar month of a local time, counted from year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def month_name(number: Column) -> Column:
    """A counted month as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def figures_as_known_on(event: DataFrame, report: DataFrame) -> DataFrame:
    """Persons, injured and deaths per crash month, as the reports stood at each month end.

    Within a month only a person's last report counts. What it changes against the month
    before is summed per crash month, and the running total of these changes gives the figures
    of every month end, so no report is counted once per month end.
    """
    last = report.agg(F.max(month_number("REPORT_DATE"))).scalar()
    outcome = F.struct(
        F.lit(1).alias("persons"),
        F.coalesce(F.col("TOT_INJRY_CNT") > 0, F.lit(False)).cast("int").alias("injured"),
        F.coalesce(F.col("DEATH_CNT") > 0, F.lit(False)).cast("int").alias("deaths"),
    )
    monthly = report.groupBy(*PERSON_KEY, month_number("REPORT_DATE").alias("_known")).agg(
        F.max_by(outcome, F.struct("REPORT_DATE", "REPORT_ID")).alias("_now")
    )
    before = F.lag("_now").over(Window.partitionBy(*PERSON_KEY).orderBy("_known"))
    changes = monthly.withColumn("_before", before).join(event.where("CRASH_DATE IS NOT NULL"), "CRASH_ID")
    month = month_number("CRASH_DATE")
    # A report dated before the month of its crash is known from that month on.
    summed = changes.groupBy(month.alias("_month"), F.greatest(month, "_known").alias("_known")).agg(
        *(F.sum(F.col(f"_now.{f}") - F.coalesce(f"_before.{f}", F.lit(0))).alias(f) for f in FIGURES)
    )
    months = summed.select("_month").distinct().withColumn("_last", last).where("_month <= _last")
    ends = months.select("_month", F.explode(F.sequence("_month", "_last")).alias("_known"))
    so_far = Window.partitionBy("_month").orderBy("_known")
    return ends.join(summed, ["_month", "_known"], "left").select(
        month_name(F.col("_month")).alias("month"),
        month_name(F.col("_known")).alias("known_on"),
        *(F.sum(F.coalesce(f, F.lit(0))).over(so_far).cast("long").alias(f) for f in FIGURES),
    )


FIGURES_AS_KNOWN_ON_SQL = """
WITH reports AS (
    SELECT r.*, date_trunc('month', CRASH_DATE) AS crash_month
    FROM crash_person_report r JOIN crash_event USING (CRASH_ID) WHERE CRASH_DATE IS NOT NULL
), month_ends AS (
    SELECT crash_month, unnest(generate_series(crash_month,
        (SELECT date_trunc('month', max(REPORT_DATE)) FROM crash_person_report), INTERVAL 1 MONTH)) AS known_month
    FROM (SELECT DISTINCT crash_month FROM reports)
), current_reports AS (
    SELECT * FROM month_ends JOIN reports USING (crash_month) WHERE REPORT_DATE < known_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY known_month, CRASH_ID, UNIT_NBR, PRSN_NBR
                               ORDER BY REPORT_DATE DESC, REPORT_ID DESC) = 1
)
SELECT strftime(crash_month, '%Y-%m') AS month, strftime(known_month, '%Y-%m') AS known_on, count(CRASH_ID) AS persons,
       count(*) FILTER (WHERE TOT_INJRY_CNT > 0) AS injured, count(*) FILTER (WHERE DEATH_CNT > 0) AS deaths
FROM month_ends LEFT JOIN current_reports USING (crash_month, known_month) GROUP BY ALL
"""

figures_as_known_on_job = on_extracts(figures_as_known_on, "crash_event", "crash_person_report")
