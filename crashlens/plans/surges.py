"""Months in which a licence state has far more or fewer crashes than in the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import not_placeholder
from crashlens.plans.jobs import on_extracts
from crashlens.plans.revisions import month_name, month_number
from crashlens.schemas import STATE_PLACEHOLDERS

MONTHS_BEFORE = 12


def unusual_months(event: DataFrame, person: DataFrame) -> DataFrame:
    """Crashes per licence state and month, with the mean of the year before and the distance from it.

    Every state has a row for each month of the calendar, so months without crashes count as
    zero. ``score`` measures in standard deviations of the twelve months before; it is NULL
    for the first twelve months and where these months do not differ.
    """
    dated = event.where("CRASH_DATE IS NOT NULL").select("CRASH_ID", month_number("CRASH_DATE").alias("_month"))
    known = person.where(not_placeholder("DRVR_LIC_STATE_ID", STATE_PLACEHOLDERS))
    crashes = known.select(F.col("DRVR_LIC_STATE_ID").alias("state"), "CRASH_ID").distinct().join(dated, "CRASH_ID")
    counts = crashes.groupBy("state", "_month").agg(F.count(F.lit(1)).alias("_crashes"))
    calendar = dated.agg(F.sequence(F.min("_month"), F.max("_month"))).scalar()
    months = counts.select("state").distinct().select("state", F.explode(calendar).alias("_month"))
    of_state = Window.partitionBy("state").orderBy("_month")
    before = of_state.rowsBetween(-MONTHS_BEFORE, -1)
    full = F.count(F.lit(1)).over(before) == MONTHS_BEFORE
    scored = (
        months.join(counts, ["state", "_month"], "left")
        .withColumn("crashes", F.coalesce("_crashes", F.lit(0)))
        .withColumn("expected", F.when(full, F.avg("crashes").over(before)))
        .withColumn("_spread", F.when(full, F.stddev_samp("crashes").over(before)))
    )
    score = F.when(F.col("_spread") > 0, (F.col("crashes") - F.col("expected")) / F.col("_spread"))
    return scored.select("state", month_name(F.col("_month")).alias("month"), "crashes", "expected", score.alias("score"))


UNUSUAL_MONTHS_SQL = """
WITH crashes AS (
    SELECT DISTINCT DRVR_LIC_STATE_ID AS state, CRASH_ID, date_trunc('month', CRASH_DATE) AS crash_month
    FROM crash_person JOIN crash_event USING (CRASH_ID)
    WHERE DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown') AND CRASH_DATE IS NOT NULL
), months AS (
    SELECT state, unnest(generate_series((SELECT date_trunc('month', min(CRASH_DATE)) FROM crash_event),
                                         (SELECT max(CRASH_DATE) FROM crash_event), INTERVAL 1 MONTH)) AS crash_month
    FROM (SELECT DISTINCT state FROM crashes)
), counts AS (
    SELECT state, crash_month, count(CRASH_ID) AS crashes FROM months LEFT JOIN crashes USING (state, crash_month) GROUP BY ALL
), past AS (
    SELECT *, avg(crashes) OVER year_before AS mean, stddev_samp(crashes) OVER year_before AS spread,
           count(*) OVER year_before AS months_before
    FROM counts WINDOW year_before AS (PARTITION BY state ORDER BY crash_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT state, strftime(crash_month, '%Y-%m') AS month, crashes, CASE WHEN months_before = 12 THEN mean END AS expected,
       CASE WHEN months_before = 12 AND spread > 0 THEN (crashes - mean) / spread END AS score
FROM past
"""

unusual_months_job = on_extracts(unusual_months, "crash_event", "crash_person")
