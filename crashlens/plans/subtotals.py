"""Crashes and casualties with every subtotal."""

from __future__ import annotations

from itertools import product
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.jobs import on_extracts
from crashlens.plans.monthly import month_text

LEVELS = {"make": "VEH_MAKE_ID", "state": "VEH_LIC_STATE_ID", "month": "month"}

# Units whose crashes meet in one task; each has eight rows there, one per level.
UNITS_PER_TASK = 50_000


def casualty_subtotals(event: DataFrame, unit: DataFrame) -> DataFrame:
    """Crashes, units, injured and deaths for every choice among make, plate state and month.

    ``by_make``, ``by_state`` and ``by_month`` tell a subtotal from a missing value, as both
    leave the column NULL. Units are first summed per crash, make and state, so repeated rows
    and pile-ups shrink before the eight levels are formed. All rows of a crash then meet in
    one task, which counts the crash once per combination, so no crash ids are shuffled for
    the levels. The number of tasks follows the number of units. No units give no rows.
    """
    per_crash = unit.groupBy("CRASH_ID", "VEH_MAKE_ID", "VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("_units"), F.sum("TOT_INJRY_CNT").alias("_injured"), F.sum("DEATH_CNT").alias("_deaths")
    )
    months = event.select("CRASH_ID", month_text("CRASH_DATE").alias("month"))
    tasks = max(1, ceil(unit.count() / UNITS_PER_TASK))
    dated = per_crash.repartition(tasks, "CRASH_ID").join(months, "CRASH_ID", "left")
    by = [f"by_{n}" for n in LEVELS]
    choices = [F.struct(*(F.lit(used).alias(b) for b, used in zip(by, c))) for c in product((True, False), repeat=len(by))]
    levels = dated.select("*", F.inline(F.array(*choices))).select(
        "CRASH_ID", *by, *(F.when(F.col(f"by_{n}"), F.col(c)).alias(n) for n, c in LEVELS.items()), "_units", "_injured", "_deaths"
    )
    once = levels.groupBy("CRASH_ID", *by, *LEVELS).agg(*(F.sum(c).alias(c) for c in ("_units", "_injured", "_deaths")))
    return once.groupBy(*by, *LEVELS).agg(
        F.count("CRASH_ID").alias("crashes"),
        F.sum("_units").alias("units"),
        F.coalesce(F.sum("_injured"), F.lit(0)).cast("long").alias("injured"),
        F.coalesce(F.sum("_deaths"), F.lit(0)).cast("long").alias("deaths"),
    )


CASUALTY_SUBTOTALS_SQL = """
WITH units AS (
    SELECT u.*, VEH_MAKE_ID AS make, VEH_LIC_STATE_ID AS state, strftime(CRASH_DATE, '%Y-%m') AS month
    FROM crash_unit u LEFT JOIN crash_event USING (CRASH_ID)
)
SELECT grouping(make) = 0 AS by_make, grouping(state) = 0 AS by_state, grouping(month) = 0 AS by_month,
       make, state, month, count(DISTINCT CRASH_ID) AS crashes, count(*) AS units,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injured, CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM units GROUP BY CUBE (make, state, month) HAVING count(*) > 0
"""

casualty_subtotals_job = on_extracts(casualty_subtotals, "crash_event", "crash_unit")
