"""Deaths and casualties per vehicle make, with what chance and the kind of vehicle explain."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.casualties import casualties_or_zero
from crashlens.plans.jobs import on_extracts

#: Draws per make, and the share of them below and above its interval.
DRAWS = 10_000
TAIL = 0.025


def _interval(crashes: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Interval of one make, from how many crashes have how many of its units and deaths."""

    def bounds(kinds: pd.DataFrame) -> pd.DataFrame:
        make = kinds["VEH_MAKE_ID"].iloc[0]
        kinds = kinds.sort_values(["units", "deaths"])
        units, deaths, number = (kinds[c].to_numpy(np.int64) for c in ("units", "deaths", "crashes"))
        low = high = 0.0
        if deaths.any():
            # The seed depends on the make alone, so the same table gives the same interval.
            draw = np.random.default_rng(crc32((make or "").encode())).multinomial
            others = crashes - number.sum()
            taken = draw(crashes, np.append(number, others) / crashes, size=DRAWS)[:, :-1]
            drawn = taken @ units
            rates = (taken @ deaths)[drawn > 0] / drawn[drawn > 0]
            low, high = np.quantile(rates, [TAIL, 1 - TAIL], method="inverted_cdf")
        total = int(number @ units)
        killed = int(number @ deaths)
        row = (make, total, killed, killed / total, float(low), float(high))
        return pd.DataFrame([row], columns=["VEH_MAKE_ID", "units", "deaths", "rate", "low", "high"])

    return bounds


def death_rate_intervals(unit: DataFrame) -> DataFrame:
    """Deaths per unit of each make, with a 95 % interval that allows for whole crashes.

    The interval comes from drawing as many crashes as there are, with replacement. Crashes
    with as many units and deaths of a make are alike for its rate, so each draw only tells
    how many there are of each kind, and its work does not grow with the crashes. Repeated
    rows count each time, and NULL is a make. A make without deaths has an interval of 0 to 0.
    """
    crashes = unit.select(F.count_distinct("CRASH_ID")).first()[0]
    per_crash = unit.groupBy("VEH_MAKE_ID", "CRASH_ID").agg(
        F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("long").alias("deaths")
    )
    kinds = per_crash.groupBy("VEH_MAKE_ID", "units", "deaths").agg(F.count(F.lit(1)).alias("crashes"))
    result = "VEH_MAKE_ID string, units long, deaths long, rate double, low double, high double"
    return kinds.groupBy("VEH_MAKE_ID").applyInPandas(_interval(crashes), result)


def make_casualties_expected(unit: DataFrame) -> DataFrame:
    """Casualties per make, beside what its body styles and model years lead one to expect.

    A row's expected casualties are the mean over all rows of the same style and year. Rows
    are first summed per make, style and year, so the means are taken over these sums alone.
    """
    kinds = unit.groupBy("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_MOD_YEAR").agg(
        F.count(F.lit(1)).alias("_units"), F.sum(casualties_or_zero()).alias("_casualties")
    )
    alike = Window.partitionBy("VEH_BODY_STYL_ID", "VEH_MOD_YEAR")
    mean = F.sum("_casualties").over(alike) / F.sum("_units").over(alike)
    return (
        kinds.withColumn("_expected", F.col("_units") * mean)
        .groupBy("VEH_MAKE_ID")
        .agg(
            F.sum("_units").alias("units"),
            F.sum("_casualties").cast("long").alias("casualties"),
            F.sum("_expected").alias("expected"),
        )
        .withColumn("ratio", F.when(F.col("expected") != 0, F.col("casualties") / F.col("expected")))
    )


MAKE_CASUALTIES_EXPECTED_SQL = """
WITH units AS (
    SELECT *, coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0) AS hurt,
           avg(hurt) OVER (PARTITION BY VEH_BODY_STYL_ID, VEH_MOD_YEAR) AS usual
    FROM crash_unit
)
SELECT VEH_MAKE_ID, count(*) AS units, CAST(sum(hurt) AS BIGINT) AS casualties, sum(usual) AS expected,
       CASE WHEN sum(usual) <> 0 THEN sum(hurt) / sum(usual) END AS ratio
FROM units GROUP BY VEH_MAKE_ID
"""

death_rate_intervals_job = on_extracts(death_rate_intervals, "crash_unit")
make_casualties_expected_job = on_extracts(make_casualties_expected, "crash_unit")
