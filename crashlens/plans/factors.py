"""Contributing factors, vehicle age and crash size: what lies behind crashes.

``contributing_factor_profile`` relates the first contributing factor recorded for each
unit to crashes and casualties; ``model_year_casualties`` does the same for the vehicle's
model-year decade. ``crash_size_distribution`` counts crashes by their number of unit rows —
the pile-up profile that drives the fan-out of crash-level joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.casualties import casualties_or_zero
from crashlens.operators.pairs import keyed_counts
from crashlens.plans.jobs import on_extracts

FACTOR = "CONTRIB_FACTR_1_ID"


def contributing_factor_profile(unit: DataFrame) -> DataFrame:
    """Per first contributing factor (NULL a group): units, distinct crashes, casualties, deaths."""
    return unit.groupBy(FACTOR).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("CRASH_ID").alias("crashes"),
        F.sum(casualties_or_zero()).cast("long").alias("casualties"),
        F.sum(F.coalesce(F.col("DEATH_CNT").cast("long"), F.lit(0))).alias("deaths"),
    )


def model_year_casualties(unit: DataFrame, band_years: int = 10) -> DataFrame:
    """Per model-year band: units, casualties, deaths and casualties per unit.

    ``model_decade`` is the first year of the vehicle's ``band_years``-wide band; a recorded
    year 0 (an unknown year in some reports) stays in band 0 and NULL years form a NULL band.
    """
    band = (F.floor(F.col("VEH_MOD_YEAR") / band_years) * band_years).cast("int")
    return (
        unit.withColumn("model_decade", band)
        .groupBy("model_decade")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum(casualties_or_zero()).cast("long").alias("casualties"),
            F.sum(F.coalesce(F.col("DEATH_CNT").cast("long"), F.lit(0))).alias("deaths"),
        )
        .withColumn("casualties_per_unit", F.col("casualties").cast("double") / F.col("units").cast("double"))
    )


def crash_size_distribution(unit: DataFrame) -> DataFrame:
    """Per number of unit rows in a crash: how many crashes have that many, and their units."""
    sizes = keyed_counts(unit, ["CRASH_ID"], name="unit_rows")
    return sizes.groupBy("unit_rows").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("unit_rows").cast("long").alias("units")
    )


CONTRIBUTING_FACTOR_PROFILE_SQL = """
SELECT CONTRIB_FACTR_1_ID, count(*) AS units, count(DISTINCT CRASH_ID) AS crashes,
       CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS casualties,
       CAST(sum(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths
FROM crash_unit GROUP BY CONTRIB_FACTR_1_ID
"""

MODEL_YEAR_CASUALTIES_SQL = """
SELECT model_decade, units, casualties, deaths, CAST(casualties AS DOUBLE) / units AS casualties_per_unit
FROM (SELECT CAST(floor(VEH_MOD_YEAR / 10.0) * 10 AS INTEGER) AS model_decade, count(*) AS units,
             CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS casualties,
             CAST(sum(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths
      FROM crash_unit GROUP BY 1)
"""

CRASH_SIZE_DISTRIBUTION_SQL = """
SELECT unit_rows, count(*) AS crashes, CAST(sum(unit_rows) AS BIGINT) AS units
FROM (SELECT CRASH_ID, count(*) AS unit_rows FROM crash_unit GROUP BY CRASH_ID) GROUP BY unit_rows
"""

contributing_factor_profile_job = on_extracts(contributing_factor_profile, "crash_unit")
model_year_casualties_job = on_extracts(model_year_casualties, "crash_unit")
crash_size_distribution_job = on_extracts(crash_size_distribution, "crash_unit")
