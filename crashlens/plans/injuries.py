"""Injury outcomes of the people in crashes, by person type and age.

These complete the fatality and casualty analyses with the outcome side: how badly the
different kinds of road user (drivers, motorcyclists, pedestrians, ...) are hurt, and how
outcomes vary with age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import count_where, died
from crashlens.plans.jobs import on_extracts

AGE_BAND_YEARS = 10


def injury_severity_by_person_type(person: DataFrame) -> DataFrame:
    """Per (person type, injury severity): person rows, deaths, and the share of the type's rows.

    NULL types and severities are groups of their own; repeats count each time. The share is
    taken over the aggregated rows of each type, so the window never sees fact rows.
    """
    counts = person.groupBy("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID").agg(
        F.count(F.lit(1)).alias("persons"), count_where(died()).alias("killed")
    )
    type_total = F.sum("persons").over(Window.partitionBy("PRSN_TYPE_ID"))
    return counts.withColumn("share_of_type", F.col("persons").cast("double") / type_total)


def age_band_casualties(person: DataFrame, band_years: int = AGE_BAND_YEARS) -> DataFrame:
    """Per (age band, gender): person rows, injured and killed persons.

    ``age_band`` is the lower bound of the person's ``band_years``-wide age band (ages are
    kept as given, so a recorded 0 falls in the first band); NULL ages form a NULL band.
    """
    band = (F.floor(F.col("PRSN_AGE") / band_years) * band_years).cast("int")
    return (
        person.withColumn("age_band", band)
        .groupBy("age_band", "PRSN_GNDR_ID")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            count_where(F.col("TOT_INJRY_CNT") > 0).alias("injured"),
            count_where(died()).alias("killed"),
        )
    )


INJURY_SEVERITY_BY_PERSON_TYPE_SQL = """
SELECT PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, persons, killed,
       CAST(persons AS DOUBLE) / sum(persons) OVER (PARTITION BY PRSN_TYPE_ID) AS share_of_type
FROM (SELECT PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, count(*) AS persons,
             count(*) FILTER (WHERE DEATH_CNT > 0) AS killed
      FROM crash_person GROUP BY PRSN_TYPE_ID, PRSN_INJRY_SEV_ID)
"""

AGE_BAND_CASUALTIES_SQL = """
SELECT CAST(floor(PRSN_AGE / 10.0) * 10 AS INTEGER) AS age_band, PRSN_GNDR_ID,
       count(*) AS persons,
       count(*) FILTER (WHERE TOT_INJRY_CNT > 0) AS injured,
       count(*) FILTER (WHERE DEATH_CNT > 0) AS killed
FROM crash_person GROUP BY 1, 2
"""

injury_severity_by_person_type_job = on_extracts(injury_severity_by_person_type, "crash_person")
age_band_casualties_job = on_extracts(age_band_casualties, "crash_person")
